"""Text measures against plain Python, and boilerplate lines by host. All texts are made up for the tests."""

import random
import re

from starmart.llm import quality_rules

DOCS = "doc_id long, text string, source string, n_words string, common string, host string, words string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def docs(spark, rows):
    return spark.createDataFrame([(k, text, source, "n", "c", "h", "w") for k, (text, source) in enumerate(rows)], DOCS)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(6)) for _ in range(n))


def measures(text):
    words, lines, places = WORDS.findall(text or ""), [], {}
    for k in range(len(words) - 2):
        places.setdefault(tuple(words[k:k + 3]), []).append(k)
    repeated = {k + d for found in places.values() if len(found) > 1 for k in found for d in range(3)}
    full = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(repeated))


def test_measures_equal_plain_python(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t\x0b", "one", "a b", "a b c", "a a a a a a", "# ü | \U0001f600 <b>\n\n# ü | \U0001f600 <b>\r\n", "x" * 200_000, "a b c d " * 20_000]
    texts += ["".join(rng.choice(["a", "b", "c", " ", " ", "\n", "$", "\xa0"]) for _ in range(rng.randrange(120))) for _ in range(60)]
    got = quality_rules.judge_texts(docs(spark, [(t, None) for t in texts])).collect()
    assert {r.doc_id: tuple(r[m] for m in quality_rules.MEASURES) for r in got} == dict(enumerate(map(measures, texts)))
    assert {r.doc_id: r.base_failed for r in got} == {
        k: m[0] < 50 or 100 * m[4] > 50 * m[0] for k, m in enumerate(map(measures, texts))}


def test_boilerplate_of_a_host_goes(spark):
    menu, long_notice = "Home | About 12 | Contact", prose(99, 80)
    rows = [(f"{menu.replace('12', str(k))}\n{prose(k)}\n\nlast {prose(500 + k, 1)}", "shop") for k in range(12)]
    rows += [(f"{long_notice}\n{prose(100 + k)}", "shop") for k in range(12)]  # more notice than text
    rows += [(f"{menu}\n{prose(200)}", "other"), (prose(201), "shop")] + [(prose(300), "copies")] * 30
    table = docs(spark, rows)
    kept = {r.doc_id for r in quality_rules.judge_texts(table).where("kept").collect()}
    assert kept == set(range(len(rows))) - set(range(12, 24))
    cleaned = {r.doc_id: r.text for r in quality_rules.clean_texts(table).collect()}
    assert cleaned == {k: rows[k][0].partition("\n")[2] if k < 12 else rows[k][0] for k in kept}


def test_empty_table(spark):
    assert quality_rules.judge_texts(docs(spark, [])).collect() == [] == quality_rules.clean_texts(docs(spark, [])).collect()
