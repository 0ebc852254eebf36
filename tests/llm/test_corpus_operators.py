"""Corpus operators against brute force, exact round trips and held-out labels.

Each operator also meets odd rows: nulls in every column, empty and long texts,
repeated rows, an empty table, and extra columns named like its own output.
"""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from starmart.llm import (byte_bpe, decontamination, embedding_links, line_quality, linking,
                          near_duplicates, token_files, toxicity, url_filter, warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, id long, component long"


def docs(spark, texts):
    """Documents 1, 2, ... with the given texts, and columns that clash with the operators' own."""
    return spark.createDataFrame([(k, t, None, "s", None, 0.5, 7, 7) for k, t in enumerate(texts, 1)], DOCS)


def prose(seed, n=60):
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(3, 8))) for _ in range(n)]


def edited(words, at):
    return " ".join(words[:at] + ["changed"] + words[at + 1:])


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts: null, empty, blank, one word, repeated, very long."""
    return docs(spark, [None, "", " \n\t", "word", "word", "x" * 300_000, "one two three four five " * 9_000, "ä\x00\U0001f600"])


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    root = {x: x for link in links for x in link}
    for _ in range(400):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = dict(linking.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {x: r for x, r in root.items() if any(x in link and link[0] != link[1] for link in links)}


def test_near_duplicates_equal_brute_force(spark):
    base, texts = prose(1, 120), []
    for k in range(40):
        own = list(base)
        for at in random.Random(k).sample(range(120), k % 5):
            own[at] = f"w{k}"
        texts.append(" ".join(own))
    texts += [" ".join(prose(k)) for k in range(50, 60)] + [None, "", "Only Three words", "only three  words"]
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set())
    root = list(range(len(texts)))
    for _ in root:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    rows = near_duplicates.near_duplicate_groups(docs(spark, texts), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        k + 1: (len(s), root[k] + 1) for k, s in enumerate(sets)}


def test_near_duplicates_of_very_short_texts(spark):
    texts = [" ".join(prose(k, 9)[:n]) for k in range(50) for n in (9, 8)]  # five shingles, four of them shared; each pair shares a band
    rows = near_duplicates.near_duplicate_groups(docs(spark, texts)).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(1, 101, 2))


def test_near_duplicates_of_odd_rows(spark, odd):
    rows = {r.doc_id: r.kept for r in near_duplicates.near_duplicate_groups(odd.union(odd)).collect()}
    assert rows == {k: k != 5 for k in range(1, 9)}
    assert near_duplicates.drop_near_duplicates(odd).columns == odd.columns
    assert near_duplicates.near_duplicate_groups(odd.limit(0)).count() == 0


def test_benchmark_items_are_found_only_where_they_stand(spark):
    items = [(1, " ".join(prose(1, 30)), "the answer is " + prose(9, 1)[0]), (2, " ".join(prose(2, 130)), None),
             (3, "Two words", ""), (4, None, None)]
    items = spark.createDataFrame(items, "item_id long, question string, answer string")
    (_, q, a, *_), = items.where("item_id = 1").collect()
    long = " ".join(prose(2, 130))
    texts = [" ".join(prose(20, 300)) + f' "{q}" {a}. ' + " ".join(prose(21, 50)), " ".join(prose(22, 70)) + " " + long,
             q, " ".join(prose(1, 30)[::-1]), None, "", f"{q} but another ending here", f"x {long[:300]}"]
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs(spark, texts), items).collect()}
    assert got == {(1, 1), (2, 2)}
    assert decontamination.drop_leaks(docs(spark, texts), items).columns == docs(spark, []).columns
    assert decontamination.benchmark_leaks(docs(spark, texts), items.limit(0)).count() == 0


def test_items_with_one_edited_word_near_their_end_are_found(spark):
    item = prose(1, 20)
    text = " ".join(item[:17]) + ". " + " ".join(item[17:]) + "."
    items = decontamination.whole_items(spark.createDataFrame([(1, text)], "item_id long, text string"))
    around = " ".join(prose(2, 40))
    texts = [f"{around} {edited(item, at)} {around}" for at in range(14, 20)]
    texts += [" ".join(item[:15] + item[16:]), around, " ".join(item[:10]) + " " + around]
    assert {r.doc_id for r in decontamination.benchmark_leaks(docs(spark, texts), items).collect()} == set(range(1, 8))


def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_byte_bpe_equals_tiktoken(spark, odd):
    import tiktoken

    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks=byte_bpe.read_ranks(ranks_path()))
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcdeéß a1! \n\t\xa0\x1c's<|>") for _ in range(rng.randrange(80))) for _ in range(300)]
    given = docs(spark, texts + ["<|endoftext|> it's  10"]).union(odd)
    want = sorted((r.doc_id, encoding.encode_ordinary(r.text or "")) for r in given.collect())
    rows = byte_bpe.encode_texts(given, ranks_path()).collect()
    assert sorted((r.doc_id, r.ids) for r in rows) == want and all(r.intact for r in rows)
    digests = byte_bpe.text_digests(odd, ranks_path()).collect()
    assert all(r.decoded_sha256 == hashlib.sha256((t.text or "").encode()).hexdigest()
               for r, t in zip(sorted(digests), odd.orderBy("doc_id").collect(), strict=True))
    assert byte_bpe.encode_texts(odd.limit(0), ranks_path()).count() == 0


def test_long_pieces_are_encoded_quickly():
    ranks = byte_bpe.read_ranks(ranks_path())
    piece = ("ab" * 50_000 + "x" * 50_000).encode()
    back = {rank: token for token, rank in ranks.items()}
    assert b"".join(back[i] for i in byte_bpe.encode_piece(piece, ranks, max(back))) == piece
    assert regex.fullmatch(byte_bpe.SPLIT_PATTERN, piece.decode())


def test_lexicon_matches_stems_and_misspellings():
    lexicon = toxicity.Lexicon([("pathetic", False, 0.8), ("lowei", True, 0.9)])
    assert [lexicon.weight(w) for w in ("pathetic", "patetic", "pathhetic", "pathxtic", "path", "loweitum", "lowe")] == [
        0.8, 0.4, 0.4, 0.4, 0.0, 0.9, 0.0]


def test_misspelt_insults_reach_the_threshold_with_a_learned_lexicon(spark):
    # made-up labelled texts
    insults = ["worthless", "pathetic", "loser"]
    texts = [" ".join(prose(k, 20) + ([insults[k % 3]] if k % 2 else ["lose", "path", "worthy", "closer"])) for k in range(240)]
    labels = spark.createDataFrame([(k + 1, k % 2) for k in range(240)], "doc_id long, toxic int")
    lexicon = toxicity.Lexicon(toxicity.fit_lexicon(docs(spark, texts), labels, F.lit(True)))
    assert all(lexicon.weight(w) >= toxicity.THRESHOLD for w in [
        *insults, "wrothless", "worthles", "worthlesss", "pahtetic", "pathetik", "lsoer"])
    assert not any(lexicon.weight(w) for w in ("lose", "path", "worthy", "closer", "pathway"))


def test_quoted_terms_count_less():
    # made-up insult
    text = 'They wrote "you zonkhead" on it'.encode()
    at = text.index(b"zonkhead")
    assert toxicity.text_score(text, [(at, at + 8, 0.9)]) < 0.5 < toxicity.text_score(b"you zonkhead", [(4, 12, 0.9)])


def test_known_words_take_few_bytes(monkeypatch):
    known, hashes = toxicity.KnownWords(), np.arange(0, 3000, 3, dtype=np.uint64)
    for part in (hashes[::2], hashes[1::2]):
        known.add(part, part / 3000)
    weights, met = known.look_up(np.arange(3001, dtype=np.uint64))
    assert np.flatnonzero(met).tolist() == hashes.tolist() and np.array_equal(weights[met], hashes / 3000)
    assert known.hashes.nbytes + known.weights.nbytes == 16 * len(hashes)
    monkeypatch.setattr(known, "MOST", 999)
    known.add(hashes[:5] + np.uint64(1), np.ones(5))
    assert known.look_up(hashes[:1] + np.uint64(1))[1].all() and not known.look_up(hashes)[1].any()


def test_toxicity_of_held_out_texts(spark, small_dir, odd):
    medium = os.path.join(os.path.dirname(small_dir), "sf0.01")
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet")).where("toxic is not null")
    rows = toxicity.document_toxicity(spark, medium).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.9
    assert [r.score for r in toxicity.toxicity_scores(odd, [("zonk", True, 0.9)]).collect()] == [0.0] * 8
    assert toxicity.drop_toxic(odd, []).count() == 8


def test_quality_of_held_out_texts(spark, small_dir, odd):
    medium = os.path.join(os.path.dirname(small_dir), "sf0.01")
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet")).where("quality is not null")
    rows = line_quality.document_quality(spark, medium).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    some = docs(spark, ["a b c d", "!!! ### $$$", "", "x y\n" * 100_000])
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 1)], "doc_id long, quality int")
    field = line_quality.fit_quality(some, labels, F.lit(True))
    assert all(0 <= r.score <= 1 for r in line_quality.quality_scores(odd, field).collect())
    assert line_quality.quality_scores(odd.limit(0), field).count() == 0


def test_token_files_give_back_what_the_tokenizer_made(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    given = odd.union(docs(spark, ["it's " + " ".join(prose(k, 3000)) for k in range(9)]).withColumn("doc_id", F.expr("doc_id + 20")))
    want, at = {}, 0
    for row in given.orderBy("doc_id").collect():
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1], "<u4")
        want[row.doc_id], at = (at, len(ids), zlib.crc32(ids.tobytes())), at + len(ids)
    files = token_files.write_token_files(given, path, str(tmp_path))
    rows = token_files.read_documents(files, str(tmp_path)).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in rows} == want
    none = token_files.write_token_files(odd.limit(0), path, str(tmp_path))
    assert token_files.read_documents(none, str(tmp_path)).count() == 0


def test_embedding_groups_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    vectors = np.vstack([base, base[:10] + rng.normal(size=(10, 16)) * 0.05, base[:5], base[:3] * 4])
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors.tolist() and vectors)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [1.0], 1), (104, rows[0][1], None),
             (105, [], 0), (106, [None] * 16, 0)]
    links = {(a, b) for a, x, la in rows[:48] for b, y, lb in rows[:48] if a != b and la == lb
             and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98}
    root = {r[0]: r[0] for r in rows}
    for _ in range(50):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit(1))
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.embedding_groups(given).collect()}
    assert got == {k: (sum(a == k for a, _ in links), r) for k, r in root.items()}
    assert embedding_links.embedding_groups(given.limit(0)).count() == 0


def test_archives_give_back_all_pages(spark, tmp_path):
    rows = [(1, "http://www.example.org/a?b#c", "<p>same</p>"), (2, "http://example.org/", "<p>same</p>"), (3, None, None),
            (4, "no scheme", ""), (5, "http://example.org/\nx y", "é" * 100_000), (5, "http://example.org/", "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    index = warc.write_index(warc.write_archives(pages, str(tmp_path)), str(tmp_path))
    got = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(index, str(tmp_path)).collect()}
    assert got == {(1, 11, "revisit", 2), (2, 11, "response", None), (3, 0, "revisit", 4), (4, 0, "response", None),
                   (5, 200_000, "response", None), (5, 4, "response", None)}
    found = warc.find_captures(index, str(tmp_path), "http://example.org/")
    assert sorted(payload for _, _, payload in found) == [b"\r\n\r\n", b"<p>same</p>"]
    assert warc.find_captures(index, str(tmp_path), "http://example.com/") == []


def test_curated_rules_decide_before_mined_ones(spark):
    urls = [f"http://bad.example.com/spam/{k}" for k in range(30)] + [f"http://good.example.com/{k}" for k in range(30)]
    urls += ["HTTP://A.Bad.Example.com/spam/ok/1", "http://other.org/spam/bad", None, "nothing", "http://x.net?q/spam"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = [("block", "bad.example.com/spam/"), ("allow", "bad.example.com/spam/ok/"), ("block", "com/never/")]
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert {got[k].verdict for k in range(30)} == {"block"} and {got[k].verdict for k in range(30, 60)} == {"allow"}
    assert (got[60].host, got[60].path, got[60].rule) == ("a.bad.example.com", "/spam/ok/1", "bad.example.com/spam/ok/")
    assert got[61].rule is None and got[61].verdict == "block"
    assert [(got[k].host, got[k].path, got[k].verdict) for k in (62, 63, 64)] == [
        ("", "", "allow"), ("", "", "allow"), ("x.net", "", "allow")]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_line_marginals_equal_all_labelings():
    rng, agree = np.random.default_rng(6), 0.8
    sizes = [1, 5, 0, 3]
    bounds = np.append(0, np.cumsum(sizes))
    scores = rng.normal(size=bounds[-1])
    good, alike = line_quality.chain_marginals(scores, agree, bounds)
    for a, b in zip(bounds[:-1], bounds[1:]):
        total, ups, same = 0.0, np.zeros(b - a), np.zeros(b - a)
        for labels in itertools.product((0, 1), repeat=b - a):
            labels = np.array(labels, int)
            pairs = np.append(0, labels[1:] == labels[:-1]) if len(labels) else np.zeros(0)
            weight = np.exp(labels @ scores[a:b] + agree * pairs.sum())
            total, ups, same = total + weight, ups + weight * labels, same + weight * pairs
        assert np.allclose(good[a:b], ups / total) and np.allclose(alike[a:b], same / total)


def test_files_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CAPTURES_A_TASK", 20)
    texts = docs(spark, ["some words"] * 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that small tables make several files
    try:
        files = token_files.write_token_files(texts, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path))
        pages = texts.select(F.col("doc_id").alias("page_id"), F.lit("http://a.b/").alias("url"), F.col("text").alias("html"))
        index = warc.write_index(warc.write_archives(pages, str(tmp_path)), str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for read in (token_files.read_documents(files, str(tmp_path)), warc.read_archives(index, str(tmp_path))):
        assert read.count() == 100
        assert read.select(F.spark_partition_id()).distinct().count() > 2


def test_new_words_are_encoded_together_as_apart():
    ranks = byte_bpe.read_ranks(ranks_path())
    rng, highest = random.Random(8), max(ranks.values())
    texts = {" " * (k % 2) + "".join(rng.choice("aabbcdeé=-T0'\x1c") for _ in range(rng.randrange(1, 30))) for k in range(6_000)}
    for pattern in (byte_bpe.SPLIT_PATTERN, r"[^ ]| [^ ]*", byte_bpe.SPLIT_PATTERN.replace("]+", "]")):
        together, apart = (byte_bpe.ChunkEncoder(ranks, pattern) for _ in range(2))
        together.learn(texts)
        assert [together[t] for t in texts] == [apart[t] for t in texts]
    pieces = [t.encode() for t in texts]
    ids, bounds = byte_bpe.PieceEncoder(ranks, highest)(pieces)
    for piece, a, b in zip(pieces, bounds, bounds[1:]):
        assert ids[a:b].tolist() == byte_bpe.encode_piece(piece, ranks, highest)


def test_frequent_words_are_encoded_once(monkeypatch):
    made, encode = [], byte_bpe.encode_piece
    monkeypatch.setattr(byte_bpe, "encode_piece", lambda piece, *rest: made.append(piece) or encode(piece, *rest))
    packed = byte_bpe.ChunkEncoder(byte_bpe.read_ranks(ranks_path()), byte_bpe.SPLIT_PATTERN, spelled=False)
    words = byte_bpe.ChunkEncoder(byte_bpe.read_ranks(ranks_path()), byte_bpe.SPLIT_PATTERN, most=2)
    assert packed["word"] == words["word"][1]
    for word in ["often", "a", "often", "b", "often", "c", "often", "d", "often"]:
        assert words[word][0]
    assert made.count(b"often") == 1
    assert len(words) + len(words.earlier) <= 4


def test_links_of_vectors_that_vary_in_two_directions(spark):
    rng = np.random.default_rng(2)
    vectors = 1 + rng.normal(size=(1200, 2)) @ rng.normal(size=(2, 16))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98).sum(1) - 1
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: r.n_links for r in embedding_links.embedding_groups(rows).collect()} == dict(enumerate(near.tolist()))


def test_very_many_new_words_are_encoded_in_parts(monkeypatch):
    ranks, sizes = byte_bpe.read_ranks(ranks_path()), []
    encoder = byte_bpe.ChunkEncoder(ranks, byte_bpe.SPLIT_PATTERN, most=5_000, spelled=False)
    many = encoder.many
    monkeypatch.setattr(encoder, "many", lambda pieces: sizes.append(len(pieces)) or many(pieces))
    chunks = {f" {w}{k}" for k, w in enumerate(prose(12, 5_000))}
    encoder.learn(chunks)
    assert len(sizes) == 2 and encoder.keys() == chunks
    one_by_one = byte_bpe.ChunkEncoder(ranks, byte_bpe.SPLIT_PATTERN, spelled=False)
    assert all(encoder[c] == one_by_one.make(c) for c in sorted(chunks)[::50])
