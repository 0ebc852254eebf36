"""Mined URL rules against a search through all token combinations, and on long paths that many URLs share."""

import itertools
import random

from starmart.llm import url_filter


def all_rules(baskets, least, confidence):
    """Every smallest token combination with enough support and confidence, by trying them all."""
    rules = []
    tokens = sorted({t for own, _ in baskets for t in own})
    for size in range(1, len(tokens) + 1):
        for combination in map(set, itertools.combinations(tokens, size)):
            verdicts = [v for own, v in baskets if combination <= set(own)]
            blocked = verdicts.count("block")
            if (blocked >= least and blocked >= confidence * len(verdicts)
                    and not any(smaller <= combination for smaller in rules)):
                rules.append(combination)
    return rules


def test_mined_rules_equal_a_search_through_all_combinations(spark):
    chance = random.Random(5)
    baskets = []
    for _ in range(300):
        own = [t for t in "abcdef" if chance.random() < 0.5]
        own += ["twin1", "twin2"] if chance.random() < 0.3 else []
        bad = "a" in own and "b" in own or "twin1" in own and "c" in own or "f" in own and chance.random() < 0.3
        baskets.append((own, "block" if bad else chance.choice(["allow", None])))
    mined = url_filter.mine_rules(spark.createDataFrame(baskets, "tokens array<string>, verdict string"), 0.05, 0.9)
    expected = all_rules(baskets, 15, 0.9)
    assert {"a", "b"} in expected and {"c", "twin1"} in expected
    # Tokens that only occur together are equal to the rules, and the first stands for both.
    assert sorted(mined) == sorted(sorted(r) for r in expected if "twin2" not in r)


def test_long_shared_paths_are_mined_quickly(spark):
    shared = "/".join(f"part{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(40))
    urls = [f"http://{'bad' if k % 2 else 'good'}.org/{shared}/{k}" for k in range(30)] + [f"http://fine.org/{k}" for k in range(970)]
    pages = spark.createDataFrame([(k, url, "other") for k, url in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [("block", "bad.org/")]).collect()}
    assert [k for k, verdict in got.items() if verdict == "block"] == list(range(1, 30, 2))
