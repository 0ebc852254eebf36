"""Allow or block URLs by curated rules, and by association rules mined from them.

A curated rule names a host and the beginning of a path; the longest rule that
fits a URL decides. The URLs that rules block are also labels for the rest:
FP-growth mines combinations of URL tokens (parts of host, path and query), and
a combination becomes a rule if almost all URLs that have it are blocked.
Mined rules are matched through an inverted index from tokens to rules.
"""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.linking import saved

#: A mined rule needs this share of all URLs behind it, and this share of the URLs with its tokens blocked.
MIN_SUPPORT, MIN_CONFIDENCE = 0.005, 0.9
BLOCKED = "#blocked"

#: Verdict and rule, as host and beginning of the path.
WEB_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]

LOWER = {c: c + 32 for c in range(65, 91)}
TOKEN = re.compile(r"[^\W\d_]+")


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it has no ``://``."""
    _, mark, rest = (url or "").partition("://")
    rest = re.split("[?#]", rest, maxsplit=1)[0] if mark else ""
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


def tokens(url: str | None) -> list[str]:
    """Distinct tokens of a URL, marked by where they stand; numbers are left out."""
    host, path = host_and_path(url)
    query = re.split("[?#]", (url or "").partition("://")[2], maxsplit=1)[1:]
    return sorted({f"host:{t}" for t in host.split(".") if t} | {f"path:{t}" for t in TOKEN.findall(path)}
                  | {f"query:{t}" for q in query for t in TOKEN.findall(q)})


class CuratedRules:
    """Rules by host, each host's with the longest path first."""

    def __init__(self, rules: Iterable[tuple[str, str]]) -> None:
        self.by_host = defaultdict(list)
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host[host.translate(LOWER)].append((slash + path, rule, verdict))
        for own in self.by_host.values():
            own.sort(key=lambda r: -len(r[0]))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the longest rule that fits the host, or a domain above it, and the path."""
        best = None
        while host:
            for start, rule, verdict in self.by_host.get(host, ()):
                if path.startswith(start):
                    if best is None or len(rule) > len(best[0]):
                        best = rule, verdict
                    break
            host = host.partition(".")[2]
        return best


class MinedRules:
    """Token combinations that block a URL, found through their rarest token."""

    def __init__(self, rules: Iterable[list[str]]) -> None:
        rules = [frozenset(r) for r in rules]
        uses = defaultdict(int)
        for token in (t for r in rules for t in r):
            uses[token] += 1
        self.by_token = defaultdict(list)
        for rule in rules:
            self.by_token[min(rule, key=lambda t: (uses[t], t))].append(rule)

    def match(self, own: list[str]) -> bool:
        have = set(own)
        return any(rule <= have for token in own for rule in self.by_token.get(token, ()))


def _rule_verdicts(rules: list[tuple[str, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curated = CuratedRules(rules)
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = host_and_path(url)
                rows.append((host, path, *(curated.match(host, path) or (None, None)), tokens(url)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = 4 * [pa.string()] + [pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["page_id", "host", "path", "rule", "verdict", "tokens"])
    return run


def mine_rules(labelled: DataFrame, support: float = MIN_SUPPORT, confidence: float = MIN_CONFIDENCE) -> list[list[str]]:
    """Token combinations that mean a URL is blocked.

    ``labelled`` has tokens and verdict; URLs without a verdict count as not
    blocked. Of the combinations with enough support and confidence, those that
    hold a smaller one are dropped, as they add nothing. So a token that is a rule
    by itself is mined no further. Of tokens that only ever occur together, the first
    stands for all, so long paths that many URLs share don't multiply the combinations.
    """
    given = labelled.where(F.size("tokens") > 0).select(
        "tokens", F.coalesce(F.col("verdict") == "block", F.lit(False)).alias("blocked"))
    urls = given.count()
    least = max(1, math.ceil(support * urls))
    # Equal sums of basket hashes mean that tokens occur in the same URLs.
    found = (given.select(F.explode("tokens").alias("token"), "blocked", F.xxhash64("tokens").cast("decimal(20,0)").alias("basket"))
             .groupBy("token").agg(F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked"), F.sum("basket").alias("baskets"))
             .where(F.col("n_blocked") >= least).collect())
    single = sorted(t.token for t in found if t.n_blocked / t.n >= confidence)
    together = defaultdict(list)
    for t in found:
        if t.n_blocked / t.n < confidence:
            together[t.n, t.baskets].append(t.token)
    rest = sorted(map(min, together.values()))
    if len(rest) < 2:
        return [[t] for t in single]

    own = F.array_intersect("tokens", F.array(*map(F.lit, rest)))
    baskets = given.select(F.when(F.col("blocked"), F.array_append(own, BLOCKED)).otherwise(own).alias("items")).where(F.size("items") > 1)
    n = baskets.count()
    if n < least:
        return [[t] for t in single]
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where((F.col("consequent") == F.array(F.lit(BLOCKED))) & (F.size("antecedent") > 1))
    smallest: list[set[str]] = []
    for rule in sorted((set(r.antecedent) for r in rules.select("antecedent").collect()), key=lambda r: (len(r), sorted(r))):
        if not any(smaller <= rule for smaller in smallest):
            smallest.append(rule)
    return [[t] for t in single] + [sorted(r) for r in smallest]


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Verdict on each row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    ``rule`` is the curated rule that decided, or null. Then a mined rule
    blocks the URL or, if none fits, it is allowed. So are null and malformed
    URLs, whose host and path are empty.
    """
    judged = saved(pages.select("page_id", "url").mapInArrow(
        _rule_verdicts(rules), f"page_id {dict(pages.dtypes)['page_id']}, host string, path string, rule string, "
        "verdict string, tokens array<string>"), "judged-urls")
    mined = mine_rules(judged)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = MinedRules(mined)
        for batch in batches:
            verdicts = [verdict or ("block" if index.match(own) else "allow")
                        for verdict, own in zip(batch["verdict"].to_pylist(), batch["tokens"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(verdicts, pa.string())], batch.schema.names[:5])

    return judged.mapInArrow(run, judged.drop("tokens").schema)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on every URL of the pages table, by the curated web rules and those mined from them."""
    return judge_urls(spark.read.parquet(os.path.join(sf_dir, "pages.parquet")), WEB_RULES)
