"""The manifest's digests against a tree built in plain Python, and proofs of altered rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starmart.llm import manifest

ROWS = "doc_id long, lang string, text string, size long, tree string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0]


def plain_leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def proven(spark, rows, presented="text"):
    table = spark.createDataFrame([(*r, 5, "t", "r") for r in rows], ROWS)
    fields = F.col("doc_id"), F.col("lang")
    out = manifest.prove_rows(table.withColumn("shown", manifest.row_digest(*fields, F.expr(presented))),
                              manifest.row_digest(*fields, F.col("text")), "lang", "doc_id")
    return out.withColumn("folded", manifest.fold(F.col("shown"), F.col("path"))).collect()


def test_digests_equal_a_plain_tree(spark):
    rows = [(k, "en", f"text {k}") for k in range(77)] + [(5, "en", "again"), (5, "en", "again"), (None, "en", "ä" * 9_999)]
    rows += [(1, None, None), (2, "é", ""), (3, "z", "only one")] + [(k, "é", "x") for k in range(20, 28)]
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(*row)))
    subroots = {lang: plain_root([leaf for *_, leaf in sorted(found)]) for lang, found in groups.items()}
    root = plain_root([subroots[lang] for lang in (None, "en", "z", "é")])
    got = proven(spark, rows)
    assert sorted(r.leaf for r in got) == sorted(plain_leaf(*row) for row in rows)
    assert {(r.lang, r.subroot, r.root, r.folded) for r in got} == {(lang, s, root, root) for lang, s in subroots.items()}
    assert {(r.size, r.tree) for r in got} == {(5, "t")}


def test_altered_rows_miss_the_root(spark):
    got = proven(spark, [(k, "en", f"text {k}") for k in range(20)], "if(doc_id = 7, 'other', text)")
    assert [r.doc_id for r in got if r.folded != r.root] == [7]


@pytest.mark.parametrize("rows", [[], [(1, "en", "alone")]])
def test_tables_without_siblings(spark, rows):
    assert [(r.leaf, r.path) for r in proven(spark, rows)] == [(plain_leaf(*row), []) for row in rows]
    assert all(r.root == r.subroot == r.leaf for r in proven(spark, rows))
