"""The corpus pipeline on planted documents, on rows of nulls and on empty tables."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(3, 8))) for _ in range(n))


def folder(spark, path, texts, labels, items):
    """A corpus folder with the given documents {id: text}, toxic labels and benchmark items."""
    rows = [(k, t, None, None if t is None else "s", None if t is None else len(t)) for k, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").withColumn("quality", F.lit(None).cast("int")).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages_remove_what_they_should_and_keep_the_rest(spark, tmp_path):
    insults = ["worthless", "pathetic", "loser"]  # the labelled insults are made up for the test
    texts = {k: f"{prose(k, 30)} {insults[k % 3] if k % 2 else 'closer'}" for k in range(240)}
    labels = [(k, k % 2) for k in texts]
    first, item = prose(1000, 80), prose(1001, 50)
    planted = {1000: first, 1001: f"{first} {prose(1002, 3)}", 1002: f"{prose(1003, 40)}\n{item}\n{prose(1004, 40)}",
               1003: f"{prose(1005, 30)} you pathetic loser", 1004: None, 1005: "", 1006: prose(1006, 9_000)}
    data = folder(spark, tmp_path, texts | planted, labels, [(1, item), (2, None)])
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, data).collect()}
    assert set(kept) == {k for k in texts if k % 2 == 0} | {1000, 1004, 1005, 1006}
    assert kept[1004].n_tokens == kept[1005].n_tokens == 0 < kept[1006].n_tokens


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, {}, [], [])).count() == 0
