"""Near-duplicate documents by compressed MinHash (HyperMinHash) and exact checks.

Each document's set of five-word shingles is hashed into ``REGISTERS``
buckets. A bucket keeps its least hash in 16 bits: the number of leading zeros
and the mantissa bits that follow. Empty buckets borrow the register of
another bucket, in an order all documents share, so short texts compare as
well as long ones. Bands of registers give candidate pairs. Their similarity is
estimated from one mantissa bit a register, corrected for the half of unequal
registers that agree by chance, and the promising pairs are checked on their
full shingle sets. Documents with equal sets are collapsed beforehand.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.linking import group_by_buckets, saved
from starmart.llm.text_bytes import mix, shingles, text_slices, words

REGISTERS, BANDS = 256, 32
#: With 32 bands of 8 registers, a pair of similarity 0.8 shares a band with
#: probability 0.997, and one of 0.85 with 0.99996.

#: Sets of fewer shingles fill most registers by borrowing, so their bits don't differ independently and tell too little.
FEW_SHINGLES = 64

_rng = np.random.default_rng(7)
_FIRST = _rng.permutation(REGISTERS)
_STRIDE = _rng.integers(0, REGISTERS // 2, REGISTERS) * 2 + 1
_EMPTY = np.uint16(65535)

SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, s0 long, s1 long, s2 long, s3 long"


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and each text's range of them."""
    grams, bounds = shingles(words(data, offsets))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    new[bounds[:-1][bounds[:-1] < len(grams)]] = True
    return grams[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def registers(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of registers for each set; sets without shingles keep empty ones."""
    texts = len(bounds) - 1
    out = np.full((texts, REGISTERS), _EMPTY)
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    slot = owner * REGISTERS + (grams >> np.uint64(56)).astype(np.int64)
    least = np.ones(len(grams), bool)  # sets are sorted, so a bucket's first hash is its least
    least[1:] = slot[1:] != slot[:-1]
    part, power = np.frexp((grams[least] & np.uint64(2**56 - 1)).astype(np.float64))
    out.ravel()[slot[least]] = np.minimum((57 - power) * 1024 + ((part - 0.5) * 2048).clip(0, 1023), 65534)
    todo = np.flatnonzero(np.diff(bounds))
    known = out[todo]
    filled = known.copy()
    for step in range(REGISTERS):
        gaps = filled == _EMPTY
        open_rows = gaps.any(1)
        if not open_rows.all():
            out[todo[~open_rows]] = filled[~open_rows]
            todo, known, filled, gaps = todo[open_rows], known[open_rows], filled[open_rows], gaps[open_rows]
        if not len(todo):
            break
        filled = np.where(gaps, known[:, (_FIRST + step * _STRIDE) % REGISTERS], filled)
    out[todo] = filled
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            grams, bounds = shingle_sets(data, offsets)
            counts = np.diff(bounds)
            rows = registers(grams, bounds)
            halves = rows.view(np.uint64).reshape(len(rows), BANDS, 2)
            keys = mix(mix(halves[:, :, 0] ^ salts) + halves[:, :, 1]).view(np.int64)
            bits = np.packbits((rows & 1).astype(np.uint8), axis=1).view(np.int64)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)])[bounds]
                    for x in (grams, mix(grams + np.uint64(1)))]
            sums = [(s[1:] - s[:-1]).view(np.int64) for s in sums]
            keys = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(counts)).cast(pa.int64()), pa.array(counts, pa.int64()),
                 *map(pa.array, sums), keys, *(pa.array(bits[:, k]) for k in range(4))],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys", "s0", "s1", "s2", "s3"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            grams, bounds = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(bounds) - 1),
                 pa.array([grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                ["id", "grams"])


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, grams in zip(batch.column(0), batch.column(1), strict=True):
            grams = np.frombuffer(grams.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), doc_id.as_py())), pa.array(grams)], ["id", "gram"])


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            kept = batch.filter(pa.array(keep, pa.bool_()))
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1)], ["a", "b"])
    return run


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Takes columns doc_id (long) and text, whatever else there is, and returns
    one row per distinct doc_id: doc_id, n_shingles, component_id (the smallest
    doc_id reachable by links, itself included) and kept (doc_id is that
    smallest one).

    A text with fewer than five words is one shingle, its whole sequence. A
    null text, or one without words, has an empty set and links with nothing.
    Rows without a doc_id have no identity and are left out; of several rows
    with one doc_id, the one with the largest set counts.
    """
    given = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    each = saved(given.mapInArrow(_signatures, SIGNATURE), "signatures")
    ids = each.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "set_a", "set_b")).alias("s")).select("doc_id", "s.*")
    ids = saved(ids, "sets")
    classes = saved(ids.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                    .agg(F.min("doc_id").alias("id")), "classes")
    firsts = (each.join(classes.withColumnRenamed("id", "doc_id"), ["doc_id", "set_a", "set_b", "n_shingles"])
              .dropDuplicates(["doc_id"]))
    # Four and a half standard deviations beyond the unequal bits expected of a pair at the limit.
    expected = (1 + percent / 100) / 2
    unequal = REGISTERS * (1 - expected) + 4.5 * (REGISTERS * expected * (1 - expected)) ** 0.5
    buckets = firsts.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"), "s0", "s1", "s2", "s3",
                            F.when(F.col("n_shingles") < FEW_SHINGLES, REGISTERS).otherwise(int(unequal)).alias("slack"))

    def full_sets(wanted: DataFrame) -> DataFrame:
        sizes = wanted.toDF("doc_id").join(ids, "doc_id")
        texts = given.join(sizes.select("doc_id", "n_shingles"), "doc_id")
        sets = (texts.select("doc_id", "text").mapInArrow(_sets, "id long, grams binary")
                .join(sizes.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
                .where(F.octet_length("grams") == 8 * F.col("n_shingles")).drop("n_shingles"))
        return saved(sets.dropDuplicates(["id"]), "shingles")

    def budget(wanted: DataFrame) -> DataFrame:
        """Shingles that no other open document has can't be shared, which limits the similarity to any of them."""
        sets = full_sets(wanted)
        own = (sets.mapInArrow(_single_shingles, "id long, gram long").groupBy("gram")
               .agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last").groupBy("id").agg(F.count("*").alias("own")))
        size = (F.octet_length("grams") / 8).cast("long")
        return sets.join(own, "id", "left").select(
            "id", (percent * size).alias("need"), ((100 + percent) * (size - F.coalesce("own", F.lit(0)))).alias("have"))

    def confirm(pairs: DataFrame) -> DataFrame:
        sets = full_sets(pairs.select("a").union(pairs.select("b")).distinct())
        x, y = sets.toDF("a", "x"), sets.toDF("b", "y")
        return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_similar(percent), "a long, b long")

    groups = group_by_buckets(buckets, ["s0", "s1", "s2", "s3"], confirm, budget).withColumnsRenamed({"component": "component_id"})
    linked = classes.join(groups, "id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    linked = saved(linked, "components")
    return (ids.join(linked, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without those that have a near copy of smaller doc_id in their group.

    All columns are returned. Rows without a doc_id stay.
    """
    copies = near_duplicate_groups(documents, percent).where("not kept").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups, at a similarity of 0.85, of the whole documents table."""
    return near_duplicate_groups(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")), percent=85)
