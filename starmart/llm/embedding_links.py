"""Links between near-equal embeddings, found through an inverted multi-index.

Two small codebooks, one for each half of the vectors, form a grid of cells.
Each vector is listed in its own cell, and looks for neighbours in the cells
nearest to it: the multi-sequence traversal walks both sorted codebooks at once
and stops where no further cell can hold a neighbour. What the
cells hold is then compared exactly, as matrix products of bounded blocks, so a
crowded cell becomes many small tasks.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.linking import components, saved

#: Vectors that the codebooks are fitted on, at most. They are chosen by a hash of their id.
TRAINING_VECTORS = 10_000
#: Vectors on either side of a matrix product, at most about so many.
BLOCK = 2_000


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # so that no square is too large or small
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def fit_codebook(points: np.ndarray, codes: int) -> np.ndarray:
    """Centres of at most ``codes`` clusters of the points, by k-means."""
    rng = np.random.default_rng(3)
    centres = points[rng.permutation(len(points))[:codes]]
    for _ in range(12):
        own = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)
        centres = np.array([points[own == k].mean(0) if (own == k).any() else c for k, c in enumerate(centres)])
    return centres


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how far from a vector its neighbours' cells lie."""

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float

    @classmethod
    def fit(cls, vectors: np.ndarray, codes: int, cosine: float) -> MultiIndex:
        """Fit the codebooks. Vectors of length 1 with this cosine lie 2 - 2 * cosine apart, squared, so no neighbour is beyond reach."""
        half = vectors.shape[1] // 2
        return cls((fit_codebook(vectors[:, :half], codes), fit_codebook(vectors[:, half:], codes)), 2 - 2 * cosine + 1e-9)

    def costs(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For both halves, the squared distance from each vector to the region of each code."""
        half, out = vectors.shape[1] // 2, []
        for points, codes in zip((vectors[:, :half], vectors[:, half:]), self.codebooks, strict=True):
            far = (codes**2).sum(1) - 2 * points @ codes.T
            nearest = far.argmin(1)
            apart = np.sqrt(((codes[:, None] - codes[None]) ** 2).sum(2))[nearest]
            out.append(((far - far.min(1)[:, None]) / np.maximum(2 * apart, 1e-12)) ** 2 * (apart > 0))
        return out

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell that each vector is listed in."""
        x, y = self.costs(vectors)
        return x.argmin(1) * len(self.codebooks[1]) + y.argmin(1)

    def traverse(self, x: np.ndarray, y: np.ndarray) -> Iterator[int]:
        """Cells within reach of a vector, nearest first, given its costs for both halves."""
        first, second = np.argsort(x, kind="stable"), np.argsort(y, kind="stable")
        x, y = x[first].tolist(), y[second].tolist()
        waiting = [(x[0] + y[0], 0, 0)]
        while waiting and waiting[0][0] <= self.reach:
            _, i, j = heapq.heappop(waiting)
            yield int(first[i] * len(second) + second[j])
            if j + 1 < len(y):
                heapq.heappush(waiting, (x[i] + y[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(x):
                heapq.heappush(waiting, (x[i + 1] + y[0], i + 1, 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return unit(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def _place(index: MultiIndex):
    """Each vector's cell, and the cells that it searches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, searched = np.zeros(len(batch), np.int64), [[0]] * len(batch)
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            rows = np.flatnonzero(sizes == sum(c.shape[1] for c in index.codebooks))
            if len(rows):  # vectors of another length are few and share a cell
                vectors = _matrix(batch.column(1).take(pa.array(rows)))
                cells[rows] = index.cells(vectors)
                for row, x, y in zip(rows, *index.costs(vectors), strict=True):
                    searched[row] = list(index.traverse(x, y))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cells), pa.array(searched, pa.list_(pa.int64()))], ["id", "cell", "searched"])
    return run


def joined(linked: np.ndarray) -> np.ndarray:
    """For rows and columns of a link matrix, the number of the component each belongs to."""
    n, m = linked.shape
    rows, columns = np.arange(n), np.full(m, n + m)
    while True:
        columns_now = np.minimum(columns, np.where(linked, rows[:, None], n + m).min(0, initial=n + m))
        rows_now = np.minimum(rows, np.where(linked, columns_now[None], n + m).min(1, initial=n + m))
        if (rows_now == rows).all() and (columns_now == columns).all():
            return np.concatenate([rows, columns])
        rows, columns = rows_now, columns_now


def _compare(cosine: float):
    """Links between the searching and the listed vectors of a block: counts, and a chain through each component."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        vectors, listed = _matrix(table["embedding"].combine_chunks()), table["listed"].to_numpy(zero_copy_only=False)
        a, b = np.flatnonzero(~listed), np.flatnonzero(listed)
        linked = (vectors[a] @ vectors[b].T >= cosine) & (ids[a][:, None] != ids[b][None])
        counts, groups = linked @ copies[b], joined(linked)
        members = np.concatenate([ids[a], ids[b]])
        least = np.full(len(a) + len(b) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, groups, members)
        found = np.concatenate([counts > 0, linked.any(0)])
        return pa.table({"id": members[found], "links": np.concatenate([counts, np.zeros(len(b), np.int64)])[found],
                         "least": least[groups][found]})
    return run


def embedding_groups(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Takes vec_id (long), embedding (array of numbers) and label, and returns
    one row per vec_id: n_links (other vectors linked directly), component_id
    (the smallest vec_id reachable by links, itself included) and kept
    (vec_id is that smallest one).

    Vectors that are null, empty, all zero or hold a null or non-finite number link
    with nothing, nor do those without a label; vectors of different lengths
    don't link. Rows without a vec_id are left out; of several rows with one
    vec_id, the one with the greatest label and embedding counts.
    """
    given = embeddings.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(F.struct("label", F.col("embedding").cast("array<double>").alias("embedding"))).alias("row"))
    given = saved(given.select("vec_id", "row.*"), "vectors")
    good = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = given.where("label is not null").where(good & F.exists("embedding", lambda v: v != 0))
    distinct = saved(valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                     "distinct-vectors")
    sample = (distinct.orderBy(F.xxhash64("id"), "id").limit(TRAINING_VECTORS).select("embedding").toArrow()["embedding"]
              .combine_chunks())
    if not len(sample):
        return given.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    sizes = sample.value_lengths().to_numpy()
    common = np.bincount(sizes).argmax()
    codes = int(np.clip(np.ceil(distinct.count() ** 0.25), 1, 256))
    index = MultiIndex.fit(_matrix(sample.filter(pa.array(sizes == common))), codes, cosine)

    placed = distinct.select("id", "embedding").mapInArrow(_place(index), "id long, cell long, searched array<long>")
    placed = saved(distinct.join(placed, "id").withColumn("size", F.size("embedding")), "placed-vectors")
    cell = ["label", "size", "cell"]
    listed = placed.drop("searched").withColumn("listed", F.lit(True))
    searching = placed.withColumn("cell", F.explode("searched")).drop("searched").withColumn("listed", F.lit(False))
    both = listed.unionByName(searching)
    # Each side of a cell is dealt into blocks, and each pair of blocks is a task of its own.
    counts = saved(both.groupBy(cell).agg(
        *(F.ceil(F.count(F.when(F.col("listed") == side, 1)) / BLOCK).cast("int").alias(name)
          for side, name in ((True, "listed_blocks"), (False, "searching_blocks")))), "cells")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("listed"), F.col("listed_blocks")).otherwise(F.col("searching_blocks")))
    others = F.explode(F.sequence(F.lit(0), F.when(F.col("listed"), F.col("searching_blocks")).otherwise(
        F.col("listed_blocks")) - 1))
    blocks = (both.join(counts.where("listed_blocks > 0 and searching_blocks > 0"), cell)
              .withColumn("own", own.cast("int")).withColumn("other", others)
              .withColumn("a", F.when(F.col("listed"), F.col("own")).otherwise(F.col("other")))
              .withColumn("b", F.when(F.col("listed"), F.col("other")).otherwise(F.col("own"))))
    found = saved(blocks.select(*cell, "a", "b", "id", "embedding", "copies", "listed").groupBy(*cell, "a", "b")
                  .applyInArrow(_compare(cosine), "id long, links long, least long"), "found-links")

    groups = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    linked = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(groups, "id", "left")
              .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    own = valid.join(saved(linked, "linked-vectors"), ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return given.select("vec_id").join(own, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-equal vectors of the whole embeddings table."""
    return embedding_groups(spark.read.parquet(os.path.join(sf_dir, "embeddings.parquet")))
