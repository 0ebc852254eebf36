"""Find benchmark items in training documents.

The benchmark is an inverted index: for each word, its BM25 weight in every
item that has it, and the greatest such weight in each block of items. Training
documents are cut into overlapping passages, and every passage is a query. As
in block-max WAND, a block is skipped when its greatest weights for the
passage's words can't add up to the threshold, and only the items of the other
blocks are scored. All passages of a slice of documents go through a step
together. Items above the threshold are then verified: long enough runs of
equal words, and the equal words in line with them, must cover both the question
and the answer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.text_bytes import Words, mix, text_slices, words

K1, B = 1.2, 0.75
#: Words that a passage moves on by; passages hold twice as many. Longer items are indexed in pieces of this length,
#: so that every piece lies within some passage.
STRIDE = 48
BLOCK = 8
#: Items that are looked for in one pass over the documents. This bounds the index that every task holds.
ITEMS_AT_ONCE = 2_000
RUN = 5

#: All of ASCII but letters and digits, so that punctuation and quotation marks don't matter.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(out)]
    return mix(out)


@dataclass
class Items:
    """Benchmark items as word hashes, the first ``question`` of which belong to the question."""

    ids: list[int]
    hashes: list[np.ndarray]
    question: list[int]

    @classmethod
    def from_rows(cls, rows: list[tuple[int, str, str]]) -> Items:
        texts = [part for _, question, answer in rows for part in (question or "", answer or "")]
        out = cls([], [], [])
        for first, data, offsets in text_slices(pa.array(texts, pa.string()), 1 << 40):
            found = words(data, offsets, SEPARATORS)
            for k, (item_id, _, _) in enumerate(rows):
                a, b, c = found.bounds[2 * k:2 * k + 3]
                if c > a:
                    out.ids.append(item_id)
                    out.hashes.append(found.hashes[a:c])
                    out.question.append(int(b - a))
        return out


class Index:
    """Inverted index of items with BM25 weights, as shares of what an item scores against itself."""

    def __init__(self, items: Items) -> None:
        self.items = items
        pieces = [(k, h[a:a + STRIDE]) for k, h in enumerate(items.hashes) for a in range(0, len(h), STRIDE)
                  if a == 0 or len(h) - a >= STRIDE // 2]
        self.owner = np.array([k for k, _ in pieces], np.int64)
        self.pieces = [h for _, h in pieces]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.pieces]))

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that the index knows, and their numbers in it."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == hashes)
        return known, at[known]

    def weigh(self, texts: int, texts_with: np.ndarray) -> None:
        """Set the weights, given how many texts of the corpus there are and have each word."""
        idf = np.log1p((texts - texts_with + 0.5) / (texts_with + 0.5))
        mean = np.mean([len(p) for p in self.pieces])
        blocks = -(-len(self.pieces) // BLOCK)
        self.weights = np.zeros((len(self.vocabulary), blocks * BLOCK), np.float32)
        for k, piece in enumerate(self.pieces):
            own, times = np.unique(np.searchsorted(self.vocabulary, piece), return_counts=True)
            weights = idf[own] * times * (K1 + 1) / (times + K1 * (1 - B + B * len(piece) / mean))
            self.weights[own, k] = weights / max(weights.sum(), 1e-9)
        self.greatest = self.weights.reshape(len(self.vocabulary), blocks, BLOCK).max(2)

    def search(self, found: Words, threshold: float) -> Iterator[tuple[int, int, int, int, float]]:
        """(text, first word, last word, item, score) of each passage and item above the threshold."""
        counts = np.diff(found.bounds)
        passages = np.maximum(1, -(-(counts - STRIDE) // STRIDE)) * (counts > 0)
        text = np.repeat(np.arange(len(counts)), passages)
        number = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
        starts = found.bounds[text] + number * STRIDE
        ends = np.minimum(starts + 2 * STRIDE, found.bounds[text + 1])
        known, word = self.lookup(found.hashes)
        first, last = np.searchsorted(known, starts), np.searchsorted(known, ends)
        for block in range(0, self.greatest.shape[1], 32):
            bounds = np.zeros((len(word) + 1, min(32, self.greatest.shape[1] - block)))
            np.cumsum(self.greatest[word, block:block + 32], axis=0, out=bounds[1:], dtype=np.float64)
            for p, b in np.argwhere(bounds[last] - bounds[first] >= threshold):
                own = np.unique(word[first[p]:last[p]])
                low = (block + b) * BLOCK
                scores = self.weights[own, low:low + BLOCK].sum(0)
                for k in np.flatnonzero(scores >= threshold):
                    yield int(text[p]), int(starts[p]), int(ends[p]), int(self.owner[low + k]), float(scores[k])

    def overlap(self, item: int, passage: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and of the answer's words that are covered.

        Covered are the runs shared with the passage, and up to ``RUN`` words
        before and after each that stand in the passage at the same distance
        from it, or one word off. So an edited word costs only itself.
        """
        own, question = self.items.hashes[item], self.items.question[item]
        size = min(RUN, len(own))
        there = runs(passage, size)
        order = np.argsort(there)
        low, high = (np.searchsorted(there[order], runs(own, size), side) for side in ("left", "right"))
        covered = np.zeros(len(own), bool)
        at = np.repeat(np.arange(len(low)), high - low)  # each place of each shared run, in the item and in the passage
        to = order[np.arange(len(at)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[at]]
        for k in range(-RUN, size + RUN):
            for off in (0,) if 0 <= k < size else (-1, 0, 1):
                x, y = at + k, to + k + off
                inside = (x >= 0) & (x < len(own)) & (y >= 0) & (y < len(passage))
                x, y = x[inside], y[inside]
                covered[x[own[x] == passage[y]]] = True
        return tuple(float(part.mean()) if len(part) else 1.0 for part in (covered[:question], covered[question:]))


def _texts_with(index: Index):
    """Counts, over a task's texts, of those that have each word; at -1, of all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size = 0, len(index.vocabulary)
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                found = words(data, offsets, SEPARATORS)
                known, word = index.lookup(found.hashes)
                text = np.searchsorted(found.bounds, known, "right") - 1
                counts += np.bincount(np.unique(text * size + word) % size, minlength=size)
                total += len(offsets) - 1
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(counts[some], total))],
                                         ["word", "texts"])
    return run


def _search(index: Index, threshold: float, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                found, best = words(data, offsets, SEPARATORS), {}
                for text, start, end, item, score in index.search(found, threshold):
                    if best.get((text, item), (0,))[0] >= score and best[text, item][1] >= overlap:
                        continue
                    more = len(index.items.hashes[item])  # an item may begin or go on outside the passage
                    a, b = max(start - more, found.bounds[text]), min(end + more, found.bounds[text + 1])
                    shares = index.overlap(item, found.hashes[a:b])
                    best[text, item] = max(best.get((text, item), (0, -1)), (score, min(shares), *shares),
                                           key=lambda x: (x[1], x[0]))
                rows = [(text + first, index.items.ids[item], score, *shares)
                        for (text, item), (score, least, *shares) in best.items() if least >= overlap]
                texts, *columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(texts, pa.int64())),
                     *(pa.array(c, k) for c, k in zip(columns, [pa.int64()] + 3 * [pa.float64()], strict=True))],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return run


def benchmark_leaks(documents: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, score, question_overlap, answer_overlap.

    ``items`` has item_id, question and answer (may be null). ``threshold`` is
    the share of its own BM25 score that an item, or a piece of a long one, must
    reach in a passage; ``overlap`` is the share of words, of the question and
    of the answer, that runs of five equal words, and equal words next to them,
    must cover. Items without words, and null or empty texts, match nothing.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    passes = -(-items.count() // ITEMS_AT_ONCE)
    leaks = documents.sparkSession.createDataFrame([], FOUND)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(passes)) == k)
        rows = part.select("item_id", "question", "answer").distinct().orderBy("item_id", "question", "answer").collect()
        index = Index(Items.from_rows([tuple(r) for r in rows]))
        if not index.items.ids:
            continue
        counts = texts.select("text").mapInArrow(_texts_with(index), "word long, texts long")
        totals = dict(counts.groupBy("word").agg(F.sum("texts")).collect())
        index.weigh(totals.get(-1, 0), np.array([totals.get(w, 0) for w in range(len(index.vocabulary))], float))
        leaks = leaks.union(texts.mapInArrow(_search(index, threshold, overlap), FOUND))
    return leaks


def drop_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    leaks = benchmark_leaks(documents, items).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)


def whole_items(items: DataFrame) -> DataFrame:
    """Items given as one text, which is compared as a whole: none of its sentences is known to be the answer."""
    return items.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the documents table that holds an item of the benchmark table."""
    documents, items = (spark.read.parquet(os.path.join(sf_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    return benchmark_leaks(documents, whole_items(items))
