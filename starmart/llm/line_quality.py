"""Text quality by a linear-chain conditional random field over lines.

Every line is good or bad. Its own features (symbols, capitals, repetition and
the like) and those of its neighbours speak for either, and a transition weight
makes neighbouring lines agree. Forward-backward gives each line's probability
of being good; a document's quality is their mean, weighted by the lines'
lengths.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm.text_bytes import text_slices, words

#: Labelled texts that the field is fitted on, at most. They are chosen by a hash of their id.
TRAINING_TEXTS = 6_000
#: Lines that are learned from a text, at most: of a longer text, so many in the middle.
TRAINING_LINES = 500
THRESHOLD = 0.3
STEPS, RATE, PENALTY = 300, 0.5, 1e-4

UPPER, DIGIT = np.zeros(256), np.zeros(256)
UPPER[65:91] = 1
DIGIT[48:58] = 1
LETTER = np.array([float(b >= 128 or chr(b).isalpha()) for b in range(256)])
STOP = np.zeros(256)
STOP[[ord(c) for c in ".,;:!?"]] = 1
SPACE = np.zeros(256)
SPACE[[9, 10, 11, 12, 13, 32]] = 1
SYMBOL = 1 - np.maximum.reduce([UPPER, DIGIT, LETTER, STOP, SPACE])
KINDS = np.stack([UPPER, DIGIT, LETTER, STOP, SPACE, SYMBOL])


def own_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with words by itself, its length in bytes, and each text's range of such lines."""
    ends = np.flatnonzero(data == 10) + 1
    borders = np.unique(np.concatenate([offsets, ends])).astype(np.int64)
    found = words(data, borders)
    counts = np.diff(found.bounds)
    some = np.flatnonzero(counts)
    if not len(some):
        return np.zeros((0, 10)), np.zeros(0), np.zeros(len(offsets), np.int64)
    starts, sizes, counts = borders[:-1][some], np.diff(borders)[some].astype(float), counts[some]
    shares = []
    for kind in KINDS:
        sums = np.concatenate([[0], np.cumsum(kind[data])])
        shares.append((sums[borders[1:]] - sums[borders[:-1]])[some] / sizes)
    upper, digit, letter, stop, _, symbol = shares
    line = np.repeat(np.arange(len(some)), counts)
    same = np.zeros(len(line))
    same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (line[1:] == line[:-1])
    order = np.lexsort((found.hashes, line))
    new = np.ones(len(line))
    new[1:] = (found.hashes[order][1:] != found.hashes[order][:-1]) | (line[order][1:] != line[order][:-1])
    distinct = np.bincount(line, new, len(some)) / counts
    repeats = np.bincount(line, same, len(some)) / counts
    own = np.stack([
        upper / (letter + 1e-9), digit, np.minimum(stop * sizes / counts, 2), np.minimum(symbol * sizes / counts, 4) / 4,
        symbol, repeats, distinct * np.minimum(1, np.log1p(counts) / 5), np.minimum(letter * sizes / counts, 20) / 20,
        np.log1p(counts) / 5, (symbol > 0.1) * 1.0], axis=1)
    return own, sizes, np.searchsorted(starts, offsets)


def with_neighbours(own: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in its text."""
    if not len(own):
        return np.zeros((0, 1 + 3 * own.shape[1]))
    before, after = np.vstack([own[:1] * 0, own[:-1]]), np.vstack([own[1:], own[:1] * 0])
    edges = bounds[:-1][np.diff(bounds) > 0]
    before[edges] = 0
    after[np.append(edges[1:], len(own)) - 1] = 0
    return np.hstack([np.ones((len(own), 1)), own, before, after])


@dataclass
class Field:
    """Weights of a line's features for being good, and of two neighbours being alike."""

    weights: np.ndarray
    agree: float
    empty: float  # the quality of a text without words

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each line's probability of being good, given all lines of its text."""
        return chain_marginals(features @ self.weights, self.agree, bounds)[0]

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each text's quality: its lines' probabilities, weighted by their lengths."""
        own, sizes, bounds = own_features(data, offsets)
        features = with_neighbours(own, bounds)
        good = np.concatenate([[0], np.cumsum(self.marginals(features, bounds) * sizes)])
        total = np.concatenate([[0], np.cumsum(sizes)])
        total, good = np.diff(total[bounds]), np.diff(good[bounds])
        return np.where(total > 0, np.clip(good / np.maximum(total, 1), 0, 1), self.empty)


def chain_marginals(scores: np.ndarray, agree: float, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward in log odds: P(line is good), and P(a line is like the one before; 0 for first lines).

    With two states and one weight for agreement, a message is a single
    number: how much more a neighbour's side speaks for good than for bad.
    """
    n = len(scores)
    ahead, behind = np.zeros(n), np.zeros(n)
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    lengths, starts = lengths[order], bounds[:-1][order]

    def passed(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + agree, 0) - np.logaddexp(odds, agree)

    for step in range(1, int(lengths[0]) if len(lengths) else 0):  # all texts with so many lines at once
        at = starts[:np.searchsorted(-lengths, -step, "left")] + step
        ahead[at] = passed(ahead[at - 1] + scores[at - 1])
        at = (starts + lengths)[:len(at)] - 1 - step
        behind[at] = passed(behind[at + 1] + scores[at + 1])
    good = 1 / (1 + np.exp(-np.clip(scores + ahead + behind, -50, 50)))
    alike = np.zeros(n)
    if n > 1:
        x, y = (ahead + scores)[:-1], (behind + scores)[1:]
        both = np.logaddexp(x + y + agree, agree)
        alike[1:] = np.exp(both - np.logaddexp(both, np.logaddexp(x, y)))
    alike[bounds[:-1][np.diff(bounds) > 0]] = 0
    return good, alike


def fit_field(texts: list[tuple[np.ndarray, int]]) -> Field:
    """Fit the field on texts, each as its lines' own features and its quality, by gradient ascent on the lines' likelihood.

    Lines take the label of their text; texts of either label weigh the same in
    total, as do all texts of a label.
    """
    labels = np.array([label for _, label in texts], float)
    bounds = np.concatenate([[0], np.cumsum([len(own) for own, _ in texts])]).astype(np.int64)
    features = with_neighbours(np.vstack([np.zeros((0, 10)), *(own for own, _ in texts)]), bounds)
    empty = float(labels[np.diff(bounds) == 0].mean()) if (np.diff(bounds) == 0).any() else 0.0
    if not len(features) or len(set(labels)) < 2:
        return Field(np.zeros(features.shape[1]), 0.0, float(labels.mean()) if len(labels) else 0.0)
    counts = np.diff(bounds)
    line_label = np.repeat(labels, counts)
    share = np.where(labels == 1, 1 / max(1, labels.sum()), 1 / max(1, (1 - labels).sum())) / 2
    weight = np.repeat(share / np.maximum(counts, 1), counts)
    inner = np.ones(len(features))
    inner[bounds[:-1][counts > 0]] = 0
    weights, agree = np.zeros(features.shape[1]), 0.0
    speed, pull = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, STEPS + 1):
        good, alike = chain_marginals(features @ weights, agree, bounds)
        slope = np.append(features.T @ (weight * (line_label - good)) - PENALTY * weights,
                          (weight * inner * (1 - alike)).sum() - 0.02 * agree)
        pull = 0.9 * pull + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        change = RATE / 5 * (pull / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        weights, agree = weights + change[:-1], float(np.clip(agree + change[-1], 0, 3))
    return Field(weights, agree, empty)


def fit_quality(documents: DataFrame, labels: DataFrame, training: Column, most: int = TRAINING_TEXTS) -> Field:
    """Fit the field on at most ``most`` labelled documents for which ``training`` holds.

    ``documents`` has doc_id and text, ``labels`` has doc_id and quality (0 or
    1; other values are left out).
    """
    chosen = (labels.where("quality in (0, 1)").where(training).groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int"))
    rows = texts.mapInArrow(_training_rows, "lines binary, quality int").toArrow()
    return fit_field(sorted(((np.frombuffer(lines).reshape(-1, 10), quality) for lines, quality in zip(
        rows["lines"].to_pylist(), rows["quality"].to_pylist(), strict=True)), key=lambda text: (text[0].tobytes(), text[1])))


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as the features of its lines, so that no text itself has to leave its task."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(0)):
            own, _, bounds = own_features(data, offsets)
            cut = np.maximum(np.diff(bounds) - TRAINING_LINES, 0) // 2
            lines = [own[a + skip:min(b, a + skip + TRAINING_LINES)].tobytes() for a, b, skip in zip(bounds[:-1], bounds[1:], cut, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), batch.column(1).slice(first, len(lines))], ["lines", "quality"])


def quality_scores(documents: DataFrame, field: Field) -> DataFrame:
    """(doc_id, score) for each row: the quality of its text, from 0 to 1.

    Texts without words, null ones included, all get the quality that such
    texts had in training, or 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                scores = field.scores(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(scores)), pa.array(scores)],
                                                 ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to test the scores on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a field fitted on the labels of those not held out."""
    documents = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    field = fit_quality(documents, labels, ~held_out(F.col("doc_id")))
    return quality_scores(documents, field).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
