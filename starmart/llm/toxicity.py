"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon is learned from labelled texts: words, and beginnings of words,
that toxic texts use and others don't. Its terms form a trie. Their Levenshtein
automata are intersected with it: a state is the set of trie nodes that the
letters read so far can reach, each with its edits. Steps between states are
worked out when first taken and then kept, so most words of a corpus are
dismissed after a few look-ups. What a match says depends on its window: within
quotation marks, or after a word that reports speech, a term is likelier
mentioned than meant.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm.text_bytes import text_slices, words

#: Labelled texts that the lexicon is learned from, at most. They are chosen by a hash of their id.
TRAINING_TEXTS = 12_000
THRESHOLD = 0.7

WORD = re.compile(r"[^\W_]+")
#: Beginnings of words of these lengths are candidate terms, beside whole words.
STEMS = (4, 5, 6)
#: Toxic texts that must use a term, and how many texts' worth of doubt its weight keeps.
MIN_TEXTS, DOUBT = 3, 1.0
#: Bytes on either side of a term that belong to its window.
WINDOW = 80
QUOTES = re.compile("[\"“”„«»]")
REPORTING = re.compile(r"\b(said|says|called|calls|wrote|quotes?|quoted|term|word|slur)\W*$", re.IGNORECASE)

#: Bytes between words: all of ASCII but letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

Term = tuple[str, bool, float]


#: What each misspelt letter divides the odds by that a term speaks for a toxic text.
EDIT_ODDS = 6


def edits_allowed(length: int) -> int:
    """How many letters of a term of this length may be misspelt."""
    return 0 if length < 6 else 1 if length < 10 else 2


def misspelt(weight: float, edits: int) -> float:
    """The weight of a term that is spelt with so many edits."""
    return round(weight / (weight + (1 - weight) * EDIT_ODDS**edits), 4) if edits else weight


class Lexicon:
    """Weights of words by the terms that they spell, begin with or misspell.

    A term is (text, whether longer words may begin with it, weight from 0 to
    1). An edit is a letter left out, added or changed, or two neighbours
    swapped. Words of five letters may only have two swapped, as other edits
    often make another word of them. Whole words of weight 0 are known to be no
    misspellings.
    """

    def __init__(self, terms: Iterable[Term]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.full, self.stem, self.edits, self.reach = [0.0], [0.0], [0], [0]
        terms = list(terms)
        self.harmless = {term for term, _, weight in terms if not weight}
        swapped = [(term[:k] + term[k + 1] + term[k] + term[k + 2:], False, misspelt(weight, 1))
                   for term, stem, weight in terms if len(term) == 5 and not stem for k in range(4) if term[k] != term[k + 1]]
        for term, stem, weight in terms + swapped:
            if not weight:
                continue
            node, edits = 0, edits_allowed(len(term))
            for letter in term:
                self.reach[node] = max(self.reach[node], edits)
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    for values in (self.full, self.stem, self.edits, self.reach):
                        values.append(0)
                node = self.children[node][letter]
            self.reach[node] = max(self.reach[node], edits)
            self.edits[node] = max(self.edits[node], edits)
            values = self.stem if stem else self.full
            values[node] = max(values[node], weight)
        self.states: dict[frozenset, int] = {}
        self.members: list[dict[int | tuple[int, str], int]] = []  # (node, letter): reached if this letter is next
        self.steps: list[dict[str, int]] = []
        self.weights: list[tuple[float, float]] = []
        self._state({0: 0})

    def _state(self, costs: dict[int | tuple[int, str], int]) -> int:
        """The number of the state that holds these nodes, after letters left out of the word."""
        waiting = [node for node in costs if isinstance(node, int)]
        while waiting:
            node = waiting.pop()
            for child in self.children[node].values():
                if costs[node] + 1 < costs.get(child, self.reach[child] + 1):
                    costs[child] = costs[node] + 1
                    waiting.append(child)
        key = frozenset(costs.items())
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(costs)
            self.steps.append({})
            self.weights.append(tuple(
                max((misspelt(values[n], cost) for n, cost in costs.items()
                     if isinstance(n, int) and values[n] and cost <= self.edits[n]), default=0.0)
                for values in (self.stem, self.full)))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int | tuple[int, str], int] = {}

        def reached(node: int, cost: int) -> None:
            if cost < after.get(node, self.reach[node] + 1):
                after[node] = cost

        for node, cost in self.members[state].items():
            if isinstance(node, tuple):
                if node[1] == letter:
                    reached(node[0], cost)
                continue
            reached(node, cost + 1)  # a letter too many
            for own, child in self.children[node].items():
                reached(child, cost + (own != letter))
                swapped = self.children[child].get(letter)
                if own != letter and swapped and cost < self.reach[swapped]:
                    after[swapped, own] = cost + 1
        return self._state(after)

    def weight(self, word: str) -> float:
        """The greatest weight that any term gives the word, or 0."""
        if word in self.harmless:
            return 0.0
        state, best = 0, 0.0
        for letter in word:
            steps = self.steps[state]
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if not self.members[state]:
                return best
            best = max(best, self.weights[state][0])
        return max(best, self.weights[state][1])


def learn_terms(texts: Iterable[tuple[str, bool]]) -> list[Term]:
    """Terms that mark toxic texts, each with the share of toxic ones among the texts that use it.

    Takes (text, toxic). Repeated texts count once, and so do texts that have a
    term after the same word, as near copies do. A term must be so much
    commoner in toxic texts that chance would bring forth a tenth of such a term
    among all terms there are. Whole words come first; a stem must be borne out
    by other words than those. Words of clean texts that would pass for
    misspellings follow with weight 0.
    """
    texts = [(WORD.findall(text.lower()), bad) for text, bad in sorted(set(texts))]
    whole = _marks(texts, lambda word: [word])
    stems = _marks(texts, lambda word: [word[:n] for n in STEMS if len(word) >= n and word not in whole])
    terms = [(term, False, weight) for term, weight in whole.items()]
    terms += [(term, True, weight) for term, weight in stems.items() if not any(term[:n] in stems for n in STEMS if n < len(term))]
    lexicon, uses = Lexicon(terms), Counter()
    for found, bad in texts:
        for word in set(found):
            uses[word] += -1 if bad else 1
    return terms + [(word, False, 0.0) for word, n in sorted(uses.items()) if n > 0 and word not in whole
                    and not any(word[:k] in stems for k in STEMS) and lexicon.weight(word)]


def _marks(texts: list[tuple[list[str], bool]], terms_of: Callable[[str], list[str]]) -> dict[str, float]:
    """Weights of the terms that mark toxic texts, given the terms of a word."""
    counts = Counter(), Counter()
    for found, bad in texts:
        counts[bad].update({term for word in set(found) for term in terms_of(word)})
    clean, toxic = counts
    base = sum(bad for _, bad in texts) / max(1, len(texts))
    tried = {term for term, n in toxic.items() if n >= MIN_TEXTS and n > clean[term]}
    common = sum(clean[term] + toxic[term] >= MIN_TEXTS for term in clean.keys() | toxic.keys())
    places = {(term, before) for found, bad in texts if bad for before, word in zip(["", *found], found)
              for term in terms_of(word) if term in tried}
    contexts = Counter(term for term, _ in places)
    weights = {}
    for term in sorted(tried, key=lambda x: (len(x), x)):
        n, other = min(toxic[term], contexts[term]), clean[term]
        share = n / (n + other)
        surprise = n * math.log(share / base) + (other * math.log((1 - share) / (1 - base)) if other else 0)
        if share > max(base, 0.5) and surprise > math.log(10 * common):
            weights[term] = round((n + DOUBT * base) / (n + other + DOUBT), 4)
    return weights


def fit_lexicon(documents: DataFrame, labels: DataFrame, training: Column, most: int = TRAINING_TEXTS) -> list[Term]:
    """Learn the lexicon from at most ``most`` labelled documents for which ``training`` holds.

    ``documents`` has doc_id and text, ``labels`` has doc_id and toxic (0 or
    1; other values are left out).
    """
    chosen = (labels.where("toxic in (0, 1)").where(training).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").select(
        "text", "toxic").toLocalIterator()
    return learn_terms((text, bool(toxic)) for text, toxic in rows)


def _factor(text: bytes, start: int, end: int) -> float:
    """How far a term at this place counts: less if it is quoted or reported."""
    before = text[max(0, start - WINDOW):start].decode("utf-8", "ignore")
    after = text[end:end + WINDOW].decode("utf-8", "ignore")
    quoted = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after)
    return 0.3 if quoted or REPORTING.search(before) else 1.0


def text_score(text: bytes, hits: Iterable[tuple[int, int, float]]) -> float:
    """Probability that a text is toxic, given places (in bytes) and weights of its terms."""
    clean = 1.0
    for start, end, weight in hits:
        clean *= 1 - weight * _factor(text, start, end)
        if clean < 1e-9:
            break
    return 1 - clean


class KnownWords:
    """Weights of words by hash, in sorted arrays: 16 bytes a word."""

    MOST = 1_000_000

    def __init__(self) -> None:
        self.hashes, self.weights = np.zeros(0, np.uint64), np.zeros(0)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight of each hash, and whether it is known."""
        if not len(self.hashes):
            return np.zeros(len(hashes)), np.zeros(len(hashes), bool)
        at = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.weights[at], 0.0), known

    def add(self, hashes: np.ndarray, weights: np.ndarray) -> None:
        """Keep new hashes, given in order. Beyond ``MOST`` words, the earlier ones are forgotten."""
        if len(self.hashes) > self.MOST:
            self.__init__()
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.weights = np.insert(self.hashes, at, hashes), np.insert(self.weights, at, weights)


@lru_cache(maxsize=2)
def _matcher(terms: tuple[Term, ...]) -> tuple[Lexicon, KnownWords]:
    """The lexicon, and the words met so far. A worker keeps both for its next tasks."""
    return Lexicon(terms), KnownWords()


def _score_column(column: pa.Array, lexicon: Lexicon, known: KnownWords) -> np.ndarray:
    """Scores of a column of texts. ``known`` has the words met before."""
    parts = [np.zeros(0)]
    for _, data, offsets in text_slices(column):
        found, raw = words(data, offsets, SEPARATORS), data.tobytes()
        distinct, where, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        weights, met = known.look_up(distinct)
        new = np.flatnonzero(~met)
        for k, start, end in zip(new.tolist(), found.starts[where[new]].tolist(), found.ends[where[new]].tolist(), strict=True):
            weights[k] = lexicon.weight(raw[start:end].decode("utf-8", "replace").lower())
        known.add(distinct[new], weights[new])
        hits = np.flatnonzero(weights[which])
        scores, rows = np.zeros(len(offsets) - 1), np.searchsorted(found.bounds, hits, "right") - 1
        for row in np.unique(rows):
            own, start = hits[rows == row], offsets[row]
            scores[row] = text_score(raw[start:offsets[row + 1]], (
                (found.starts[w] - start, found.ends[w] - start, weights[which[w]]) for w in own))
        parts.append(scores)
    return np.concatenate(parts)


def toxicity_scores(documents: DataFrame, terms: list[Term]) -> DataFrame:
    """(doc_id, score) for each row: the probability, from 0 to 1, that its text is toxic.

    A text without terms scores 0, as does an empty or null one.
    """
    terms = tuple(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_score_column(batch.column(1), *_matcher(terms)))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(documents: DataFrame, terms: list[Term], threshold: float = THRESHOLD) -> DataFrame:
    """The rows, with all their columns, whose text scores below the threshold."""
    terms, at = tuple(terms), documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_score_column(batch.column(at), *_matcher(terms)) < threshold))

    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to test the scores on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labels of those not held out."""
    documents = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    terms = fit_lexicon(documents, labels, ~held_out(F.col("doc_id")))
    return toxicity_scores(documents, terms).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
