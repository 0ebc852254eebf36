"""Byte-level BPE: encode texts to token ids by merge ranks, and decode them.

A pre-token is merged pair by pair, the lowest rank first and the leftmost of
equal ranks. Candidate pairs wait in one bucket per rank that holds their
positions; a bitmap of two levels marks the buckets in use, so the next rank
is found by the first set bits however many pairs wait. Merged neighbours are
a linked list, and entries that a merge has outdated are skipped when met. A
pre-token of n bytes thus takes about n log n steps, and a megabyte without
any space is no problem.

Common words are short, and a task meets very many new ones at once. They go
through one such queue together: for each rank, the first pair of every word that
waits for it is merged in the same array operations.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.memo import Memo, lasting

#: How the vocabulary's texts are cut into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same cut at white space only. No pre-token crosses these borders, so each run of other characters, with the
#: space before it, can be encoded by itself.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


_BITS = [1 << k for k in range(256)]
#: Fewer new chunks than this are encoded one by one.
FEW_CHUNKS = 2_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks in a file of base64 tokens and ranks, one pair a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """The least waiting rank, by a bitmap of two levels: which words of 256 ranks have any, and which ranks of a word."""

    def __init__(self, highest: int) -> None:
        # An integer's length gives its highest bit at once, so low ranks have high bits.
        self.highest, self.words, self.top = highest, {}, 0

    def add(self, rank: int) -> None:
        word, bit = divmod(self.highest - rank, 256)
        self.words[word] = self.words.get(word, 0) | _BITS[bit]
        self.top |= 1 << word

    def first(self) -> int:
        word = self.top.bit_length() - 1
        return self.highest - 256 * word - self.words[word].bit_length() + 1

    def remove(self, rank: int) -> None:
        word, bit = divmod(self.highest - rank, 256)
        self.words[word] ^= _BITS[bit]
        if not self.words[word]:
            self.top ^= 1 << word


def encode_piece(piece: bytes, ranks: dict[bytes, int], highest: int) -> list[int]:
    """Token ids of one pre-token, by ranks up to ``highest``."""
    rank_of = ranks.get
    if (whole := rank_of(piece)) is not None:
        return [whole]
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pair_rank = [-1] * n
    buckets: dict[int, list[int]] = {}  # positions by rank, each a heap
    queue = RankQueue(highest)

    def wait(at: int, rank: int) -> None:
        pair_rank[at] = rank
        if rank in buckets:
            heappush(buckets[rank], at)
        elif rank >= 0:
            buckets[rank] = [at]
            queue.add(rank)

    for k in range(n - 1):
        wait(k, rank_of(piece[k:k + 2], -1))
    while queue.top:
        rank = queue.first()
        k = heappop(buckets[rank])
        if not buckets[rank]:
            del buckets[rank]
            queue.remove(rank)
        if pair_rank[k] != rank:
            continue  # a merge nearby has changed this pair
        gone = after[k]
        after[k] = follows = after[gone]
        pair_rank[gone] = -1
        if follows < n:
            before[follows] = k
            wait(k, rank_of(piece[k:after[follows]], -1))
        else:
            pair_rank[k] = -1
        if before[k] >= 0:
            wait(before[k], rank_of(piece[before[k]:follows], -1))
    ids, k = [], 0
    while k < n:
        ids.append(ranks[piece[k:after[k]]])
        k = after[k]
    return ids


class PieceEncoder:
    """Encodes many short pre-tokens in one queue."""

    def __init__(self, ranks: dict[bytes, int], highest: int) -> None:
        self.highest = highest
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()] + [-1])

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two neighbours' joined bytes, -1 if they are no token."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys.take(at, mode="clip") == keys, self.ranks[at], -1) if len(self.keys) else np.full(len(keys), -1)

    def __call__(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all the pieces, and each piece's range of them."""
        data = np.frombuffer(b"\n".join(pieces) + b"\n", np.uint8)
        sizes = np.array([len(p) + 1 for p in pieces])
        ends, owner = np.cumsum(sizes) - 1, np.repeat(np.arange(len(pieces)), sizes)
        token = self.of_byte[data]
        token[ends] = self.highest + 1  # no token, so that pieces don't merge
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        pair = np.append(self.pair_ranks(token[:-1], token[1:]), -1)
        order = np.argsort(pair, kind="stable")
        order = order[np.searchsorted(pair[order], 0):]
        ranks, borders = np.unique(pair[order], return_index=True)
        buckets = dict(zip(ranks.tolist(), np.split(order, borders[1:]), strict=False))
        later: dict[int, list[int]] = {}  # positions that merges have added
        queue = RankQueue(self.highest)
        for rank in buckets:
            queue.add(rank)
        while queue.top:
            rank = queue.first()
            at = buckets.pop(rank, np.zeros(0, np.int64))
            if rank in later:
                at = np.unique(np.concatenate([at, later.pop(rank)]))
            at = at[pair[at] == rank]  # a merge nearby may have changed the pair
            first = np.ones(len(at), bool)
            first[1:] = owner[at[1:]] != owner[at[:-1]]
            if first.all():
                queue.remove(rank)
            else:  # a piece's next such pair waits, as merging the first may change it or make a lower rank
                buckets[rank], at = at[~first], at[first]
            gone = after[at]
            follows = after[gone]
            after[at], before[follows] = follows, at
            token[at], token[gone], pair[gone] = rank, -1, -1
            changed = np.concatenate([at, before[at[before[at] >= 0]]])
            new = self.pair_ranks(token[changed], token[after[changed]])
            pair[changed] = new
            for k, made in zip(changed[new >= 0].tolist(), new[new >= 0].tolist(), strict=True):
                if made in later:
                    later[made].append(k)
                else:
                    later[made] = [k]
                    queue.add(made)
        token[ends] = -1
        kept = token >= 0
        return token[kept].astype(np.uint32), np.append(0, np.cumsum(kept)[ends])


class ChunkEncoder(Memo):
    """Ids by chunk of text: in decimal with spaces between, and packed; or only packed if not ``spelled``."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, most: int = 500_000, spelled: bool = True) -> None:
        super().__init__(most)
        self.spelled = spelled
        self.ranks, self.highest = ranks, max(ranks.values())
        self.many, self.split = PieceEncoder(ranks, self.highest), regex.compile(pattern).findall
        self.decimal = [str(k) for k in range(self.highest + 1)]

    def learn(self, chunks: set[str]) -> None:
        """Encode the words that are new, very many at once."""
        new = [c for c in self.new(chunks) if not c.isspace()]
        if len(new) < FEW_CHUNKS:
            return  # each is encoded when met
        # A queue takes about 100 bytes for each character. Ids alone are to be had with half as many words in it.
        parts = -(-len(new) // (self.most if self.spelled else self.most // 2))
        for k in range(parts):
            self._learn(new[k::parts])

    def _learn(self, new: list[str]) -> None:
        pieces = self.split("\n".join(new))
        if pieces.count("\n") != len(new) - 1:
            return  # likewise, as the pattern joins line breaks to words
        number: dict[str, int] = {}
        places = np.array([number.setdefault(p, len(number)) for p in pieces])
        ids, bounds = self.many([p.encode("utf-8") for p in number])
        breaks = places == number["\n"]
        sizes = np.where(breaks, 0, np.diff(bounds)[places])
        ends = np.cumsum(sizes)
        ids = ids[np.repeat(bounds[places] - ends + sizes, sizes) + np.arange(ends[-1])]
        packed, decimal = ids.tobytes(), [self.decimal[i] for i in ids.tolist()] if self.spelled else []
        borders = [0, *ends[breaks].tolist(), len(ids)]
        for chunk, a, b in zip(new, borders[:-1], borders[1:], strict=True):
            own = packed[4 * a:4 * b]
            self.keep(chunk, (" ".join(decimal[a:b]), own) if self.spelled else own)

    def make(self, chunk: str) -> tuple[str, bytes] | bytes:
        ids = [i for piece in self.split(chunk) for i in encode_piece(piece.encode("utf-8"), self.ranks, self.highest)]
        packed = array("I", ids).tobytes()
        return (" ".join([self.decimal[i] for i in ids]), packed) if self.spelled else packed


class Decoder:
    """Joins the bytes of token ids, a whole text in a few array operations."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = dict(sorted((rank, token) for token, rank in ranks.items()))
        self.lengths = np.zeros(max(tokens) + 1, np.int64)
        self.lengths[list(tokens)] = [len(t) for t in tokens.values()]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.blob = np.frombuffer(b"".join(tokens.values()), np.uint8)

    def __call__(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.blob[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(total)].tobytes()


@lru_cache(maxsize=2)
def _coder(ranks_path: str, pattern: str, spelled: bool) -> tuple[ChunkEncoder, Decoder]:
    """The encoder and decoder. A worker keeps them for its next tasks.

    Ids alone are mostly wanted as one step of several, whose memory workers keep as well, so fewer words stay.
    """
    ranks = read_ranks(ranks_path)
    return ChunkEncoder(ranks, pattern, most=500_000 if spelled else 200_000, spelled=spelled), Decoder(ranks)


def _shared_file(spark: SparkSession, path: str) -> str:
    """Send a small local file to all executors once; tasks find it by its name."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _each_text(batches: Iterator[pa.RecordBatch], ranks_name: str, pattern: str, spelled: bool) -> Iterator[tuple]:
    """(doc_id, text, packed ids, decimal ids by chunk if ``spelled``, decoded bytes) of each row of doc_id and text."""
    chunks, decode = _coder(SparkFiles.get(ranks_name), pattern, spelled)
    for batch in batches:
        met: set[str] = set()
        for text in batch.column(1):
            met.update(CHUNKS.findall(text.as_py() or ""))
        with lasting():
            chunks.learn(met)
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            text = text.as_py() or ""
            found = list(map(chunks.__getitem__, CHUNKS.findall(text)))
            packed = np.frombuffer(b"".join([b for _, b in found] if spelled else found), np.uint32)
            yield doc_id.as_py(), text, packed, [a for a, _ in found] if spelled else [], decode(packed)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size_at: int) -> Iterator[pa.RecordBatch]:
    """Record batches of rows, each with about a million tokens (or one longer text)."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += row[size_at]
        if size > 1 << 20:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held, strict=True), schema.types)), schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held, strict=True), schema.types)), schema=schema)


def encode_texts(documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens, ids, and intact (they decode to the text's own bytes).

    One row per row of ``documents``, which has columns doc_id and text among
    others. ``pattern`` cuts texts into pre-tokens, none of which may hold
    white space other than one space before it. Special tokens get no meaning:
    their spelling is ordinary text. A null text counts as empty and has no ids.
    """
    name = _shared_file(documents.sparkSession, ranks_path)
    schema = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids": pa.list_(pa.int32()), "intact": pa.bool_()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(((doc_id, len(packed), packed.view(np.int32), decoded == text.encode("utf-8"))
                                for doc_id, text, packed, _, decoded in _each_text(batches, name, pattern, False)), schema, 1)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids array<int>, intact boolean")


def text_digests(documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """As ``encode_texts``, with SHA-256 digests of the ids (decimal, one space between) and of the decoded bytes."""
    name = _shared_file(documents.sparkSession, ranks_path)
    schema = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids_sha256": pa.string(),
                        "decoded_sha256": pa.string()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(((doc_id, len(packed), sha256(" ".join(ids).encode()).hexdigest(), sha256(decoded).hexdigest())
                                for doc_id, _, packed, ids, decoded in _each_text(batches, name, pattern, True)), schema, 1)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the whole documents table.

    Comparing ``decoded_sha256`` with the text's own digest checks the round
    trip. The merge ranks are read from ``tokenizer_dir``, by default the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return text_digests(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")), path)
