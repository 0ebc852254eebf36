"""Token ids of a corpus as binary files of equal-length sequences.

Ids of all documents, in ascending doc_id order and each closed by an end id,
form one long stream. It is cut into files of Arrow's file format whose batches
hold fixed-size lists: ``ids``, and ``mask``, which is false where the last
sequence of a file is padded. Files are written uncompressed, so a reader can
map one into memory and take any sequence without copying. Beside each file
lies a directory of its documents.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.linking import saved
from starmart.llm.memo import Memo, lasting
from starmart.session import scratch_path

SEQUENCE, BATCH = 2048, 256
#: Runs of characters other than white space. The tokenizer drops white space, and none of its tokens crosses any.
CHUNKS = re.compile(r"[^ \t\n\r]+")
#: The same, with the stops and commas behind a plain word apart, for tokenizers that part them too. That leaves fewer to encode.
WORDS_AND_STOPS = re.compile(r"(?<![^ \t\n\r])[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,]+(?![^ \t\n\r]))|[^ \t\n\r]+")

FILES = "file string, first_doc long, ids long, documents long"
DOCUMENTS = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()})


class ChunkEncoder(Memo):
    """Packed ids by run of characters, encoded by the tokenizers library when first met."""

    def __init__(self, path: str, kind: type, most: int = 700_000) -> None:
        from tokenizers import Tokenizer

        super().__init__(most)
        self.tokenizer, self.kind, self.code = Tokenizer.from_file(path), kind, np.dtype(kind).char
        self.tokenizer.encode_special_tokens = True
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str("Wordéß.,") if self.tokenizer.pre_tokenizer else []
        self.chunks = (WORDS_AND_STOPS if [span for _, span in parts] == [(0, 6), (6, 8)] else CHUNKS).findall

    def learn(self, chunks: set[str]) -> None:
        """Encode the runs that are new, many in one call."""
        new = self.new(chunks)
        for first in range(0, len(new), 50_000):
            part = new[first:first + 50_000]
            for chunk, made in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.keep(chunk, array(self.code, made.ids).tobytes())

    def make(self, chunk: str) -> bytes:
        return array(self.code, self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, as the library gives them without special tokens."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.chunks(text))), self.kind)


@lru_cache(maxsize=2)
def _encoder(path: str, kind: type) -> ChunkEncoder:
    """A worker keeps its encoder for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return ChunkEncoder(path, kind)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder given as a path or an address."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class SequenceWriter:
    """Writes a stream of ids as batches of equal-length sequences."""

    def __init__(self, sink: object, kind: type) -> None:
        item = pa.from_numpy_dtype(kind)
        self.schema = pa.schema({"ids": pa.list_(item, SEQUENCE), "mask": pa.list_(pa.bool_(), SEQUENCE)})
        self.writer, self.kind = pa.ipc.new_file(sink, self.schema), kind
        self.waiting, self.held = [], 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= SEQUENCE * BATCH:
            self._write(self.held // (SEQUENCE * BATCH) * BATCH)

    def _write(self, sequences: int) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(max(0, sequences * SEQUENCE - self.held), self.kind)])
        mask = np.arange(sequences * SEQUENCE) < self.held
        for first in range(0, sequences, BATCH):
            part = slice(first * SEQUENCE, min(first + BATCH, sequences) * SEQUENCE)
            self.writer.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(values[part]), SEQUENCE) for values in (ids, mask)],
                schema=self.schema))
        self.waiting = [ids[sequences * SEQUENCE:]]
        self.held = max(0, self.held - sequences * SEQUENCE)

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // SEQUENCE))
        self.writer.close()


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode ``documents`` (doc_id, text) and write their ids; returns one row per file.

    A null text has no ids but the end id. Rows with one doc_id follow each
    other by text, and rows without any come first. Each attempt of a task writes
    files of its own, so a task that runs twice does no harm: only the files
    in the returned table count. It is saved, so that it never changes.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        kind = np.uint16 if max(_largest_id(path), end_id) < 2**16 else np.uint32
        encoder = _encoder(path, kind)
        end, store, writer, total, index = np.array([end_id], kind), None, None, 0, []
        for batch in batches:
            met: set[str] = set()
            for text in batch.column(1):
                met.update(encoder.chunks(text.as_py() or ""))
            with lasting():
                encoder.learn(met)
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                if writer is None:
                    store, base = open_folder(folder)
                    store.create_dir(base, recursive=True)
                    target = f"{base}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
                    sink = store.open_output_stream(f"{target}.ids.arrow")
                    writer = SequenceWriter(sink, kind)
                ids = encoder.encode(text.as_py() or "")
                writer.add(ids)
                writer.add(end)
                index.append((doc_id.as_py(), total, len(ids) + 1))
                total += len(ids) + 1
        if writer is None:
            return
        writer.close()
        sink.close()
        with store.open_output_stream(f"{target}.docs.arrow") as out, pa.ipc.new_file(out, DOCUMENTS) as docs:
            docs.write_batch(pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*index, strict=True)], schema=DOCUMENTS))
        yield pa.RecordBatch.from_pylist([{
            "file": os.path.basename(target), "first_doc": index[0][0], "ids": total, "documents": len(index)}],
            pa.schema({"file": pa.string(), "first_doc": pa.int64(), "ids": pa.int64(), "documents": pa.int64()}))

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return saved(ordered.mapInArrow(run, FILES), "token-files")


@lru_cache(maxsize=2)
def _largest_id(path: str) -> int:
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(path).get_vocab().values())


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Per document, from its file: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit integers.
    """
    # One small row a file: their running total fits in one task.
    before = files.select("file", F.coalesce(F.expr(
        "sum(ids) OVER (ORDER BY first_doc NULLS FIRST, file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"),
        F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        for batch in batches:
            for file, offset in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                docs = pa.ipc.open_file(store.open_input_file(f"{base}/{file}.docs.arrow")).read_all()
                starts, counts = docs["start"].to_numpy(), docs["n_tokens"].to_numpy()
                with open_sequences(store, f"{base}/{file}.ids.arrow") as source:
                    sums = _checksums(pa.ipc.open_file(source), starts, counts)
                yield pa.RecordBatch.from_arrays(
                    [docs["doc_id"].combine_chunks(), pa.array(starts + offset), pa.array(counts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # The number of tasks is given, since the few bytes that name the files would make a single one.
    return before.repartition(max(1, files.count()), "file").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def open_sequences(store: fs.FileSystem, path: str) -> pa.NativeFile:
    """An ids file, mapped into memory where the file system allows it."""
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def _checksums(sequences: pa.ipc.RecordBatchFileReader, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The checksum of each document's ids, which may lie in several batches."""
    sums, doc, size = np.zeros(len(starts), np.int64), 0, SEQUENCE * BATCH
    for k in range(sequences.num_record_batches):
        ids = sequences.get_batch(k).column(0).flatten().to_numpy().astype("<u4")
        while doc < len(starts) and starts[doc] < (k + 1) * size:
            a, b = max(starts[doc] - k * size, 0), starts[doc] + counts[doc] - k * size
            sums[doc] = zlib.crc32(ids[a:b], int(sums[doc]))
            if b > size:
                break
            doc += 1
    return sums


def token_file_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents table as token files, then describe each document as read back from them.

    The tokenizer is read from ``tokenizer_dir``, by default the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_path(spark, "sequences")
    files = write_token_files(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")), path, folder)
    return read_documents(files, folder)
