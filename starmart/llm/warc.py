"""Web archives: WARC files, and a two-level index to find captures in them.

Each page becomes a WARC record, compressed by itself, so that it can be read
by its offset and length. Pages with equal payloads are stored once: the one with the largest page_id is the
response, the others are revisits that point to it. The capture index lists
all records by their URL with the host's parts reversed, so a site's pages lie
together. Its sorted lines are packed into compressed blocks, and a sparse
directory has the first key of each. A search halves its way through the
directory, then reads one block and one record.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.linking import saved
from starmart.session import scratch_path

BLOCK_LINES = 1_000
#: Records that one task reads, about.
CAPTURES_A_TASK = 5_000
CAPTURES = "url_key string, page_id long, file string, offset long, length long"
PARTS = "first_key string, last_key string, file string, directory_offset long, directory_length long, captures long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str | None) -> str:
    """The URL with its host's parts reversed: ``org,example,www)/path?query``."""
    scheme, mark, rest = (url or "").partition("://")
    if not mark:
        return scheme
    ends = [k for k in map(rest.find, "/?#") if k >= 0]
    host, path = rest[:min(ends, default=len(rest))], rest[min(ends, default=len(rest)):]
    return ",".join(reversed(host.lower().split("."))) + ")" + path


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def _ranged(source: pa.NativeFile, offset: int, length: int) -> bytes:
    source.seek(offset)
    return source.read(length)


def _identity(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record with its HTTP response; a revisit has the response's headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: {_identity(page_id)}", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
               f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: {_identity(refers_to)}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(headers).encode("utf-8") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's own headers, those of its HTTP response, and the payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, dict(line.split(": ", 1) for line in http.decode("utf-8").split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); returns each record's key and place.

    A null html is an empty payload. ``date`` is the time of capture, by
    default now. Each attempt of a task writes a file of its own, and only the
    returned places count, so tasks may run again.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    # Only payloads that occur more than once need a look-up.
    repeated = saved(pages.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "repeated-payloads")
    roles = pages.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            places = []
            for page_id, url, html, digest, refers_to in zip(*batch.columns, strict=True):
                if out is None:
                    store, base = _open(folder)
                    store.create_dir(base, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                packer = zlib.compressobj(3, wbits=31)
                digest32 = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                record = make_record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), digest32,
                                     refers_to.as_py(), date)
                packed = packer.compress(record) + packer.flush()
                places.append((url_key(url.as_py()), page_id.as_py(), name, out.tell(), len(packed)))
                out.write(packed)
            yield _table(places, CAPTURES)
        if out is not None:
            out.close()

    return saved(roles.mapInArrow(run, CAPTURES), "captures")


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [part.split() for part in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
    kinds = [pa.int64() if kind == "long" else pa.string() for _, kind in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [n for n, _ in fields])


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the capture index; returns one row per file: its range of keys and the place of its directory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, lines, directory, total, last = None, [], [], 0, ""

        def pack() -> None:
            packed = zlib.compress("\n".join(json.dumps(x) for x in lines).encode())
            directory.append((lines[0][0], out.tell(), len(packed)))
            out.write(packed)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    store, base = _open(folder)
                    store.create_dir(base, recursive=True)
                    name = f"{uuid.uuid4().hex}.cdx"
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                    first = row[0]
                lines.append(row)
                total, last = total + 1, row[0]
                if len(lines) == BLOCK_LINES:
                    pack()
                    lines = []
        if out is not None:
            if lines:
                pack()
            at, packed = out.tell(), zlib.compress(json.dumps(directory).encode())
            out.write(packed)
            out.close()
            yield _table([(first, last, name, at, len(packed), total)], PARTS)

    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return saved(ordered.mapInArrow(run, PARTS), "index-files")


def _directory(source: pa.NativeFile, offset: int, length: int) -> list[list]:
    return json.loads(zlib.decompress(_ranged(source, offset, length)))


def _block(source: pa.NativeFile, offset: int, length: int) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(_ranged(source, offset, length)).split(b"\n")]


def find_captures(index: DataFrame, folder: str, url: str) -> list[tuple[dict[str, str], dict[str, str], bytes]]:
    """All records of one URL, by binary search and a few range reads."""
    key, (store, base), found = url_key(url), _open(folder), []
    for part in index.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).collect():
        with store.open_input_file(f"{base}/{part.file}") as source:
            directory = _directory(source, part.directory_offset, part.directory_length)
            firsts = [first for first, _, _ in directory]
            for _, offset, length in directory[max(0, bisect_left(firsts, key) - 1):bisect_right(firsts, key)]:
                lines = _block(source, offset, length)
                keys = [line[0] for line in lines]
                found += lines[bisect_left(keys, key):bisect_right(keys, key)]
    records = []
    for _, _, file, offset, length in found:
        with store.open_input_file(f"{base}/{file}") as source:
            records.append(parse_record(zlib.decompress(_ranged(source, offset, length), 31)))
    return records


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every capture in the index, read from the archives by its place.

    Returns page_id, payload_bytes and payload_digest (of the full payload,
    also for revisits), record_type and refers_to (the page whose record has
    a revisit's payload).
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        for batch in batches:
            for part in batch.to_pylist():
                with store.open_input_file(f"{base}/{part['file']}") as source:
                    for _, offset, length in _directory(source, part["directory_offset"], part["directory_length"]):
                        yield _table(_block(source, offset, length), CAPTURES)

    def page(identity: str | None) -> int | None:
        return int(identity[10:-1]) if identity and identity != _identity(None) else None

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, base), name, source = _open(folder), None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != name:
                    if source is not None:
                        source.close()
                    name, source = file, store.open_input_file(f"{base}/{file}")
                headers, http, payload = parse_record(zlib.decompress(_ranged(source, offset, length), 31))
                digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{file} is damaged at byte {offset}")
                rows.append((page(headers["WARC-Record-ID"]), int(http["Content-Length"]), digest, kind,
                             page(headers.get("WARC-Refers-To"))))
            yield _table(rows, RECORDS)

    # Archives are read front to back, each in ranges that several tasks may share. The numbers of tasks are given,
    # since the few bytes that name the records would make a single one.
    size = index.agg(F.count("*").alias("files"), F.coalesce(F.sum("captures"), F.lit(0)).alias("captures")).first()
    places = index.repartition(max(1, size.files), "file").mapInArrow(entries, CAPTURES).select("file", "offset", "length")
    return places.repartitionByRange(1 + size.captures // CAPTURES_A_TASK, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(records, RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the whole pages table, index it, and describe every record as read back."""
    folder = scratch_path(spark, "archives")
    captures = write_archives(spark.read.parquet(os.path.join(sf_dir, "pages.parquet")), folder)
    return read_archives(write_index(captures, folder), folder)
