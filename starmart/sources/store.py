"""Versioned Parquet tables with atomic publication, and batch staging.

Plain Parquet has no transactions, and overwriting a folder that the same
plan reads destroys it. Tables are therefore written as new version folders
that nobody reads yet; a small *manifest* table then names, per table (and
per partition for partitioned tables), which folder is current. Writing a new
manifest version is the commit: a reader sees the old set of versions or the
new one, never a half-written table, and unchanged partitions keep their
files. Only committed folders (those with Spark's ``_SUCCESS`` marker) are
ever named, so a write that died half-way is simply never published.

Staging tables are append-only and keyed by delivery batch: each batch is a
partition of some version folder, and the manifest names the folder of every
batch. Staging a batch again (a restarted run) writes it to a new folder and
repoints the manifest, so the batch is replaced, never doubled, and no file
is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"


class FileSystem:
    """The few Hadoop file-system calls the store needs, for any scheme."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return fs.exists(p)

    def list_dirs(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def fingerprint(self, path: str) -> int:
        """Changes when a file under ``path`` is added, removed or rewritten."""
        p, fs = self._path(path)
        if not fs.exists(p):
            return 0
        own = fs.getFileStatus(p)
        files = fs.listStatus(p) if own.isDirectory() else [own]
        return hash(tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)))

    def committed(self, path: str) -> bool:
        return self.exists(f"{path}/_SUCCESS")


class TableStore:
    """Versioned tables under ``root`` with a manifest of published versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)
        self._manifest: dict[str, dict[str | None, str]] | None = None

    # ---- versions ---------------------------------------------------------

    def _versions(self, name: str) -> list[int]:
        out = []
        for d in self.fs.list_dirs(f"{self.root}/{name}"):
            if d.startswith("version="):
                out.append(int(d.split("=", 1)[1]))
        return sorted(out)

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` as a new, unpublished version; return its folder."""
        versions = self._versions(name)
        path = f"{self.root}/{name}/version={(versions[-1] + 1) if versions else 1}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return path

    # ---- manifest ---------------------------------------------------------

    def _manifest_rows(self) -> list[tuple[str, str | None, str]]:
        versions = [v for v in self._versions(MANIFEST)
                    if self.fs.committed(f"{self.root}/{MANIFEST}/version={v}")]
        if not versions:
            return []
        path = f"{self.root}/{MANIFEST}/version={versions[-1]}"
        rows = self.spark.read.parquet(path).collect()
        return [(r["table"], r["part"], r["path"]) for r in rows]

    def published(self) -> dict[str, dict[str | None, str]]:
        """Table -> {partition value or None: folder} of the current manifest.

        The store assumes one writer, so the manifest is read once and kept
        up to date by :meth:`publish`.
        """
        if self._manifest is None:
            out: dict[str, dict[str | None, str]] = {}
            for table, part, path in self._manifest_rows():
                out.setdefault(table, {})[part] = path
            self._manifest = out
        return {t: dict(p) for t, p in self._manifest.items()}

    def publish(self, changes: dict[str, dict[str | None, str] | str]) -> None:
        """Atomically replace the published folders of the given tables.

        A value is a folder (unpartitioned table) or a map from partition
        value to folder (the table's full partition set afterwards). The
        manifest has one row per table partition, so it stays small.
        """
        current = self.published()
        for table, value in changes.items():
            current[table] = {None: value} if isinstance(value, str) else dict(value)
        rows = [(t, p, path) for t, parts in sorted(current.items())
                for p, path in sorted(parts.items(), key=lambda kv: (kv[0] is not None, kv[0] or ""))]
        df = self.spark.createDataFrame(rows, "table string, part string, path string")
        self.write(MANIFEST, df.coalesce(1))
        self._manifest = current

    def write_parts(self, name: str, df: DataFrame, partition_by: str) -> dict[str, str]:
        """Write ``df`` as a new version partitioned by one column.

        Returns partition value -> folder for the partitions written; nothing
        is published yet.
        """
        path = self.write(name, df, partition_by=partition_by)
        prefix = f"{partition_by}="
        return {d[len(prefix):]: f"{path}/{d}" for d in self.fs.list_dirs(path) if d.startswith(prefix)}

    def merged_parts(self, name: str, parts: dict[str, str]) -> dict[str, str]:
        """The table's published partitions with ``parts`` added or replaced."""
        current = {k: v for k, v in self.published().get(name, {}).items() if k is not None}
        current.update(parts)
        return current

    def read(self, name: str) -> DataFrame:
        """The published contents of a table."""
        parts = self.published().get(name)
        if not parts:
            raise KeyError(f"table {name} is not published under {self.root}")
        if list(parts) == [None]:
            return self.spark.read.parquet(parts[None])
        base = f"{self.root}/{name}"
        df = self.spark.read.option("basePath", base).parquet(*parts.values())
        return df.drop("version")

    def has(self, name: str) -> bool:
        """Whether the table has published data; one without partitions has none."""
        return bool(self.published().get(name))


def batch_id(ts_col: str = "received_at"):
    """A delivery batch's partition value, e.g. 20170429030000."""
    return F.date_format(F.col(ts_col), "yyyyMMddHHmmss")


def stage_batches(tables: TableStore, name: str, df: DataFrame,
                  loaded_at: str = "received_at") -> DataFrame:
    """Append delivery batches to an append-only staging table and publish them.

    Each batch lands in its own partition, stamped ``_loaded_at``; rows are
    never deduplicated. A batch staged again replaces its earlier copy in the
    manifest, so nothing is doubled. Returns the published staging table.
    """
    staged = (df.withColumn("_loaded_at", F.col(loaded_at))
              .withColumn("_batch", batch_id(loaded_at)))
    parts = tables.write_parts(name, staged.hint("rebalance", "_batch"), "_batch")
    tables.publish({name: tables.merged_parts(name, parts)})
    return read_staged(tables, name)


def read_staged(tables: TableStore, name: str) -> DataFrame:
    """All published rows of a staging table."""
    return tables.read(name).drop("_batch")
