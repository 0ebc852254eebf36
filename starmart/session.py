"""Spark session settings and the shared scratch location.

Jobs that must write intermediate tables (pipeline runs, streaming sinks,
lineage cuts) write under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a lost
executor never loses a written table.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library wants. Adaptive execution re-plans
# joins at run time (broadcast when a side turns out small, split skewed
# partitions), and all timestamps are wall-clock values without a zone. The
# run-time broadcast threshold applies to the measured size of a finished
# stage, so a dimension is broadcast only when it is known to be at most
# 256 MB; larger ones stay sort-merge joins. Broadcasting a dimension also
# takes a hot key (one seller with a tenth of all lines) out of the shuffle.
DEFAULT_CONF = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "starmart", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``master=None`` leaves the master to ``spark-submit``; ``shuffle_partitions``
    None keeps the cluster's setting (size it to the data on a cluster).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the folder must be configured (``spark.checkpoint.dir``).
    A local-mode session runs every task in one process on one machine, so
    when none is configured there, a fresh local folder is set.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that write intermediate "
        "tables need a folder shared by all executors")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/starmart/{name}-{uuid.uuid4().hex[:12]}"


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """The table, written to a scratch folder and read back, so that several uses compute it once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
