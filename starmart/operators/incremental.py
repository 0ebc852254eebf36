"""Incremental extraction by a strict high-water mark, replayed set-wise.

A daily extract run ``b`` sees the records received up to ``b``. For a
timestamp feed it loads the visible records whose parsed time is strictly
after the table's mark, then moves the mark to the greatest loaded time.
Child feeds (lines, payments) load the records whose order that same run
loaded. A failed run loads nothing and leaves the mark where it was.

Replaying runs one by one would be one job per run. Instead:

* a record first becomes visible at its *effective run*, the first
  successful run at or after its arrival;
* the mark in force at the start of run ``s`` is the greatest parsed time of
  all records whose effective run precedes ``s`` (or the epoch), because a
  run either loads the newest visible time or finds nothing newer than the
  mark;
* a record loads exactly when its time is after the mark at the start of its
  effective run, so it loads at most once.

Only per-batch aggregates (one row per delivery batch) are ordered across the
whole history; record-level work is joins and filters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.functions.parse import parse_timestamp

EPOCH = datetime(1970, 1, 1)

LOG_COLUMNS = ["id", "table_name", "last_loaded_at", "rows_loaded", "status",
               "run_started_at", "error_message"]


def _epoch():
    return F.lit(EPOCH.isoformat(sep=" ")).cast("timestamp_ntz")


def runs_from(feed: DataFrame) -> DataFrame:
    """One successful run per distinct delivery batch of a feed."""
    return feed.select(F.col("received_at").alias("run_at")).distinct().withColumn("ok", F.lit(True))


def effective_runs(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Map each arrival time to the first successful run at or after it.

    ``batches`` has ``received_at``; ``runs`` has ``run_at`` and ``ok``. Both
    are one row per delivery batch, so the ordered window runs over the
    number of batches, not the number of records.
    """
    times = (batches.select(F.col("received_at").alias("t")).distinct()
             .join(runs.select(F.col("run_at").alias("t"), "ok"), "t", "full")
             .withColumn("ok", F.coalesce(F.col("ok"), F.lit(False))))
    later = Window.orderBy("t").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return times.select(F.col("t").alias("received_at"),
                        F.min(F.when(F.col("ok"), F.col("t"))).over(later).alias("run_at"))


def replay_timestamp_feed(rows: DataFrame, ts_col: str, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay a timestamp-incremental feed over ``runs``.

    ``rows`` is the raw feed (text ``ts_col``, ``received_at``, ``ingest_seq``).
    Returns ``(records, marks)``: every record with its parsed time ``ts``,
    effective ``run_at``, ``mark_at_arrival`` and ``loaded`` flag; and one row
    per successful run with ``mark_before``, ``mark_after`` and ``rows_loaded``.
    """
    parsed = rows.withColumn("ts", parse_timestamp(ts_col))
    eff = effective_runs(parsed.select("received_at"), runs)
    parsed = parsed.join(eff, "received_at", "left")
    ok_runs = runs.filter("ok").select("run_at")
    newest = parsed.filter(F.col("run_at").isNotNull()).groupBy("run_at").agg(F.max("ts").alias("_newest"))
    before = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = (ok_runs.join(newest, "run_at", "left")
             .withColumn("mark_before",
                         F.greatest(_epoch(), F.coalesce(F.max("_newest").over(before), _epoch())))
             .withColumn("mark_after", F.greatest(F.col("mark_before"),
                                                  F.coalesce(F.col("_newest"), _epoch()))))
    records = (parsed.join(marks.select("run_at", F.col("mark_before").alias("mark_at_arrival")),
                           "run_at", "left")
               .withColumn("loaded", F.coalesce(F.col("ts") > F.col("mark_at_arrival"), F.lit(False))))
    loaded_per_run = records.filter("loaded").groupBy("run_at").agg(F.count(F.lit(1)).alias("rows_loaded"))
    marks = (marks.join(loaded_per_run, "run_at", "left")
             .withColumn("rows_loaded", F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long"))
             .select("run_at", "mark_before", "mark_after", "rows_loaded"))
    return records, marks


def loaded_records(records: DataFrame, id_col: str) -> DataFrame:
    """The records a replay loaded: run, record number, id and parsed time."""
    return records.filter("loaded").select("run_at", "ingest_seq", id_col, F.col("ts").alias("purchase_ts"))


def child_loads(children: DataFrame, loaded_orders: DataFrame, feed: str) -> DataFrame:
    """Child records loaded per run: visible by then, and their order loaded in that run.

    ``loaded_orders`` has ``run_at`` and ``order_id``. An equi-join on the
    order id plus a range condition on arrival.
    """
    orders = loaded_orders.select(F.col("order_id").alias("_oid"), F.col("run_at")).distinct()
    joined = children.join(orders, (children["order_id"] == orders["_oid"])
                           & (children["received_at"] <= orders["run_at"]))
    return joined.select(F.lit(feed).alias("feed"), "run_at", "ingest_seq", "order_id")


def late_records(records: DataFrame, id_col: str = "order_id") -> DataFrame:
    """Records never loaded, with the mark they met and why they were skipped."""
    never = records.groupBy("ingest_seq").agg(
        F.max(F.col("loaded").cast("int")).alias("_loaded"),
        F.first(id_col).alias(id_col), F.first("received_at").alias("received_at"),
        F.first("ts").alias("purchase_ts"), F.first("mark_at_arrival").alias("mark_at_arrival"))
    return (never.filter(F.col("_loaded") == 0)
            .withColumn("reason", F.when(F.col("purchase_ts").isNull(), F.lit("unparseable"))
                        .otherwise(F.lit("late")))
            .select("ingest_seq", id_col, "received_at", "purchase_ts", "mark_at_arrival", "reason"))


def lost_children(children: DataFrame, loads: DataFrame, orders_raw: DataFrame,
                  loaded_orders: DataFrame, feed: str) -> DataFrame:
    """Child records never loaded: 'orphan', 'order_not_loaded' or 'late'."""
    distinct_children = (children.groupBy("ingest_seq")
                         .agg(F.first("order_id").alias("order_id"),
                              F.first("received_at").alias("received_at")))
    never = distinct_children.join(loads.select("ingest_seq").distinct(), "ingest_seq", "left_anti")
    known = orders_raw.select(F.col("order_id")).distinct().withColumn("_known", F.lit(True))
    loaded = loaded_orders.select("order_id").distinct().withColumn("_loaded", F.lit(True))
    return (never.join(known, "order_id", "left").join(loaded, "order_id", "left")
            .select(F.lit(feed).alias("feed"), "ingest_seq", "order_id", "received_at",
                    F.when(F.col("_known").isNull(), F.lit("orphan"))
                     .when(F.col("_loaded").isNull(), F.lit("order_not_loaded"))
                     .otherwise(F.lit("late")).alias("reason")))


def snapshot_counts(feeds: dict[str, DataFrame], runs: DataFrame) -> DataFrame:
    """Rows each full-refresh feed holds at each successful run (arrived by then).

    All feeds share one mapping of delivery batches to runs and one ordered
    pass per feed over (feed, run) counts, whose size is the number of feeds
    times the number of runs.
    """
    per_batch = None
    for name, feed in feeds.items():
        part = feed.groupBy("received_at").agg(F.count(F.lit(1)).alias("_n")).withColumn("feed", F.lit(name))
        per_batch = part if per_batch is None else per_batch.unionByName(part)
    eff = effective_runs(per_batch.select("received_at"), runs)
    per_run = (per_batch.join(eff, "received_at").filter(F.col("run_at").isNotNull())
               .groupBy("feed", "run_at").agg(F.sum("_n").alias("_n")))
    names = F.explode(F.array(*[F.lit(n) for n in feeds])).alias("feed")
    grid = runs.filter("ok").select("run_at", names)
    upto = Window.partitionBy("feed").orderBy("run_at").rowsBetween(Window.unboundedPreceding,
                                                                    Window.currentRow)
    return (grid.join(per_run, ["feed", "run_at"], "left")
            .withColumn("rows_loaded", F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(upto).cast("long"))
            .select("feed", "run_at", "rows_loaded"))


def log_rows(table: str | None, per_run: DataFrame, mark_col: str | None) -> DataFrame:
    """Successful load-log rows from per-run counts and marks.

    ``table`` names the table, or None when ``per_run`` has a ``feed`` column.
    """
    mark = F.col(mark_col) if mark_col else F.col("run_at")
    name = F.lit(table) if table else F.col("feed")
    return per_run.select(
        surrogate_key(name, F.col("run_at")).alias("id"),
        name.alias("table_name"), mark.alias("last_loaded_at"),
        F.col("rows_loaded").cast("long").alias("rows_loaded"), F.lit("success").alias("status"),
        F.col("run_at").alias("run_started_at"), F.lit(None).cast("string").alias("error_message"))


def failure_rows(tables: list[str], runs: DataFrame, message: str = "extract run failed") -> DataFrame:
    """Failed load-log rows of every table: 0 rows, the run time as mark, the error."""
    names = F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name")
    return runs.filter(~F.col("ok")).select("run_at", names).select(
        surrogate_key(F.col("table_name"), F.col("run_at")).alias("id"),
        "table_name", F.col("run_at").alias("last_loaded_at"),
        F.lit(0).cast("long").alias("rows_loaded"), F.lit("failed").alias("status"),
        F.col("run_at").alias("run_started_at"), F.lit(message).alias("error_message"))


def high_water_mark(spark: SparkSession, load_log: DataFrame, tables: list[str]) -> DataFrame:
    """Per table, the greatest mark of a successful load, else the epoch."""
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    marks = (load_log.filter(F.col("status") == "success").groupBy("table_name")
             .agg(F.max("last_loaded_at").alias("mark")))
    return (names.join(marks, "table_name", "left")
            .select("table_name", F.coalesce(F.col("mark"), _epoch()).alias("mark")))
