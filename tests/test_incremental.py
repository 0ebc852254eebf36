"""The set-wise replay of daily extract runs equals running them one by one."""

# All ids, cities, prices and times below are made up for the tests.

from datetime import datetime

from pyspark.sql import functions as F

from conftest import feed_frame
from starmart.operators import incremental as inc

B = [datetime(2018, 1, d, 3) for d in (1, 2, 3, 13, 14)]


def _orders(spark):
    rows = [
        ("o1", "c", "delivered", "2018-01-01 10:00:00", None, None, None, None, B[0], 1),
        ("o2", "c", "delivered", "2017-12-31 09:00:00", None, None, None, None, B[0], 2),
        ("o3", "c", "delivered", "2017-12-30 09:00:00", None, None, None, None, B[1], 3),  # late
        ("o4", "c", "delivered", "junk", None, None, None, None, B[1], 4),                 # unparseable
        ("o5", "c", "delivered", "2018-01-02 08:00:00", None, None, None, None, B[2], 5),
        ("o5", "c", "delivered", "2018-01-02 08:00:00", None, None, None, None, B[2], 5),  # copy
        ("o6", "c", "delivered", "2018-01-02 08:00:00", None, None, None, None, B[3], 6),  # equal to mark
        ("o7", "c", "delivered", "2018-01-12 08:00:00", None, None, None, None, B[3], 7),
        ("o8", "c", "delivered", "2018-01-13 08:00:00", None, None, None, None, B[4], 8),
    ]
    return feed_frame(spark, "orders", rows)


def _brute_force(rows, runs):
    """Replay runs one at a time, as the daily job does."""
    from starmart.functions.parse import parse_timestamp
    mark, loaded, marks = datetime(1970, 1, 1), [], {}
    for run_at, ok in runs:
        if not ok:
            continue
        visible = [r for r in rows if r["received_at"] <= run_at and r["ingest_seq"] not in
                   {x[1] for x in loaded}]
        kept = [r for r in visible if r["ts"] is not None and r["ts"] > mark]
        loaded += [(run_at, r["ingest_seq"]) for r in kept]
        if kept:
            mark = max(r["ts"] for r in kept)
        marks[run_at] = mark
    return sorted(loaded), marks


def _check(spark, runs_list):
    from starmart.functions.parse import parse_timestamp
    orders = _orders(spark)
    rows = orders.withColumn("ts", parse_timestamp("order_purchase_timestamp")).collect()
    runs = spark.createDataFrame(runs_list, "run_at timestamp_ntz, ok boolean")
    records, marks = inc.replay_timestamp_feed(orders, "order_purchase_timestamp", runs)
    got = sorted((r["run_at"], r["ingest_seq"]) for r in records.filter("loaded").collect())
    want, want_marks = _brute_force(rows, runs_list)
    assert got == want
    assert {r["run_at"]: r["mark_after"] for r in marks.collect()} == want_marks
    return records


def test_replay_matches_run_by_run(spark):
    records = _check(spark, [(b, True) for b in B])
    late = {r["order_id"]: r["reason"] for r in inc.late_records(records).collect()}
    assert late == {"o3": "late", "o4": "unparseable", "o6": "late"}


def test_replay_with_a_failed_run(spark):
    _check(spark, [(b, b.day != 13) for b in B])


def test_high_water_mark_ignores_failures(spark):
    log = spark.createDataFrame(
        [("orders", datetime(2018, 1, 2), "success"), ("orders", datetime(2018, 1, 9), "failed")],
        "table_name string, last_loaded_at timestamp_ntz, status string")
    got = {r["table_name"]: r["mark"] for r in inc.high_water_mark(spark, log, ["orders", "x"]).collect()}
    assert got == {"orders": datetime(2018, 1, 2), "x": datetime(1970, 1, 1)}
