"""End-to-end runs on the smallest delivery folder."""

import tempfile
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import counted
from starmart.operators import analytics
from starmart.operators.model import FACT_COLUMNS
from starmart.operators.quality import QualityGateFailed
from starmart.plans import cleaning, pipeline, quality, warehouse
from starmart.session import saved_table, scratch_path
from starmart.sources import store
from starmart.sources.feeds import FEED_FILES


def _snapshot(wh):
    return {t: sorted(map(tuple, wh.tables.read(t).collect())) for t in pipeline.WAREHOUSE_TABLES}


def test_end_to_end_publishes_and_rerun_changes_nothing(spark, small_dir):
    root = tempfile.mkdtemp(prefix="starmart-e2e-")
    wh = pipeline.Warehouse(spark, root)
    run_at = pipeline._run_time(spark, small_dir)
    report = wh.run_end_to_end(small_dir, run_at)
    assert all(r["gate_passed"] for r in report.collect())
    first = _snapshot(wh)
    fact = wh.tables.read("fact_orders").drop("order_key")
    built = warehouse.fact_orders(spark, small_dir).drop("order_key", "customer_key")
    assert fact.drop("customer_key").exceptAll(built).count() == 0
    wh2 = pipeline.Warehouse(spark, root)
    wh2.run_end_to_end(small_dir, run_at)
    assert _snapshot(wh2) == first
    counts = {r["table_name"]: r["rows_loaded"] for r in wh2.load_log()
              .filter(F.col("status") == "success").groupBy("table_name", "run_started_at")
              .agg(F.max("rows_loaded").alias("rows_loaded")).collect()}
    assert counts["orders"] > 0


def test_failed_gate_keeps_published_warehouse(spark, small_dir):
    root = tempfile.mkdtemp(prefix="starmart-gate-")
    wh = pipeline.Warehouse(spark, root)
    run_at = pipeline._run_time(spark, small_dir)
    wh.run_end_to_end(small_dir, run_at)
    before = wh.tables.published()
    with pytest.raises(QualityGateFailed):
        wh.run_end_to_end(small_dir, run_at, max_rows=1)
    after = wh.tables.published()
    assert {t: after[t] for t in pipeline.WAREHOUSE_TABLES} == {t: before[t] for t in pipeline.WAREHOUSE_TABLES}
    gate = wh.tables.read("quality_report").filter("check = 'fact_row_count'").collect()[0]
    assert not gate["passed"]


def test_refresh_rewrites_only_changed_months(spark, small_dir):
    root = tempfile.mkdtemp(prefix="starmart-months-")
    wh = pipeline.Warehouse(spark, root)
    fact = warehouse.fact_orders(spark, small_dir).select(*pipeline.FACT_COLUMNS)
    wh.tables.publish({"fact_orders": pipeline._write_fact(wh, fact)})
    before = wh.tables.published()["fact_orders"]
    assert wh.refresh_fact_months(fact) == []
    month = sorted(before)[len(before) // 2]
    changed = fact.withColumn("review_score", F.when(F.col("order_month") == int(month), F.lit(0))
                              .otherwise(F.col("review_score")))
    assert wh.refresh_fact_months(changed) == [int(month)]
    after = wh.tables.published()["fact_orders"]
    assert {m: p for m, p in after.items() if m != month} == {m: p for m, p in before.items() if m != month}
    assert after[month] != before[month]
    assert wh.tables.read("fact_orders").exceptAll(changed.select(*wh.tables.read("fact_orders").columns)).count() == 0


def test_refresh_computes_new_lines_once(spark, small_dir):
    wh = pipeline.Warehouse(spark, scratch_path(spark, "refresh"))
    fact = saved_table(warehouse.build_warehouse(spark, small_dir).star.fact.select(*FACT_COLUMNS), "lines")
    wh.tables.publish({"fact_orders": pipeline._write_fact(wh, fact)})
    changed, computed = counted(spark, fact.withColumn("installments", F.col("installments") + 1))
    assert wh.refresh_fact_months(changed)
    assert wh.tables.read("fact_orders").select(*FACT_COLUMNS).exceptAll(
        fact.withColumn("installments", F.col("installments") + 1)).isEmpty()
    assert computed.value == fact.count()


def test_staging_a_batch_twice_adds_nothing(spark, small_dir):
    tables = store.TableStore(spark, tempfile.mkdtemp(prefix="starmart-stage-"))
    orders = warehouse.build_warehouse(spark, small_dir).feeds["orders"]
    store.stage_batches(tables, "orders", orders)
    newest = orders.agg(F.max("received_at")).first()[0]
    staged = store.stage_batches(tables, "orders", orders.filter(F.col("received_at") == F.lit(newest)))
    assert staged.count() == orders.count()


def test_extract_run_without_new_deliveries_stages_nothing(spark, small_dir):
    wh = pipeline.Warehouse(spark, tempfile.mkdtemp(prefix="starmart-retry-"))
    run_at = pipeline._run_time(spark, small_dir)
    first = {r["table_name"]: r["rows_loaded"] for r in wh.run_extract(small_dir, run_at).collect()}
    assert wh.staged("orders").count() == first["orders"]
    again = {r["table_name"]: r["rows_loaded"] for r in wh.run_extract(small_dir, run_at).collect()}
    assert again["orders"] == 0 and again["customers"] == first["customers"]
    assert wh.staged("orders").count() == first["orders"]
    assert wh.staged("order_items").count() == first["order_items"]


def _deliver(spark, source, target, until=None, file_format="parquet", shift_years=0):
    """Copy the feeds of a delivery folder, up to a batch, and maybe with later purchases."""
    for feed, name in FEED_FILES.items():
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if until:
            rows = rows.filter(F.col("received_at") < F.lit(until).cast("timestamp_ntz"))
        if feed == "orders" and shift_years:
            rows = rows.withColumn("order_purchase_timestamp", F.regexp_replace(
                "order_purchase_timestamp", "^201", f"20{1 + shift_years // 10}"))
        writer = rows.write.mode("overwrite")
        if file_format == "csv":
            writer.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{target}/{name}.csv")
        else:
            writer.parquet(f"{target}/{name}.parquet")


def test_later_run_with_the_same_time_keeps_earlier_rows(spark, small_dir, tmp_path):
    data = str(tmp_path / "data")
    wh = pipeline.Warehouse(spark, str(tmp_path / "wh"))
    run_at = pipeline._run_time(spark, small_dir)
    _deliver(spark, small_dir, data, until="2018-01-01")
    first = {r["table_name"]: r["rows_loaded"] for r in wh.run_extract(data, run_at).collect()}
    _deliver(spark, small_dir, data)
    second = {r["table_name"]: r["rows_loaded"] for r in wh.run_extract(data, run_at).collect()}
    assert first["orders"] and second["orders"]
    for feed in ("orders", "order_reviews", "order_items", "order_payments"):
        assert wh.staged(feed).count() == first[feed] + second[feed]
    ids = [r["id"] for r in wh.load_log().collect()]
    assert len(ids) == len(set(ids)) == 18


def test_empty_feed_and_csv_feeds(spark, small_dir, tmp_path):
    data, run_at = str(tmp_path / "data"), pipeline._run_time(spark, small_dir)
    _deliver(spark, small_dir, data)
    _deliver(spark, small_dir, data, file_format="csv")
    staged = []
    for file_format in ("parquet", "csv"):
        wh = pipeline.Warehouse(spark, str(tmp_path / file_format))
        wh.run_extract(data, run_at, file_format)
        staged.append({f: sorted(map(repr, wh.staged(f).collect())) for f in ("orders", "order_reviews", "customers")})
    assert staged[0] == staged[1]
    payments = spark.read.parquet(f"{small_dir}/raw_order_payments.parquet")
    payments.limit(0).write.mode("overwrite").parquet(f"{data}/raw_order_payments.parquet")
    wh = pipeline.Warehouse(spark, str(tmp_path / "none"))
    wh.run_extract(data, run_at)
    assert wh.staged("order_payments").count() == 0 and wh.staged("orders").count() > 0


def test_new_files_and_a_later_calendar_reach_the_reports(spark, small_dir, tmp_path):
    data = str(tmp_path)
    _deliver(spark, small_dir, data, until="2018-01-01")
    before = cleaning.drop_missing(spark, data).count()
    _deliver(spark, small_dir, data, shift_years=10)
    assert cleaning.drop_missing(spark, data).count() > before
    assert analytics.monthly_revenue(warehouse.build_warehouse(spark, data).star).count() == 0
    wide = warehouse.build_warehouse(spark, data, calendar=(date(2020, 1, 1), date(2030, 12, 31)))
    assert {r["year"] for r in analytics.monthly_revenue(wide.star).collect()} >= {2027, 2028}


def test_one_table_loads_alone_and_totals_are_logged(spark, small_dir, tmp_path, caplog):
    wh = pipeline.Warehouse(spark, str(tmp_path))
    wh.run_extract(small_dir, pipeline._run_time(spark, small_dir))
    with caplog.at_level("INFO", "starmart.plans.pipeline"):
        wh.run_clean()
    assert "rows in" in caplog.text
    sizes, _ = wh.run_load(tables=["dim_seller"])
    assert [r["table_name"] for r in sizes.collect()] == ["dim_seller"]
    assert wh.tables.has("dim_seller") and not wh.tables.has("fact_orders")
    sellers = wh.tables.read("dim_seller")
    assert sellers.count() == wh.tables.read("clean/sellers").select("seller_id").distinct().count()


def test_gate_writes_its_report_before_it_fails(spark, small_dir, tmp_path):
    with pytest.raises(QualityGateFailed):
        quality.quality_gate(spark, small_dir, max_rows=1, report_path=f"{tmp_path}/report")
    report = spark.read.parquet(f"{tmp_path}/report")
    assert [r["check"] for r in report.filter("not passed").collect()] == ["fact_row_count"]


def test_a_month_is_written_by_several_tasks(spark, small_dir, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(200_000, numPartitions=8).selectExpr("201801 AS order_month", "uuid() AS line")
    spark.conf.set(size, "256k")
    try:
        parts = pipeline._write_fact(pipeline.Warehouse(spark, str(tmp_path)), rows)
    finally:
        spark.conf.unset(size)
    assert len(list(Path(parts["201801"]).glob("part-*"))) > 1


def test_fact_loaded_alone_takes_keys_of_stored_dimensions(spark, small_dir):
    rows = pipeline.load_fact(spark, small_dir).collect()
    whole = warehouse.build_warehouse(spark, small_dir)
    values = [c for c in FACT_COLUMNS if c not in ("order_key", "customer_key", "product_key", "seller_key")]
    assert sorted(str([r[c] for c in values]) for r in rows) == sorted(
        str([r[c] for c in values]) for r in whole.star.fact.collect())
    orders = {r.order_id: r.customer_id for r in whole.clean("orders").collect()}
    for party in ("customer", "product", "seller"):
        known = [r for r in rows if r[f"{party}_key"] is not None]
        assert 0 < len(known) < len(rows) or party == "seller"
        assert all(r[f"{party}_id"] is not None for r in known)  # no key without a stored row
        assert all(r[f"{party}_id"] is None for r in rows if r[f"{party}_key"] is None)
    assert all(r.customer_id in (None, orders[r.order_id]) for r in rows)
