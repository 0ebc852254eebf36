"""Plan shape: built-in expressions only, pruned scans, partial aggregation
before shuffles, and no work for dimensions a query does not read."""

import pytest

from starmart.plans import analytics, cleaning, quality, warehouse


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_reads_only_orders_and_lines(spark, small_dir):
    plan = _physical(analytics.monthly_revenue(spark, small_dir))
    assert "raw_orders" in plan and "raw_order_items" in plan
    for unused in ["raw_customers", "raw_products", "raw_sellers", "raw_order_payments"]:
        assert unused not in plan


def test_dedup_aggregates_before_the_shuffle(spark, small_dir):
    plan = _physical(cleaning.clean_orders(spark, small_dir))
    assert "partial_min_by" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _physical(analytics.monthly_revenue(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "raw_orders.parquet" in line][0]
    assert "order_approved_at" not in scan and "order_status" in scan
