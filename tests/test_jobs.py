"""Whole jobs on the smallest delivery folder, checked against direct
computations."""

from starmart.plans import pipeline, warehouse


def test_refreshed_fact_equals_full_build(spark, small_dir):
    refreshed = pipeline.refresh_fact_months(spark, small_dir)
    built = warehouse.fact_orders(spark, small_dir).select(*refreshed.columns)
    assert refreshed.exceptAll(built).count() == 0
    assert built.exceptAll(refreshed).count() == 0
