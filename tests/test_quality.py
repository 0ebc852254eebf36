"""Each check passes on clean data and fails on a seeded fault."""

# All ids, cities, prices and times below are made up for the tests.

from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.operators import quality


def _fact(spark, rows):
    return spark.createDataFrame(rows, "order_id string, order_item_id string, customer_key long, "
                                       "order_date_key int, delivery_days int, payment_value double")


def _observed(report):
    return {r["check"]: (r["observed"], r["passed"]) for r in report.collect()}


def test_fact_checks(spark):
    good = _fact(spark, [("o1", "1", 1, 20180101, 3, 10.0), ("o2", "1", 2, 20180102, None, None)])
    bad = _fact(spark, [("o1", "1", None, 20180101, -1, 10.0), ("o1", "1", 2, None, 3, -5.0)])
    assert _observed(quality.check_row_count(good, 1, 2)) == {"fact_row_count": (2, True)}
    assert _observed(quality.check_row_count(good, 1, 1))["fact_row_count"] == (2, False)
    assert _observed(quality.check_row_count(good.limit(0)))["fact_row_count"] == (0, False)
    assert all(p for _, p in _observed(quality.check_not_null(good, ["order_id", "customer_key"])).values())
    assert _observed(quality.check_not_null(bad, ["customer_key", "order_date_key"])) == {
        "not_null:customer_key": (1, False), "not_null:order_date_key": (1, False)}
    assert _observed(quality.check_unique(bad, ["order_id", "order_item_id"])) == {
        "unique:order_id+order_item_id": (1, False)}
    assert _observed(quality.check_non_negative(bad, ["delivery_days", "payment_value"])) == {
        "non_negative:delivery_days": (1, False), "non_negative:payment_value": (1, False)}
    assert all(p for _, p in _observed(quality.check_non_negative(good, ["delivery_days"])).values())


def test_foreign_key_and_one_current(spark):
    fact = _fact(spark, [("o1", "1", 1, 1, 1, 1.0), ("o2", "1", 9, 1, 1, 1.0), ("o3", "1", None, 1, 1, 1.0)])
    dim = spark.createDataFrame([(1, "a", True), (2, "b", True), (3, "b", True), (4, "c", False)],
                                "customer_key long, customer_id string, is_current boolean")
    assert _observed(quality.check_foreign_key(fact, {"customer_key": dim})) == {"fk:customer_key": (1, False)}
    assert _observed(quality.check_one_current(dim)) == {"one_current:customer_id": (2, False)}


def test_gate_fails_when_any_check_fails(spark):
    good = _fact(spark, [("o1", "1", 1, 20180101, 3, 10.0)])
    report = quality.gate_report([quality.check_row_count(good), quality.check_unique(good, ["order_id"])])
    assert all(r["gate_passed"] for r in report.collect())
    quality.enforce(report)
    bad = quality.gate_report([quality.check_row_count(good, 2, 3), quality.check_unique(good, ["order_id"])])
    assert not any(r["gate_passed"] for r in bad.collect())
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce(bad)
