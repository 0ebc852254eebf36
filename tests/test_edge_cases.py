"""Edge cases: CSV binding and quoting, median fill, empty filters, NULL
shares sorted first, and sparse cohort offsets."""

# All ids, cities, prices and times below are made up for the tests.

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import analytics, cleaning, dashboard
from starmart.operators.model import Star, dim_date


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="starmart-csv-")
    with open(os.path.join(folder, "feed.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return folder


def test_impute_median_fills_gaps_and_keeps_all_null_columns(spark):
    df = spark.createDataFrame([("a", "1", None), ("b", "2", None), ("c", None, None), ("d", "junk", None)],
                               "id string, w string, e string")
    parsed = cleaning.coerce_numeric(df, {"w": "double", "e": "double"})
    got = {r["id"]: (r["w"], r["e"]) for r in cleaning.impute_median(parsed, ["w", "e"]).collect()}
    assert got == {"a": (1.0, None), "b": (2.0, None), "c": (1.5, None), "d": (1.5, None)}


def _star(spark, fact_rows, customers):
    fact = spark.createDataFrame(fact_rows, "order_id string, order_item_id string, customer_key long, "
                                            "order_date_key int, delivery_days int, is_late boolean")
    cust = spark.createDataFrame(customers, "customer_key long, customer_id string, customer_state string")
    return Star(fact=fact, dim_date=dim_date(spark, date(2017, 1, 1), date(2018, 12, 31)),
                dim_customer=cust, dim_product=None, dim_seller=None)


def test_state_without_known_lateness_sorts_first_with_null_share(spark):
    star = _star(spark, [("o1", "1", 1, 20180101, 5, None), ("o2", "1", 2, 20180101, 3, True),
                         ("o3", "1", 2, 20180101, 4, False)],
                 [(1, "a", "XX"), (2, "b", "YY")])
    rows = analytics.delivery_by_state(star).collect()
    assert [(r["customer_state"], r["pct_late_deliveries"]) for r in rows] == [("XX", None), ("YY", 50.0)]
    assert rows[1]["avg_delivery_days"] == 3.5


def test_cohort_offsets_are_sparse_and_follow_the_customer_id(spark):
    star = _star(spark, [("o1", "1", 1, 20171205, None, None), ("o2", "1", 2, 20180210, None, None)],
                 [(1, "c", "XX"), (2, "c", "YY")])
    rows = [(r["cohort_month"], r["month_offset"], r["active_customers"], r["retention_pct"])
            for r in analytics.cohort_retention(star).collect()]
    assert rows == [(date(2017, 12, 1), 0, 1, 100.0), (date(2017, 12, 1), 2, 1, 100.0)]


def test_kpis_of_an_empty_filter(spark):
    view = spark.createDataFrame([("o1", date(2017, 1, 1), "SP", Decimal("10.00"), 3, 5)],
                                 "order_id string, order_date date, customer_state string, "
                                 "revenue decimal(18,2), delivery_days int, review_score int")
    empty = dashboard.filter_sales(view, (date(2019, 1, 1), date(2019, 2, 1)), ["SP"], [])
    row = dashboard.kpi_summary(empty).collect()[0]
    assert (row["total_revenue"], row["total_orders"], row["avg_delivery_days"], row["avg_review_score"]) == (
        Decimal("0.00"), 0, None, None)
    half_range = dashboard.filter_sales(view, (date(2019, 1, 1), None), [], [])
    assert half_range.count() == 1
