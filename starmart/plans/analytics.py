"""Business-question and dashboard jobs over the warehouse built from a
delivery folder. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import analytics, dashboard
from starmart.plans.warehouse import build_warehouse

# The dashboard's default filter: the second half of 2017, the two busiest
# states, and every category.
DASHBOARD_DATES = (date(2017, 6, 1), date(2017, 12, 31))
DASHBOARD_TOP_STATES = 2


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live revenue per calendar month, in calendar order."""
    return analytics.monthly_revenue(build_warehouse(spark, data_dir).star)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the most live revenue, with line counts."""
    return analytics.top_categories(build_warehouse(spark, data_dir).star)


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery days and late share per (current) customer state."""
    return analytics.delivery_by_state(build_warehouse(spark, data_dir).star)


def delivery_by_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As delivery_by_state, with each customer's state on the purchase date."""
    wh = build_warehouse(spark, data_dir)
    as_of = analytics.fact_with_customer_as_of(wh.star.fact, wh.clean("orders"), wh.star.dim_customer)
    return analytics.delivery_by_state_as_of(wh.star, as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohort retention per customer account."""
    return analytics.cohort_retention(build_warehouse(spark, data_dir).star)


def cohort_retention_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohort retention per person (all accounts of one unique id)."""
    wh = build_warehouse(spark, data_dir)
    return analytics.cohort_retention_by_person(wh.star, wh.clean("customers"))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and mean installments per category and payment type."""
    return analytics.payment_mix(build_warehouse(spark, data_dir).star)


def review_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score of late versus on-time lines."""
    return analytics.review_by_delivery(build_warehouse(spark, data_dir).star)


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live lines, revenue, delivery days and late share per seller."""
    return analytics.seller_performance(build_warehouse(spark, data_dir).star)


# ---- dashboard -----------------------------------------------------------

def sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sales_view(build_warehouse(spark, data_dir).star)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_options(sales_view(spark, data_dir))


def filter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales view under the default dashboard filter."""
    view = sales_view(spark, data_dir)
    states = dashboard.top_states(view, DASHBOARD_TOP_STATES)
    return dashboard.filter_sales(view, DASHBOARD_DATES, states, [])


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_summary(filter_sales(spark, data_dir))


def revenue_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_over_time(filter_sales(spark, data_dir))


def top_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_category_revenue(filter_sales(spark, data_dir))


def slowest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.slowest_states(filter_sales(spark, data_dir))


def late_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.late_rate_by_state(filter_sales(spark, data_dir))


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.order_detail(filter_sales(spark, data_dir))
