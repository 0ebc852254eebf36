"""The datasets behind the sales dashboard.

:func:`sales_view` is the base view; :func:`filter_sales` applies the user's
filters, and the remaining functions aggregate its output. Everything stays a
lazy plan, so the filters reach the scans and only the small aggregates are
ever collected. Groupings drop NULL keys, and nothing is rounded here.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.analytics import calendar, is_live, revenue
from starmart.operators.model import Star

SALES_COLUMNS = [
    "order_id", "order_item_id", "price", "freight_value", "payment_value", "payment_type",
    "installments", "review_score", "delivery_days", "is_late", "order_status", "order_date",
    "year", "month", "month_name", "customer_state", "customer_city", "category_name_en",
    "revenue",
]


def sales_view(star: Star) -> DataFrame:
    cal = calendar(star).select(F.col("date_key").alias("order_date_key"),
                                F.col("full_date").alias("order_date"), "year", "month", "month_name")
    prod = star.dim_product.select("product_key", "category_name_en")
    if star.lines is not None:
        lines = star.lines
    else:
        cust = star.dim_customer.select("customer_key", "customer_state", "customer_city")
        lines = star.fact.join(cust, "customer_key", "left")
    return (lines.filter(is_live())
            .join(cal, "order_date_key")
            .join(prod, "product_key", "left")
            .withColumn("revenue", revenue())
            .select(*SALES_COLUMNS))


def filter_options(view: DataFrame) -> DataFrame:
    """Date range and sorted distinct states and categories of the whole view.

    ``collect_set`` de-duplicates on every map task before the final merge,
    and each list holds one entry per distinct state or category.
    """
    return view.agg(
        F.min("order_date").alias("min_date"),
        F.max("order_date").alias("max_date"),
        F.sort_array(F.collect_set("customer_state")).alias("states"),
        F.sort_array(F.collect_set("category_name_en")).alias("categories"))


def filter_sales(view: DataFrame, dates: tuple[date | None, date | None] | None = None,
                 states: list[str] | DataFrame | None = None,
                 categories: list[str] | None = None) -> DataFrame:
    """Keep rows in the inclusive date range, state list and category list.

    A range with a missing end, or an empty list, does not filter. ``states``
    may also be a small DataFrame with a ``customer_state`` column (such as
    :func:`top_states`); it is applied as a broadcast semi-join.
    """
    out = view
    if dates and dates[0] is not None and dates[1] is not None:
        start, end = dates
        out = out.filter(F.col("order_date").between(F.lit(start), F.lit(end)))
    if isinstance(states, DataFrame):
        out = (out.join(F.broadcast(states.select("customer_state")), "customer_state", "left_semi")
               .select(*view.columns))
    elif states:
        out = out.filter(F.col("customer_state").isin(list(states)))
    if categories:
        out = out.filter(F.col("category_name_en").isin(list(categories)))
    return out


def top_states(view: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` states with the most lines, ties by state: at most ``n`` rows."""
    return (view.filter(F.col("customer_state").isNotNull())
            .groupBy("customer_state").count()
            .orderBy(F.desc("count"), F.asc("customer_state")).limit(n))


def kpi_summary(sales: DataFrame) -> DataFrame:
    return sales.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg("review_score").alias("avg_review_score"))


def revenue_over_time(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(F.trunc("order_date", "month").alias("month_start"))
            .agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue"))
            .orderBy("month_start"))


def top_category_revenue(sales: DataFrame, n: int = 10) -> DataFrame:
    top = (sales.filter(F.col("category_name_en").isNotNull())
           .groupBy("category_name_en")
           .agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue"))
           .orderBy(F.desc("revenue"), F.asc("category_name_en")).limit(n))
    return top.orderBy(F.asc("revenue"), F.desc("category_name_en"))


def slowest_states(sales: DataFrame, n: int = 15) -> DataFrame:
    top = (sales.filter(F.col("delivery_days").isNotNull() & F.col("customer_state").isNotNull())
           .groupBy("customer_state")
           .agg(F.avg("delivery_days").alias("avg_delivery_days"))
           .orderBy(F.desc("avg_delivery_days"), F.asc("customer_state")).limit(n))
    return top.orderBy(F.asc("avg_delivery_days"), F.desc("customer_state"))


def late_rate_by_state(sales: DataFrame, n: int = 15) -> DataFrame:
    rate = F.lit(100.0) * F.count_if(F.col("is_late")) / F.count(F.lit(1))
    top = (sales.filter(F.col("is_late").isNotNull() & F.col("customer_state").isNotNull())
           .groupBy("customer_state").agg(rate.alias("late_pct"))
           .orderBy(F.desc("late_pct"), F.asc("customer_state")).limit(n))
    return top.orderBy(F.asc("late_pct"), F.desc("customer_state"))


def order_detail(sales: DataFrame) -> DataFrame:
    return (sales.select("order_id", "order_item_id", "order_date", "customer_state",
                         "category_name_en", "revenue", "delivery_days", "is_late", "review_score")
            .orderBy(F.desc("order_date")))
