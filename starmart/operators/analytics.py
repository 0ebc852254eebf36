"""Business questions over the star schema.

"Revenue" is ``price + freight_value``. A "live" line has a status other than
'canceled' or 'unavailable' (a NULL status is not live). Counts are of order
lines; order-level values repeat on each line and weigh once per line.
Rounded figures are computed from integer sums and counts (see
:func:`starmart.functions.numeric.round_ratio`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import round_ratio
from starmart.operators.model import Star

DEAD_STATUSES = ["canceled", "unavailable"]


def is_live(status: str = "order_status") -> Column:
    return F.col(status).isNotNull() & ~F.col(status).isin(DEAD_STATUSES)


def revenue() -> Column:
    return (F.col("price") + F.col("freight_value")).cast("decimal(18,2)")


def money_sum(col: Column) -> Column:
    return F.sum(col).cast("decimal(18,2)")


def calendar(star: Star) -> DataFrame:
    """The calendar, broadcast: its size is fixed by its date range, not the data."""
    return F.broadcast(star.dim_date)


def monthly_revenue(star: Star) -> DataFrame:
    lines = star.fact.filter(is_live()).select("order_date_key", revenue().alias("revenue"))
    cal = calendar(star).select(F.col("date_key").alias("order_date_key"), "year", "month", "month_name")
    return (lines.join(cal, "order_date_key")
            .groupBy("year", "month", "month_name")
            .agg(money_sum(F.col("revenue")).alias("revenue"))
            .orderBy("year", "month"))


def _category(star: Star, lines: DataFrame) -> DataFrame:
    prod = star.dim_product.select("product_key", "category_name_en")
    return (lines.join(prod, "product_key")
            .withColumn("category", F.coalesce(F.col("category_name_en"), F.lit("unknown"))))


def top_categories(star: Star, n: int = 10) -> DataFrame:
    lines = star.fact.filter(is_live()).select("product_key", revenue().alias("revenue"))
    return (_category(star, lines).groupBy("category")
            .agg(money_sum(F.col("revenue")).alias("revenue"),
                 F.count(F.lit(1)).alias("line_items"))
            .orderBy(F.desc("revenue"), F.asc("category"))
            .limit(n))


def _delivery_stats(lines: DataFrame, group: str) -> DataFrame:
    late = F.count_if(F.col("is_late"))
    known = F.count("is_late")
    return (lines.groupBy(group)
            .agg(F.sum("delivery_days").alias("_days"), F.count("delivery_days").alias("_n"),
                 late.alias("_late"), known.alias("_known"))
            .select(group,
                    round_ratio(F.col("_days"), F.col("_n"), 1).alias("avg_delivery_days"),
                    round_ratio(F.col("_late") * 100, F.col("_known"), 1).alias("pct_late_deliveries"),
                    F.col("_n").alias("delivered_orders"))
            .orderBy(F.desc_nulls_first("pct_late_deliveries"), F.asc(group)))


def with_customer(star: Star, cols: list[str]) -> DataFrame:
    """Fact lines inner-joined to their customer version, with ``cols`` of it.

    Uses the customer columns carried by ``star.lines`` when present, and
    joins the dimension on ``customer_key`` otherwise.
    """
    if star.lines is not None:
        return star.lines.filter(F.col("customer_key").isNotNull())
    cust = star.dim_customer.select("customer_key", *cols)
    return star.fact.join(cust, "customer_key")


def delivery_by_state(star: Star) -> DataFrame:
    lines = with_customer(star, ["customer_state"]).filter(F.col("delivery_days").isNotNull())
    return _delivery_stats(lines.select("customer_state", "delivery_days", "is_late"), "customer_state")


def delivery_by_state_as_of(star: Star, lines_as_of: DataFrame) -> DataFrame:
    """As :func:`delivery_by_state`, with each line's state on its purchase date.

    ``lines_as_of`` is :func:`fact_with_customer_as_of` output.
    """
    facts = star.fact.filter(F.col("delivery_days").isNotNull()).select(
        "order_id", "order_item_id", "delivery_days", "is_late")
    states = lines_as_of.filter(F.col("customer_key").isNotNull()).select(
        "order_id", "order_item_id", "customer_state")
    return _delivery_stats(facts.join(states, ["order_id", "order_item_id"]), "customer_state")


def _retention(activity: DataFrame, identity: str) -> DataFrame:
    """Cohort retention from distinct (identity, month) activity rows.

    Each identity's rows are at most one per calendar month, so the window
    over an identity is bounded by the number of months.
    """
    by_id = Window.partitionBy(identity)
    rows = (activity.withColumn("cohort_month", F.min("month").over(by_id))
            .withColumn("month_offset",
                        ((F.year("month") - F.year("cohort_month")) * 12
                         + F.month("month") - F.month("cohort_month")).cast("int")))
    counts = rows.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    by_cohort = Window.partitionBy("cohort_month")
    cohort_size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(by_cohort)
    return (counts.withColumn("cohort_customers", cohort_size)
            .withColumn("retention_pct",
                        round_ratio(F.col("active_customers") * 100, F.col("cohort_customers"), 1))
            .select("cohort_month", "month_offset", "active_customers", "cohort_customers",
                    "retention_pct")
            .orderBy("cohort_month", "month_offset"))


def _line_months(star: Star) -> DataFrame:
    """Lines with a customer version: customer id and calendar month."""
    cal = calendar(star).select(F.col("date_key").alias("order_date_key"),
                                F.trunc("full_date", "month").alias("month"))
    lines = with_customer(star, ["customer_id"]).select("customer_id", "order_date_key")
    return lines.join(cal, "order_date_key")


def cohort_retention(star: Star) -> DataFrame:
    activity = _line_months(star).select("customer_id", "month").distinct()
    return _retention(activity, "customer_id")


def cohort_retention_by_person(star: Star, clean_customers: DataFrame) -> DataFrame:
    """Cohorts per person (``customer_unique_id``) across all their accounts."""
    person = clean_customers.select("customer_id", "customer_unique_id")
    activity = (_line_months(star).join(person, "customer_id")
                .select("customer_unique_id", "month").distinct())
    return _retention(activity, "customer_unique_id")


def payment_mix(star: Star) -> DataFrame:
    lines = star.fact.filter(F.col("payment_type").isNotNull()).select(
        "product_key", "payment_type", "installments")
    return (_category(star, lines).groupBy("category", "payment_type")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("installments").alias("_inst"), F.count("installments").alias("_n"))
            .select("category", "payment_type", "orders",
                    round_ratio(F.col("_inst"), F.col("_n"), 1).alias("avg_installments"))
            .orderBy(F.asc("category"), F.desc("orders"), F.asc("payment_type")))


def review_by_delivery(star: Star) -> DataFrame:
    lines = star.fact.filter(F.col("is_late").isNotNull() & F.col("review_score").isNotNull())
    outcome = F.when(F.col("is_late"), F.lit("late")).otherwise(F.lit("on_time"))
    return (lines.groupBy(outcome.alias("delivery_outcome"))
            .agg(F.sum("review_score").alias("_s"), F.count(F.lit(1)).alias("orders"))
            .select("delivery_outcome",
                    round_ratio(F.col("_s"), F.col("orders"), 2).alias("avg_review_score"),
                    "orders")
            .orderBy("delivery_outcome"))


def seller_performance(star: Star) -> DataFrame:
    """Per seller: live lines, revenue, mean delivery days and late share.

    Grouping aggregates partially on every map task, so a seller holding a
    large share of the lines is pre-reduced before the shuffle.
    """
    lines = star.fact.filter(is_live() & F.col("seller_key").isNotNull()).select(
        "seller_key", revenue().alias("revenue"), "delivery_days", "is_late")
    per_seller = lines.groupBy("seller_key").agg(
        F.count(F.lit(1)).alias("line_items"), money_sum(F.col("revenue")).alias("revenue"),
        F.sum("delivery_days").alias("_days"), F.count("delivery_days").alias("_n"),
        F.count_if(F.col("is_late")).alias("_late"), F.count("is_late").alias("_known"))
    sellers = star.dim_seller.select("seller_key", "seller_id", "seller_state")
    return (per_seller.join(sellers, "seller_key")
            .select("seller_id", "seller_state", "line_items", "revenue",
                    round_ratio(F.col("_days"), F.col("_n"), 1).alias("avg_delivery_days"),
                    round_ratio(F.col("_late") * 100, F.col("_known"), 1).alias("pct_late_deliveries"))
            .orderBy(F.desc("revenue"), F.asc("seller_id")))


def fact_with_customer_as_of(fact: DataFrame, orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each fact line with the customer version valid on its purchase date."""
    from starmart.operators.merge import lookup_key_as_of

    purchase = orders.select("order_id", "customer_id",
                             F.to_date("order_purchase_timestamp").alias("_purchase_date"))
    dim = dim_customer.select("customer_id", "customer_key", "customer_city", "customer_state",
                              "valid_from", "valid_to", "version")
    resolved = lookup_key_as_of(purchase, dim, "_purchase_date",
                                extra=("customer_key", "customer_city", "customer_state", "version"))
    return (fact.select("order_id", "order_item_id")
            .join(resolved, "order_id", "left")
            .select("order_id", "order_item_id",
                    F.col("version").alias("customer_version"),
                    "customer_key", "customer_city", "customer_state"))
