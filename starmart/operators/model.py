"""The dimensional model: calendar, geography, product, seller and customer
dimensions, and the order-line fact.

Every builder is a pure function of DataFrames. Surrogate keys are hashes of
the natural key (see :mod:`starmart.functions.keys`), so a rebuild or a
re-merge of the same input gives identical rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.functions.numeric import date_key, month_key
from starmart.functions.parse import parse_int
from starmart.operators.cleaners import standardize_customers
from starmart.operators.dedup import keep_first
from starmart.operators.merge import CUSTOMER_DIM_COLUMNS

CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2020, 12, 31)
CALENDAR = CALENDAR_START, CALENDAR_END

FACT_COLUMNS = [
    "order_key", "order_id", "order_item_id", "customer_key", "product_key", "seller_key",
    "order_date_key", "delivery_date_key", "order_status", "price", "freight_value",
    "payment_value", "payment_type", "installments", "review_score", "delivery_days",
    "is_late", "order_month",
]


def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per calendar day, both ends included."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("full_date"))
            .select(
                date_key(F.col("full_date")).alias("date_key"),
                "full_date",
                F.dayofmonth("full_date").alias("day"),
                F.month("full_date").alias("month"),
                F.date_format("full_date", "MMMM").alias("month_name"),
                F.quarter("full_date").alias("quarter"),
                F.year("full_date").alias("year"),
                F.date_format("full_date", "EEEE").alias("day_of_week"),
                (F.weekday("full_date") >= 5).alias("is_weekend")))


def dim_geography(geolocation: DataFrame) -> DataFrame:
    """One row per postal prefix: modal city and state, mean coordinates.

    City and state are voted on raw text, each on its own, ties to the lowest
    value. Coordinates are cast strictly (a malformed one is an error) and
    averaged as decimals so the result does not depend on partitioning. The
    mode and mean aggregate partially on each map task, so a prefix holding a
    large share of the rows is reduced before the shuffle.
    """
    coord = "decimal(38,18)"
    g = geolocation.filter(F.col("geolocation_zip_code_prefix").isNotNull())
    return (g.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
            .agg(F.mode("geolocation_city", deterministic=True).alias("city"),
                 F.mode("geolocation_state", deterministic=True).alias("state"),
                 F.avg(F.col("geolocation_lat").cast(coord)).cast("double").alias("lat"),
                 F.avg(F.col("geolocation_lng").cast(coord)).cast("double").alias("lng"))
            .select(surrogate_key("zip_code_prefix").alias("geo_key"),
                    "zip_code_prefix", "city", "state", "lat", "lng"))


def dim_product(clean_products: DataFrame) -> DataFrame:
    return clean_products.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        F.col("product_category_name").alias("category_name"),
        "category_name_en",
        F.col("product_weight_g").alias("weight_g"),
        F.col("product_length_cm").alias("length_cm"),
        F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"))


def dim_seller(clean_sellers: DataFrame) -> DataFrame:
    return clean_sellers.select(
        surrogate_key("seller_id").alias("seller_key"), "seller_id", "seller_city", "seller_state")


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Type-2 customer history from every delivery batch, in arrival order.

    Equivalent to applying each batch (its own first-arrived record per
    customer, cleaned) with :func:`starmart.operators.merge.scd2_merge` on the
    batch's calendar date, starting from an empty dimension. Since the current
    version always carries the city and state of the customer's latest record,
    a version opens exactly where a record's (city, state) differs from the
    previous record's, so the whole history is two windows over each
    customer's per-batch records instead of one merge per batch. The first
    step reduces a customer to at most one row per batch, which bounds every
    window partition by the number of batches.
    """
    per_batch = standardize_customers(
        keep_first(raw_customers, ["customer_id", "received_at"], ["ingest_seq"]))
    by_time = Window.partitionBy("customer_id").orderBy("received_at")
    changes = (per_batch
               .withColumn("_prev_city", F.lag("customer_city").over(by_time))
               .withColumn("_prev_state", F.lag("customer_state").over(by_time))
               .withColumn("_first", F.row_number().over(by_time) == 1)
               .filter(F.col("_first")
                       | ~F.col("customer_city").eqNullSafe(F.col("_prev_city"))
                       | ~F.col("customer_state").eqNullSafe(F.col("_prev_state"))))
    versions = (changes
                .withColumn("version", F.row_number().over(by_time).cast("int"))
                .withColumn("valid_from", F.to_date("received_at"))
                .withColumn("valid_to", F.lead(F.to_date("received_at")).over(by_time)))
    return versions.select(
        surrogate_key("customer_id", "version").alias("customer_key"),
        "customer_id", "customer_city", "customer_state",
        F.col("customer_zip_code_prefix").alias("customer_zip_prefix"),
        "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "version").select(*CUSTOMER_DIM_COLUMNS)


def customer_snapshot_dim(clean_customers: DataFrame, as_of: date | str) -> DataFrame:
    """A one-version dimension from one cleaned snapshot, opened on ``as_of``."""
    return clean_customers.select(
        surrogate_key("customer_id", F.lit(1)).alias("customer_key"),
        "customer_id", "customer_city", "customer_state",
        F.col("customer_zip_code_prefix").alias("customer_zip_prefix"),
        F.lit(as_of).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.lit(1).alias("version"))


def payments_per_order(clean_payments: DataFrame) -> DataFrame:
    """Total paid per order, with type and installments of payment number 1."""
    first = F.when(parse_int("payment_sequential") == 1,
                   F.struct("payment_sequential", "payment_type", "payment_installments"))
    return (clean_payments.groupBy("order_id")
            .agg(F.sum("payment_value").cast("decimal(18,2)").alias("payment_value"),
                 F.min(first).alias("_first"))
            .select("order_id", "payment_value",
                    F.col("_first.payment_type").alias("payment_type"),
                    F.col("_first.payment_installments").alias("installments")))


def delivery_columns(purchase: Column, delivered: Column, estimated: Column) -> dict[str, Column]:
    """Date keys, delivery days and lateness, all on calendar dates."""
    p, d, e = F.to_date(purchase), F.to_date(delivered), F.to_date(estimated)
    return {
        "order_date_key": date_key(p),
        "delivery_date_key": date_key(d),
        "delivery_days": F.datediff(d, p),
        "is_late": d > e,
    }


def delivery_metrics(clean_orders: DataFrame) -> DataFrame:
    cols = delivery_columns(F.col("order_purchase_timestamp"),
                            F.col("order_delivered_customer_date"),
                            F.col("order_estimated_delivery_date"))
    return clean_orders.select("order_id", *[c.alias(n) for n, c in cols.items()])


def fact_lines(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
               customers: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """The fact's lines, plus the current customer version's id, city and state.

    ``orders``, ``items`` and ``reviews`` are clean tables, ``payments`` is
    :func:`payments_per_order`, and the dimensions are built tables. The order,
    line, payment and review joins share one ``order_id`` partitioning. The
    dimension lookups are left joins, so an unknown customer, product or
    seller gives a NULL key; adaptive execution broadcasts a dimension that is
    small at run time and splits a skewed (hot seller or product) partition.
    The current customer version is the highest version per customer, found
    with one grouped aggregate; its city and state ride along so that
    queries by customer location need no second join with the history.
    """
    lines = (orders.select("order_id", "customer_id", "order_status",
                           "order_purchase_timestamp", "order_delivered_customer_date",
                           "order_estimated_delivery_date")
             .join(items.select("order_id", "order_item_id", "product_id", "seller_id",
                                "price", "freight_value"), "order_id", "inner")
             .join(payments, "order_id", "left")
             .join(reviews.select("order_id", "review_score"), "order_id", "left"))
    current = (customers.groupBy("customer_id")
               .agg(F.max_by(F.struct("customer_key", "customer_city", "customer_state"), "version")
                    .alias("_current"))
               .select("customer_id", F.col("_current.customer_key").alias("customer_key"),
                       F.col("_current.customer_city").alias("customer_city"),
                       F.col("_current.customer_state").alias("customer_state")))
    lines = lines.join(current, "customer_id", "left")
    lines = lines.join(products.select("product_id", "product_key"), "product_id", "left")
    lines = lines.join(sellers.select("seller_id", "seller_key"), "seller_id", "left")
    metrics = delivery_columns(F.col("order_purchase_timestamp"),
                               F.col("order_delivered_customer_date"),
                               F.col("order_estimated_delivery_date"))
    return lines.select(
        surrogate_key("order_id", "order_item_id").alias("order_key"),
        "order_id", "order_item_id", "customer_key", "product_key", "seller_key",
        metrics["order_date_key"].alias("order_date_key"),
        metrics["delivery_date_key"].alias("delivery_date_key"),
        "order_status", "price", "freight_value", "payment_value", "payment_type",
        "installments", "review_score",
        metrics["delivery_days"].alias("delivery_days"),
        metrics["is_late"].alias("is_late"),
        month_key(F.col("order_purchase_timestamp")).alias("order_month"),
        F.when(F.col("customer_key").isNotNull(), F.col("customer_id")).alias("customer_id"),
        "customer_city", "customer_state")


def fact_orders(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                customers: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order line with dimension keys and order-level measures."""
    return fact_lines(orders, items, payments, reviews, customers, products, sellers).select(
        *FACT_COLUMNS)


@dataclass
class Star:
    """The warehouse tables, as DataFrames."""

    fact: DataFrame
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_seller: DataFrame
    dim_geography: DataFrame | None = None
    lines: DataFrame | None = None
    """The fact plus the current customer's id, city and state, when built
    together with the fact (see :func:`fact_lines`)."""

    def tables(self) -> dict[str, DataFrame]:
        out = {"dim_date": self.dim_date, "dim_customer": self.dim_customer,
               "dim_product": self.dim_product, "dim_seller": self.dim_seller,
               "fact_orders": self.fact}
        if self.dim_geography is not None:
            out["dim_geography"] = self.dim_geography
        return out
