"""Cleaning jobs: the seven clean tables, their reports, and the cleaning
primitives applied to the delivered feeds. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import cleaning
from starmart.operators.cleaners import ORDER_TIMES, PRODUCT_MEASURES
from starmart.operators.dedup import distinct_records, keep_first, keep_last
from starmart.operators.quarantine import rejected_records
from starmart.plans.warehouse import build_warehouse
from starmart.session import scratch_path
from starmart.sources.feeds import feed_path, feed_schema
from starmart.sources.store import TableStore

CLEAN_ORDER = ["customers", "products", "sellers", "orders", "order_items",
               "order_payments", "order_reviews"]


def _clean(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return build_warehouse(spark, data_dir).clean(table)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "customers")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "products")


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "sellers")


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "orders")


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "order_items")


def clean_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "order_payments")


def clean_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "order_reviews")


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaning report row per cleaned table."""
    wh = build_warehouse(spark, data_dir)
    out = None
    for table in CLEAN_ORDER:
        rep = wh.cleaned[table].report
        out = rep if out is None else out.unionByName(rep)
    return out


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven cleaner reports plus a total row."""
    return cleaning.with_total(reports(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str, tables: TableStore) -> None:
    """Store every record that cleaning discards, as delivered, in ``quarantine/<table>``."""
    wh = build_warehouse(spark, data_dir)
    written = {}
    for table in CLEAN_ORDER:
        rejected = rejected_records(wh.cleaned[table])
        delivered = keep_first(spark.read.schema(feed_schema(table)).parquet(feed_path(data_dir, table)), ["ingest_seq"], ["received_at"])
        written[f"quarantine/{table}"] = tables.write(f"quarantine/{table}", rejected.join(delivered, "ingest_seq"))
    tables.publish(written)


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that cleaning discards, and list them with the reason."""
    tables = TableStore(spark, scratch_path(spark, "quarantine"))
    quarantine(spark, data_dir, tables)
    return reduce(DataFrame.unionByName, (tables.read(f"quarantine/{t}").select(
        "table", "ingest_seq", "reason", "copies", "key_lost") for t in CLEAN_ORDER))


# ---- primitives on the delivered feeds -----------------------------------

def _feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return build_warehouse(spark, data_dir).feeds[feed]


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-arrived record of each order id."""
    return keep_first(_feed(spark, data_dir, "orders"), ["order_id"]).drop("received_at")


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arrived review of each order id."""
    last = keep_last(_feed(spark, data_dir, "order_reviews"), ["order_id"]).drop("received_at")
    return last.select("order_id", *(c for c in last.columns if c != "order_id"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer city, state and zip stripped; city lower-, state upper-cased."""
    records = distinct_records(_feed(spark, data_dir, "customers"))
    return (cleaning.normalize_text(records, {"customer_city": "lower", "customer_state": "upper",
                                              "customer_zip_code_prefix": "keep"})
            .select("ingest_seq", "customer_id", "customer_zip_code_prefix", "customer_city",
                    "customer_state"))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing customer cities and states replaced by their defaults."""
    records = distinct_records(_feed(spark, data_dir, "customers"))
    return (cleaning.fill_defaults(records, {"customer_city": "unknown", "customer_state": "UNKNOWN"})
            .select("ingest_seq", "customer_id", "customer_city", "customer_state"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line price and freight parsed to money; malformed text becomes NULL."""
    records = distinct_records(_feed(spark, data_dir, "order_items"))
    return (cleaning.coerce_numeric(records, {"price": "money", "freight_value": "money"})
            .select("ingest_seq", "order_id", "order_item_id", "price", "freight_value"))


_TIME_NAMES = dict(zip(ORDER_TIMES, ["purchase_ts", "approved_ts", "carrier_ts", "delivered_ts",
                                     "estimated_ts"]))


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five order lifecycle times parsed row by row."""
    records = distinct_records(_feed(spark, data_dir, "orders"))
    parsed = cleaning.coerce_timestamps(records, ORDER_TIMES)
    return parsed.select("ingest_seq", "order_id",
                         *[F.col(c).alias(n) for c, n in _TIME_NAMES.items()])


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records (repeats kept) whose purchase time parses."""
    orders = _feed(spark, data_dir, "orders")
    parsed = cleaning.coerce_timestamps(orders, ["order_purchase_timestamp"]).select(
        "ingest_seq", "order_id", F.col("order_purchase_timestamp").alias("purchase_ts"))
    return cleaning.drop_missing(parsed, ["purchase_ts"])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product weight and sizes with gaps filled by each column's exact median."""
    first = keep_first(_feed(spark, data_dir, "products"), ["product_id"])
    parsed = cleaning.coerce_numeric(first, {c: "double" for c in PRODUCT_MEASURES})
    filled = cleaning.impute_median(parsed, list(PRODUCT_MEASURES))
    return filled.select("product_id", *[F.col(c).alias(n) for c, n in PRODUCT_MEASURES.items()])


def translate_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct delivered category with its English name, or itself."""
    wh = build_warehouse(spark, data_dir)
    cats = (wh.feeds["products"].filter(F.col("product_category_name").isNotNull())
            .select(F.col("product_category_name").alias("category")).distinct())
    return cleaning.translate_with_fallback(
        cats, wh.feeds["product_category_name_translation"], "category", "product_category_name",
        "product_category_name_english", "category_name_en", flag="translated")
