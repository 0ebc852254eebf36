"""The nine marketplace feeds: names, columns, and how they are read.

Feeds arrive as text. Every business column is a string exactly as delivered;
two columns are added by the delivery system: ``received_at`` (the delivery
batch) and ``ingest_seq`` (the record number). Arrival order is
(``received_at``, ``ingest_seq``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

# Values that mean "missing" when they are a whole field: the empty string and
# the default missing-value tokens of common CSV readers. Matching is exact and
# case-sensitive.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

ARRIVAL = ["received_at", "ingest_seq"]

# Business columns of each feed, keyed by the staging table name.
FEED_COLUMNS: dict[str, list[str]] = {
    "orders": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ],
    "order_items": [
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ],
    "order_payments": [
        "order_id", "payment_sequential", "payment_type",
        "payment_installments", "payment_value",
    ],
    "order_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date",
        "review_answer_timestamp",
    ],
    "products": [
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "geolocation": [
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state",
    ],
    "product_category_name_translation": [
        "product_category_name", "product_category_name_english",
    ],
}

# File name of each feed in a delivery folder.
FEED_FILES = {
    "orders": "raw_orders",
    "customers": "raw_customers",
    "order_items": "raw_order_items",
    "order_payments": "raw_order_payments",
    "order_reviews": "raw_order_reviews",
    "products": "raw_products",
    "sellers": "raw_sellers",
    "geolocation": "raw_geolocation",
    "product_category_name_translation": "raw_category_names",
}


_TOKEN_LIST = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def missing_as_null_sql(col: str) -> str:
    """SQL text: NULL when ``col`` is empty or a missing-value token."""
    return f"CASE WHEN `{col}` IN ({_TOKEN_LIST}) THEN NULL ELSE `{col}` END"


def with_missing_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn missing-value tokens into NULL in the given text columns.

    The projection is written as SQL text so that it is built in one call
    however many columns a feed has.
    """
    wanted = set(columns)
    return df.selectExpr(*[f"{missing_as_null_sql(c)} AS `{c}`" if c in wanted else f"`{c}`"
                           for c in df.columns])


def feed_path(data_dir: str, feed: str, file_format: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{FEED_FILES[feed]}.{file_format}"


def feed_schema(feed: str) -> StructType:
    """The declared schema of a delivered feed: text columns plus arrival."""
    return StructType([StructField(c, StringType()) for c in FEED_COLUMNS[feed]]
                      + [StructField("received_at", TimestampNTZType()),
                         StructField("ingest_seq", LongType())])


def check_columns(spark: SparkSession, path: str, feed: str) -> None:
    """Fail when a delivered file lacks one of the feed's columns."""
    found = spark.read.parquet(path).columns
    absent = [f.name for f in feed_schema(feed) if f.name not in found]
    if absent:
        raise ValueError(f"feed {feed} at {path} lacks columns {absent}")


def read_feed(spark: SparkSession, data_dir: str, feed: str, validate: bool = False) -> DataFrame:
    """Read one delivered feed from Parquet, missing tokens as NULL.

    Columns are bound by name through the declared schema, so extra or
    reordered columns do no harm and no schema-inference job runs. With
    ``validate``, the file's own schema is checked first and a missing
    column is an error.
    """
    path = feed_path(data_dir, feed)
    if validate:
        check_columns(spark, path, feed)
    df = spark.read.schema(feed_schema(feed)).parquet(path)
    return with_missing_as_null(df, FEED_COLUMNS[feed])


def read_feeds(spark: SparkSession, data_dir: str, feeds: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several feeds from one delivery folder."""
    return {f: read_feed(spark, data_dir, f) for f in (feeds or list(FEED_COLUMNS))}
