"""Jobs that build the warehouse tables from a folder of delivered feeds.

Each job function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
:func:`build_warehouse` composes reading, cleaning and modelling into one
plan; nothing is materialised until the caller acts on a result.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import merge, model
from starmart.operators.analytics import fact_with_customer_as_of
from starmart.operators.cleaners import Cleaned, clean_all, clean_customers, clean_sellers
from starmart.operators.model import Star
from starmart.sources.feeds import FEED_COLUMNS, feed_path, read_feed, read_feeds
from starmart.sources.store import FileSystem

# Cut-over used by the merge jobs: records received before it form the
# existing table, records received on or after it the newer delivery.
MERGE_CUTOVER = date(2018, 1, 1)


@dataclass
class Warehouse:
    feeds: dict[str, DataFrame]
    cleaned: dict[str, Cleaned]
    star: Star
    replay: object = None  # set by the ingestion jobs when they first need it

    def clean(self, name: str) -> DataFrame:
        return self.cleaned[name].data


def build_star(feeds: dict[str, DataFrame], cleaned: dict[str, Cleaned],
               spark: SparkSession, dim_customer: DataFrame | None = None,
               calendar: tuple[date, date] = model.CALENDAR) -> Star:
    """The star schema from cleaned tables; customers keep full history.

    ``calendar`` has the first and last day of the date dimension. Reports by
    date only see orders within it.
    """
    c = {k: v.data for k, v in cleaned.items()}
    customers = dim_customer if dim_customer is not None else model.customer_history(feeds["customers"])
    products = model.dim_product(c["products"])
    sellers = model.dim_seller(c["sellers"])
    lines = model.fact_lines(c["orders"], c["order_items"],
                             model.payments_per_order(c["order_payments"]),
                             c["order_reviews"], customers, products, sellers)
    return Star(fact=lines.select(*model.FACT_COLUMNS), dim_date=model.dim_date(spark, *calendar),
                dim_customer=customers, dim_product=products, dim_seller=sellers,
                dim_geography=model.dim_geography(feeds["geolocation"]), lines=lines)


_BUILT: dict[tuple, tuple[list[int], Warehouse]] = {}


def build_warehouse(spark: SparkSession, data_dir: str, calendar: tuple[date, date] = model.CALENDAR) -> Warehouse:
    """The lazy warehouse plan for a delivery folder.

    Building the plan costs hundreds of calls into the JVM, while the plan
    itself is immutable, so it is built once per session and folder and
    shared by every job that asks for it, until a file there changes. Nothing
    is cached in memory: each action still reads the files.
    """
    key = (id(spark._jsparkSession), data_dir.rstrip("/"), calendar)
    files = FileSystem(spark)
    state = [files.fingerprint(feed_path(data_dir, feed)) for feed in FEED_COLUMNS]
    if key not in _BUILT or _BUILT[key][0] != state:
        feeds = read_feeds(spark, data_dir)
        cleaned = clean_all(feeds)
        _BUILT[key] = state, Warehouse(feeds, cleaned, build_star(feeds, cleaned, spark, calendar=calendar))
    return _BUILT[key][1]


def _before(df: DataFrame, cutover: date) -> DataFrame:
    return df.filter(F.col("received_at") < F.lit(cutover).cast("timestamp_ntz"))


def _from(df: DataFrame, cutover: date) -> DataFrame:
    return df.filter(F.col("received_at") >= F.lit(cutover).cast("timestamp_ntz"))


# ---- dimensions and fact -------------------------------------------------

def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 customer history after applying every delivery batch in order."""
    return build_warehouse(spark, data_dir).star.dim_customer


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per postal prefix with modal city and state and mean coordinates."""
    return build_warehouse(spark, data_dir).star.dim_geography


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with both category names and median-filled measures."""
    return build_warehouse(spark, data_dir).star.dim_product


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers with cleaned city and state."""
    return build_warehouse(spark, data_dir).star.dim_seller


def payments_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total paid per order with the type and installments of payment 1."""
    return model.payments_per_order(build_warehouse(spark, data_dir).clean("order_payments"))


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date keys, delivery days and lateness per clean order."""
    return model.delivery_metrics(build_warehouse(spark, data_dir).clean("orders"))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_warehouse(spark, data_dir).star.fact


def fact_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = build_warehouse(spark, data_dir)
    return fact_with_customer_as_of(wh.star.fact, wh.clean("orders"), wh.star.dim_customer)


# ---- keys and merges -----------------------------------------------------

def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller keys from the seller id alone; a collision fails the job."""
    sellers = build_warehouse(spark, data_dir).clean("sellers")
    keyed = merge.with_surrogate_key(sellers, ["seller_id"], "seller_key")
    return merge.check_key_collisions(keyed, ["seller_id"], "seller_key").select("seller_id", "seller_key")


def _seller_target_source(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_feed(spark, data_dir, "sellers")
    return (clean_sellers(_before(raw, MERGE_CUTOVER)).data,
            clean_sellers(_from(raw, MERGE_CUTOVER)).data)


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newer seller records merged into the sellers known before the cut-over."""
    target, source = _seller_target_source(spark, data_dir)
    return merge.upsert(target, source, ["seller_id"])


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    target, source = _seller_target_source(spark, data_dir)
    return merge.insert_if_absent(target, source, ["seller_id"])


def _customer_dim_and_source(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_feed(spark, data_dir, "customers")
    dim = model.customer_history(_before(raw, MERGE_CUTOVER))
    source = (clean_customers(_from(raw, MERGE_CUTOVER)).data
              .withColumnRenamed("customer_zip_code_prefix", "customer_zip_prefix"))
    return dim, source


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    dim, source = _customer_dim_and_source(spark, data_dir)
    return merge.detect_changes(dim, source).select(
        "customer_id",
        F.col("old_customer_city").alias("old_city"), F.col("old_customer_state").alias("old_state"),
        F.col("new_customer_city").alias("new_city"), F.col("new_customer_state").alias("new_state"))


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    dim, source = _customer_dim_and_source(spark, data_dir)
    return merge.scd2_merge(dim, source, MERGE_CUTOVER)


def lookup_current_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = build_warehouse(spark, data_dir)
    orders = wh.clean("orders").select("order_id", "customer_id")
    return merge.lookup_current_key(orders, wh.star.dim_customer).select("order_id", "customer_id", "version",
                                                        "customer_key")


def lookup_customer_key_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = build_warehouse(spark, data_dir)
    orders = wh.clean("orders").select(
        "order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("_purchase_date"))
    dim = wh.star.dim_customer
    return (merge.lookup_key_as_of(orders, dim.select("customer_id", "customer_key", "valid_from",
                                                      "valid_to", "version"), "_purchase_date")
            .select("order_id", "customer_id", "version", "customer_key"))
