"""Tables keyed by hashes: their natural content matches SQL, and the keys
are the documented functions of the natural keys."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import compare
from starmart.plans import duckdb_sql, warehouse


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_customer_history(spark, folder):
    dim = warehouse.dim_customer(spark, folder)
    assert dim.filter(F.col("customer_key") != F.xxhash64("customer_id", "version")).count() == 0
    problems = compare(dim.drop("customer_key"), folder, duckdb_sql.CUSTOMER_HISTORY_NATURAL_SQL)
    assert not problems, "\n".join(problems)


def test_fact_with_natural_ids(spark, folder):
    fact = warehouse.fact_orders(spark, folder)
    assert fact.filter(F.col("order_key") != F.xxhash64("order_id", "order_item_id")).count() == 0
    cust = warehouse.dim_customer(spark, folder).select(
        "customer_key", "customer_id", F.col("version").alias("customer_version"))
    prod = warehouse.dim_product(spark, folder).select("product_key", "product_id")
    sell = warehouse.dim_seller(spark, folder).select("seller_key", "seller_id")
    natural = (fact.join(cust, "customer_key", "left").join(prod, "product_key", "left")
               .join(sell, "seller_key", "left")
               .select("order_id", "order_item_id", "customer_id", "customer_version", "product_id",
                       "seller_id", "order_date_key", "delivery_date_key", "order_status", "price",
                       "freight_value", "payment_value", "payment_type", "installments", "review_score",
                       "delivery_days", "is_late", "order_month"))
    problems = compare(natural, folder, duckdb_sql.FACT_ORDERS_NATURAL_SQL)
    assert not problems, "\n".join(problems)


def test_lookup_as_of(spark, folder):
    got = warehouse.lookup_customer_key_as_of(spark, folder).drop("customer_key")
    problems = compare(got, folder, duckdb_sql.LOOKUP_AS_OF_NATURAL_SQL)
    assert not problems, "\n".join(problems)


def test_geography(spark, folder):
    geo = warehouse.dim_geography(spark, folder)
    natural = geo.select(F.col("zip_code_prefix").alias("zip"), "city", "state",
                         F.round("lat", 9).alias("lat"), F.round("lng", 9).alias("lng"))
    problems = compare(natural, folder, duckdb_sql.GEOGRAPHY_NATURAL_SQL)
    assert not problems, "\n".join(problems)


def test_surrogate_keys_are_unique_and_stable(spark, folder):
    keys = warehouse.surrogate_keys(spark, folder)
    assert keys.select("seller_key").distinct().count() == keys.count()
    again = warehouse.surrogate_keys(spark, folder)
    assert keys.exceptAll(again).count() == 0
