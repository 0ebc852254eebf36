"""The seven table cleaners.

Each takes the raw feed (text columns, missing tokens already NULL, plus
``received_at`` and ``ingest_seq``) and returns :class:`Cleaned`: the clean
table and its one-row report. Steps run in a fixed order: deduplicate first,
then standardise and parse, then drop rows missing a required value. The
surviving record is chosen by arrival alone, before any validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parse import (parse_decimal, parse_double, parse_int,
                                      parse_timestamp)
from starmart.functions.text import normalize, strip
from starmart.operators.cleaning import Cleaned, column_medians, translate_with_fallback
from starmart.operators.dedup import keep_first, keep_last

ORDER_TIMES = [
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]

PRODUCT_MEASURES = {
    "product_weight_g": "weight_g",
    "product_length_cm": "length_cm",
    "product_height_cm": "height_cm",
    "product_width_cm": "width_cm",
}

#: What identifies a row of each clean table.
KEYS = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["order_id"],
}


def _is_null(col: str):
    return F.col(col).isNull().cast("int")


def standardize_customers(df: DataFrame) -> DataFrame:
    """City: default 'unknown', strip, lower. State: strip, upper, default 'UNKNOWN'. Zip: strip."""
    return df.withColumns({
        "customer_zip_code_prefix": strip("customer_zip_code_prefix"),
        "customer_city": normalize(F.coalesce(F.col("customer_city"), F.lit("unknown")), "lower"),
        "customer_state": F.coalesce(normalize("customer_state", "upper"), F.lit("UNKNOWN")),
    })


def clean_customers(raw: DataFrame) -> Cleaned:
    first = keep_first(raw, ["customer_id"])
    staged = standardize_customers(
        first.withColumns({"_null_city": _is_null("customer_city"),
                           "_null_state": _is_null("customer_state")}))
    return Cleaned(
        "customers", raw, staged, F.lit(True),
        ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
         "customer_state"],
        F.col("_null_city") + F.col("_null_state"),
        notes=[(F.col("_null_city"), "filled %d missing cities with 'unknown'"),
               (F.col("_null_state"), "filled %d missing states with 'UNKNOWN'")])


def clean_sellers(raw: DataFrame) -> Cleaned:
    first = keep_first(raw, ["seller_id"])
    staged = first.withColumns({
        "_null_city": _is_null("seller_city"),
        "_null_state": _is_null("seller_state"),
        "seller_city": normalize(F.coalesce(F.col("seller_city"), F.lit("unknown")), "lower"),
        "seller_state": F.coalesce(normalize("seller_state", "upper"), F.lit("UNKNOWN")),
    })
    return Cleaned(
        "sellers", raw, staged, F.lit(True),
        ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
        F.col("_null_city") + F.col("_null_state"),
        notes=[(F.col("_null_city"), "filled %d missing cities with 'unknown'"),
               (F.col("_null_state"), "filled %d missing states with 'UNKNOWN'")])


def clean_products(raw: DataFrame, category_names: DataFrame) -> Cleaned:
    """Dedup, default and translate the category, parse and median-fill measures.

    The exact medians are scalar subqueries over the deduplicated products.
    """
    first = keep_first(raw, ["product_id"])
    parsed = first.withColumns({
        "_null_category": _is_null("product_category_name"),
        "product_category_name": F.coalesce(F.col("product_category_name"), F.lit("unknown")),
        **{c: parse_double(c) for c in PRODUCT_MEASURES},
    })
    translated = translate_with_fallback(
        parsed, category_names, "product_category_name", "product_category_name",
        "product_category_name_english", "category_name_en", flag="_translated")
    medians = column_medians(parsed, list(PRODUCT_MEASURES))
    staged = translated.withColumns(
        {f"_imputed_{c}": F.col(c).isNull().cast("int") for c in PRODUCT_MEASURES})
    staged = staged.withColumns({c: F.coalesce(F.col(c), medians[c]) for c in PRODUCT_MEASURES})
    columns = ["product_id", "product_category_name", "category_name_en", "product_name_lenght",
               "product_description_lenght", "product_photos_qty", *PRODUCT_MEASURES]
    notes = [((~F.col("_translated")).cast("int"), "%d products without an English category name")]
    notes += [(F.col(f"_imputed_{c}"), f"imputed %d {c} values with median %.1f", medians[c])
              for c in PRODUCT_MEASURES]
    return Cleaned("products", raw, staged, F.lit(True), columns,
                   F.col("_null_category") + F.col("product_weight_g").isNull().cast("int"),
                   notes=notes)


def clean_orders(raw: DataFrame) -> Cleaned:
    first = keep_first(raw, ["order_id"])
    staged = first.withColumn(
        "_null_times", sum(F.col(c).isNull().cast("int") for c in ORDER_TIMES))
    staged = staged.withColumns({c: parse_timestamp(c) for c in ORDER_TIMES})
    staged = staged.withColumn("order_status", F.lower(strip("order_status")))
    dropped = F.col("order_purchase_timestamp").isNull()
    return Cleaned("orders", raw, staged, ~dropped,
                   ["order_id", "customer_id", "order_status", *ORDER_TIMES], F.col("_null_times"),
                   notes=[(dropped.cast("int"), "dropped %d orders without a purchase time")])


def clean_order_items(raw: DataFrame) -> Cleaned:
    first = keep_first(raw, ["order_id", "order_item_id"])
    staged = first.withColumns({
        "_nulls": _is_null("price") + _is_null("freight_value"),
        "price": parse_decimal("price"),
        "freight_value": F.coalesce(parse_decimal("freight_value"), F.lit(0).cast("decimal(18,2)")),
    })
    dropped = F.col("price").isNull()
    return Cleaned("order_items", raw, staged, ~dropped,
                   ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                    "price", "freight_value"], F.col("_nulls"),
                   notes=[(dropped.cast("int"), "dropped %d lines without a valid price")])


def clean_order_payments(raw: DataFrame) -> Cleaned:
    first = keep_first(raw, ["order_id", "payment_sequential"])
    staged = first.withColumns({
        "_nulls": _is_null("payment_value"),
        "payment_value": F.coalesce(parse_decimal("payment_value"), F.lit(0).cast("decimal(18,2)")),
        "payment_installments": F.coalesce(parse_int("payment_installments"), F.lit(1)),
        "payment_type": F.coalesce(normalize("payment_type", "lower"), F.lit("unknown")),
    })
    return Cleaned("order_payments", raw, staged, F.lit(True),
                   ["order_id", "payment_sequential", "payment_type", "payment_installments",
                    "payment_value"], F.col("_nulls"),
                   notes=[(F.col("_nulls"), "filled %d missing payment values with 0")])


def clean_order_reviews(raw: DataFrame) -> Cleaned:
    last = keep_last(raw, ["order_id"])
    staged = last.withColumns({
        "_nulls": _is_null("review_score"),
        "review_score": parse_int("review_score"),
    })
    dropped = F.col("review_score").isNull()
    return Cleaned("order_reviews", raw, staged, ~dropped,
                   ["order_id", "review_id", "review_score", "review_comment_title",
                    "review_comment_message", "review_creation_date", "review_answer_timestamp"],
                   F.col("_nulls"),
                   notes=[(dropped.cast("int"), "dropped %d reviews without a valid score")])


CLEANERS = {
    "customers": clean_customers,
    "sellers": clean_sellers,
    "orders": clean_orders,
    "order_items": clean_order_items,
    "order_payments": clean_order_payments,
    "order_reviews": clean_order_reviews,
}


def clean_all(feeds: dict[str, DataFrame]) -> dict[str, Cleaned]:
    """Clean products first (with the category lookup), then the other six."""
    out = {"products": clean_products(feeds["products"],
                                      feeds["product_category_name_translation"])}
    for name, cleaner in CLEANERS.items():
        out[name] = cleaner(feeds[name])
    return out
