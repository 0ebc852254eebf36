"""Golden cases for the table cleaners, with their reports."""

# All ids, cities, prices and times below are made up for the tests.

from datetime import datetime
from decimal import Decimal

from conftest import feed_frame
from starmart.operators import cleaners

T0 = datetime(2018, 1, 1, 3)
T1 = datetime(2018, 1, 2, 3)


def _report(cleaned):
    r = cleaned.report.collect()[0]
    return (r["rows_in"], r["rows_out"], r["nulls_handled"], r["duplicates_removed"], r["rows_dropped"])


def test_clean_customers_dedups_and_standardises(spark):
    raw = feed_frame(spark, "customers", [
        ("a", "ua", "01001", " Sao Paulo ", "sp", T0, 1),
        ("a", "ua", "01001", " Sao Paulo ", "sp", T0, 1),
        ("b", "ub", " 02002\t", None, None, T0, 2),
        ("c", "uc", "3003", "   ", "NA", T1, 3),
    ])
    cleaned = cleaners.clean_customers(raw)
    rows = {r["customer_id"]: r for r in cleaned.data.collect()}
    assert (rows["a"]["customer_city"], rows["a"]["customer_state"]) == ("sao paulo", "SP")
    assert (rows["b"]["customer_city"], rows["b"]["customer_state"]) == ("unknown", "UNKNOWN")
    assert rows["b"]["customer_zip_code_prefix"] == "02002"
    assert rows["c"]["customer_city"] == "" and rows["c"]["customer_state"] == "UNKNOWN"
    assert rows["c"]["customer_zip_code_prefix"] == "3003"
    assert _report(cleaned) == (4, 3, 3, 1, 0)


def test_clean_products_translates_and_imputes(spark):
    raw = feed_frame(spark, "products", [
        ("p1", "beleza_saude", "1", "2", "3", "500", "10", "5", "8", T0, 1),
        ("p2", None, "1", "2", "3", None, "20", "5", "8", T0, 2),
        ("p3", "outra", "1", "2", "3", "1,5kg", "30", "n/d", "8", T0, 3),
    ])
    # Made-up category lookup for the test.
    lookup = feed_frame(spark, "product_category_name_translation",
                        [("beleza_saude", "health_beauty", T0, 1)])
    cleaned = cleaners.clean_products(raw, lookup)
    rows = {r["product_id"]: r for r in cleaned.data.collect()}
    assert rows["p1"]["category_name_en"] == "health_beauty"
    assert rows["p2"]["product_category_name"] == "unknown"
    assert rows["p2"]["category_name_en"] == "unknown"
    assert rows["p2"]["product_weight_g"] == 500.0
    assert rows["p3"]["category_name_en"] == "outra"
    assert rows["p3"]["product_height_cm"] == 5.0
    assert _report(cleaned) == (3, 3, 1, 0, 0)
    notes = cleaned.report.collect()[0]["notes"]
    assert any("without an English category name" in n for n in notes)


def test_clean_orders_drops_missing_purchase_time(spark):
    raw = feed_frame(spark, "orders", [
        ("o1", "c1", "Delivered", "2018-01-01 10:00:00", "2018-01-01 11:00:00", None, None,
         "2018-01-10 00:00:00", T0, 1),
        ("o2", "c2", "Shipped", None, None, None, None, None, T0, 2),
    ])
    cleaned = cleaners.clean_orders(raw)
    rows = cleaned.data.collect()
    assert [(r["order_id"], r["order_status"]) for r in rows] == [("o1", "delivered")]
    assert _report(cleaned) == (2, 1, 7, 0, 1)
    assert any("dropped 1" in n for n in cleaned.report.collect()[0]["notes"])


def test_clean_order_items_first_copy_wins_even_when_bad(spark):
    raw = feed_frame(spark, "order_items", [
        ("o1", "1", "p", "s", "2018-01-01", "19.90", "5.0", T0, 1),
        ("o1", "1", "p", "s", "2018-01-01", "19.90", "5.0", T0, 1),
        ("o2", "1", "p", "s", "2018-01-01", "not_a_number", None, T0, 2),
        ("o3", "1", "p", "s", "2018-01-01", "junk", "1", T0, 3),
        ("o3", "1", "p", "s", "2018-01-01", "10.00", "1", T1, 4),
    ])
    cleaned = cleaners.clean_order_items(raw)
    rows = cleaned.data.collect()
    assert [(r["order_id"], r["price"], r["freight_value"]) for r in rows] == [
        ("o1", Decimal("19.90"), Decimal("5.00"))]
    assert _report(cleaned) == (5, 1, 1, 2, 2)


def test_clean_order_payments_defaults(spark):
    raw = feed_frame(spark, "order_payments", [
        ("o1", "1", " Credit_Card ", None, "100.0", T0, 1),
        ("o2", "1", None, "2.9", None, T0, 2),
        ("o3", "1", "voucher", "0", "1", T0, 3),
        ("o4", "1", "voucher", "x", "1", T0, 4),
    ])
    cleaned = cleaners.clean_order_payments(raw)
    rows = {r["order_id"]: r for r in cleaned.data.collect()}
    assert (rows["o1"]["payment_type"], rows["o1"]["payment_installments"]) == ("credit_card", 1)
    assert (rows["o2"]["payment_type"], rows["o2"]["payment_installments"]) == ("unknown", 2)
    assert rows["o2"]["payment_value"] == Decimal("0.00")
    assert rows["o3"]["payment_installments"] == 0
    assert rows["o4"]["payment_installments"] == 1
    assert _report(cleaned) == (4, 4, 1, 0, 0)


def test_clean_order_reviews_last_review_wins_even_when_bad(spark):
    raw = feed_frame(spark, "order_reviews", [
        ("r1", "o1", "5", None, None, "2018-01-01", "2018-01-02", T0, 1),
        ("r2", "o1", "cinco", None, None, "2018-01-05", "2018-01-06", T1, 2),
        ("r3", "o2", "4.0", None, None, "2018-01-01", "2018-01-02", T0, 3),
        ("r4", "o3", "0", None, None, "2018-01-01", "2018-01-02", T0, 4),
    ])
    cleaned = cleaners.clean_order_reviews(raw)
    rows = {r["order_id"]: r["review_score"] for r in cleaned.data.collect()}
    assert rows == {"o2": 4, "o3": 0}
    assert _report(cleaned) == (4, 2, 0, 1, 1)


def test_report_balances_rows(spark):
    raw = feed_frame(spark, "sellers", [
        ("s1", "01001", "a", "sp", T0, 1), ("s1", "01001", "b", "rj", T1, 2),
        ("s2", " 0200 ", None, None, T0, 3)])
    cleaned = cleaners.clean_sellers(raw)
    rows = {r["seller_id"]: r for r in cleaned.data.collect()}
    assert rows["s1"]["seller_city"] == "a"
    assert rows["s2"]["seller_zip_code_prefix"] == " 0200 "
    rin, rout, nulls, dups, dropped = _report(cleaned)
    assert rin == rout + dups + dropped and nulls == 2
