"""Dimensional model and merges, including a brute-force check of the
type-2 history against one merge per delivery batch."""

# All ids, cities, prices and times below are made up for the tests.

import random
from datetime import date, datetime

from pyspark.sql import functions as F

from conftest import feed_frame
from starmart.operators import merge, model
from starmart.operators.cleaners import clean_customers

COLS = ["customer_id", "customer_city", "customer_state", "customer_zip_prefix", "valid_from",
        "valid_to", "is_current", "version"]


def _versions(df):
    return sorted(tuple(r[c] for c in COLS) for r in df.collect())


def test_dim_date_calendar(spark):
    cal = model.dim_date(spark)
    assert cal.count() == 1827
    row = cal.filter(F.col("full_date") == date(2018, 1, 7)).collect()[0]
    assert (row["date_key"], row["day_of_week"], row["is_weekend"], row["month_name"], row["quarter"]) == (
        20180107, "Sunday", True, "January", 1)


def test_customer_history_equals_one_merge_per_batch(spark):
    rnd = random.Random(7)
    rows, seq = [], 0
    batches = [datetime(2018, 1, d, 3) for d in range(1, 7)] + [datetime(2018, 1, 6, 15)]
    for b in batches:
        for cid in ["a", "b", "c", "d"]:
            if rnd.random() < 0.7:
                for _ in range(rnd.choice([1, 1, 2])):
                    seq += 1
                    rows.append((cid, "u" + cid, rnd.choice(["01", "02"]), rnd.choice(["x", "y", None]),
                                 rnd.choice(["sp", "SP ", "rj"]), b, seq))
    raw = feed_frame(spark, "customers", rows)
    built = model.customer_history(raw)
    dim = spark.createDataFrame([], built.schema)
    for b in batches:
        source = (clean_customers(raw.filter(F.col("received_at") == F.lit(b).cast("timestamp_ntz"))).data
                  .withColumnRenamed("customer_zip_code_prefix", "customer_zip_prefix"))
        dim = spark.createDataFrame(merge.scd2_merge(dim, source, b.date()).collect(), built.schema)
    assert _versions(built) == _versions(dim)
    assert set(r["customer_key"] for r in built.collect()) == set(r["customer_key"] for r in dim.collect())


def test_scd2_merge_cases(spark):
    dim = model.customer_snapshot_dim(spark.createDataFrame(
        [("same", "u", "1", "x", "SP"), ("moved", "u", "1", "x", "SP"), ("zip", "u", "1", "x", "SP"),
         ("absent", "u", "1", "x", "SP")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"), date(2017, 1, 1))
    source = spark.createDataFrame(
        [("same", "x", "SP", "1"), ("moved", "y", "RJ", "2"), ("zip", "x", "SP", "9"), ("new", "z", "MG", "3")],
        "customer_id string, customer_city string, customer_state string, customer_zip_prefix string")
    out = {(r["customer_id"], r["version"]): r for r in merge.scd2_merge(dim, source, date(2018, 1, 1)).collect()}
    assert out[("moved", 1)]["valid_to"] == date(2018, 1, 1) and not out[("moved", 1)]["is_current"]
    assert out[("moved", 2)]["customer_city"] == "y" and out[("moved", 2)]["is_current"]
    assert out[("zip", 1)]["customer_zip_prefix"] == "1" and ("zip", 2) not in out
    assert out[("absent", 1)]["is_current"] and out[("new", 1)]["valid_from"] == date(2018, 1, 1)
    assert ("same", 2) not in out


def test_upsert_and_insert_if_absent_are_idempotent(spark):
    target = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string")
    source = spark.createDataFrame([("b", None), ("c", "3")], "k string, v string")
    once = merge.upsert(target, source, ["k"])
    twice = merge.upsert(once, source, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(
        [("a", "1"), ("b", None), ("c", "3")])
    kept = merge.insert_if_absent(target, source, ["k"])
    assert sorted(kept.collect()) == [("a", "1"), ("b", "2"), ("c", "3")]
    assert sorted(merge.insert_if_absent(kept, source, ["k"]).collect()) == sorted(kept.collect())


def test_upsert_rejects_repeated_source_keys(spark):
    import pytest
    target = spark.createDataFrame([("a", "1")], "k string, v string")
    source = spark.createDataFrame([("b", "1"), ("b", "2")], "k string, v string")
    with pytest.raises(Exception):
        merge.upsert(target, source, ["k"]).collect()


def test_lookup_as_of_uses_version_valid_on_the_date(spark):
    dim = spark.createDataFrame(
        [("c", 11, date(2018, 1, 1), date(2018, 3, 1), 1), ("c", 12, date(2018, 3, 1), None, 2)],
        "customer_id string, customer_key long, valid_from date, valid_to date, version int")
    orders = spark.createDataFrame(
        [("o0", "c", date(2017, 6, 1)), ("o1", "c", date(2018, 2, 1)), ("o2", "c", date(2018, 3, 1)),
         ("o3", "zz", date(2018, 3, 1))], "order_id string, customer_id string, d date")
    got = {r["order_id"]: r["version"] for r in merge.lookup_key_as_of(orders, dim, "d").collect()}
    assert got == {"o0": 1, "o1": 1, "o2": 2, "o3": None}
    cur = {r["order_id"]: r["version"] for r in merge.lookup_current_key(orders, dim.withColumn(
        "is_current", F.col("valid_to").isNull())).collect()}
    assert cur == {"o0": 2, "o1": 2, "o2": 2, "o3": None}


def test_payments_and_delivery_metrics(spark):
    pay = spark.createDataFrame(
        [("o1", "1", "card", 3, 10.0), ("o1", "2", "voucher", 1, 5.0), ("o2", "2", "voucher", 1, 7.0)],
        "order_id string, payment_sequential string, payment_type string, payment_installments int, "
        "payment_value double").withColumn("payment_value", F.col("payment_value").cast("decimal(18,2)"))
    got = {r["order_id"]: (float(r["payment_value"]), r["payment_type"], r["installments"])
           for r in model.payments_per_order(pay).collect()}
    assert got == {"o1": (15.0, "card", 3), "o2": (7.0, None, None)}
    orders = spark.createDataFrame(
        [("a", datetime(2018, 1, 1, 23, 59), datetime(2018, 1, 2, 0, 1), datetime(2018, 1, 5)),
         ("b", datetime(2018, 1, 1), datetime(2018, 1, 5, 18), datetime(2018, 1, 5)),
         ("c", datetime(2018, 1, 1), datetime(2018, 1, 5, 18), None),
         ("d", datetime(2018, 1, 3), datetime(2018, 1, 1), datetime(2018, 1, 5))],
        "order_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz")
    got = {r["order_id"]: (r["delivery_days"], r["is_late"]) for r in model.delivery_metrics(orders).collect()}
    assert got == {"a": (1, False), "b": (4, False), "c": (4, None), "d": (-2, False)}


def test_dim_geography_votes_on_raw_text(spark):
    T = datetime(2018, 1, 1)
    geo = feed_frame(spark, "geolocation", [
        ("01", "-10", "-50", "b", "SP", T, 1), ("01", "", "-52", "a", "SP", T, 2),
        ("01", "-12", "-51", "a", "sp", T, 3), ("01", "-11", "-51", "b", "sp", T, 4),
        (None, "1", "1", "z", "ZZ", T, 5)])
    rows = model.dim_geography(geo).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["zip_code_prefix"], r["city"], r["state"]) == ("01", "a", "SP")
    assert abs(r["lat"] - (-11.0)) < 1e-9 and abs(r["lng"] - (-51.0)) < 1e-9
