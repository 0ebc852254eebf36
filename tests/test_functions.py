"""Column helpers: stripping, strict parsing and exact rounding."""

# All values below are made up for the tests.

from decimal import Decimal
from datetime import datetime

from pyspark.sql import functions as F

from starmart.functions.numeric import round_ratio
from starmart.functions.parse import parse_decimal, parse_double, parse_int, parse_timestamp
from starmart.functions.text import normalize, strip


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    values = ["\t Sao Paulo 　\n", "   ", "a  b", " x ", None]
    assert _one(spark, values, strip) == ["Sao Paulo", "", "a  b", "x", None]


def test_normalize_cases(spark):
    assert _one(spark, [" Rio de Janeiro "], lambda c: normalize(c, "lower")) == ["rio de janeiro"]
    assert _one(spark, [" sp\t"], lambda c: normalize(c, "upper")) == ["SP"]


def test_parse_decimal_accepts_plain_numbers_and_rounds_half_away(spark):
    values = ["19.90", " 5 ", "1.005", "-1.005", "1e2", ".5", "5.", "12,90", "R$ 39.90", "x", "", None]
    assert _one(spark, values, parse_decimal) == [
        Decimal("19.90"), Decimal("5.00"), Decimal("1.01"), Decimal("-1.01"), Decimal("100.00"),
        Decimal("0.50"), Decimal("5.00"), None, None, None, None, None]


def test_parse_int_truncates_toward_zero(spark):
    assert _one(spark, ["2.9", "0", "x", "-2.9", "5.0", "cinco", "4,0"], parse_int) == [
        2, 0, None, -2, 5, None, None]


def test_parse_double_rejects_units(spark):
    assert _one(spark, ["1500.0", "1,5kg", "n/d", "0", "NaN"], parse_double) == [1500.0, None, None, 0.0, None]


def test_parse_timestamp_forms(spark):
    values = ["2018-01-01 10:00:00", "2018-01-01T10:00:00", "2018-01-01", "2017-13-45 00:00:00",
              "31/02/2018 10:00", "2018", "not available", " 2018-02-03 04:05:06 "]
    assert _one(spark, values, parse_timestamp) == [
        datetime(2018, 1, 1, 10), datetime(2018, 1, 1, 10), datetime(2018, 1, 1), None, None, None,
        None, datetime(2018, 2, 3, 4, 5, 6)]


def test_round_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (5, 0), (None, 2)],
                               "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None]


def test_parse_timestamp_with_a_format(spark):
    got = _one(spark, ["31/01/2018 10:00", "31/02/2018 10:00", "2018-01-31 10:00:00"],
               lambda c: parse_timestamp(c, "dd/MM/yyyy HH:mm"))
    assert got == [datetime(2018, 1, 31, 10), None, None]


def test_repeated_lookup_name_is_an_error(spark):
    import pytest
    from starmart.operators.cleaning import translate_with_fallback
    cats = spark.createDataFrame([("a",), ("b",)], "category string")
    lookup = spark.createDataFrame([("a", "x"), ("a", "y")], "k string, v string")
    with pytest.raises(Exception):
        translate_with_fallback(cats, lookup, "category", "k", "v", "en").collect()
