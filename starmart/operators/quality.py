"""Data-quality checks. Each returns rows of (check, observed, passed).

Checks that read the same table are fused into one aggregate where the
grouping allows, and the gate collects only the small report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class QualityGateFailed(RuntimeError):
    """Raised when at least one data-quality check fails."""


def _rows(agg: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """Turn one aggregate row of observed counts into one row per check."""
    entries = [F.struct(F.lit(name).alias("check"), F.col(col).cast("long").alias("observed"))
               for name, col in checks]
    return (agg.select(F.explode(F.array(*entries)).alias("_c"))
            .select("_c.check", "_c.observed", (F.col("_c.observed") == 0).alias("passed")))


def _single(name: str, observed: DataFrame, passed: Column | None = None) -> DataFrame:
    """A one-check report from a one-row frame with column ``observed``."""
    passed = passed if passed is not None else F.col("observed") == 0
    return observed.select(F.lit(name).alias("check"),
                           F.col("observed").cast("long").alias("observed"),
                           passed.alias("passed"))


def check_row_count(fact: DataFrame, lo: int = 1, hi: int = 5_000_000) -> DataFrame:
    """Row count within [lo, hi]; the ceiling is a parameter for large data."""
    counted = fact.agg(F.count(F.lit(1)).alias("observed"))
    return _single("fact_row_count", counted, F.col("observed").between(lo, hi))


def check_not_null(df: DataFrame, cols: list[str], prefix: str = "not_null:") -> DataFrame:
    """NULL count per column, in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return _rows(agg, [(f"{prefix}{c}", f"_n{i}") for i, c in enumerate(cols)])


def orphan_count(df: DataFrame, key: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """Rows whose non-NULL key has no dimension row, as one-row ``observed``."""
    dim_key = dim_key or key
    keys = dim.select(F.col(dim_key).alias("_k"))
    return (df.filter(F.col(key).isNotNull())
            .join(keys, df[key] == keys["_k"], "left_anti")
            .agg(F.count(F.lit(1)).alias("observed")))


def check_foreign_key(fact: DataFrame, dims: dict[str, DataFrame],
                      prefix: str = "fk:") -> DataFrame:
    """For each key column, fact rows whose non-NULL key is not in the dimension."""
    out = None
    for key, dim in dims.items():
        part = _single(f"{prefix}{key}", orphan_count(fact, key, dim))
        out = part if out is None else out.unionByName(part)
    return out


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of key values occurring on more than one row, as ``observed``."""
    return (df.groupBy(*keys).count().filter(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("observed")))


def check_unique(df: DataFrame, keys: list[str], name: str | None = None) -> DataFrame:
    """Counts repeated keys, not surplus rows."""
    return _single(name or f"unique:{'+'.join(keys)}", repeated_keys(df, keys))


def check_non_negative(df: DataFrame, cols: list[str], prefix: str = "non_negative:") -> DataFrame:
    """Rows below zero per column; NULL passes."""
    agg = df.agg(*[F.count_if(F.col(c) < 0).alias(f"_n{i}") for i, c in enumerate(cols)])
    return _rows(agg, [(f"{prefix}{c}", f"_n{i}") for i, c in enumerate(cols)])


def check_one_current(dim: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys whose number of current rows is not exactly one (zero counts too)."""
    observed = (dim.groupBy(key).agg(F.count_if(F.col("is_current")).alias("_cur"))
                .filter(F.col("_cur") != 1).agg(F.count(F.lit(1)).alias("observed")))
    return _single(f"one_current:{key}", observed)


# Keys checked for uniqueness per warehouse table; each column of each key is
# also checked for NULL.
UNIQUE_KEYS = {
    "dim_date": [["date_key"], ["full_date"]],
    "dim_customer": [["customer_key"], ["customer_id", "version"]],
    "dim_product": [["product_key"], ["product_id"]],
    "dim_seller": [["seller_key"], ["seller_id"]],
    "dim_geography": [["geo_key"], ["zip_code_prefix"]],
    "fact_orders": [["order_key"], ["order_id", "order_item_id"]],
}
EXTRA_NOT_NULL = {"dim_customer": ["valid_from", "is_current"]}
DATE_REFERENCES = ["order_date_key", "delivery_date_key"]
LOG_STATUSES = ["success", "failed"]


def check_constraints(tables: dict[str, DataFrame], load_log: DataFrame | None = None) -> DataFrame:
    """The warehouse schema's constraints as checks named 'TABLE.COLUMNS:RULE'."""
    parts = []
    for table, keys in UNIQUE_KEYS.items():
        if table not in tables:
            continue
        df = tables[table]
        for key in keys:
            parts.append(check_unique(df, key, f"{table}.{'+'.join(key)}:unique"))
        cols = [c for key in keys for c in key] + EXTRA_NOT_NULL.get(table, [])
        cols = list(dict.fromkeys(cols))
        parts.append(check_not_null(df, cols, prefix="").withColumn(
            "check", F.concat(F.lit(f"{table}."), F.col("check"), F.lit(":not_null"))))
    if "fact_orders" in tables and "dim_date" in tables:
        for col in DATE_REFERENCES:
            parts.append(_single(f"fact_orders.{col}:in_dim_date",
                                 orphan_count(tables["fact_orders"], col, tables["dim_date"], "date_key")))
    if load_log is not None:
        bad = load_log.agg(F.count_if(~F.col("status").isin(LOG_STATUSES)
                                      | F.col("status").isNull()).alias("observed"))
        parts.append(_single("load_log.status:allowed", bad))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_checks(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                dim_seller: DataFrame, max_rows: int = 5_000_000) -> list[DataFrame]:
    """The fact's row-count, not-null, foreign-key, unique and sign checks."""
    return [
        check_row_count(fact, 1, max_rows),
        check_not_null(fact, ["order_id", "customer_key", "order_date_key"]),
        check_foreign_key(fact, {"customer_key": dim_customer, "product_key": dim_product,
                                 "seller_key": dim_seller}),
        check_unique(fact, ["order_id", "order_item_id"]),
        check_non_negative(fact, ["delivery_days", "payment_value"]),
    ]


def gate_report(checks: list[DataFrame]) -> DataFrame:
    """All check rows plus ``gate_passed``: true on every row iff all passed.

    The window spans the whole report, which has one row per check.
    """
    report = checks[0]
    for c in checks[1:]:
        report = report.unionByName(c)
    return report.withColumn("gate_passed", F.min(F.col("passed").cast("int")).over(Window.partitionBy()) == 1)


def enforce(report: DataFrame) -> list:
    """Collect the small report and raise :class:`QualityGateFailed` on failure."""
    rows = report.collect()
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise QualityGateFailed(f"data-quality checks failed: {', '.join(sorted(failed))}")
    return rows
