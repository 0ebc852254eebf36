"""Compare a Spark query with DuckDB SQL over the same delivered feeds."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def compare(df, data_dir: str, sql: str, ordered: bool = False) -> list[str]:
    """Differences between a Spark DataFrame and the SQL result; empty if equal."""
    spark_cols = df.columns
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, rows = duckdb_rows(data_dir, sql)
    rows = [tuple(_norm(v) for v in r) for r in rows]
    problems = []
    if spark_cols != cols:
        problems.append(f"columns differ: spark {spark_cols} sql {cols}")
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        rows = sorted(rows, key=_key)
    if len(spark_rows) != len(rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} sql {len(rows)}")
    diffs = [(a, b) for a, b in zip(spark_rows, rows) if a != b]
    for a, b in diffs[:5]:
        problems.append(f"spark {a}\n   sql {b}")
    if diffs:
        problems.append(f"{len(diffs)} differing rows")
    return problems
