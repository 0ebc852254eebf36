"""Generic cleaning primitives and the cleaning report.

Each primitive is a ``DataFrame -> DataFrame`` function parameterised by
column names, so the table cleaners in :mod:`starmart.operators.cleaners` are
short compositions of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField,
                               StructType)

from starmart.functions.parse import (parse_decimal, parse_double, parse_int,
                                      parse_timestamp)
from starmart.functions.text import normalize

REPORT_SCHEMA = StructType([
    StructField("table", StringType()),
    StructField("rows_in", LongType()),
    StructField("rows_out", LongType()),
    StructField("nulls_handled", LongType()),
    StructField("duplicates_removed", LongType()),
    StructField("rows_dropped", LongType()),
    StructField("notes", ArrayType(StringType())),
])


class Cleaned:
    """A cleaner's result: the clean table and its one-row cleaning report.

    ``staged`` holds one row per key after deduplication and parsing; rows
    where ``keep`` is false are dropped for a missing required value, and
    ``columns`` are the clean table's columns. The report needs the raw input
    and a handful of counts over ``staged``: either as its own plan
    (:attr:`report`), or collected while the clean table is written
    (:meth:`observed` then :meth:`report_from`), which reads the input once.
    """

    def __init__(self, table: str, raw: DataFrame, staged: DataFrame, keep: Column,
                 columns: list[str], nulls_handled: Column, notes: list[tuple] | None = None):
        self.table = table
        self.raw = raw
        self.staged = staged
        self.keep = keep
        self.columns = columns
        self.nulls_handled = nulls_handled
        self.notes = notes or []
        self.data = staged.filter(keep).select(*columns)
        self._report: DataFrame | None = None

    def _aggs(self) -> list[Column]:
        aggs = [F.count(F.lit(1)).alias("kept"),
                F.sum(self.nulls_handled.cast("long")).alias("nulls_handled"),
                F.count_if(~self.keep).alias("rows_dropped")]
        return aggs + [F.sum(note[0].cast("long")).alias(f"_note{i}") for i, note in enumerate(self.notes)]

    @property
    def report(self) -> DataFrame:
        if self._report is None:
            raw_counts = self.raw.agg(F.count(F.lit(1)).alias("rows_in"))
            staged_counts = self.staged.agg(*self._aggs())
            totals = raw_counts.unionByName(staged_counts, allowMissingColumns=True).agg(
                *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in self._count_names()])
            self._report = self._finish(totals)
        return self._report

    def observed(self, observation: Observation) -> DataFrame:
        """The clean table, counting the report's figures as it is computed."""
        return self.staged.observe(observation, *self._aggs()).filter(self.keep).select(*self.columns)

    def report_from(self, spark, observation: Observation, rows_in: int) -> DataFrame:
        """The report row from an observed write and the raw row count."""
        got = observation.get
        values = [rows_in] + [int(got.get(c) or 0) for c in self._count_names()[1:]]
        schema = ", ".join(f"{c} long" for c in self._count_names())
        return self._finish(spark.createDataFrame([tuple(values)], schema))

    def _count_names(self) -> list[str]:
        return (["rows_in", "kept", "nulls_handled", "rows_dropped"]
                + [f"_note{i}" for i in range(len(self.notes))])

    def _finish(self, totals: DataFrame) -> DataFrame:
        note_cols = [F.when(F.col(f"_note{i}") > 0,
                            F.format_string(note[1], F.col(f"_note{i}"), *note[2:]))
                     for i, note in enumerate(self.notes)]
        notes_col = (F.array_compact(F.array(*note_cols)) if note_cols
                     else F.array().cast(ArrayType(StringType())))
        return totals.select(
            F.lit(self.table).alias("table"),
            F.col("rows_in"),
            (F.col("kept") - F.col("rows_dropped")).alias("rows_out"),
            F.col("nulls_handled"),
            (F.col("rows_in") - F.col("kept")).alias("duplicates_removed"),
            F.col("rows_dropped"),
            notes_col.alias("notes"))


def normalize_text(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Strip white space and set case per column: ``lower``, ``upper``, ``keep``."""
    return df.withColumns({c: normalize(c, rule) for c, rule in rules.items()})


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL with a default per column; present values are untouched."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


_PARSERS = {
    "money": parse_decimal,
    "double": parse_double,
    "int": parse_int,
    "timestamp": parse_timestamp,
}


def coerce(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Parse text columns (``money``, ``double``, ``int``, ``timestamp``); bad input -> NULL."""
    return df.withColumns({c: _PARSERS[t](c) for c, t in targets.items()})


def coerce_numeric(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Parse numbers: ``money`` (decimal 18,2), ``double`` or truncated ``int``."""
    return coerce(df, targets)


def coerce_timestamps(df: DataFrame, cols: list[str], fmt: str | None = None) -> DataFrame:
    """Parse wall-clock times row by row; anything malformed becomes NULL.

    ``fmt`` optionally gives an explicit Spark datetime pattern.
    """
    if fmt:
        return df.withColumns({c: parse_timestamp(c, fmt) for c in cols})
    return coerce(df, {c: "timestamp" for c in cols})


def drop_missing(df: DataFrame, required: list[str]) -> DataFrame:
    """Drop rows where any required column is NULL."""
    return df.dropna(subset=required)


def column_medians(df: DataFrame, cols: list[str]) -> dict[str, Column]:
    """Exact, interpolated medians of numeric columns as scalar subqueries.

    Each median is one global aggregate returning a single value; Spark runs
    it once as a subquery and uses the value as a constant, so no row of the
    table passes through the driver and no join is needed.
    """
    return {c: df.agg(F.median(c)).scalar() for c in cols}


def impute_median(df: DataFrame, cols: list[str],
                  medians: dict[str, Column] | None = None) -> DataFrame:
    """Fill NULL with the column's exact median; an all-NULL column stays NULL."""
    medians = medians if medians is not None else column_medians(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c), medians[c]) for c in cols})


def translate_with_fallback(df: DataFrame, lookup: DataFrame, key: str,
                            lookup_key: str, lookup_value: str, out: str,
                            flag: str | None = None) -> DataFrame:
    """Add ``out``: the exact-match lookup value of ``key``, else ``key`` itself.

    A lookup name that occurs twice raises an error when the plan runs, so a
    fan-out can never reach the output.
    """
    names = (lookup.groupBy(lookup_key)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(lookup_value).alias("_v"))
             .select(F.col(lookup_key).alias("_lookup_key"),
                     F.when(F.col("_n") > 1,
                            F.raise_error(F.concat(F.lit("repeated lookup name: "),
                                                   F.col(lookup_key))))
                      .otherwise(F.col("_v")).alias("_translated_value")))
    joined = df.join(names, df[key] == names["_lookup_key"], "left")
    result = joined.withColumn(out, F.coalesce(F.col("_translated_value"), F.col(key)))
    if flag:
        result = result.withColumn(flag, F.col("_translated_value").isNotNull())
    return result.drop("_lookup_key", "_translated_value")


def with_total(reports: DataFrame) -> DataFrame:
    """Append a ``total`` row summing the count columns of per-table reports."""
    counts = ["rows_in", "rows_out", "nulls_handled", "duplicates_removed", "rows_dropped"]
    total = reports.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts]).select(
        F.lit("total").alias("table"), *counts,
        F.array().cast(ArrayType(StringType())).alias("notes"))
    return reports.unionByName(total)
