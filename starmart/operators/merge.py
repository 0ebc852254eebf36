"""Merges on plain Parquet: upsert, insert-if-absent and type-2 history.

Parquet has no MERGE, so every merge is a join that produces the complete new
table; the caller writes it as a new version and publishes it afterwards
(see :mod:`starmart.sources.store`). All merges are idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key

CUSTOMER_DIM_COLUMNS = [
    "customer_key", "customer_id", "customer_city", "customer_state",
    "customer_zip_prefix", "valid_from", "valid_to", "is_current", "version",
]


def assert_unique(df: DataFrame, keys: list[str], what: str = "source") -> DataFrame:
    """Fail when the plan runs if a key occurs twice; otherwise pass rows through.

    The check is folded into the first key column, so the optimizer cannot
    prune it away.
    """
    w = Window.partitionBy(*keys)
    first = keys[0]
    checked = F.when(F.count(F.lit(1)).over(w) > 1,
                     F.raise_error(F.lit(f"repeated key in {what}: {'+'.join(keys)}"))
                     ).otherwise(F.col(first))
    return df.withColumn(first, checked)


def with_surrogate_key(df: DataFrame, natural_key: list[str], out: str) -> DataFrame:
    """Add a key that is a function of the natural key alone."""
    return df.withColumn(out, surrogate_key(*natural_key))


def check_key_collisions(df: DataFrame, natural_key: list[str], key: str) -> DataFrame:
    """Fail when two natural keys share a surrogate key; otherwise pass rows through."""
    w = Window.partitionBy(key)
    nat = F.struct(*natural_key)
    checked = F.when(F.min(nat).over(w) != F.max(nat).over(w),
                     F.raise_error(F.lit(f"surrogate key collision on {key}"))).otherwise(F.col(key))
    return df.withColumn(key, checked)


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Insert new keys, overwrite matched rows (NULLs too), keep the rest.

    A key repeated in the source is an error. Applying the same source twice
    gives the same table as applying it once.
    """
    source = assert_unique(source, keys)
    kept = target.join(source.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def insert_if_absent(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Add source rows whose key the target lacks; existing rows always win."""
    new = source.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def _differs(a: str, b: str):
    return ~F.col(a).eqNullSafe(F.col(b))


def detect_changes(dim: DataFrame, source: DataFrame, key: str = "customer_id",
                   tracked: tuple[str, ...] = ("customer_city", "customer_state")) -> DataFrame:
    """Current dimension rows whose tracked columns differ in the source (NULL-safe)."""
    cur = dim.filter("is_current").select(key, *[F.col(c).alias(f"old_{c}") for c in tracked])
    src = source.select(key, *[F.col(c).alias(f"new_{c}") for c in tracked])
    changed = None
    for c in tracked:
        cond = _differs(f"old_{c}", f"new_{c}")
        changed = cond if changed is None else changed | cond
    return cur.join(src, key, "inner").filter(changed)


def scd2_merge(dim: DataFrame, source: DataFrame, as_of: date | str,
               key: str = "customer_id",
               tracked: tuple[str, ...] = ("customer_city", "customer_state"),
               carried: tuple[str, ...] = ("customer_zip_prefix",),
               version_col: str = "version", key_col: str = "customer_key") -> DataFrame:
    """Apply one snapshot to a type-2 history on ``as_of``.

    Changed current rows are closed (``valid_to = as_of``, not current). Every
    source key left without a current row, changed or new, opens a version one
    above its highest. Unchanged source rows and absent keys alter nothing;
    carried columns (the zip) are not updated without a tracked change. The
    whole new table is one plan, so closing and opening land together.
    """
    as_of_col = F.lit(as_of).cast("date")
    source = assert_unique(source.select(key, *tracked, *carried), [key])
    per_key = (dim.groupBy(key).agg(
        F.max(version_col).alias("_max_version"),
        F.max(F.when(F.col("is_current"), F.struct(*tracked))).alias("_current")))
    joined = source.join(per_key, key, "left")
    change = F.col("_current").isNull()
    for c in tracked:
        change = change | ~F.col(c).eqNullSafe(F.col(f"_current.{c}"))
    opening = joined.filter(change)
    closing = opening.filter(F.col("_current").isNotNull()).select(key, F.lit(True).alias("_close"))
    kept = (dim.join(closing, key, "left")
            .withColumn("_close", F.coalesce(F.col("_close"), F.lit(False)) & F.col("is_current"))
            .withColumn("valid_to", F.when(F.col("_close"), as_of_col).otherwise(F.col("valid_to")))
            .withColumn("is_current", F.col("is_current") & ~F.col("_close"))
            .select(*CUSTOMER_DIM_COLUMNS))
    opened = opening.select(
        key, *tracked, *carried,
        as_of_col.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        (F.coalesce(F.col("_max_version"), F.lit(0)) + 1).cast("int").alias(version_col))
    opened = opened.withColumn(key_col, surrogate_key(key, version_col)).select(*CUSTOMER_DIM_COLUMNS)
    return kept.unionByName(opened)


def lookup_current_key(facts: DataFrame, dim: DataFrame, key: str = "customer_id",
                       out_key: str = "customer_key", version: str | None = "version") -> DataFrame:
    """Resolve a natural key to the current version's surrogate; NULL if none."""
    cols = [F.col(key), F.col(out_key)] + ([F.col(version)] if version else [])
    cur = dim.filter("is_current").select(*cols)
    return facts.join(cur, key, "left")


def lookup_key_as_of(facts: DataFrame, dim: DataFrame, at: str, key: str = "customer_id",
                     extra: tuple[str, ...] = ("customer_key", "version")) -> DataFrame:
    """Resolve a natural key to the version valid on date column ``at``.

    A version matches when ``valid_from <= at < valid_to`` (NULL ``valid_to``
    is open-ended). Version 1 counts as valid from the beginning of time,
    since its ``valid_from`` is only the date it was first loaded. This is an
    equi-join on the key plus a range condition; a key's versions are few.
    """
    d = dim.select(F.col(key).alias("_dim_key"), "valid_from", "valid_to", "version",
                   *[c for c in extra if c != "version"])
    start_ok = (F.col("version") == 1) | (F.col("valid_from") <= F.col(at))
    end_ok = F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to"))
    cond = (facts[key] == d["_dim_key"]) & start_ok & end_ok
    joined = facts.join(d, cond, "left")
    return joined.drop("_dim_key", "valid_from", "valid_to")
