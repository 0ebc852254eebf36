"""Keep the first- or last-arrived record per key.

Implemented as a grouped aggregate: every other column is taken with
``min_by`` (or ``max_by``) over the arrival order, so all of them come from
the same record; aggregates whose column no consumer reads are pruned, and
so is the column at the scan. The aggregate runs partially on every map task before the shuffle,
so a key holding a large share of the rows is already one row per task when
it is shuffled. Because the result is a grouping, Catalyst knows the key is
unique afterwards and can drop a left join to it that no output column needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.feeds import ARRIVAL


def _keep_one(df: DataFrame, keys: list[str], order_by: list[str], last: bool) -> DataFrame:
    if not order_by:
        raise ValueError("an arrival order is required; physical row order is not an order")
    arrival = F.struct(*[F.col(c) for c in order_by])
    pick = F.max_by if last else F.min_by
    rest = [c for c in df.columns if c not in keys]
    kept = df.groupBy(*keys).agg(*[pick(F.col(c), arrival).alias(c) for c in rest])
    return kept.select(*df.columns)


def keep_first(df: DataFrame, keys: list[str], order_by: list[str] = ARRIVAL) -> DataFrame:
    """One row per key: the earliest by ``order_by``. NULL keys form one key."""
    return _keep_one(df, keys, order_by, last=False)


def keep_last(df: DataFrame, keys: list[str], order_by: list[str] = ARRIVAL) -> DataFrame:
    """One row per key: the latest by ``order_by``."""
    return _keep_one(df, keys, order_by, last=True)


def distinct_records(df: DataFrame, record_key: str = "ingest_seq") -> DataFrame:
    """One row per record number; repeated deliveries of a record are equal."""
    return keep_first(df, [record_key], [record_key])
