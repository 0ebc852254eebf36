"""Surrogate keys that depend only on the natural key.

A hash of the natural key is stable across runs, data sets, partitionings and
load orders, and needs no global ordering (a serial key would need a window
over the whole table). Collisions are caught by the uniqueness checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: str | Column) -> Column:
    """A 64-bit key from non-NULL natural key columns."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])
