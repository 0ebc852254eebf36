"""Exact rounding of ratios and date keys.

Rounding a double is not reproducible across engines (1.005 may become 1.0 or
1.01), so rounded means and percentages are computed from integer sums and
counts with integer arithmetic, and converted to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals.

    ``num`` and ``den`` are integral; the result is a double, and NULL when
    ``den`` is 0 or NULL.
    """
    scale = 10 ** digits
    quotient = F.call_function("div", F.abs(num) * (2 * scale) + den, F.nullif(den * 2, F.lit(0)))
    signed = F.when(num < 0, -quotient).otherwise(quotient)
    return F.when(den > 0, signed / F.lit(float(scale)))


def date_key(col: Column) -> Column:
    """A date as the integer yyyymmdd."""
    return F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)


def month_key(col: Column) -> Column:
    """A date's month as the integer yyyymm."""
    return F.year(col) * 100 + F.month(col)
