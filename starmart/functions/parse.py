"""Lenient parsing of feed text: bad input becomes NULL, never an error.

Every parser strips surrounding white space first and accepts only a strict
shape, so values such as ``12,90``, ``R$ 39.90``, ``1,5kg`` or
``31/02/2018 10:00`` become NULL instead of being guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.functions.text import strip

# A plain decimal number: optional sign, digits with at most one point, and an
# optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# yyyy-MM-dd, optionally followed by a space or T, HH:mm:ss and a fraction.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"

MONEY = DecimalType(18, 2)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Parse to a decimal, rounding half away from zero; NULL if malformed."""
    s = strip(_col(col))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(DecimalType(precision, scale)))


def parse_double(col: Column | str) -> Column:
    """Parse to a double; NULL if malformed or too large for one."""
    s = strip(_col(col))
    number = s.try_cast("double")
    return F.when(s.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_int(col: Column | str) -> Column:
    """Parse a number and truncate it toward zero to an int; NULL if malformed."""
    s = strip(_col(col))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(DecimalType(38, 10)).try_cast("int"))


def parse_timestamp(col: Column | str, fmt: str | None = None) -> Column:
    """Parse a wall-clock time (no zone); NULL unless it names a real instant.

    Without ``fmt`` the accepted forms are ``yyyy-MM-dd HH:mm:ss``, the same
    with ``T``, and ``yyyy-MM-dd``, optionally with a fraction of a second.
    With ``fmt`` (a Spark datetime pattern such as ``dd/MM/yyyy HH:mm``) each
    value is parsed by that pattern instead.
    """
    s = strip(_col(col))
    if fmt:
        return F.try_to_timestamp(s, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))
