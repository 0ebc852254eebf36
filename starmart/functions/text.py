"""Text standardisation as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, LF, VT, FF, CR,
# space, NEL, no-break space, ogham space mark, the en quad to hair space
# range, line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space. The same class is valid in Java
# and RE2 regular expressions.
WHITE_SPACE = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_STRIP_PATTERN = rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def normalize(col: Column | str, case: str = "keep") -> Column:
    """Strip, then change case: ``lower``, ``upper`` or ``keep``."""
    stripped = strip(col)
    if case == "lower":
        return F.lower(stripped)
    if case == "upper":
        return F.upper(stripped)
    if case == "keep":
        return stripped
    raise ValueError(f"unknown case rule {case!r}")
