"""Text rules for values that arrive as strings."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SIGNED_DIGITS = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    """Strip leading and trailing characters up to U+0020, as the JVM's trim does."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def signed_digits(c) -> Column:
    """True when the text is an optional sign followed by digits only."""
    return F.coalesce(_col(c).rlike(SIGNED_DIGITS), F.lit(False))


def signed_long(c) -> Column:
    """The text as a long when it is signed digits that fit, else null."""
    c = _col(c)
    return F.when(signed_digits(c), c.try_cast("long"))


def parse_coordinate(c) -> Column:
    """Decimal text to double: outer white space and ``NaN`` allowed, anything
    else (empty text, comma decimals, words) gives null."""
    t = java_trim(c)
    return (F.when(t == "NaN", F.lit(float("nan")))
             .when(t.rlike(DECIMAL_TEXT), t.try_cast("double")))
