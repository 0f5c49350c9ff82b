"""Type-exact JSON inspection with Spark's VARIANT type.

Messages are parsed once with ``try_parse_json`` (malformed text gives
null instead of failing the job).  ``schema_of_variant`` then reports the
JSON kind found at a path, which lets validation tell a string from a
bare number, a boolean or an object without a Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

NUMERIC_KINDS = ("BIGINT", "DOUBLE", "TINYINT", "SMALLINT", "INT", "FLOAT")
INTEGER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse(text: Column) -> Column:
    """The text as one JSON value; null when it is malformed or when anything
    but white space follows the value.

    The parser itself stops after the first value.  So the text is parsed as
    the first item of a list whose second item is the text's hash, which is
    found there only if the text is exactly one value.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))

    def only_value(p: Column) -> Column:
        return F.when(F.try_variant_get(p, "$[1]", "bigint") == mark, F.try_variant_get(p, "$[0]", "variant"))

    return once(pair, only_value)


def at(v: Column, path: str) -> Column:
    """The variant at a JSON path (SQL null when absent)."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column, path: str) -> Column:
    """JSON kind at a path: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    OBJECT<...>, ARRAY<...>, VOID for JSON null; SQL null when absent."""
    return F.schema_of_variant(at(v, path))


def missing(k: Column) -> Column:
    """Absent or JSON null."""
    return k.isNull() | (k == "VOID")


def is_object(k: Column) -> Column:
    return F.coalesce(k.startswith("OBJECT"), F.lit(False))


def is_string(k: Column) -> Column:
    return F.coalesce(k == "STRING", F.lit(False))


def is_number(k: Column) -> Column:
    return F.coalesce(k.startswith("DECIMAL") | k.isin(*NUMERIC_KINDS), F.lit(False))


def text_at(v: Column, path: str) -> Column:
    """String value at a path; bare numbers are rendered as their text."""
    return F.try_variant_get(v, path, "string")
