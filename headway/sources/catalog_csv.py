"""Catalog CSV files (GTFS text files) and their publication as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


class CatalogFileError(ValueError):
    """A catalog file that must not be published (ragged or without data)."""


def scan_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed, double-quoted CSV file with every column as text.

    Empty cells read as empty strings; white space, accents, commas and
    doubled quotes survive.  The whole file is checked with every column
    read, so a line with a different number of cells, or a file without a
    data line, raises :class:`CatalogFileError` before anything is returned.
    """
    df = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
          .option("mode", "FAILFAST").option("inferSchema", False)
          .option("enforceSchema", False).option("encoding", "UTF-8")
          .csv(path))
    _check_cell_counts(spark, path, len(df.columns))
    return df.fillna("")


def _check_cell_counts(spark: SparkSession, path: str, n_columns: int) -> None:
    """Every non-empty line must have as many cells as the header, and there
    must be a data line.  Cells are counted as commas outside quoted text."""
    lines = spark.read.text(path).filter(F.col("value") != "")
    unquoted = F.regexp_replace("value", r'"([^"]|"")*"', "")
    cells = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1
    n_lines, n_bad = lines.select(F.count(F.lit(1)), F.count_if(cells != n_columns)).first()
    if n_bad:
        raise CatalogFileError(f"catalog file {path} has {n_bad} lines whose cell count differs from the header")
    if n_lines <= 1:
        raise CatalogFileError(f"catalog file {path} has no data line")


def publish_catalog(df: DataFrame, topic: str) -> DataFrame:
    """One message per row: ``topic`` and a JSON object of every column as a
    string, keys in name order, empty cells as empty strings."""
    cols = sorted(df.columns)
    value = F.to_json(F.struct(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in cols]))
    return df.select(F.lit(topic).alias("topic"), value.alias("msg_value"))
