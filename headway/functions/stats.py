"""Exact order statistics."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def nearest_rank(col_name: str, p: float) -> Column:
    """Nearest-rank percentile: the smallest value with at least ``p`` of the
    values at or below it.  Spark's discrete percentile keeps a value-count
    map per group and merges partial maps, so hot groups are pre-aggregated
    before the shuffle."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col_name}`)").cast("long")
