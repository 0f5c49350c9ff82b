"""Order-dependent steps that stay parallel when one key is very large.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key
to one task.  Here rows are first cut into (key, time bucket) partitions;
the window runs inside each bucket, and the first row of a bucket takes its
predecessor from the last row of the nearest earlier bucket of the same
key, found on a small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def with_previous(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                  carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + c`` for every column in ``order`` and ``carry``: the
    values of the previous row of the same key in ``order``.  ``bucket``
    must be non-decreasing in ``order`` (a coarse function of its first
    column)."""
    cols = list(dict.fromkeys(order + carry))
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    in_bucket = rows.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols],
                            F.row_number().over(w).alias("_rn"))
    # Summarise from the windowed rows: they are already partitioned by
    # (key, bucket), so this aggregate adds no shuffle and the source is
    # read once (the shared exchange is reused).
    last = (in_bucket.groupBy(*keys, b)
            .agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy(b)
    carried = last.select(*keys, b, F.lag("_last").over(wb).alias("_before"))
    joined = in_bucket.join(carried, [*keys, b], "left")
    first = F.col("_rn") == 1
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(first, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")).alias(prefix + c)
          for c in cols])
    return out


def running_max_before(df: DataFrame, value: str, order: list[str], bucket: Column,
                       out: str, fan_out: int = 360) -> DataFrame:
    """Adds ``out``: the greatest ``value`` among all rows strictly earlier
    in the global ``order`` (null for the first).

    Three levels replace one global window: rows inside their bucket, bucket
    maxima inside groups of ``fan_out`` buckets, and group maxima in one
    small global window (one row per group), so no task sees more than a
    bucket of rows or a group of buckets."""
    b, g = "_bucket", "_group"
    rows = df.withColumn(b, bucket)
    w = Window.partitionBy(b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_within", F.max(value).over(w))
    per_bucket = (within.groupBy(b).agg(F.max(value).alias("_bmax"))
                  .withColumn(g, F.floor(F.col(b) / fan_out)))
    wb = Window.partitionBy(g).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    in_group = per_bucket.withColumn("_gcarry", F.max("_bmax").over(wb))
    per_group = per_bucket.groupBy(g).agg(F.max("_bmax").alias("_gmax"))
    wg = Window.orderBy(g).rowsBetween(Window.unboundedPreceding, -1)
    before_group = per_group.select(g, F.max("_gmax").over(wg).alias("_before"))
    carried = (in_group.join(before_group, g, "left")
               .select(b, F.greatest("_gcarry", "_before").alias("_carry")))
    return (within.join(carried, b, "left")
            .withColumn(out, F.greatest("_within", "_carry"))
            .drop("_within", "_carry", b))
