"""Removal of republished vehicle reports.

Every fetch of the realtime feed republishes the whole snapshot, so one
report (entity id and vehicle timestamp) recurs in several messages.  The
first to arrive (append time, then partition, then offset) is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from headway.functions.text import signed_digits

ARRIVAL_ORDER = ["append_ts", "kafka_partition", "kafka_offset"]


def dedupe_positions(positions: DataFrame) -> DataFrame:
    """One row per (id, timestamp) for timestamps of signed digits; rows
    without a usable timestamp all pass through.

    A single aggregation does both: usable rows group on (id, timestamp),
    the others on their own (partition, offset), which is unique.  ``min``
    over a struct led by the arrival order is computed partially before the
    shuffle, so a hot report with many copies never lands whole in one task.
    """
    payload = [c for c in positions.columns if c not in ARRIVAL_ORDER]
    usable = signed_digits("timestamp")
    g_kind = F.when(usable, F.lit(0)).otherwise(F.lit(1))
    g_a = F.when(usable, F.col("id")).otherwise(F.col("kafka_partition").cast("string"))
    g_b = F.when(usable, F.col("timestamp")).otherwise(F.col("kafka_offset").cast("string"))
    first = F.min(F.struct(*ARRIVAL_ORDER, *payload)).alias("_first")
    # Rows are sorted by their group; a number in front settles nearly all comparisons.
    return (positions.groupBy(F.xxhash64(g_a, g_b).alias("_g"), g_kind.alias("_g0"), g_a.alias("_g1"), g_b.alias("_g2"))
            .agg(first)
            .select(*[F.col(f"_first.{c}").alias(c) for c in positions.columns]))
