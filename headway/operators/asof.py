"""As-of enrichment: each position sees the catalog versions that had
arrived before it.

All messages are ordered by append time, catalog before position on a tie,
then partition and offset.  Each catalog version is valid from its own
append time until the append time of the next version of the same key, so
the lookup is an equi-join on the key plus a range condition, and every
position matches at most one version.  No window runs over positions, so
a busy key is split by adaptive skew handling like any other join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from headway.functions.text import parse_coordinate
from headway.operators.catalogs import versions
from headway.operators.enrich import apply_route_rules, apply_stop_rules, apply_stop_time_rules
from headway.operators.sequence import with_previous
from headway.schemas import CATALOG_KEYS, TOPIC_ROUTES, TOPIC_STOP_TIMES, TOPIC_STOPS


def version_intervals(parsed: DataFrame, topic: str, bucket_s: int = 86400) -> DataFrame:
    """Valid versions of ``topic`` with ``_from`` and ``_to`` (exclusive,
    null for the current version).  Versions replaced at the same instant
    get an empty interval and are dropped.

    The next version of a key is its previous one in reversed message
    order, found inside daily buckets, so a key with many versions is not
    ordered in one task."""
    keys = CATALOG_KEYS[topic]
    us = F.unix_micros("append_ts")
    rev = (versions(parsed, topic)
           .withColumn("_r1", -us).withColumn("_r2", -F.col("kafka_partition"))
           .withColumn("_r3", -F.col("kafka_offset")))
    nxt = with_previous(rev, keys, ["_r1", "_r2", "_r3"], -F.floor(us / (bucket_s * 1_000_000)), [],
                        prefix="_next")
    return (nxt.withColumn("_to", F.timestamp_micros(-F.col("_next_r1")))
            .withColumnRenamed("append_ts", "_from")
            .filter(F.col("_to").isNull() | (F.col("_to") > F.col("_from")))
            .drop("kafka_partition", "kafka_offset", "_r1", "_r2", "_r3", "_next_r1", "_next_r2", "_next_r3"))


def _in_force(prefix: str):
    at = F.col("append_ts")
    return (F.col(f"{prefix}_from") <= at) & (F.col(f"{prefix}_to").isNull() | (at < F.col(f"{prefix}_to")))


def enrich_as_of(positions: DataFrame, parsed_catalog: DataFrame) -> DataFrame:
    """The three lookups of the silver enrichment, each against the version
    of its key in force at the position's append time."""
    st = version_intervals(parsed_catalog, TOPIC_STOP_TIMES).select(
        F.col("trip_id").alias("_st_trip_id"), F.col("stop_sequence").alias("_st_sequence"),
        F.col("stop_id").alias("_st_stop_id"), F.col("arrival_time").alias("_st_arrival_time"),
        F.col("_from").alias("_st_from"), F.col("_to").alias("_st_to"))
    seq_text = F.col("currentStopSequence").cast("string")
    j1 = positions.join(st, (F.col("tripId") == F.col("_st_trip_id"))
                        & (seq_text == F.col("_st_sequence")) & _in_force("_st"), "left")
    step1 = apply_stop_time_rules(j1).drop("_st_from", "_st_to")

    sp = version_intervals(parsed_catalog, TOPIC_STOPS).select(
        F.col("stop_id").alias("_sp_stop_id"), F.col("stop_name").alias("stopName"),
        parse_coordinate("stop_lat").alias("stopLat"), parse_coordinate("stop_lon").alias("stopLon"),
        F.col("_from").alias("_sp_from"), F.col("_to").alias("_sp_to"))
    j2 = step1.join(sp, (F.col("stopId") == F.col("_sp_stop_id")) & _in_force("_sp"), "left")
    step2 = apply_stop_rules(j2).drop("_sp_from", "_sp_to")

    rt = version_intervals(parsed_catalog, TOPIC_ROUTES).select(
        F.col("route_id").alias("_rt_route_id"), F.col("route_long_name").alias("routeName"),
        F.col("_from").alias("_rt_from"), F.col("_to").alias("_rt_to"))
    j3 = step2.join(rt, (F.col("routeId") == F.col("_rt_route_id")) & _in_force("_rt"), "left")
    return apply_route_rules(j3).drop("_rt_from", "_rt_to")
