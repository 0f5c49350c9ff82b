"""Feed snapshot jobs: publication of entities and a decoding audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.sources.feed import decode_feed_snapshots, explode_entities
from headway.sources.tables import Tables


def feed_snapshot_publish(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON message per feed entity of every archived snapshot; snapshots
    that cannot be decoded are reported, not fatal."""
    snaps = Tables(spark, folder).feed_snapshots.select("snapshot_id", "payload")
    return explode_entities(decode_feed_snapshots(snaps), ["snapshot_id"])


def snapshot_decode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot: decodes or not, entity counts by kind, feed age at fetch."""
    snaps = Tables(spark, folder).feed_snapshots.select("snapshot_id", "http_status", "fetched_at", "payload")
    d = decode_feed_snapshots(snaps)
    ok = F.col("decodes")

    def count_kind(flag: str):
        return F.when(ok, F.size(F.filter("entities", lambda e: e[flag])))

    age = F.floor(F.unix_micros("fetched_at") / 1_000_000).cast("long") - F.col("header_ts")
    return d.select("snapshot_id", "http_status", ok.alias("decodes"),
                    F.when(ok, F.col("header_ts")).alias("header_ts"),
                    F.when(ok, F.size("entities")).alias("n_entities"),
                    count_kind("has_vehicle").alias("n_vehicle"),
                    count_kind("has_trip_update").alias("n_trip_update"),
                    count_kind("has_alert").alias("n_alert"),
                    F.when(ok, age).alias("feed_age_s"))
