"""Jobs that keep stored tables: silver rows, current catalogs, rejected messages.

Each can run again at any time: a load replaces what the same load wrote before,
and a current table changes all at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.operators.catalogs import latest, parse_catalog_messages
from headway.operators.positions import quarantine_positions
from headway.plans.silver import vehicle_silver_batch
from headway.schemas import CATALOG_FIELDS
from headway.sources.feed import decode_feed_snapshots, explode_entities
from headway.sources.tables import Tables
from headway.streaming.io import KafkaTopic, write_messages
from headway.streaming.store import PartitionedTable


def load_silver(spark: SparkSession, folder: str, output: str, load: str, file_format: str = "parquet",
                job: Callable[[SparkSession, str], DataFrame] = vehicle_silver_batch) -> None:
    """Add the silver rows of the messages in ``folder`` to a stored table.

    ``load`` names this delivery, such as its date.  ``job`` may be another one
    that gives silver rows, such as ``silver_backfill_as_of``.
    """
    job(spark, folder).write.format(file_format).mode("overwrite").save(f"{output}/load={load}")


def current_catalog(spark: SparkSession, output: str, topic: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{output}/{topic}", ", ".join(f"{name} string" for name in CATALOG_FIELDS[topic]))


def load_catalogs(spark: SparkSession, folder: str, output: str) -> None:
    """Replace the current routes, stops and stop times by what their topics
    say now."""
    messages = Tables(spark, folder).catalog_messages
    for topic in CATALOG_FIELDS:
        rows = latest(parse_catalog_messages(messages.filter(F.col("topic") == topic)), topic)
        current_catalog(spark, output, topic).overwrite(rows.withColumn("part", F.lit("all")))


def quarantine(spark: SparkSession, folder: str, output: str, load: str) -> None:
    """Keep the rejected messages of all topics with their raw text."""
    t = Tables(spark, folder)
    catalogs = parse_catalog_messages(t.catalog_messages).filter(~F.col("is_valid"))
    rejected = quarantine_positions(t.vehicle_messages)
    keys = ["topic", "kafka_partition", "kafka_offset"]
    rejected = rejected.unionByName(t.catalog_messages.join(catalogs.select(*keys), keys, "left_semi").select(*rejected.columns))
    rejected.write.mode("overwrite").parquet(f"{output}/load={load}")


def publish_snapshots(spark: SparkSession, folder: str, target: str | KafkaTopic, load: str) -> None:
    """Publish each entity of the archived snapshots as one message."""
    snapshots = Tables(spark, folder).feed_snapshots.select("snapshot_id", "payload")
    entities = explode_entities(decode_feed_snapshots(snapshots), ["snapshot_id"]).filter(~F.col("decode_failed"))
    write_messages(entities.select(F.lit(None).cast("string").alias("msg_key"), "msg_value"), target, load)
