"""Stored tables read back, each job run twice; messages and snapshot files."""

import os
from collections import Counter

from pyspark.sql import functions as F

from headway.plans.catalogs import latest_routes, latest_stops
from headway.plans.feed import feed_snapshot_publish
from headway.plans.silver import vehicle_silver_batch
from headway.plans.tables import current_catalog, load_catalogs, load_silver, publish_snapshots, quarantine
from headway.plans.vehicles import position_message_validation
from headway.plans.catalogs import catalog_message_validation
from headway.schemas import SILVER_COLUMNS, TOPIC_ROUTES, TOPIC_STOPS
from headway.streaming.io import KafkaTopic
from headway.streaming.snapshots import silver_from_files


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_jobs_write_their_tables_once(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        load_silver(spark, folder, f"{scratch_dir}/silver", "first", "orc")
        load_catalogs(spark, folder, f"{scratch_dir}/catalogs")
        quarantine(spark, folder, f"{scratch_dir}/rejected", "first")
        publish_snapshots(spark, folder, f"{scratch_dir}/topic", "first")
    silver = spark.read.orc(f"{scratch_dir}/silver").select(*SILVER_COLUMNS)
    assert rows(silver) == rows(vehicle_silver_batch(spark, folder))
    for topic, job in ((TOPIC_ROUTES, latest_routes), (TOPIC_STOPS, latest_stops)):
        assert rows(current_catalog(spark, f"{scratch_dir}/catalogs", topic).read().drop("part")) == rows(job(spark, folder))
    bad = spark.read.parquet(f"{scratch_dir}/rejected")
    assert bad.count() == sum(job(spark, folder).filter("not is_valid").count()
                              for job in (position_message_validation, catalog_message_validation))
    published = feed_snapshot_publish(spark, folder).filter("not decode_failed").select("msg_value")
    assert rows(spark.read.parquet(f"{scratch_dir}/topic").select("msg_value")) == rows(published)


def test_snapshot_files_become_silver_rows(spark, data_root, scratch_dir):
    folder, landing = os.path.join(data_root, "sf0.001"), f"{scratch_dir}/landing"
    os.makedirs(landing)
    snapshots = spark.read.parquet(f"{folder}/feed_snapshots.parquet").filter("payload is not null").collect()
    for half in (snapshots[::2], snapshots[1::2]):
        for row in half:
            with open(f"{landing}/{row.snapshot_id}.pb", "wb") as file:
                file.write(row.payload)
        got = silver_from_files(spark, folder, landing, f"{scratch_dir}/out", max_files=1)
    # The same entities as messages, enriched in one pass.
    tables = f"{scratch_dir}/tables"
    messages = feed_snapshot_publish(spark, folder).select(
        F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
        F.current_timestamp().alias("append_ts"), F.lit("gtfs_realtime").alias("topic"),
        F.lit(None).cast("string").alias("msg_key"), "msg_value")
    messages.write.parquet(f"{tables}/vehicle_messages.parquet")
    for name in ("stop_times", "stops", "routes"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    assert rows(got.select(*SILVER_COLUMNS)) == rows(vehicle_silver_batch(spark, tables)) and got.count() > 0
    failed = spark.read.parquet(f"{scratch_dir}/out/rejected").count()
    assert failed == feed_snapshot_publish(spark, folder).filter("decode_failed").count() - spark.read.parquet(
        f"{folder}/feed_snapshots.parquet").filter("payload is null").count()


def test_kafka_options():
    topic = KafkaTopic("broker:9092", "positions", "latest", {"kafka.security.protocol": "SSL"})
    assert topic.reader_options(8) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "positions", "startingOffsets": "latest",
        "failOnDataLoss": "true", "minPartitions": "8", "kafka.security.protocol": "SSL"}
    assert topic.writer_options() == {"kafka.bootstrap.servers": "broker:9092", "topic": "positions",
                                      "kafka.security.protocol": "SSL"}
