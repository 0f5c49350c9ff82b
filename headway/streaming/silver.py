"""Continuous silver enrichment and its derived streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.functions.geo import haversine_m
from headway.operators.catalogs import parse_catalog_messages
from headway.operators.asof import enrich_as_of
from headway.operators.enrich import (compact_schedule, enrich_routes, enrich_stop_times, enrich_stops,
                                      project_silver)
from headway.operators.positions import drop_in_transit, valid_positions
from headway.schemas import SILVER_COLUMNS, TOPIC_ANOMALIES, TOPIC_ENRICHED
from headway.session import run_folder
from headway.sources.tables import Tables
from headway.streaming.io import KafkaTopic, message_stream, table_stream, trigger_args, write_messages
from headway.streaming.merge import run_batches, unseen_reports
from headway.streaming.store import PartitionedTable

ALERT_COLUMNS = ("id", "vehicleId", "routeId", "routeName", "stopId", "stopName", "timestamp", "latitude", "longitude")


def enrich_stream(positions: DataFrame, stop_times: DataFrame, stops: DataFrame,
                  routes: DataFrame) -> DataFrame:
    """Stream-static enrichment.  The catalogs are compacted and cached
    before the first position is processed, so every micro-batch joins the
    same loaded catalogs."""
    schedule = compact_schedule(stop_times).cache()
    schedule.count()
    return (positions.transform(lambda d: enrich_stop_times(d, schedule))
            .transform(lambda d: enrich_stops(d, stops))
            .transform(lambda d: enrich_routes(d, routes)))


def silver_stream_rows(spark: SparkSession, folder: str, source: str | KafkaTopic | None = None) -> DataFrame:
    t = Tables(spark, folder)
    pos = drop_in_transit(valid_positions(message_stream(spark, folder, source)))
    return project_silver(enrich_stream(pos, t.stop_times, t.stops, t.routes))


def vehicle_silver_stream(spark: SparkSession, folder: str, output: str | None = None,
                          once: bool = True, source: str | KafkaTopic | None = None) -> DataFrame:
    """Append silver rows continuously to a Parquet table; the file sink's
    log and the checkpoint make restarts exactly-once.  Returns the table."""
    out = output or run_folder(spark, "vehicle_silver_stream")
    q = (silver_stream_rows(spark, folder, source).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/table")
         .trigger(**trigger_args(once)).start())
    if not once:
        return q
    q.awaitTermination()
    return spark.read.schema(_silver_schema()).parquet(f"{out}/table")


def _silver_schema():
    from headway.schemas import SILVER_SCHEMA
    return SILVER_SCHEMA


def anomaly_messages(silver: DataFrame) -> DataFrame:
    """Silver rows as JSON messages keyed by (id, timestamp), null fields
    written as JSON null."""
    value = F.to_json(F.struct(*SILVER_COLUMNS), {"ignoreNullFields": "false"})
    key = F.to_json(F.struct("id", "timestamp"), {"ignoreNullFields": "false"})
    return silver.select(key.alias("msg_key"), value.alias("msg_value"), "anomaly")


def silver_anomaly_routing(spark: SparkSession, folder: str, output: str | None = None, once: bool = True,
                           source: str | KafkaTopic | None = None, targets: dict[str, KafkaTopic] | None = None) -> DataFrame:
    """Route silver rows to the anomaly topic or the enriched topic as messages.

    Each batch is enriched once and then split.  ``targets`` names the Kafka
    topic of either kind; by default both are message folders in ``output``.
    """
    out = output or run_folder(spark, "silver_anomaly_routing")
    t = Tables(spark, folder)
    schedule, stops, routes = compact_schedule(t.stop_times).cache(), t.stops, t.routes
    places = {topic: (targets or {}).get(topic, f"{out}/{topic}/messages") for topic in (TOPIC_ANOMALIES, TOPIC_ENRICHED)}

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = enrich_stops(enrich_stop_times(drop_in_transit(valid_positions(batch)), schedule), stops)
        topic = F.when(F.col("anomaly"), TOPIC_ANOMALIES).otherwise(TOPIC_ENRICHED).alias("topic")
        routed = anomaly_messages(project_silver(enrich_routes(rows, routes))).select(topic, "msg_key", "msg_value").persist()
        for name, place in places.items():
            write_messages(routed.filter(F.col("topic") == name), place, batch_id)
        routed.unpersist()

    query = run_batches(message_stream(spark, folder, source), process, out, once)
    folders = [place for place in places.values() if isinstance(place, str)]
    if not once or not folders:
        return query
    return spark.read.schema("topic string, msg_key string, msg_value string").parquet(
        *[f"{place}/batch=*" for place in folders])


def live_anomaly_feed(spark: SparkSession, folder: str, output: str | None = None, once: bool = True,
                      source: str | KafkaTopic | None = None, max_files: int | None = None,
                      target: KafkaTopic | None = None) -> DataFrame:
    """One alert message per distinct anomalous report, as it arrives: rows of
    a table in ``output``, and JSON messages on ``target`` if that is given.

    An index of all reports seen so far tells copies, however late they come
    and whatever was restarted in between."""
    out = output or run_folder(spark, "live_anomaly_feed")
    t = Tables(spark, folder)
    schedule, stops, routes = compact_schedule(t.stop_times).cache(), t.stops, t.routes
    index = PartitionedTable(spark, f"{out}/seen", "id string, timestamp string")

    def process(batch: DataFrame, batch_id: int) -> None:
        with unseen_reports(index, valid_positions(batch), batch_id) as new:
            rows = enrich_stops(enrich_stop_times(drop_in_transit(new), schedule), stops)
            distance = haversine_m("latitude", "longitude", "stopLat", "stopLon").alias("distance_m")
            place = f"{out}/alerts/batch={batch_id}"
            alerts = enrich_routes(rows, routes).filter("anomaly").select(*ALERT_COLUMNS, distance)
            alerts.write.mode("overwrite").parquet(place)
        if target:
            written = spark.read.schema(alerts.schema).parquet(place)
            write_messages(written.select(F.col("id").alias("msg_key"), F.to_json(F.struct("*")).alias("msg_value")), target)

    query = run_batches(message_stream(spark, folder, source, max_files), process, out, once)
    if not once:
        return query
    types = {field.name: field.dataType.simpleString() for field in _silver_schema().fields}
    ddl = ", ".join(f"`{name}` {types[name]}" for name in ALERT_COLUMNS)
    return spark.read.schema(f"{ddl}, distance_m double").parquet(f"{out}/alerts").drop("batch")


def topic_mirror(spark: SparkSession, folder: str, output: str | None = None, once: bool = True,
                 source: str | KafkaTopic | None = None) -> DataFrame:
    """Copy every message, key and value unchanged, to a mirror folder; the
    checkpoint makes the copy resume where it stopped, without repeats."""
    out = output or run_folder(spark, "topic_mirror")
    q = (message_stream(spark, folder, source).select("msg_key", "msg_value")
         .writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/mirror")
         .trigger(**trigger_args(once)).start())
    if not once:
        return q
    q.awaitTermination()
    return spark.read.schema("msg_key string, msg_value string").parquet(f"{out}/mirror")


def vehicle_silver_changelog_stream(spark: SparkSession, folder: str, output: str | None = None, once: bool = True,
                                    source: str | KafkaTopic | None = None, max_files: int | None = None,
                                    max_wait_s: int = 60) -> DataFrame:
    """Silver enrichment against catalogs that change while the job runs.

    Both topics are read as one stream (``source`` may name a landing folder of
    both).  Catalog versions go to a state table, and a position waits until
    every version that arrived before it is there.  A run that drains the topics
    therefore enriches at its end, whatever the order of its batches.  A run
    that goes on enriches positions once both topics have passed their append
    time; a quiet topic holds them back for ``max_wait_s`` seconds of append
    time at most.  Each position is enriched once and never revisited.
    """
    out = output or run_folder(spark, "vehicle_silver_changelog_stream")
    if source is None:
        messages = table_stream(spark, folder, "vehicle_messages", max_files=max_files).unionByName(
            table_stream(spark, folder, "catalog_messages", max_files=max_files))
    else:
        messages = message_stream(spark, folder, source, max_files)
    state = f"{out}/_catalog_state"
    is_catalog = F.col("topic").startswith("cat_")
    positions = lambda batch: drop_in_transit(valid_positions(batch.filter(~is_catalog)))
    waiting = PartitionedTable(spark, f"{out}/waiting", positions(messages).schema)
    latest: dict[bool, float] = {}

    def enrich(rows: DataFrame, name: str) -> None:
        versions = spark.read.parquet(state).drop("batch")
        project_silver(enrich_as_of(rows, versions)).write.mode("overwrite").parquet(f"{out}/silver/batch={name}")

    def process(batch: DataFrame, batch_id: int) -> None:
        versions = parse_catalog_messages(batch.filter(is_catalog)).filter("is_valid")
        versions.drop("msg_value").write.mode("overwrite").parquet(f"{state}/batch={batch_id}")
        part = F.lit(f"b{batch_id}")
        if once:
            waiting.replace(positions(batch).withColumn("part", part), batch_id)
            return
        for row in batch.groupBy(is_catalog.alias("catalog")).agg(F.max(F.unix_micros("append_ts")).alias("at")).collect():
            latest[row["catalog"]] = max(row["at"], latest.get(row["catalog"], row["at"]))
        newest = max(latest.values(), default=0)
        passed = max(newest - max_wait_s * 1_000_000, min(latest.values()) if len(latest) == 2 else 0)
        rows = waiting.read(before=batch_id).drop("part").unionByName(positions(batch)).persist()
        ready = F.unix_micros("append_ts") < passed
        enrich(rows.filter(ready), str(batch_id))
        waiting.replace(rows.filter(~ready).withColumn("part", part), batch_id, waiting.parts(batch_id))
        rows.unpersist()

    query = run_batches(messages, process, out, once)
    if not once:
        return query
    held = waiting.parts()
    if held:
        # If this is cut short, the next run writes the same folder again.
        enrich(waiting.read().drop("part"), f"{max(held.values())}_drained")
        waiting.clear()
    return spark.read.schema(_silver_schema()).parquet(f"{out}/silver").select(*SILVER_COLUMNS)


# Reference SQL (DuckDB dialect) for the final tables of three streams;
# tests compare the drained streams with it.
def _dedup_silver_sql(select: str) -> str:
    from headway.plans.silver import DEDUPED_SILVER_ROWS_SQL
    return DEDUPED_SILVER_ROWS_SQL + "\n" + select


LIVE_ANOMALY_FEED_SQL = _dedup_silver_sql("""
SELECT id, vehicleId, routeId, routeName, stopId, stopName, "timestamp", latitude, longitude, dist AS distance_m
FROM rows WHERE anomaly""")

TOPIC_MIRROR_SQL = "SELECT msg_key, msg_value FROM vehicle_messages"
