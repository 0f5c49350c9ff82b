"""Windowed summaries and current states maintained from the position stream.

Event time is the vehicle timestamp.  The reports are kept once each, in parts
by hour; a batch computes the windows of the hours it changed anew from their
reports.  So a report counts however late it is, copies count once, and medians
are exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.functions.text import signed_digits, signed_long
from headway.operators import analytics
from headway.operators.enrich import compact_schedule, enrich_stop_times, with_service_delay
from headway.operators.positions import valid_positions
from headway.session import run_folder
from headway.sources.tables import Tables
from headway.streaming.io import KafkaTopic, message_stream
from headway.streaming.merge import ARRIVAL, hour_part, merge_reports, run_batches
from headway.streaming.store import PartitionedTable

REPORT = (f"{ARRIVAL}, id string, timestamp string, routeId string, occupancyStatus string, currentStatus string, "
          "service_delay long")
DELAYS = ("routeId string, window_start timestamp, n long, mean_delay double, min_delay long, max_delay long, "
          "median_delay long, p90_delay long")
OCCUPANCY = "routeId string, window_start timestamp, occupancy_status string, n long, share double"


def _summarise(spark: SparkSession, folder: str, out: str, once: bool, source: str | KafkaTopic | None, max_files: int | None,
               summary: Callable[[DataFrame], DataFrame], columns: str) -> DataFrame:
    schedule = compact_schedule(Tables(spark, folder).stop_times).cache()
    reports = PartitionedTable(spark, f"{out}/reports", REPORT)
    windows = PartitionedTable(spark, f"{out}/windows", columns)

    def process(batch: DataFrame, batch_id: int) -> None:
        usable = valid_positions(batch).filter(signed_digits("timestamp"))
        changed = merge_reports(reports, with_service_delay(enrich_stop_times(usable, schedule)), batch_id)
        kept = reports.read(changed).filter(~F.col("currentStatus").eqNullSafe("IN_TRANSIT_TO"))
        found = summary(kept)
        windows.replace(found.withColumn("part", hour_part(F.unix_seconds("window_start"))), batch_id,
                        changed)

    query = run_batches(message_stream(spark, folder, source, max_files), process, out, once)
    return windows.read().drop("part") if once else query


def delay_summary_stream(spark: SparkSession, folder: str, output: str | None = None, once: bool = True,
                         source: str | KafkaTopic | None = None, max_files: int | None = None) -> DataFrame:
    """Hourly per-route true-delay statistics, maintained continuously."""
    out = output or run_folder(spark, "delay_summary_stream")
    return _summarise(spark, folder, out, once, source, max_files, analytics.delay_summary, DELAYS)


def occupancy_trend_stream(spark: SparkSession, folder: str, output: str | None = None, once: bool = True,
                           source: str | KafkaTopic | None = None, max_files: int | None = None) -> DataFrame:
    """Hourly per-route occupancy status counts and shares, maintained continuously."""
    out = output or run_folder(spark, "occupancy_trend_stream")
    return _summarise(spark, folder, out, once, source, max_files, analytics.occupancy_trend, OCCUPANCY)


STATE = ("vehicle_id string, timestamp long, tripId string, routeId string, currentStopSequence int, "
         "currentStatus string, occupancyStatus string, latitude double, longitude double, last_append_ts timestamp, "
         "kafka_partition int, kafka_offset long")


def vehicle_latest_state_stream(spark: SparkSession, folder: str, output: str | None = None, once: bool = True,
                                source: str | KafkaTopic | None = None, max_files: int | None = None) -> DataFrame:
    """The latest report of every vehicle, upserted as messages stream in; a
    late message with an older timestamp never replaces a newer one.

    The table has one row per vehicle, in parts by a hash of its id."""
    out = output or run_folder(spark, "vehicle_latest_state")
    table = PartitionedTable(spark, f"{out}/state", STATE)
    order = ["timestamp", "last_append_ts", "kafka_partition", "kafka_offset"]
    payload = [name for name in table.columns.names if name not in ("vehicle_id", *order)]

    def process(batch: DataFrame, batch_id: int) -> None:
        reports = valid_positions(batch).select(
            F.col("vehicleId").alias("vehicle_id"), signed_long("timestamp").alias("timestamp"),
            F.col("append_ts").alias("last_append_ts"), "kafka_partition", "kafka_offset", *payload)
        rows = reports.filter("vehicle_id is not null and timestamp is not null").withColumn(
            "part", F.concat(F.lit("v"), F.pmod(F.xxhash64("vehicle_id"), F.lit(16)).cast("string")))
        stored = table.read(before=batch_id)
        latest = stored.unionByName(rows.select(*stored.columns)).groupBy("part", "vehicle_id").agg(
            F.max(F.struct(*order, *payload)).alias("s")).select("part", "vehicle_id", "s.*")
        table.replace(latest, batch_id)

    query = run_batches(message_stream(spark, folder, source, max_files), process, out, once)
    return table.read().drop("part", "kafka_partition", "kafka_offset") if once else query
