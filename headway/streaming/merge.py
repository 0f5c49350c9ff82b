"""Reports kept once: stored first copies, merged batch by batch.

Every fetch republishes reports, in any number of batches and at any time.  A
report is one entity id and vehicle timestamp; its copies share the hour of
that timestamp, so a batch only reads and rewrites the hours it has reports of.
A stored report is replaced only by a copy that arrived earlier (append time,
partition, offset).  The result doesn't depend on how the topic is cut into
batches, on their order, or on how late a copy comes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from headway.functions.text import signed_digits, signed_long
from headway.operators.dedupe import dedupe_positions
from headway.operators.enrich import enrich_positions
from headway.operators.positions import valid_positions
from headway.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from headway.session import run_folder
from headway.sources.tables import Tables
from headway.streaming.io import KafkaTopic, message_stream, trigger_args
from headway.streaming.store import PartitionedTable

ARRIVAL = "append_ts timestamp, kafka_partition int, kafka_offset long"
LAST_HOUR = 4102444800 // 3600


def hour_part(epoch_seconds: Column) -> Column:
    """Name of the part for an instant: its hour, or ``other`` outside the
    years 1970 to 2099 and for null, where only broken clocks end up."""
    hour = F.floor(epoch_seconds / 3600)
    return F.when(hour.between(0, LAST_HOUR), F.concat(F.lit("h"), hour.cast("string"))).otherwise("other")


def report_part() -> Column:
    """Part of a report: the hour of its timestamp; without a usable one, the
    hour of its arrival, as it then has no copies."""
    arrival = F.concat(F.lit("a"), F.floor(F.unix_seconds("append_ts") / 3600).cast("string"))
    return F.when(signed_digits("timestamp"), hour_part(signed_long("timestamp"))).otherwise(arrival)


def merge_reports(table: PartitionedTable, incoming: DataFrame, batch: int) -> list[str]:
    """Keep, per report, the copy that arrived first among the stored and the
    incoming rows.  Returns the parts that were written."""
    # Only what the table keeps is worked out and held.
    rows = incoming.select(*table.columns.names, report_part().alias("part")).persist()
    try:
        parts = [row["part"] for row in rows.select("part").distinct().collect()]
        stored = table.read(parts, before=batch)
        # A message that is read again is no second report.
        merged = dedupe_positions(stored.unionByName(rows.select(*stored.columns)))
        return table.replace(merged, batch)
    finally:
        rows.unpersist()


@contextmanager
def unseen_reports(index: PartitionedTable, positions: DataFrame, batch: int) -> Iterator[DataFrame]:
    """First copies of the reports that no earlier batch held.  The index then
    knows them; rows without a usable timestamp all pass."""
    first = dedupe_positions(positions).withColumn("part", report_part()).persist()
    try:
        usable = signed_digits("timestamp")
        known = index.read([row["part"] for row in first.filter(usable).select("part").distinct().collect()], batch)
        new = first.join(known.select("id", "timestamp"), ["id", "timestamp"], "left_anti")
        index.replace(known.unionByName(new.filter(usable).select(*known.columns)), batch)
        yield new.drop("part")
    finally:
        first.unpersist()


def run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], out: str, once: bool):
    """Start a query that hands its batches to ``process``; wait if it drains."""
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(**trigger_args(once)).start())
    if once:
        query.awaitTermination()
    return query


def silver_dedup_merge(spark: SparkSession, folder: str, output: str | None = None, once: bool = True,
                       source: str | KafkaTopic | None = None, max_files: int | None = None) -> DataFrame:
    """Merge batches of silver rows on (id, timestamp) into a table that
    equals one pass over all messages, however batches are split or replayed."""
    out = output or run_folder(spark, "silver_dedup_merge")
    t = Tables(spark, folder)
    st, stops, routes = t.stop_times, t.stops, t.routes
    table = silver_reports(spark, out)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Copies are resolved among all valid reports, whatever their status;
        # the kept copy then decides whether the report is a silver row.
        pos = valid_positions(batch).withColumn("is_silver", ~F.col("currentStatus").eqNullSafe("IN_TRANSIT_TO"))
        merge_reports(table, enrich_positions(pos, st, stops, routes), batch_id)

    query = run_batches(message_stream(spark, folder, source, max_files), process, out, once)
    return read_current(spark, out) if once else query


def silver_reports(spark: SparkSession, out: str) -> PartitionedTable:
    silver = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in SILVER_SCHEMA.fields)
    return PartitionedTable(spark, f"{out}/table", f"{ARRIVAL}, {silver}, is_silver boolean")


def read_current(spark: SparkSession, out: str) -> DataFrame:
    """The silver rows as of the last completed batch."""
    return silver_reports(spark, out).read().filter("is_silver").select(*SILVER_COLUMNS)


# Reference SQL (DuckDB dialect): the merged table equals the silver rows of
# the first copy of every report.
def _merged_sql() -> str:
    from headway.plans.silver import DEDUPED_SILVER_ROWS_SQL
    return DEDUPED_SILVER_ROWS_SQL + """
SELECT id, currentStatus, currentStopSequence, occupancyStatus, latitude, longitude, speed, "timestamp",
       routeId, startDate, startTime, tripId, vehicleId, delay, stopId, stopName, routeName, stopLat, stopLon,
       anomaly
FROM rows"""


SILVER_DEDUP_MERGE_SQL = _merged_sql()
