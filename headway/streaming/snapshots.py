"""Silver rows straight from fetched snapshot files, without a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.operators.enrich import compact_schedule, enrich_routes, enrich_stop_times, enrich_stops
from headway.operators.positions import drop_in_transit, valid_positions
from headway.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from headway.session import run_folder
from headway.sources.feed import decode_feed_snapshots, explode_entities, snapshot_file_stream
from headway.sources.tables import Tables
from headway.streaming.merge import run_batches

PLACE = ["snapshot_path", "entity_index"]


def silver_from_files(spark: SparkSession, folder: str, landing: str, output: str | None = None, once: bool = True,
                      max_files: int | None = None) -> DataFrame:
    """Decode and enrich snapshot files (``.pb``) as they arrive in ``landing``,
    against the catalogs of ``folder``.

    Returns the silver rows with the path of their snapshot and their place in
    it.  Each file is read once, also across restarts.  Files that don't decode
    are listed in ``<output>/rejected`` and stop nothing.
    """
    out = output or run_folder(spark, "silver_from_files")
    t = Tables(spark, folder)
    schedule, stops, routes = compact_schedule(t.stop_times).cache(), t.stops, t.routes

    def process(batch: DataFrame, batch_id: int) -> None:
        entities = explode_entities(decode_feed_snapshots(batch.select("snapshot_path", "payload")), PLACE[:1]).persist()
        (entities.filter("decode_failed").select("snapshot_path").write.mode("overwrite")
         .parquet(f"{out}/rejected/batch={batch_id}"))
        rows = drop_in_transit(valid_positions(entities, carry=PLACE))
        rows = enrich_routes(enrich_stops(enrich_stop_times(rows, schedule), stops), routes)
        rows.select(*PLACE, *SILVER_COLUMNS).write.mode("overwrite").parquet(f"{out}/silver/batch={batch_id}")
        entities.unpersist()

    query = run_batches(snapshot_file_stream(spark, landing, max_files), process, out, once)
    if not once:
        return query
    silver = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in SILVER_SCHEMA.fields)
    return (spark.read.schema(f"snapshot_path string, entity_index int, {silver}").parquet(f"{out}/silver")
            .select(*PLACE, *[F.col(name) for name in SILVER_COLUMNS]))
