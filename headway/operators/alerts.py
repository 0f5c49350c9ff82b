"""Trip updates and service alerts carried on the raw realtime topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from headway.functions.stats import nearest_rank
from headway.functions.time import instant
from headway.operators import json_kinds as J

ORDER = ["append_ts", "kafka_partition", "kafka_offset"]

TRIP_UPDATE_TYPE = ("struct<trip: struct<tripId: string, startDate: string, routeId: string>, "
                    "vehicle: struct<id: string>, timestamp: string, "
                    "stopTimeUpdate: array<struct<stopSequence: string, stopId: string, "
                    "arrival: struct<delay: string, time: string>>>>")
TRANSLATIONS = "struct<translation: array<struct<text: string, language: string>>>"
ALERT_TYPE = (f"struct<activePeriod: array<struct<start: string, end: string>>, "
              f"informedEntity: array<struct<routeId: string, stopId: string>>, effect: string, "
              f"headerText: {TRANSLATIONS}, descriptionText: {TRANSLATIONS}>")


def _entities_of(messages: DataFrame, field: str, type_ddl: str) -> DataFrame:
    meta = [c for c in ("kafka_partition", "kafka_offset", "append_ts") if c in messages.columns]
    # Most messages are positions: only text that can hold the field, perhaps with escaped letters, is parsed.
    text = F.col("msg_value")
    parsed = messages.filter(text.contains(field) | text.contains("\\u")).select(*meta, J.parse(text).alias("_v"))
    v = F.col("_v")
    keep = J.is_string(J.kind(v, "$.id")) & J.is_object(J.kind(v, f"$.{field}"))
    rows = parsed.select(F.inline(F.array(F.struct(
        *[F.col(c) for c in meta], keep.alias("_keep"), J.text_at(v, "$.id").alias("entity_id"),
        F.try_variant_get(v, f"$.{field}", type_ddl).alias("e")))))
    return rows.filter("_keep").drop("_keep")


def _number(c, kind):
    """The value as ``kind``; null where it isn't a number or doesn't fit."""
    return F.coalesce(c.try_cast(kind), c.try_cast("double").try_cast(kind))


def flatten_trip_updates(messages: DataFrame) -> DataFrame:
    """One row per predicted stop of every trip-update message."""
    tu = _entities_of(messages, "tripUpdate", TRIP_UPDATE_TYPE)
    return tu.select("kafka_partition", "kafka_offset", "entity_id", "e.trip", "e.vehicle", "e.timestamp",
                     F.posexplode("e.stopTimeUpdate").alias("element_index", "u")).select(
        "kafka_partition", "kafka_offset", F.col("element_index").cast("int"), "entity_id",
        F.col("trip.tripId").alias("tripId"), F.col("trip.startDate").alias("startDate"),
        F.col("trip.routeId").alias("routeId"), F.col("vehicle.id").alias("vehicleId"),
        _number(F.col("timestamp"), "long").alias("update_ts"),
        _number(F.col("u.stopSequence"), "int").alias("stopSequence"),
        F.col("u.stopId").alias("stopId"),
        _number(F.col("u.arrival.delay"), "int").alias("arrival_delay"),
        _number(F.col("u.arrival.time"), "long").alias("arrival_time"))


def _translation(col: str, lang: str):
    return F.get(F.filter(F.col(f"a.{col}.translation"), lambda t: t["language"] == lang), 0)["text"]


def flatten_alerts(messages: DataFrame) -> DataFrame:
    """One row per alert and informed entity, from the first message of
    each alert id (append time, partition, offset)."""
    alerts = _entities_of(messages, "alert", ALERT_TYPE)
    first = (alerts.groupBy("entity_id")
             .agg(F.min(F.struct(*ORDER, F.col("e").alias("a"))).alias("f"))
             .select(F.col("entity_id").alias("alert_id"), F.col("f.a").alias("a")))
    period = F.get("a.activePeriod", 0)
    return first.select(
        "alert_id", F.posexplode("a.informedEntity").alias("entity_index", "ie"),
        _number(period["start"], "long").alias("active_start"),
        _number(period["end"], "long").alias("active_end"),
        F.col("a.effect").alias("effect"),
        _translation("headerText", "fr").alias("header_fr"), _translation("headerText", "en").alias("header_en"),
        _translation("descriptionText", "fr").alias("description_fr"),
        _translation("descriptionText", "en").alias("description_en")).select(
        "alert_id", F.col("entity_index").cast("int"), F.col("ie.routeId").alias("route_id"),
        F.col("ie.stopId").alias("stop_id"), "active_start", "active_end", "effect",
        "header_fr", "header_en", "description_fr", "description_en")


def alert_intervals(flat: DataFrame) -> DataFrame:
    return flat.filter(F.col("route_id").isNotNull() & F.col("active_start").isNotNull()
                       & F.col("active_end").isNotNull()).select(
        "alert_id", "route_id", "active_start", "active_end").distinct()


def active_alerts_by_route_hour(flat: DataFrame) -> DataFrame:
    """Distinct alerts naming a route that are active during each UTC hour.

    A start or end that no timestamp can hold counts as missing, so such an
    alert has no hours.  Long alerts are spread by day before they are by hour,
    which keeps the lists short.
    """
    real = instant(F.col("active_start")).isNotNull() & instant(F.col("active_end")).isNotNull()
    iv = alert_intervals(flat).filter(real & (F.col("active_end") > F.col("active_start"))).select(
        "alert_id", "route_id", F.floor(F.col("active_start") / 3600).alias("first"),
        F.floor((F.col("active_end") - 1) / 3600).alias("last"))
    days = F.sequence(F.floor(F.col("first") / 24), F.floor(F.col("last") / 24))
    hours = F.sequence(F.greatest("first", F.col("day") * 24), F.least("last", F.col("day") * 24 + 23))
    return (iv.withColumn("day", F.explode(days)).select("alert_id", "route_id", F.explode(hours).alias("h"))
            .groupBy("route_id", F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"))
            .agg(F.countDistinct("alert_id").alias("n_alerts")))


def predicted_vs_observed(updates: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Error of the last prediction made before each observed arrival.

    Predictions and arrivals of one (trip run, stop sequence) are merged in
    time order; each arrival takes the last prediction at or before it (a
    prediction at the same second counts).  The key is one stop of one run,
    so no partition grows with the data.
    """
    keys = ["tripId", "startDate", "seq"]
    p = updates.filter(F.col("tripId").isNotNull() & F.col("startDate").isNotNull()
                       & F.col("stopSequence").isNotNull() & F.col("update_ts").isNotNull()
                       & F.col("arrival_time").isNotNull()).select(
        "tripId", "startDate", F.col("stopSequence").alias("seq"), F.col("update_ts").alias("t"),
        F.lit(0).alias("side"), "kafka_partition", "kafka_offset", F.col("arrival_time").alias("predicted"),
        F.lit(None).cast("string").alias("routeId"))
    a = arrivals.select("tripId", "startDate", F.col("currentStopSequence").alias("seq"),
                        F.col("arrival_ts").alias("t"), F.lit(1).alias("side"),
                        F.lit(None).cast("int").alias("kafka_partition"),
                        F.lit(None).cast("long").alias("kafka_offset"),
                        F.lit(None).cast("long").alias("predicted"), "routeId")
    w = (Window.partitionBy(*keys).orderBy("t", "side", "kafka_partition", "kafka_offset")
         .rowsBetween(Window.unboundedPreceding, 0))
    merged = p.unionByName(a).withColumn("_last", F.last("predicted", ignorenulls=True).over(w))
    scored = merged.filter((F.col("side") == 1) & F.col("_last").isNotNull()).withColumn(
        "error_s", F.col("_last") - F.col("t"))
    return scored.groupBy("routeId").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("error_s")).alias("mean_abs_error_s"),
        nearest_rank("error_s", 0.5).alias("median_error_s"))
