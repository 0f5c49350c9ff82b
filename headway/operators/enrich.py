"""Enrichment of vehicle positions with the schedule, stops and routes.

Three many-to-one left lookups: one position in, one row out.

* stop times by (trip, stop sequence as plain decimal text) give the
  scheduled stop and the delay;
* stops by that stop id give name, coordinates and the off-stop anomaly;
* routes by route id give the route's long name.

Keys compare as exact text and a null key never matches.  The silver table
reproduces the long-standing delay column (UTC clock minus local schedule
time); the true delay is :func:`with_service_delay`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from headway.functions.geo import beyond, haversine_m
from headway.functions.text import parse_coordinate, signed_digits, signed_long
from headway.functions.time import (clock_seconds, service_day_origin, service_seconds,
                                    strict_day_seconds)
from headway.schemas import AGENCY_ZONE, SILVER_COLUMNS

OFF_STOP_METRES = 500.0


def compact_schedule(stop_times: DataFrame) -> DataFrame:
    """One schedule row per (trip_id, stop_sequence); a repeated key keeps
    its smallest (stop_id, arrival_time).  Partial aggregation runs before
    the shuffle, and the join below reuses this hash partitioning."""
    m = F.min(F.struct("stop_id", "arrival_time")).alias("_m")
    return (stop_times.groupBy("trip_id", "stop_sequence").agg(m)
            .select(F.col("trip_id").alias("_st_trip_id"),
                    F.col("stop_sequence").alias("_st_sequence"),
                    F.col("_m.stop_id").alias("_st_stop_id"),
                    F.col("_m.arrival_time").alias("_st_arrival_time")))


def enrich_stop_times(positions: DataFrame, schedule: DataFrame) -> DataFrame:
    """Left lookup of the compacted schedule; adds ``stopId``, ``delay``,
    ``_st_matched`` and ``_st_arrival_time``."""
    seq_text = F.col("currentStopSequence").cast("string")
    joined = positions.join(
        schedule,
        (F.col("tripId") == F.col("_st_trip_id")) & (seq_text == F.col("_st_sequence")),
        "left")
    return apply_stop_time_rules(joined)


def apply_stop_time_rules(joined: DataFrame) -> DataFrame:
    """Stop and delay from a matched schedule row (``_st_trip_id`` non-null
    when matched, ``_st_stop_id``, ``_st_arrival_time``).

    When the report has a timestamp, the stop is kept only if the arrival
    time parses as strict ``HH:MM:SS`` (or ``24:00:00``); the delay is the
    report's UTC seconds of day minus those seconds, as text.
    """
    matched = F.col("_st_trip_id").isNotNull()
    ts = F.col("timestamp")
    arrival = strict_day_seconds(F.col("_st_arrival_time"))
    stop_id = (F.when(~matched, F.lit(None))
                .when(ts.isNull(), F.col("_st_stop_id"))
                .when(arrival.isNull(), F.lit(None))
                .otherwise(F.col("_st_stop_id")))
    delay = F.when(matched & arrival.isNotNull() & signed_digits(ts),
                   (clock_seconds(ts) - arrival).cast("string"))
    return (joined.withColumn("stopId", stop_id.cast("string"))
            .withColumn("delay", delay)
            .withColumn("_st_matched", matched)
            .drop("_st_trip_id", "_st_sequence", "_st_stop_id"))


def stop_lookup(stops: DataFrame) -> DataFrame:
    """Stops as a lookup: id, name and parsed coordinates."""
    return stops.select(F.col("stop_id").alias("_sp_stop_id"),
                        F.col("stop_name").alias("stopName"),
                        parse_coordinate("stop_lat").alias("stopLat"),
                        parse_coordinate("stop_lon").alias("stopLon"))


def route_lookup(routes: DataFrame) -> DataFrame:
    return routes.select(F.col("route_id").alias("_rt_route_id"),
                         F.col("route_long_name").alias("routeName"))


def enrich_stops(df: DataFrame, stops: DataFrame, metres: float = OFF_STOP_METRES) -> DataFrame:
    """Left lookup of stops by ``stopId``; adds name, coordinates, ``anomaly``
    (more than ``metres`` from the stop, never null) and ``_sp_found``."""
    joined = df.join(stop_lookup(stops), F.col("stopId") == F.col("_sp_stop_id"), "left")
    return apply_stop_rules(joined, metres)


def apply_stop_rules(joined: DataFrame, metres: float = OFF_STOP_METRES) -> DataFrame:
    distance = haversine_m("latitude", "longitude", "stopLat", "stopLon")
    return (joined.withColumn("anomaly", beyond(distance, metres))
            .withColumn("_sp_found", F.col("_sp_stop_id").isNotNull())
            .drop("_sp_stop_id"))


def enrich_routes(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Left lookup of routes by ``routeId``; adds ``routeName`` and ``_rt_found``."""
    joined = df.join(route_lookup(routes), F.col("routeId") == F.col("_rt_route_id"), "left")
    return apply_route_rules(joined)


def apply_route_rules(joined: DataFrame) -> DataFrame:
    return joined.withColumn("_rt_found", F.col("_rt_route_id").isNotNull()).drop("_rt_route_id")


def enrich_positions(positions: DataFrame, stop_times: DataFrame, stops: DataFrame,
                     routes: DataFrame) -> DataFrame:
    """All three lookups; keeps helper columns (``_st_*``, ``_sp_found``,
    ``_rt_found``) for derived measures.  Positions must already be valid."""
    return (positions
            .transform(lambda d: enrich_stop_times(d, compact_schedule(stop_times)))
            .transform(lambda d: enrich_stops(d, stops))
            .transform(lambda d: enrich_routes(d, routes)))


def project_silver(enriched: DataFrame) -> DataFrame:
    """The 20 silver columns in their fixed order and types."""
    return enriched.select(*SILVER_COLUMNS)


def with_service_delay(enriched: DataFrame, zone: str = AGENCY_ZONE) -> DataFrame:
    """Adds ``service_delay``: the report's epoch seconds minus the scheduled
    instant, counted from local noon minus twelve hours on ``startDate`` in
    ``zone``.  Correct across midnight, hours past 24 and clock changes;
    positive means late."""
    scheduled = (service_day_origin(F.col("startDate"), zone)
                 + service_seconds(F.col("_st_arrival_time")))
    delay = F.when(F.col("_st_matched"), signed_long("timestamp") - scheduled)
    return enriched.withColumn("service_delay", delay.cast("long"))


def with_stop_distance(df: DataFrame) -> DataFrame:
    """Adds ``distance_m`` from the report to its scheduled stop."""
    return df.withColumn("distance_m", haversine_m("latitude", "longitude", "stopLat", "stopLon"))
