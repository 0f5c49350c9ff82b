"""Message-level jobs over the raw realtime topic: validation, copies,
feed health and per-vehicle behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.functions.geo import haversine_m
from headway.functions.stats import nearest_rank
from headway.functions.text import parse_coordinate, signed_digits, signed_long
from headway.functions.time import epoch_hour
from headway.operators.dedupe import ARRIVAL_ORDER
from headway.operators.positions import message_kind, parse_positions, validate_positions
from headway.operators.sequence import running_max_before, with_previous
from headway.operators.spatial import nearest_stop
from headway.plans.base import kept_positions, positions
from headway.sources.tables import Tables

SILENCE_S = 600
WATERMARK_S = 600
FROZEN_S = 300
JUMP_SPEED_MS = 40.0


def _epoch_floor(ts_col: str):
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(F.col(ts_col)) / 1_000_000).cast("long")


def position_message_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw message flagged as a usable position or a reject."""
    return validate_positions(Tables(spark, folder).vehicle_messages)


def position_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The messages kept after dropping republished copies of a report."""
    return kept_positions(spark, folder).select("kafka_partition", "kafka_offset", "id", "timestamp")


def message_kind_census(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages per UTC hour by entity kind and validity."""
    parsed = parse_positions(Tables(spark, folder).vehicle_messages, keep_variant=True)
    return (parsed.groupBy(epoch_hour("append_ts").alias("hour"),
                           message_kind(F.col("_v"), F.col("is_valid")).alias("kind"))
            .agg(F.count(F.lit(1)).alias("n")))


def feed_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of arrival: how far behind vehicle time reports reach the topic."""
    rows = positions(spark, folder).filter(signed_digits("timestamp")).withColumn(
        "lag_s", _epoch_floor("append_ts") - signed_long("timestamp"))
    return rows.groupBy(epoch_hour("append_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), nearest_rank("lag_s", 0.5).alias("p50_lag_s"),
        nearest_rank("lag_s", 0.99).alias("p99_lag_s"), F.max("lag_s").alias("max_lag_s"),
        F.count_if(F.col("lag_s") > 300).alias("n_late"),
        F.count_if(F.col("lag_s") < 0).alias("n_future"))


def frozen_vehicle_reports(spark: SparkSession, folder: str, span_s: int = FROZEN_S) -> DataFrame:
    """Reports republished unchanged for more than ``span_s`` seconds."""
    rows = positions(spark, folder).filter(F.col("timestamp").isNotNull())
    groups = rows.groupBy("id", "timestamp").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("append_ts").alias("first_append"),
        F.max("append_ts").alias("last_append"))
    span = F.unix_micros("last_append") - F.unix_micros("first_append")
    return groups.filter(span > F.lit(span_s * 1_000_000))


def late_message_audit(spark: SparkSession, folder: str, watermark_s: int = WATERMARK_S,
                       bucket_s: int = 10) -> DataFrame:
    """Per UTC hour: reports that fall behind a ``watermark_s`` event-time
    watermark taken over all earlier messages in topic order."""
    rows = positions(spark, folder).filter(signed_digits("timestamp")).select(
        *ARRIVAL_ORDER, signed_long("timestamp").alias("ts"))
    bucket = F.floor(F.unix_micros("append_ts") / (bucket_s * 1_000_000))
    marked = running_max_before(rows, "ts", ARRIVAL_ORDER, bucket, "_seen").withColumn(
        "watermark", F.col("_seen") - watermark_s)
    late = F.col("ts") < F.col("watermark")
    return marked.groupBy(epoch_hour("append_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"),
        F.max(F.when(late, F.col("watermark") - F.col("ts"))).alias("max_behind_s"))


def vehicle_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """The latest report of every vehicle by vehicle timestamp."""
    rows = positions(spark, folder).filter(F.col("vehicleId").isNotNull() & signed_long("timestamp").isNotNull())
    latest = F.max(F.struct(signed_long("timestamp").alias("ts"), *[F.col(c) for c in ARRIVAL_ORDER],
                            "tripId", "routeId", "currentStopSequence", "currentStatus",
                            "occupancyStatus", "latitude", "longitude")).alias("s")
    return rows.groupBy(F.col("vehicleId").alias("vehicle_id")).agg(latest).select(
        "vehicle_id", F.col("s.ts").alias("timestamp"), "s.tripId", "s.routeId",
        "s.currentStopSequence", "s.currentStatus", "s.occupancyStatus", "s.latitude",
        "s.longitude", F.col("s.append_ts").alias("last_append_ts"))


def vehicle_silence_alerts(spark: SparkSession, folder: str, limit_s: int = SILENCE_S,
                           bucket_s: int = 3600) -> DataFrame:
    """Gaps of more than ``limit_s`` seconds of arrival time between
    consecutive messages of a vehicle."""
    rows = positions(spark, folder).filter(F.col("vehicleId").isNotNull()).select(
        "vehicleId", *ARRIVAL_ORDER)
    bucket = F.floor(F.unix_micros("append_ts") / (bucket_s * 1_000_000))
    paired = with_previous(rows, ["vehicleId"], ARRIVAL_ORDER, bucket, [])
    gap_us = F.unix_micros("append_ts") - F.unix_micros("prev_append_ts")
    return (paired.filter(gap_us > F.lit(limit_s * 1_000_000))
            .select(F.col("vehicleId").alias("vehicle_id"),
                    F.col("prev_append_ts").alias("silent_from"),
                    F.col("append_ts").alias("silent_until"),
                    F.floor(gap_us / 1_000_000).cast("long").alias("gap_s")))


def vehicle_trip_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Trip runs served by more than one vehicle."""
    rows = positions(spark, folder).filter(F.col("tripId").isNotNull() & F.col("startDate").isNotNull()
                                           & F.col("vehicleId").isNotNull())
    return (rows.groupBy("tripId", "startDate")
            .agg(F.array_sort(F.collect_set("vehicleId")).alias("vehicle_ids"))
            .withColumn("n_vehicles", F.size("vehicle_ids").cast("long"))
            .filter(F.col("n_vehicles") >= 2)
            .select("tripId", "startDate", "n_vehicles", "vehicle_ids"))


def vehicle_daily_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and service date: trips, routes, first and last report."""
    rows = kept_positions(spark, folder).filter(
        F.col("vehicleId").isNotNull() & F.col("startDate").isNotNull() & signed_digits("timestamp"))
    ts = signed_long("timestamp")
    return (rows.groupBy("vehicleId", "startDate").agg(
                F.countDistinct("tripId").alias("n_trips"), F.countDistinct("routeId").alias("n_routes"),
                F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
                F.count(F.lit(1)).alias("n_reports"))
            .withColumn("active_s", F.col("last_ts") - F.col("first_ts"))
            .select("vehicleId", "startDate", "n_trips", "n_routes", "first_ts", "last_ts",
                    "active_s", "n_reports"))


def vehicle_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's ordered track of reported positions per service date."""
    rows = kept_positions(spark, folder).filter(
        F.col("vehicleId").isNotNull() & F.col("startDate").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & signed_digits("timestamp"))
    point = F.struct(signed_long("timestamp").alias("ts"), *[F.col(c) for c in ARRIVAL_ORDER],
                     F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    track = F.array_sort(F.collect_list(point))
    return (rows.groupBy("vehicleId", "startDate").agg(track.alias("_t"))
            .select("vehicleId", "startDate", F.size("_t").alias("n_points"),
                    F.col("_t.ts").alias("ts"), F.col("_t.lat").alias("lat"),
                    F.col("_t.lon").alias("lon")))


def gps_jump_detection(spark: SparkSession, folder: str, limit_ms: float = JUMP_SPEED_MS,
                       bucket_s: int = 3600) -> DataFrame:
    """Consecutive reports of a vehicle implying more than ``limit_ms`` m/s."""
    rows = kept_positions(spark, folder).filter(
        F.col("vehicleId").isNotNull() & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull() & signed_digits("timestamp")).select(
        "vehicleId", signed_long("timestamp").alias("ts"), *ARRIVAL_ORDER, "latitude", "longitude")
    order = ["ts", *ARRIVAL_ORDER]
    bucket = F.floor(F.col("ts") / bucket_s)
    paired = with_previous(rows, ["vehicleId"], order, bucket, ["latitude", "longitude"])
    dist = haversine_m("prev_latitude", "prev_longitude", "latitude", "longitude")
    dt = F.col("ts") - F.col("prev_ts")
    return (paired.filter(F.col("prev_ts").isNotNull() & (dt > 0))
            .select(F.col("vehicleId"), F.col("ts").alias("timestamp"),
                    F.col("prev_ts").alias("prev_timestamp"), dist.alias("distance_m"),
                    (dist / dt).alias("implied_speed"))
            .filter(F.col("implied_speed") > limit_ms))


def trip_run_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each observed run's scheduled stop list was reported."""
    rows = kept_positions(spark, folder).filter(
        F.col("tripId").isNotNull() & F.col("startDate").isNotNull() & signed_digits("timestamp"))
    ts = signed_long("timestamp")
    runs = rows.groupBy("tripId", "startDate").agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
        F.count(F.lit(1)).alias("n_reports"),
        F.countDistinct("currentStopSequence").alias("n_sequences"))
    scheduled = (Tables(spark, folder).stop_times.groupBy(F.col("trip_id").alias("tripId"))
                 .agg(F.countDistinct("stop_sequence").alias("n_scheduled")))
    out = runs.join(scheduled, "tripId", "left").withColumn(
        "n_scheduled", F.coalesce("n_scheduled", F.lit(0)).cast("long"))
    return out.withColumn(
        "coverage", F.when(F.col("n_scheduled") > 0, F.col("n_sequences") / F.col("n_scheduled"))
    ).select("tripId", "startDate", "first_ts", "last_ts", "n_reports", "n_sequences",
             "n_scheduled", "coverage")


def observed_arrivals(kept: DataFrame) -> DataFrame:
    """One observed arrival per (trip run, stop sequence) from stop reports."""
    rows = kept.filter((F.col("currentStatus") == "STOPPED_AT") & F.col("tripId").isNotNull()
                       & F.col("startDate").isNotNull() & F.col("currentStopSequence").isNotNull()
                       & signed_digits("timestamp"))
    ts = signed_long("timestamp")
    first = F.min(F.struct(ts.alias("ts"), *[F.col(c) for c in ARRIVAL_ORDER], "vehicleId",
                           "routeId")).alias("f")
    return (rows.groupBy("tripId", "startDate", "currentStopSequence")
            .agg(first, F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("n_reports"))
            .select("tripId", "startDate", "currentStopSequence", F.col("f.ts").alias("arrival_ts"),
                    "last_ts", (F.col("last_ts") - F.col("f.ts")).alias("dwell_s"), "n_reports",
                    F.col("f.vehicleId").alias("vehicleId"), F.col("f.routeId").alias("routeId")))


def observed_stop_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Observed arrival, last report and dwell per trip run and stop sequence."""
    return observed_arrivals(kept_positions(spark, folder))


def distinct_vehicles_per_route_day_approx(spark: SparkSession, folder: str,
                                           rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles per route and service date (HyperLogLog++)."""
    rows = positions(spark, folder).filter(F.col("routeId").isNotNull() & F.col("startDate").isNotNull()
                                           & F.col("vehicleId").isNotNull())
    return rows.groupBy("routeId", "startDate").agg(
        F.approx_count_distinct("vehicleId", rsd).alias("n_vehicles_approx"))


def nearest_stop_match(spark: SparkSession, folder: str, radius_m: float = 500.0) -> DataFrame:
    """The nearest catalog stop within ``radius_m`` of every distinct report."""
    points = kept_positions(spark, folder).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "kafka_partition", "kafka_offset", "latitude", "longitude")
    stops = (Tables(spark, folder).stops
             .select("stop_id", parse_coordinate("stop_lat").alias("lat"),
                     parse_coordinate("stop_lon").alias("lon"))
             .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                     & ~F.isnan("lat") & ~F.isnan("lon")))
    return nearest_stop(points, stops, radius_m).select(
        "kafka_partition", "kafka_offset", "nearest_stop_id", "distance_m")


# Reference SQL (DuckDB dialect) for the two message-level jobs; tests
# compare the jobs with it.
def _position_sql(select: str) -> str:
    from headway.plans.silver import PARSED_POSITIONS_SQL
    return "WITH " + PARSED_POSITIONS_SQL.strip() + "\n" + select


POSITION_VALIDATION_SQL = _position_sql(
    "SELECT kafka_partition, kafka_offset, is_valid FROM parsed")

def _deduped_sql(select: str) -> str:
    from headway.plans.silver import _DEDUPED_CTE, PARSED_POSITIONS_SQL
    return "WITH " + PARSED_POSITIONS_SQL.strip() + _DEDUPED_CTE + "\n" + select


POSITION_DEDUPE_SQL = _deduped_sql('SELECT kafka_partition, kafka_offset, id, "timestamp" FROM deduped')

_TS = """CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END"""

VEHICLE_DAILY_UTILIZATION_SQL = _deduped_sql(f"""
SELECT vehicleId, startDate, count(DISTINCT tripId) AS n_trips, count(DISTINCT routeId) AS n_routes,
       min(ts) AS first_ts, max(ts) AS last_ts, max(ts) - min(ts) AS active_s, count(*) AS n_reports
FROM (SELECT *, {_TS} AS ts FROM deduped) WHERE vehicleId IS NOT NULL AND startDate IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2""")

OBSERVED_STOP_ARRIVALS_SQL = _deduped_sql(f"""
SELECT tripId, startDate, currentStopSequence, ts AS arrival_ts, last_ts, last_ts - ts AS dwell_s, n_reports,
       vehicleId, routeId
FROM (SELECT *, max(ts) OVER g AS last_ts, count(*) OVER g AS n_reports,
             row_number() OVER (PARTITION BY tripId, startDate, currentStopSequence
                                ORDER BY ts, append_ts, kafka_partition, kafka_offset) AS rn
      FROM (SELECT *, {_TS} AS ts FROM deduped)
      WHERE currentStatus = 'STOPPED_AT' AND tripId IS NOT NULL AND startDate IS NOT NULL
        AND currentStopSequence IS NOT NULL AND ts IS NOT NULL
      WINDOW g AS (PARTITION BY tripId, startDate, currentStopSequence))
WHERE rn = 1""")

FROZEN_VEHICLE_REPORTS_SQL = _position_sql("""
SELECT id, "timestamp", count(*) AS n_copies, min(append_ts) AS first_append, max(append_ts) AS last_append
FROM parsed WHERE is_valid AND "timestamp" IS NOT NULL
GROUP BY 1, 2 HAVING epoch_us(max(append_ts)) - epoch_us(min(append_ts)) > 300000000""")

VEHICLE_LATEST_STATE_SQL = _position_sql(f"""
SELECT vehicleId AS vehicle_id, ts AS "timestamp", tripId, routeId, currentStopSequence, currentStatus,
       occupancyStatus, latitude, longitude, append_ts AS last_append_ts
FROM (SELECT *, row_number() OVER (PARTITION BY vehicleId
                                   ORDER BY ts DESC, append_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
      FROM (SELECT *, {_TS} AS ts FROM parsed WHERE is_valid) WHERE vehicleId IS NOT NULL AND ts IS NOT NULL)
WHERE rn = 1""")

VEHICLE_TRIP_SWAPS_SQL = _position_sql("""
SELECT tripId, startDate, count(DISTINCT vehicleId) AS n_vehicles, list_sort(list(DISTINCT vehicleId)) AS vehicle_ids
FROM parsed WHERE is_valid AND tripId IS NOT NULL AND startDate IS NOT NULL AND vehicleId IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT vehicleId) >= 2""")

TRIP_RUN_COVERAGE_SQL = _deduped_sql(f"""
, runs AS (
  SELECT tripId, startDate, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_reports,
         count(DISTINCT currentStopSequence) AS n_sequences
  FROM (SELECT *, {_TS} AS ts FROM deduped)
  WHERE tripId IS NOT NULL AND startDate IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
), sched AS (SELECT trip_id, count(DISTINCT stop_sequence) AS n_scheduled FROM stop_times GROUP BY 1)
SELECT r.tripId, r.startDate, first_ts, last_ts, n_reports, n_sequences, coalesce(n_scheduled, 0) AS n_scheduled,
       CASE WHEN coalesce(n_scheduled, 0) > 0 THEN n_sequences / n_scheduled END AS coverage
FROM runs r LEFT JOIN sched s ON r.tripId = s.trip_id""".replace("\n, runs AS", ", runs AS", 1))

FEED_LATENCY_PROFILE_SQL = _position_sql(f"""
SELECT make_timestamp(CAST(floor(epoch_us(append_ts) / 3600000000) AS BIGINT) * 3600000000) AS hour,
       count(*) AS n,
       list_sort(list(lag_s))[(count(*) + 1) // 2] AS p50_lag_s,
       list_sort(list(lag_s))[(99 * count(*) + 99) // 100] AS p99_lag_s,
       max(lag_s) AS max_lag_s, count_if(lag_s > 300) AS n_late, count_if(lag_s < 0) AS n_future
FROM (SELECT *, CAST(floor(epoch_us(append_ts) / 1000000) AS BIGINT) - {_TS} AS lag_s FROM parsed
      WHERE is_valid AND regexp_full_match("timestamp", '[+-]?[0-9]+'))
GROUP BY 1""")

VEHICLE_SILENCE_ALERTS_SQL = _position_sql("""
SELECT vehicleId AS vehicle_id, prev_ts AS silent_from, append_ts AS silent_until,
       CAST(floor((epoch_us(append_ts) - epoch_us(prev_ts)) / 1000000) AS BIGINT) AS gap_s
FROM (SELECT vehicleId, append_ts,
             lag(append_ts) OVER (PARTITION BY vehicleId ORDER BY append_ts, kafka_partition, kafka_offset) AS prev_ts
      FROM parsed WHERE is_valid AND vehicleId IS NOT NULL)
WHERE prev_ts IS NOT NULL AND epoch_us(append_ts) - epoch_us(prev_ts) > 600000000""")

GPS_JUMP_DETECTION_SQL = _deduped_sql(f"""
, ordered AS (
  SELECT vehicleId, ts, latitude, longitude,
         lag(ts) OVER w AS prev_ts, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM (SELECT *, {_TS} AS ts FROM deduped)
  WHERE vehicleId IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY vehicleId ORDER BY ts, append_ts, kafka_partition, kafka_offset)
), d AS (
  SELECT *, 2 * 6371000 * atan2(sqrt(pow(sin(radians(latitude - plat) / 2), 2)
                                     + cos(radians(plat)) * cos(radians(latitude))
                                       * pow(sin(radians(longitude - plon) / 2), 2)),
                                sqrt(1 - (pow(sin(radians(latitude - plat) / 2), 2)
                                     + cos(radians(plat)) * cos(radians(latitude))
                                       * pow(sin(radians(longitude - plon) / 2), 2)))) AS distance_m
  FROM ordered WHERE prev_ts IS NOT NULL AND ts > prev_ts
)
SELECT vehicleId, ts AS "timestamp", prev_ts AS prev_timestamp, distance_m, distance_m / (ts - prev_ts) AS implied_speed
FROM d WHERE distance_m / (ts - prev_ts) > 40""".replace("\n, ordered AS", ", ordered AS", 1))

LATE_MESSAGE_AUDIT_SQL = _position_sql(f"""
, marked AS (
  SELECT append_ts, ts,
         max(ts) OVER (ORDER BY append_ts, kafka_partition, kafka_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600 AS watermark
  FROM (SELECT *, {_TS} AS ts FROM parsed WHERE is_valid AND regexp_full_match("timestamp", '[+-]?[0-9]+'))
)
SELECT make_timestamp(CAST(floor(epoch_us(append_ts) / 3600000000) AS BIGINT) * 3600000000) AS hour,
       count(*) AS n, count_if(ts < watermark) AS n_late,
       max(CASE WHEN ts < watermark THEN watermark - ts END) AS max_behind_s
FROM marked GROUP BY 1""".replace("\n, marked AS", ", marked AS", 1).replace(
    "WITH ", "WITH ", 1))

MESSAGE_KIND_CENSUS_SQL = _position_sql("""
, kinds AS (
  SELECT p.append_ts,
         CASE WHEN p.is_valid THEN 'vehicle'
              WHEN json_type(m.v, '$.id') = 'VARCHAR' AND json_type(m.v, '$.tripUpdate') = 'OBJECT' THEN 'trip_update'
              WHEN json_type(m.v, '$.id') = 'VARCHAR' AND json_type(m.v, '$.alert') = 'OBJECT' THEN 'alert'
              WHEN json_type(m.v, '$.id') = 'VARCHAR' THEN 'other_entity'
              ELSE 'malformed' END AS kind
  FROM parsed p JOIN parsed_msgs m USING (kafka_partition, kafka_offset)
)
SELECT make_timestamp(CAST(floor(epoch_us(append_ts) / 3600000000) AS BIGINT) * 3600000000) AS hour, kind,
       count(*) AS n
FROM kinds GROUP BY 1, 2""".replace("\n, kinds AS", ", kinds AS", 1))

NEAREST_STOP_MATCH_SQL = _deduped_sql("""
, pts AS (SELECT kafka_partition, kafka_offset, latitude, longitude FROM deduped
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
st AS (
  SELECT stop_id, TRY_CAST(trim(stop_lat) AS DOUBLE) AS lat, TRY_CAST(trim(stop_lon) AS DOUBLE) AS lon FROM stops
  WHERE regexp_full_match(trim(stop_lat), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(stop_lon), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
), pairs AS (
  SELECT p.kafka_partition, p.kafka_offset, s.stop_id,
         2 * 6371000 * atan2(sqrt(pow(sin(radians(s.lat - p.latitude) / 2), 2)
                                  + cos(radians(p.latitude)) * cos(radians(s.lat))
                                    * pow(sin(radians(s.lon - p.longitude) / 2), 2)),
                             sqrt(1 - (pow(sin(radians(s.lat - p.latitude) / 2), 2)
                                  + cos(radians(p.latitude)) * cos(radians(s.lat))
                                    * pow(sin(radians(s.lon - p.longitude) / 2), 2)))) AS d
  FROM pts p JOIN st s ON abs(s.lat - p.latitude) < 0.01 AND abs(s.lon - p.longitude) < 0.02
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY d, stop_id) AS rn
                 FROM pairs WHERE d <= 500) WHERE rn = 1
)
SELECT p.kafka_partition, p.kafka_offset, b.stop_id AS nearest_stop_id, b.d AS distance_m
FROM pts p LEFT JOIN best b USING (kafka_partition, kafka_offset)""".replace("\n, pts AS", ", pts AS", 1))

VEHICLE_TRAJECTORIES_SQL = _deduped_sql(f"""
SELECT vehicleId, startDate, CAST(count(*) AS INTEGER) AS n_points,
       list(ts ORDER BY ts, append_ts, kafka_partition, kafka_offset) AS ts,
       list(latitude ORDER BY ts, append_ts, kafka_partition, kafka_offset) AS lat,
       list(longitude ORDER BY ts, append_ts, kafka_partition, kafka_offset) AS lon
FROM (SELECT *, {_TS} AS ts FROM deduped)
WHERE vehicleId IS NOT NULL AND startDate IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND ts IS NOT NULL
GROUP BY 1, 2""")
