"""The silver table and the measures derived row by row from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.functions.geo import beyond
from headway.operators.enrich import project_silver, with_stop_distance
from headway.plans.base import enriched

EXCESS_DELAY_S = 3600
OVERSPEED_KMH = 120.0


def vehicle_silver_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid report not in transit, enriched into the 20 silver columns."""
    return project_silver(enriched(spark, folder))


def service_delay(spark: SparkSession, folder: str) -> DataFrame:
    """True schedule delay of each silver row, in seconds."""
    return enriched(spark, folder).select(
        "id", "timestamp", "tripId", "currentStopSequence", "startDate", "service_delay")


def excess_delay_flags(spark: SparkSession, folder: str,
                       threshold_s: int = EXCESS_DELAY_S) -> DataFrame:
    """Silver rows whose true delay exceeds ``threshold_s`` (default one hour)."""
    flag = F.coalesce(F.col("service_delay") > F.lit(threshold_s), F.lit(False))
    return enriched(spark, folder).select(
        "id", "timestamp", "tripId", "currentStopSequence", "service_delay",
        flag.alias("excess_delay"))


def overspeed_flags(spark: SparkSession, folder: str, limit_kmh: float = OVERSPEED_KMH) -> DataFrame:
    """Silver rows whose speed (metres per second) exceeds ``limit_kmh``."""
    return enriched(spark, folder).select(
        "id", "timestamp", "vehicleId", "routeId", "speed",
        beyond(F.col("speed") * F.lit(3.6), limit_kmh).alias("overspeed"))


def stop_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance in metres from each silver row to its scheduled stop."""
    return with_stop_distance(enriched(spark, folder)).select(
        "id", "timestamp", "stopId", "anomaly", "distance_m")


def silver_funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each stage of the enrichment, in one pass over the messages."""
    from headway.operators.enrich import enrich_positions
    from headway.operators.positions import parse_positions
    from headway.sources.tables import Tables

    t = Tables(spark, folder)
    parsed = parse_positions(t.vehicle_messages)
    kept = ~F.col("currentStatus").eqNullSafe("IN_TRANSIT_TO") & F.col("is_valid")
    # Enrich every message once; stages are conditional counts over the
    # same rows, so no stage re-reads the topic.
    rows = enrich_positions(parsed.withColumn("_silver", kept).filter("is_valid"),
                            t.stop_times, t.stops, t.routes)
    s = F.col("_silver")
    counts = rows.agg(
        F.count_if(s & F.col("currentStatus").isNull()).alias("null_status"),
        F.count_if(s).alias("silver"),
        F.count_if(s & F.col("_st_matched")).alias("stop_time_matched"),
        F.count_if(s & F.col("_st_matched") & F.col("stopId").isNull()).alias("stop_id_lost"),
        F.count_if(s & F.col("_sp_found")).alias("stop_found"),
        F.count_if(s & F.col("_sp_found") & (F.col("stopLat").isNull() | F.col("stopLon").isNull()))
         .alias("stop_without_coordinates"),
        F.count_if(s & F.col("_rt_found")).alias("route_matched"),
        F.count_if(s & F.col("delay").isNotNull()).alias("delay_set"),
        F.count_if(s & F.col("anomaly")).alias("anomalies"),
        F.count(F.lit(1)).alias("valid"))
    totals = t.vehicle_messages.agg(F.count(F.lit(1)).alias("messages"))
    stages = ["messages", "valid", "silver", "null_status", "stop_time_matched", "stop_id_lost",
              "stop_found", "stop_without_coordinates", "route_matched", "delay_set", "anomalies"]
    # Two one-row totals side by side: joined on a constant key.
    both = counts.withColumn("_k", F.lit(0)).join(totals.withColumn("_k", F.lit(0)), "_k")
    pairs = ", ".join(f"'{s_}', `{s_}`" for s_ in stages)
    return both.select(F.expr(f"stack({len(stages)}, {pairs}) AS (stage, n)")).select(
        "stage", F.col("n").cast("long"))


# Reference SQL (DuckDB dialect) over views vehicle_messages, stop_times,
# stops and routes, written from the same rules as the jobs above; tests
# compare the jobs with it.  PARSED_POSITIONS_SQL is the shared first step:
# every message with its validity and flat position fields.
_STR_OK = "({k} IS NULL OR {k} IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'))"
_TRIM = "regexp_replace({t}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_NUM_TEXT = ("(regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
             "OR regexp_full_match({t}, 'NaN|[+-]?Infinity'))")


def _parsed_positions_sql() -> str:
    strings = {"currentStatus": "$.vehicle.currentStatus", "occupancyStatus": "$.vehicle.occupancyStatus",
               "timestamp": "$.vehicle.timestamp", "routeId": "$.vehicle.trip.routeId",
               "startDate": "$.vehicle.trip.startDate", "startTime": "$.vehicle.trip.startTime",
               "tripId": "$.vehicle.trip.tripId", "vehicleId": "$.vehicle.vehicle.id"}
    doubles = {"latitude": "$.vehicle.position.latitude", "longitude": "$.vehicle.position.longitude",
               "speed": "$.vehicle.position.speed"}
    objects = {"o_pos": "$.vehicle.position", "o_trip": "$.vehicle.trip", "o_desc": "$.vehicle.vehicle"}
    paths = {"id": "$.id", "veh": "$.vehicle", "seq": "$.vehicle.currentStopSequence",
             **strings, **doubles, **objects}
    kinds = ",\n    ".join(f"json_type(v, '{p}') AS k_{n}" for n, p in paths.items())
    texts = ",\n    ".join(f"json_extract_string(v, '{p}') AS t_{n}" for n, p in paths.items()
                           if not n.startswith("o_") and n != "veh")
    checks = ["k_id = 'VARCHAR'", "k_veh = 'OBJECT'"]
    checks += [f"(k_{n} IS NULL OR k_{n} IN ('NULL', 'OBJECT'))" for n in objects]
    checks += [_STR_OK.format(k=f"k_{n}") for n in strings]
    for n in doubles:
        num = _NUM_TEXT.format(t=_TRIM.format(t=f"t_{n}"))
        checks.append(f"(k_{n} IS NULL OR k_{n} IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') "
                      f"OR (k_{n} = 'VARCHAR' AND {num}))")
    checks.append("(k_seq IS NULL OR k_seq = 'NULL' OR seq_d IS NOT NULL)")
    valid = " AND ".join(checks)
    values = [f"CASE WHEN k_{n} IS NOT NULL AND k_{n} <> 'NULL' THEN t_{n} END AS \"{n}\"" for n in strings]
    for n in doubles:
        values.append(f"CASE WHEN k_{n} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(t_{n} AS DOUBLE) "
                      f"WHEN k_{n} = 'VARCHAR' THEN TRY_CAST({_TRIM.format(t=f't_{n}')} AS DOUBLE) END AS {n}")
    vals = ",\n    ".join(values)
    return f"""
parsed_msgs AS (
  SELECT kafka_partition, kafka_offset, append_ts,
         CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) THEN msg_value END AS v
  FROM vehicle_messages
), leaves AS (
  SELECT kafka_partition, kafka_offset, append_ts,
    {kinds},
    {texts}
  FROM parsed_msgs
), seqs AS (
  SELECT *,
    CASE WHEN k_seq IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN trunc(CAST(t_seq AS DOUBLE))
         WHEN k_seq = 'VARCHAR' AND regexp_full_match(t_seq, '[+-]?[0-9]+') THEN TRY_CAST(t_seq AS DOUBLE)
    END AS seq_raw
  FROM leaves
), seqs2 AS (
  SELECT *, CASE WHEN seq_raw BETWEEN -2147483648 AND 2147483647 THEN seq_raw END AS seq_d FROM seqs
), parsed AS (
  SELECT kafka_partition, kafka_offset, append_ts,
    coalesce({valid}, false) AS is_valid,
    CASE WHEN k_id = 'VARCHAR' THEN t_id END AS id,
    CAST(seq_d AS INTEGER) AS currentStopSequence,
    {vals}
  FROM seqs2
)"""


PARSED_POSITIONS_SQL = _parsed_positions_sql()

_DEDUPED_CTE = """, deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
             PARTITION BY CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN id END,
                          CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN "timestamp" END,
                          CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN NULL
                               ELSE kafka_partition END,
                          CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN NULL
                               ELSE kafka_offset END
             ORDER BY append_ts, kafka_partition, kafka_offset) AS rn
    FROM parsed WHERE is_valid) WHERE rn = 1
)"""

_SILVER_ROWS_TEMPLATE = """, schedule AS (
  SELECT trip_id, stop_sequence, min((stop_id, arrival_time)) AS m FROM stop_times GROUP BY 1, 2
), kept AS (
  SELECT * FROM {source} WHERE is_valid AND currentStatus IS DISTINCT FROM 'IN_TRANSIT_TO'
), st AS (
  SELECT k.*, s.trip_id IS NOT NULL AS matched, s.m[1] AS st_stop, s.m[2] AS st_arrival,
         CASE WHEN s.m[2] = '24:00:00' THEN 0
              WHEN regexp_full_match(s.m[2], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN CAST(substr(s.m[2], 1, 2) AS BIGINT) * 3600 + CAST(substr(s.m[2], 4, 2) AS BIGINT) * 60
                   + CAST(substr(s.m[2], 7, 2) AS BIGINT) END AS arr_s,
         CASE WHEN regexp_full_match(k."timestamp", '[+-]?[0-9]+') THEN TRY_CAST(k."timestamp" AS BIGINT) END AS ts_n
  FROM kept k LEFT JOIN schedule s
    ON k.tripId = s.trip_id AND CAST(k.currentStopSequence AS VARCHAR) = s.stop_sequence
), st2 AS (
  SELECT *,
         CASE WHEN NOT matched THEN NULL WHEN "timestamp" IS NULL THEN st_stop
              WHEN arr_s IS NULL THEN NULL ELSE st_stop END AS stopId,
         CASE WHEN matched AND arr_s IS NOT NULL AND ts_n IS NOT NULL
              THEN CAST(ts_n % 86400 - arr_s AS VARCHAR) END AS delay
  FROM st
), stop_lookup AS (
  SELECT stop_id, stop_name,
         CASE WHEN trim(stop_lat, chr(32)) = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_full_match(regexp_replace(stop_lat, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                                     '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(stop_lat, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE) END AS lat,
         CASE WHEN trim(stop_lon, chr(32)) = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_full_match(regexp_replace(stop_lon, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                                     '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(stop_lon, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE) END AS lon
  FROM stops
), enriched AS (
  SELECT st2.*, sp.stop_name AS stopName, sp.lat AS stopLat, sp.lon AS stopLon, r.route_long_name AS routeName,
         sp.stop_id IS NOT NULL AS stop_found, r.route_id IS NOT NULL AS route_found,
         2 * 6371000 * atan2(sqrt(pow(sin(radians(sp.lat - latitude) / 2), 2)
                                  + cos(radians(latitude)) * cos(radians(sp.lat))
                                    * pow(sin(radians(sp.lon - longitude) / 2), 2)),
                             sqrt(1 - (pow(sin(radians(sp.lat - latitude) / 2), 2)
                                  + cos(radians(latitude)) * cos(radians(sp.lat))
                                    * pow(sin(radians(sp.lon - longitude) / 2), 2)))) AS dist
  FROM st2 LEFT JOIN stop_lookup sp ON st2.stopId = sp.stop_id
           LEFT JOIN routes r ON st2.routeId = r.route_id
)"""

_SERVICE_DELAY_CTE = """, rows AS (
  SELECT *, coalesce(NOT isnan(dist) AND dist > 500, false) AS anomaly,
       CASE WHEN matched AND ts_n IS NOT NULL
                 AND regexp_full_match(st_arrival, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                 AND regexp_full_match(startDate, '[0-9]{8}') AND try_strptime(startDate, '%Y%m%d') IS NOT NULL
            THEN ts_n - (CAST(epoch(timezone('America/Montreal',
                                             CAST(try_strptime(startDate, '%Y%m%d') AS TIMESTAMP)
                                             + INTERVAL 12 HOUR)) AS BIGINT) - 43200
                         + CAST(split_part(st_arrival, ':', 1) AS BIGINT) * 3600
                         + CAST(split_part(st_arrival, ':', 2) AS BIGINT) * 60
                         + CAST(split_part(st_arrival, ':', 3) AS BIGINT)) END AS service_delay
  FROM enriched
)"""

# Every silver row with its true delay (rows), over all valid messages or
# over the first copy of each report.
SILVER_ROWS_SQL = ("WITH " + PARSED_POSITIONS_SQL.strip()
                   + _SILVER_ROWS_TEMPLATE.replace("{source}", "parsed") + _SERVICE_DELAY_CTE)
DEDUPED_SILVER_ROWS_SQL = ("WITH " + PARSED_POSITIONS_SQL.strip() + _DEDUPED_CTE
                           + _SILVER_ROWS_TEMPLATE.replace("{source}", "deduped") + _SERVICE_DELAY_CTE)

SILVER_BATCH_SQL = SILVER_ROWS_SQL + """
SELECT id, currentStatus, currentStopSequence, occupancyStatus, latitude, longitude, speed, "timestamp",
       routeId, startDate, startTime, tripId, vehicleId, delay, stopId, stopName, routeName, stopLat, stopLon,
       anomaly
FROM rows
"""

SERVICE_DELAY_SQL = SILVER_ROWS_SQL + """
SELECT id, "timestamp", tripId, currentStopSequence, startDate, service_delay FROM rows
"""

EXCESS_DELAY_FLAGS_SQL = SILVER_ROWS_SQL + """
SELECT id, "timestamp", tripId, currentStopSequence, service_delay, coalesce(service_delay > 3600, false) AS excess_delay
FROM rows
"""

OVERSPEED_FLAGS_SQL = SILVER_ROWS_SQL + """
SELECT id, "timestamp", vehicleId, routeId, speed, coalesce(NOT isnan(speed) AND speed * 3.6 > 120, false) AS overspeed
FROM rows
"""

STOP_DISTANCE_SQL = SILVER_ROWS_SQL + """
SELECT id, "timestamp", stopId, anomaly, dist AS distance_m FROM rows
"""

SILVER_FUNNEL_COUNTS_SQL = SILVER_ROWS_SQL + """, totals AS (
  SELECT (SELECT count(*) FROM vehicle_messages) AS messages,
         (SELECT count_if(is_valid) FROM parsed) AS valid,
         count(*) AS silver, count_if(currentStatus IS NULL) AS null_status,
         count_if(matched) AS stop_time_matched, count_if(matched AND stopId IS NULL) AS stop_id_lost,
         count_if(stop_found) AS stop_found,
         count_if(stop_found AND (stopLat IS NULL OR stopLon IS NULL)) AS stop_without_coordinates,
         count_if(route_found) AS route_matched, count_if(delay IS NOT NULL) AS delay_set,
         count_if(anomaly) AS anomalies
  FROM rows
)
SELECT stage, n FROM totals UNPIVOT (n FOR stage IN (messages, valid, silver, null_status, stop_time_matched,
  stop_id_lost, stop_found, stop_without_coordinates, route_matched, delay_set, anomalies))
"""
