"""Trip-update and service-alert jobs over the raw realtime topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.functions.text import signed_digits, signed_long
from headway.operators import alerts as AL
from headway.plans.base import enriched, kept_positions
from headway.plans.vehicles import observed_arrivals
from headway.sources.tables import Tables


def trip_update_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per predicted stop arrival of every trip-update message."""
    return AL.flatten_trip_updates(Tables(spark, folder).vehicle_messages)


def alert_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per service alert and informed route or stop."""
    return AL.flatten_alerts(Tables(spark, folder).vehicle_messages)


def active_alerts_by_route_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts naming each route that were active during each UTC hour."""
    return AL.active_alerts_by_route_hour(alert_flatten(spark, folder))


def predicted_vs_observed_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the feed's own arrival predictions, per route."""
    updates = trip_update_flatten(spark, folder)
    arrivals = observed_arrivals(kept_positions(spark, folder))
    return AL.predicted_vs_observed(updates, arrivals)


def alert_delay_impact(spark: SparkSession, folder: str) -> DataFrame:
    """True delays on alerted routes inside and outside their alert periods.

    Rows during an alert are found with a semi-join (a row counts once
    however many alerts overlap it); outside figures are the route totals
    minus the during figures, so rows are never paired with every alert.
    """
    iv = AL.alert_intervals(alert_flatten(spark, folder))
    rows = (enriched(spark, folder, dedupe=True)
            .filter(F.col("service_delay").isNotNull() & F.col("routeId").isNotNull()
                    & signed_digits("timestamp"))
            .select("routeId", signed_long("timestamp").alias("ts"), "service_delay"))
    windows = iv.select(F.col("route_id").alias("_r"), "active_start", "active_end")
    during = rows.join(windows, (F.col("routeId") == F.col("_r")) & (F.col("active_start") <= F.col("ts"))
                       & (F.col("ts") < F.col("active_end")), "left_semi")
    d = during.groupBy("routeId").agg(F.count(F.lit(1)).alias("n_during"),
                                      F.sum("service_delay").alias("s_during"))
    t = rows.groupBy("routeId").agg(F.count(F.lit(1)).alias("n_all"), F.sum("service_delay").alias("s_all"))
    alerted = iv.select(F.col("route_id").alias("routeId")).distinct()
    out = alerted.join(t, "routeId", "left").join(d, "routeId", "left").fillna(
        0, subset=["n_during", "n_all"])
    n_out = F.col("n_all") - F.col("n_during")
    return out.select(
        "routeId", F.col("n_during").cast("long").alias("n_during"),
        F.when(F.col("n_during") > 0, F.col("s_during") / F.col("n_during")).alias("mean_during"),
        n_out.cast("long").alias("n_outside"),
        F.when(n_out > 0, (F.col("s_all") - F.coalesce("s_during", F.lit(0))) / n_out).alias("mean_outside"))


# Reference SQL (DuckDB dialect) over views vehicle_messages, stop_times,
# stops and routes; tests compare the jobs with it.
_TU_CTE = """tu_msgs AS (
  SELECT kafka_partition, kafka_offset, append_ts, v FROM (
    SELECT *, CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) THEN msg_value END AS v
    FROM vehicle_messages)
  WHERE json_type(v, '$.id') = 'VARCHAR' AND json_type(v, '$.tripUpdate') = 'OBJECT'
), tu AS (
  SELECT kafka_partition, kafka_offset, CAST(i AS INTEGER) AS element_index,
         json_extract_string(v, '$.id') AS entity_id,
         json_extract_string(v, '$.tripUpdate.trip.tripId') AS tripId,
         json_extract_string(v, '$.tripUpdate.trip.startDate') AS startDate,
         json_extract_string(v, '$.tripUpdate.trip.routeId') AS routeId,
         json_extract_string(v, '$.tripUpdate.vehicle.id') AS vehicleId,
         CAST(trunc(TRY_CAST(json_extract_string(v, '$.tripUpdate.timestamp') AS DOUBLE)) AS BIGINT) AS update_ts,
         CAST(trunc(TRY_CAST(json_extract_string(u, '$.stopSequence') AS DOUBLE)) AS INTEGER) AS stopSequence,
         json_extract_string(u, '$.stopId') AS stopId,
         CAST(trunc(TRY_CAST(json_extract_string(u, '$.arrival.delay') AS DOUBLE)) AS INTEGER) AS arrival_delay,
         CAST(trunc(TRY_CAST(json_extract_string(u, '$.arrival.time') AS DOUBLE)) AS BIGINT) AS arrival_time
  FROM (SELECT *, json_extract(v, '$.tripUpdate.stopTimeUpdate[' || i || ']') AS u
        FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(v, '$.tripUpdate.stopTimeUpdate'), 0) AS BIGINT))) AS i
              FROM tu_msgs))
)"""

TRIP_UPDATE_FLATTEN_SQL = "WITH " + _TU_CTE + "\nSELECT * FROM tu"

_ALERT_CTE = """al_msgs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY json_extract_string(v, '$.id')
                                 ORDER BY append_ts, kafka_partition, kafka_offset) AS rn
    FROM (SELECT *, CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) THEN msg_value END AS v
          FROM vehicle_messages)
    WHERE json_type(v, '$.id') = 'VARCHAR' AND json_type(v, '$.alert') = 'OBJECT')
  WHERE rn = 1
), al AS (
  SELECT json_extract_string(v, '$.id') AS alert_id, CAST(i AS INTEGER) AS entity_index,
         json_extract_string(v, '$.alert.informedEntity[' || i || '].routeId') AS route_id,
         json_extract_string(v, '$.alert.informedEntity[' || i || '].stopId') AS stop_id,
         CAST(trunc(TRY_CAST(json_extract_string(v, '$.alert.activePeriod[0].start') AS DOUBLE)) AS BIGINT)
           AS active_start,
         CAST(trunc(TRY_CAST(json_extract_string(v, '$.alert.activePeriod[0].end') AS DOUBLE)) AS BIGINT)
           AS active_end,
         json_extract_string(v, '$.alert.effect') AS effect,
         list_filter(from_json(json_extract(v, '$.alert.headerText.translation'),
                               '[{"text":"VARCHAR","language":"VARCHAR"}]'), lambda t: t.language = 'fr')[1].text
           AS header_fr,
         list_filter(from_json(json_extract(v, '$.alert.headerText.translation'),
                               '[{"text":"VARCHAR","language":"VARCHAR"}]'), lambda t: t.language = 'en')[1].text
           AS header_en,
         list_filter(from_json(json_extract(v, '$.alert.descriptionText.translation'),
                               '[{"text":"VARCHAR","language":"VARCHAR"}]'), lambda t: t.language = 'fr')[1].text
           AS description_fr,
         list_filter(from_json(json_extract(v, '$.alert.descriptionText.translation'),
                               '[{"text":"VARCHAR","language":"VARCHAR"}]'), lambda t: t.language = 'en')[1].text
           AS description_en
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(v, '$.alert.informedEntity'), 0) AS BIGINT))) AS i FROM al_msgs)
), iv AS (
  SELECT DISTINCT alert_id, route_id, active_start, active_end FROM al
  WHERE route_id IS NOT NULL AND active_start IS NOT NULL AND active_end IS NOT NULL
)"""

ALERT_FLATTEN_SQL = "WITH " + _ALERT_CTE + "\nSELECT * FROM al"

ACTIVE_ALERTS_BY_ROUTE_HOUR_SQL = "WITH " + _ALERT_CTE + """
SELECT route_id, make_timestamp(h * 3600000000) AS hour_start, count(DISTINCT alert_id) AS n_alerts
FROM (SELECT alert_id, route_id,
             unnest(range(CAST(floor(active_start / 3600) AS BIGINT), CAST(floor((active_end - 1) / 3600) AS BIGINT) + 1)) AS h
      FROM iv WHERE active_end > active_start)
GROUP BY 1, 2"""


def _alert_delay_impact_sql() -> str:
    from headway.plans.silver import DEDUPED_SILVER_ROWS_SQL
    return DEDUPED_SILVER_ROWS_SQL + ", " + _ALERT_CTE + """, r AS (
  SELECT routeId, ts_n AS ts, service_delay FROM rows
  WHERE service_delay IS NOT NULL AND routeId IS NOT NULL AND ts_n IS NOT NULL
), marked AS (
  SELECT r.*, EXISTS (SELECT 1 FROM iv WHERE iv.route_id = r.routeId AND iv.active_start <= r.ts
                                         AND r.ts < iv.active_end) AS during
  FROM r
)
SELECT a.routeId, count_if(during) AS n_during, avg(service_delay) FILTER (WHERE during) AS mean_during,
       count_if(NOT during) AS n_outside, avg(service_delay) FILTER (WHERE NOT during) AS mean_outside
FROM (SELECT DISTINCT route_id AS routeId FROM iv) a LEFT JOIN marked m ON a.routeId = m.routeId
GROUP BY 1"""


ALERT_DELAY_IMPACT_SQL = _alert_delay_impact_sql()


def _predicted_sql() -> str:
    from headway.plans.vehicles import OBSERVED_STOP_ARRIVALS_SQL
    obs = OBSERVED_STOP_ARRIVALS_SQL
    return obs[:obs.index("\nSELECT tripId, startDate, currentStopSequence, ts AS arrival_ts")] + ", " + _TU_CTE + """, obs AS (
""" + obs[obs.index("SELECT tripId, startDate, currentStopSequence, ts AS arrival_ts"):] + """
), pick AS (
  SELECT o.routeId, o.arrival_ts,
         (SELECT t.arrival_time FROM tu t
          WHERE t.tripId = o.tripId AND t.startDate = o.startDate AND t.stopSequence = o.currentStopSequence
            AND t.update_ts IS NOT NULL AND t.arrival_time IS NOT NULL AND t.update_ts <= o.arrival_ts
          ORDER BY t.update_ts DESC, t.kafka_partition DESC, t.kafka_offset DESC LIMIT 1) AS predicted
  FROM obs o
)
SELECT routeId, count(*) AS n, avg(abs(predicted - arrival_ts)) AS mean_abs_error_s,
       list_sort(list(predicted - arrival_ts))[(count(*) + 1) // 2] AS median_error_s
FROM pick WHERE predicted IS NOT NULL GROUP BY 1"""


PREDICTED_VS_OBSERVED_ARRIVAL_SQL = _predicted_sql()
