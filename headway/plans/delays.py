"""Delay, occupancy and service-quality reports over deduplicated silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import analytics as A
from headway.plans.base import enriched
from headway.sources.tables import Tables


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder, dedupe=True)


def delay_summary_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """True-delay statistics per route and UTC hour of event time."""
    return A.delay_summary(_rows(spark, folder), "1 hour")


def delay_summary_sliding(spark: SparkSession, folder: str, duration: str = "1 hour",
                          slide: str = "15 minutes") -> DataFrame:
    """True-delay statistics per route over sliding event-time windows."""
    return A.delay_summary(_rows(spark, folder), duration, slide)


def occupancy_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each occupancy status per route and UTC hour."""
    return A.occupancy_trend(_rows(spark, folder))


def route_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Observations, trips, vehicles, on-time and anomaly shares per route and day."""
    return A.route_performance(_rows(spark, folder))


def delay_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """True-delay profile per route and local hour of day."""
    return A.delay_by_hour_of_day(_rows(spark, folder))


def worst_stops_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty stops with the highest median true delay (at least 20 reports)."""
    return A.worst_stops(_rows(spark, folder), Tables(spark, folder).stops)


def late_trips_top50(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty trip runs with the greatest true delay, and where it peaked."""
    return A.late_trips(_rows(spark, folder))


def delay_by_stop_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily true-delay statistics per stop."""
    return A.delay_by_stop_daily(_rows(spark, folder))


def stop_anomaly_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Stops where vehicles are most often far from the scheduled stop."""
    return A.stop_anomaly_hotspots(_rows(spark, folder))


def schedule_adherence_by_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Early, on-time and late arrivals per stop."""
    return A.schedule_adherence_by_stop(_rows(spark, folder))


def delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delay quantiles per route with bounded rank error."""
    return A.delay_quantiles_approx(_rows(spark, folder))


def busiest_stops_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Top twenty stops by number of silver reports (all copies count)."""
    return A.busiest_stops(enriched(spark, folder))


def crowding_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty stops where arriving vehicles are most often crowded."""
    return A.crowding_hotspots(_rows(spark, folder))


def delay_outliers_robust(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with an extreme delay for their route and local hour."""
    return A.delay_outliers(_rows(spark, folder))


def stop_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Time between consecutive trips of a route at the same stop."""
    return A.stop_headways(_rows(spark, folder))


def bus_bunching(spark: SparkSession, folder: str, threshold_s: int = 60) -> DataFrame:
    """Share of stop arrivals less than ``threshold_s`` after the previous trip."""
    return A.bus_bunching(A.stop_headways(_rows(spark, folder)), threshold_s)


def segment_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Observed versus scheduled running time between consecutive stops."""
    return A.segment_travel_times(_rows(spark, folder))


# Reference SQL (DuckDB dialect) for several reports, over the deduplicated
# silver rows with their true delay; tests compare the jobs with it.
# Nearest ranks use exact integer arithmetic: rank = ceil(p * n).
def _reports_sql(select: str) -> str:
    from headway.plans.silver import DEDUPED_SILVER_ROWS_SQL
    return DEDUPED_SILVER_ROWS_SQL + "\n" + select


def _nr(col: str, num: int, den: int) -> str:
    return f"list_sort(list({col}))[({num} * count({col}) + {den - 1}) // {den}]"


DELAY_SUMMARY_HOURLY_SQL = _reports_sql(f"""
SELECT routeId, make_timestamp(CAST(floor(ts_n / 3600) * 3600 AS BIGINT) * 1000000) AS window_start,
       count(*) AS n, avg(service_delay) AS mean_delay, min(service_delay) AS min_delay,
       max(service_delay) AS max_delay, {_nr('service_delay', 1, 2)} AS median_delay,
       {_nr('service_delay', 9, 10)} AS p90_delay
FROM rows WHERE service_delay IS NOT NULL AND routeId IS NOT NULL GROUP BY 1, 2""")

ROUTE_PERFORMANCE_SQL = _reports_sql("""
SELECT routeId, startDate, count(*) AS n_obs, count(DISTINCT tripId) AS n_trips,
       count(DISTINCT vehicleId) AS n_vehicles,
       avg(CASE WHEN service_delay IS NOT NULL THEN CAST(service_delay BETWEEN -60 AND 300 AS DOUBLE) END)
         AS on_time_share,
       avg(CAST(anomaly AS DOUBLE)) AS anomaly_share
FROM rows WHERE routeId IS NOT NULL AND startDate IS NOT NULL GROUP BY 1, 2""")

DELAY_BY_STOP_DAILY_SQL = _reports_sql(f"""
SELECT stopId, startDate, count(*) AS n, avg(service_delay) AS mean_delay,
       {_nr('service_delay', 1, 2)} AS median_delay, count(DISTINCT routeId) AS n_routes
FROM rows WHERE stopId IS NOT NULL AND startDate IS NOT NULL AND service_delay IS NOT NULL GROUP BY 1, 2""")

SCHEDULE_ADHERENCE_BY_STOP_SQL = _reports_sql("""
SELECT stopId, count(*) AS n, count_if(service_delay < -60) AS n_early,
       count_if(service_delay BETWEEN -60 AND 300) AS n_on_time, count_if(service_delay > 300) AS n_late,
       count_if(service_delay BETWEEN -60 AND 300) / count(*) AS on_time_share
FROM rows WHERE stopId IS NOT NULL AND service_delay IS NOT NULL AND currentStatus = 'STOPPED_AT'
GROUP BY 1""")

WORST_STOPS_TOP20_SQL = _reports_sql(f"""
, per_stop AS (
  SELECT stopId, count(*) AS n, {_nr('service_delay', 1, 2)} AS median_delay
  FROM rows WHERE stopId IS NOT NULL AND service_delay IS NOT NULL GROUP BY 1 HAVING count(*) >= 20
)
SELECT CAST(row_number() OVER (ORDER BY median_delay DESC, stopId) AS INTEGER) AS rank, p.stopId,
       s.stop_name AS stopName, n, median_delay
FROM per_stop p LEFT JOIN stops s ON p.stopId = s.stop_id
ORDER BY median_delay DESC, p.stopId LIMIT 20""".replace("\n, per_stop", ", per_stop", 1))

LATE_TRIPS_TOP50_SQL = _reports_sql("""
, runs AS (
  SELECT tripId, startDate, service_delay AS max_delay, currentStopSequence AS peak_sequence, routeId
  FROM (SELECT *, row_number() OVER (PARTITION BY tripId, startDate
                                     ORDER BY service_delay DESC, currentStopSequence ASC NULLS LAST,
                                              routeId DESC NULLS LAST) AS rn
        FROM rows WHERE tripId IS NOT NULL AND startDate IS NOT NULL AND service_delay IS NOT NULL)
  WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY max_delay DESC, tripId, startDate) AS INTEGER) AS rank,
       tripId, startDate, routeId, max_delay, peak_sequence
FROM runs ORDER BY max_delay DESC, tripId, startDate LIMIT 50""")

_LOCAL_HOUR = "hour(timezone('America/Montreal', to_timestamp(ts_n)))"

DELAY_BY_HOUR_OF_DAY_SQL = _reports_sql(f"""
SELECT routeId, CAST({_LOCAL_HOUR} AS INTEGER) AS local_hour, count(*) AS n, avg(service_delay) AS mean_delay,
       {_nr('service_delay', 1, 2)} AS median_delay, {_nr('service_delay', 9, 10)} AS p90_delay
FROM rows WHERE service_delay IS NOT NULL AND routeId IS NOT NULL GROUP BY 1, 2""")

OCCUPANCY_TREND_SQL = _reports_sql("""
, counts AS (
  SELECT routeId, make_timestamp(CAST(floor(ts_n / 3600) * 3600 AS BIGINT) * 1000000) AS window_start,
         coalesce(occupancyStatus, 'ABSENT') AS occupancy_status, count(*) AS n
  FROM rows WHERE routeId IS NOT NULL AND ts_n IS NOT NULL GROUP BY 1, 2, 3
)
SELECT routeId, window_start, occupancy_status, n, n / sum(n) OVER (PARTITION BY routeId, window_start) AS share
FROM counts""")

STOP_ANOMALY_HOTSPOTS_SQL = _reports_sql("""
SELECT stopId, min(stopName) AS stopName, min(stopLat) AS stopLat, min(stopLon) AS stopLon, count(*) AS n,
       count_if(anomaly) AS n_anomaly, count_if(anomaly) / count(*) AS anomaly_share
FROM rows WHERE stopId IS NOT NULL GROUP BY 1 HAVING count(*) >= 20""")

CROWDING_HOTSPOTS_SQL = _reports_sql("""
, per_stop AS (
  SELECT stopId, count(*) AS n,
         count_if(occupancyStatus IN ('STANDING_ROOM_ONLY', 'CRUSHED_STANDING_ROOM_ONLY', 'FULL')) AS n_crowded
  FROM rows WHERE currentStatus = 'STOPPED_AT' AND stopId IS NOT NULL AND occupancyStatus IS NOT NULL
  GROUP BY 1 HAVING count(*) >= 20
)
SELECT CAST(row_number() OVER (ORDER BY n_crowded / n DESC, stopId) AS INTEGER) AS rank, stopId, n, n_crowded,
       n_crowded / n AS crowded_share
FROM per_stop ORDER BY n_crowded / n DESC, stopId LIMIT 20""")

STOP_HEADWAYS_SQL = _reports_sql("""
, visits AS (
  SELECT routeId, stopId, tripId, startDate, min(ts_n) AS arrival_ts FROM rows
  WHERE currentStatus = 'STOPPED_AT' AND routeId IS NOT NULL AND stopId IS NOT NULL AND tripId IS NOT NULL
    AND startDate IS NOT NULL AND ts_n IS NOT NULL
  GROUP BY 1, 2, 3, 4
), lagged AS (
  SELECT *, lag(tripId) OVER w AS prev_tripId, lag(arrival_ts) OVER w AS prev_ts FROM visits
  WINDOW w AS (PARTITION BY routeId, stopId ORDER BY arrival_ts, tripId, startDate)
)
SELECT routeId, stopId, tripId, startDate, arrival_ts, prev_tripId, arrival_ts - prev_ts AS headway_s
FROM lagged WHERE prev_ts IS NOT NULL""")

BUS_BUNCHING_SQL = STOP_HEADWAYS_SQL.replace(
    """SELECT routeId, stopId, tripId, startDate, arrival_ts, prev_tripId, arrival_ts - prev_ts AS headway_s
FROM lagged WHERE prev_ts IS NOT NULL""",
    """SELECT routeId, startDate, count(*) AS n_headways, count_if(arrival_ts - prev_ts < 60) AS n_bunched,
       count_if(arrival_ts - prev_ts < 60) / count(*) AS bunched_share
FROM lagged WHERE prev_ts IS NOT NULL GROUP BY 1, 2""")

DELAY_SUMMARY_SLIDING_SQL = _reports_sql(f"""
, windowed AS (
  SELECT routeId, service_delay, CAST(floor(ts_n / 900) * 900 AS BIGINT) - 900 * k AS ws
  FROM rows, range(0, 4) AS t(k) WHERE service_delay IS NOT NULL AND routeId IS NOT NULL
)
SELECT routeId, make_timestamp(ws * 1000000) AS window_start, count(*) AS n, avg(service_delay) AS mean_delay,
       min(service_delay) AS min_delay, max(service_delay) AS max_delay,
       {_nr('service_delay', 1, 2)} AS median_delay, {_nr('service_delay', 9, 10)} AS p90_delay
FROM windowed GROUP BY routeId, ws""")

SEGMENT_TRAVEL_TIMES_SQL = _reports_sql("""
, base AS (
  SELECT tripId, startDate, currentStopSequence AS seq, ts_n AS ts, stopId, routeId,
         CASE WHEN regexp_full_match(st_arrival, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
              THEN CAST(split_part(st_arrival, ':', 1) AS BIGINT) * 3600 + CAST(split_part(st_arrival, ':', 2) AS BIGINT) * 60
                   + CAST(split_part(st_arrival, ':', 3) AS BIGINT) END AS sched
  FROM rows WHERE currentStatus = 'STOPPED_AT' AND stopId IS NOT NULL AND tripId IS NOT NULL AND startDate IS NOT NULL
    AND routeId IS NOT NULL AND currentStopSequence IS NOT NULL AND ts_n IS NOT NULL
), arrivals AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tripId, startDate, seq
                                              ORDER BY ts, stopId, routeId, sched NULLS FIRST) AS rn FROM base)
  WHERE rn = 1
), seg AS (
  SELECT a.routeId, a.stopId AS from_stop_id, b.stopId AS to_stop_id, b.ts - a.ts AS observed_s,
         b.sched - a.sched AS scheduled_s
  FROM arrivals a JOIN arrivals b ON a.tripId = b.tripId AND a.startDate = b.startDate AND b.seq = a.seq + 1
)
SELECT routeId, from_stop_id, to_stop_id, count(*) AS n,
       list_sort(list(observed_s))[(count(observed_s) + 1) // 2] AS median_observed_s,
       list_sort(list(scheduled_s) FILTER (WHERE scheduled_s IS NOT NULL))[(count(scheduled_s) + 1) // 2]
         AS median_scheduled_s
FROM seg GROUP BY 1, 2, 3""")

DELAY_OUTLIERS_ROBUST_SQL = _reports_sql(f"""
, base AS (
  SELECT id, "timestamp", routeId, CAST({_LOCAL_HOUR} AS INTEGER) AS local_hour, service_delay FROM rows
  WHERE routeId IS NOT NULL AND service_delay IS NOT NULL
), med AS (
  SELECT routeId, local_hour, {_nr('service_delay', 1, 2)} AS med FROM base GROUP BY 1, 2
), dev AS (
  SELECT b.*, m.med, abs(b.service_delay - m.med) AS absdev FROM base b JOIN med m USING (routeId, local_hour)
), mad AS (
  SELECT routeId, local_hour, {_nr('absdev', 1, 2)} AS mad FROM dev GROUP BY 1, 2
)
SELECT id, "timestamp", routeId, local_hour, service_delay, med, mad
FROM dev JOIN mad USING (routeId, local_hour) WHERE mad > 0 AND absdev > 5 * mad""")

BUSIEST_STOPS_APPROX_SQL = (__import__("headway.plans.silver", fromlist=["x"]).SILVER_ROWS_SQL + """
SELECT stopId, count(*) AS n_approx FROM rows WHERE stopId IS NOT NULL
GROUP BY 1 ORDER BY n_approx DESC, stopId LIMIT 20""")
