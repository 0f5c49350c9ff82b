"""Service as planned and as delivered: runs, waiting times and layovers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from headway.operators import calendar as C
from headway.plans.base import kept_positions, positions
from headway.plans.silver import PARSED_POSITIONS_SQL
from headway.plans.timetable import CALENDAR_SERVICE_DAYS_SQL, calendar_service_days
from headway.plans.vehicles import observed_arrivals
from headway.schemas import AGENCY_ZONE
from headway.sources.tables import Tables


def service_delivery_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How many scheduled trip runs of each route and service date ran or went
    missing, and how many runs weren't scheduled.  Dates on which the feed saw
    no run at all are left out."""
    run = ["trip_id", "service_date"]
    seen = (positions(spark, folder).filter("tripId is not null and startDate is not null")
            .groupBy(F.col("tripId").alias("trip_id"), F.col("startDate").alias("service_date"))
            .agg(F.min("routeId").alias("seen_route"), F.lit(True).alias("seen")))
    planned = (calendar_service_days(spark, folder).join(seen.select("service_date").distinct(), "service_date", "left_semi")
               .select(*run, "route_id", F.lit(True).alias("planned")))
    runs = planned.join(seen, run, "full").select(
        F.when(F.col("planned"), F.col("route_id")).otherwise(F.col("seen_route")).alias("route_id"), "service_date",
        F.coalesce("planned", F.lit(False)).alias("planned"), F.coalesce("seen", F.lit(False)).alias("seen"))
    counts = runs.groupBy("route_id", "service_date").agg(
        F.count_if("planned").alias("n_scheduled"), F.count_if(F.expr("planned and seen")).alias("n_delivered"),
        F.count_if(F.expr("planned and not seen")).alias("n_missing"), F.count_if(F.expr("not planned")).alias("n_unscheduled"))
    return counts.withColumn("delivered_share", F.when(F.col("n_scheduled") > 0, F.col("n_delivered") / F.col("n_scheduled")))


def matched_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Stop calls that the feed saw, each with its scheduled and actual arrival."""
    t = Tables(spark, folder)
    # The operator's table has one row.
    zone = t.agency.agg(F.min("agency_timezone")).first()[0] or AGENCY_ZONE
    return C.match_arrivals(observed_arrivals(kept_positions(spark, folder)), t.stop_times, t.trips,
                            C.service_dates(t.calendar, t.calendar_dates), zone)


def excess_wait_time(spark: SparkSession, folder: str) -> DataFrame:
    """How much longer passengers wait than the timetable promises, because
    vehicles come unevenly, per route and service date.

    A passenger who comes at any moment waits half the headway, and long
    headways catch more passengers: the mean wait is the sum of the squared
    headways over twice their sum.
    """
    at_stop = Window.partitionBy("route_id", "stop_id", "service_date")
    calls = matched_calls(spark, folder)
    for kind in ("scheduled", "actual"):
        time = F.col(f"{kind}_ts")
        calls = calls.withColumn(kind, time - F.lag(time).over(at_stop.orderBy(time)))

    def wait(kind: str) -> Column:
        total = F.sum(kind)
        return F.when(total > 0, F.sum(F.col(kind) * F.col(kind)) / (2 * total)).alias(f"{kind}_wait_s")

    return (calls.groupBy("route_id", "service_date")
            .agg(F.count("actual").alias("n_headways"), wait("scheduled"), wait("actual"))
            .withColumn("excess_wait_s", F.col("actual_wait_s") - F.col("scheduled_wait_s")))


def vehicle_turnarounds(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's change from one trip to the next: planned and actual
    layover, and the delay before and after it."""
    call = F.struct("seq", "scheduled_ts", "actual_ts")
    legs = (matched_calls(spark, folder).filter("vehicleId is not null")
            .groupBy(F.col("vehicleId").alias("vehicle_id"), "service_date", "trip_id")
            .agg(F.min(call).alias("first"), F.max(call).alias("last")))
    order = Window.partitionBy("vehicle_id", "service_date").orderBy("first.actual_ts", "trip_id")
    before = F.lag(F.struct("trip_id", "last")).over(order)
    pairs = legs.withColumn("before", before).filter("before is not null")
    return pairs.selectExpr(
        "vehicle_id", "service_date", "trip_id", "before.trip_id as prev_trip_id",
        "first.scheduled_ts - before.last.scheduled_ts as planned_layover_s",
        "first.actual_ts - before.last.actual_ts as actual_layover_s",
        "before.last.actual_ts - before.last.scheduled_ts as delay_before_s",
        "first.actual_ts - first.scheduled_ts as delay_after_s")


# Reference SQL (DuckDB dialect) over the tables as views; tests compare the job with it.
SERVICE_DELIVERY_DAILY_SQL = f"""WITH {PARSED_POSITIONS_SQL.strip()}, planned AS ({CALENDAR_SERVICE_DAYS_SQL}),
seen AS (
  SELECT tripId AS trip_id, startDate AS service_date, min(routeId) AS seen_route FROM parsed
  WHERE is_valid AND tripId IS NOT NULL AND startDate IS NOT NULL GROUP BY 1, 2
), runs AS (
  SELECT p.route_id, service_date, 1 AS planned, CAST(s.trip_id IS NOT NULL AS INT) AS seen
  FROM planned p LEFT JOIN seen s USING (trip_id, service_date) WHERE service_date IN (SELECT service_date FROM seen)
  UNION ALL
  SELECT seen_route, service_date, 0, 1 FROM seen s ANTI JOIN planned p USING (trip_id, service_date)
)
SELECT route_id, service_date, sum(planned) AS n_scheduled, sum(planned * seen) AS n_delivered,
       sum(planned * (1 - seen)) AS n_missing, sum(1 - planned) AS n_unscheduled,
       CASE WHEN sum(planned) > 0 THEN sum(planned * seen) / sum(planned) END AS delivered_share
FROM runs GROUP BY 1, 2"""
