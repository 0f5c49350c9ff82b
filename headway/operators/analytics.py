"""Aggregations over enriched positions: delay, occupancy and service
measures.  All are built-in aggregates with partial (map-side)
aggregation, so a route or stop holding a large share of the reports is
combined before the shuffle rather than landing whole in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from headway.functions.stats import nearest_rank
from headway.functions.text import signed_digits, signed_long
from headway.functions.time import instant, local_hour
from headway.schemas import AGENCY_ZONE

EARLY_S = 60
LATE_S = 300
CROWDED = ["STANDING_ROOM_ONLY", "CRUSHED_STANDING_ROOM_ONLY", "FULL"]


def delay_stats(col: str = "service_delay") -> list[Column]:
    """Count, mean, extremes and nearest-rank median and 90th percentile."""
    return [F.count(F.lit(1)).alias("n"),
            F.avg(col).alias("mean_delay"),
            F.min(col).cast("long").alias("min_delay"),
            F.max(col).cast("long").alias("max_delay"),
            nearest_rank(col, 0.5).alias("median_delay"),
            nearest_rank(col, 0.9).alias("p90_delay")]


def event_time(df: DataFrame) -> DataFrame:
    """Adds ``event_ts``: the report's vehicle timestamp as a UTC instant."""
    return df.withColumn("event_ts", instant(signed_long("timestamp")))


def delay_summary(rows: DataFrame, duration: str = "1 hour", slide: str | None = None) -> DataFrame:
    """Per route and event-time window (tumbling, or sliding when ``slide``
    is given): delay statistics.  Rows need ``service_delay`` and ``routeId``."""
    base = event_time(rows.filter(F.col("service_delay").isNotNull() & F.col("routeId").isNotNull()))
    w = F.window("event_ts", duration, slide) if slide else F.window("event_ts", duration)
    return (base.groupBy("routeId", w.alias("w")).agg(*delay_stats())
            .select("routeId", F.col("w.start").alias("window_start"), "n", "mean_delay",
                    "min_delay", "max_delay", "median_delay", "p90_delay"))


def occupancy_trend(rows: DataFrame, duration: str = "1 hour", slide: str | None = None) -> DataFrame:
    """Count and share of each occupancy status per route and window; a
    missing status counts as ``ABSENT``.  Statuses are categories, never
    averaged."""
    base = event_time(rows.filter(F.col("routeId").isNotNull() & signed_digits("timestamp")))
    w = F.window("event_ts", duration, slide) if slide else F.window("event_ts", duration)
    counts = (base.groupBy("routeId", w.alias("w"),
                           F.coalesce("occupancyStatus", F.lit("ABSENT")).alias("occupancy_status"))
              .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("routeId", "w"))
    return counts.select("routeId", F.col("w.start").alias("window_start"), "occupancy_status",
                         "n", (F.col("n") / total).alias("share"))


def on_time(col: str, early_s: int, late_s: int) -> Column:
    d = F.col(col)
    return (d >= -early_s) & (d <= late_s)


def route_performance(rows: DataFrame, early_s: int = EARLY_S, late_s: int = LATE_S) -> DataFrame:
    """Per route and service date: observations, distinct trips and
    vehicles, on-time share by true delay and off-stop anomaly share."""
    base = rows.filter(F.col("routeId").isNotNull() & F.col("startDate").isNotNull())
    return base.groupBy("routeId", "startDate").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.countDistinct("tripId").alias("n_trips"),
        F.countDistinct("vehicleId").alias("n_vehicles"),
        F.avg(F.when(F.col("service_delay").isNotNull(),
                     on_time("service_delay", early_s, late_s).cast("double"))).alias("on_time_share"),
        F.avg(F.col("anomaly").cast("double")).alias("anomaly_share"))


def with_local_hour(rows: DataFrame, zone: str = AGENCY_ZONE) -> DataFrame:
    return rows.withColumn("local_hour", local_hour(signed_long("timestamp"), zone))


def delay_by_hour_of_day(rows: DataFrame, zone: str = AGENCY_ZONE) -> DataFrame:
    base = with_local_hour(rows.filter(F.col("service_delay").isNotNull()
                                       & F.col("routeId").isNotNull()), zone)
    return base.groupBy("routeId", "local_hour").agg(
        F.count(F.lit(1)).alias("n"), F.avg("service_delay").alias("mean_delay"),
        nearest_rank("service_delay", 0.5).alias("median_delay"),
        nearest_rank("service_delay", 0.9).alias("p90_delay"))


def ranked(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based ``rank``.  The limit is a
    distributed top-k (each task keeps its best ``k``), and only those
    ``k`` rows are numbered."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def worst_stops(rows: DataFrame, stops: DataFrame, k: int = 20, min_n: int = 20) -> DataFrame:
    base = rows.filter(F.col("stopId").isNotNull() & F.col("service_delay").isNotNull())
    per_stop = (base.groupBy("stopId")
                .agg(F.count(F.lit(1)).alias("n"), nearest_rank("service_delay", 0.5).alias("median_delay"))
                .filter(F.col("n") >= min_n))
    top = ranked(per_stop, k, F.col("median_delay").desc(), F.col("stopId").asc())
    names = stops.select(F.col("stop_id").alias("stopId"), F.col("stop_name").alias("stopName"))
    return (top.join(names, "stopId", "left")
            .select("rank", "stopId", "stopName", "n", "median_delay"))


def late_trips(rows: DataFrame, k: int = 50) -> DataFrame:
    base = rows.filter(F.col("tripId").isNotNull() & F.col("startDate").isNotNull()
                       & F.col("service_delay").isNotNull())
    # Greatest delay first, then the smallest sequence: negate the sequence.
    peak = F.max(F.struct(F.col("service_delay"), (-F.col("currentStopSequence").cast("long")).alias("neg_seq"),
                          F.col("routeId"))).alias("peak")
    runs = base.groupBy("tripId", "startDate").agg(peak).select(
        "tripId", "startDate", F.col("peak.routeId").alias("routeId"),
        F.col("peak.service_delay").alias("max_delay"),
        (-F.col("peak.neg_seq")).cast("int").alias("peak_sequence"))
    top = ranked(runs, k, F.col("max_delay").desc(), F.col("tripId").asc(), F.col("startDate").asc())
    return top.select("rank", "tripId", "startDate", "routeId", "max_delay", "peak_sequence")


def delay_by_stop_daily(rows: DataFrame) -> DataFrame:
    base = rows.filter(F.col("stopId").isNotNull() & F.col("startDate").isNotNull()
                       & F.col("service_delay").isNotNull())
    return base.groupBy("stopId", "startDate").agg(
        F.count(F.lit(1)).alias("n"), F.avg("service_delay").alias("mean_delay"),
        nearest_rank("service_delay", 0.5).alias("median_delay"),
        F.countDistinct("routeId").alias("n_routes"))


def stop_anomaly_hotspots(rows: DataFrame, min_n: int = 20) -> DataFrame:
    base = rows.filter(F.col("stopId").isNotNull())
    return (base.groupBy("stopId").agg(
                F.min("stopName").alias("stopName"), F.min("stopLat").alias("stopLat"),
                F.min("stopLon").alias("stopLon"), F.count(F.lit(1)).alias("n"),
                F.count_if("anomaly").alias("n_anomaly"))
            .filter(F.col("n") >= min_n)
            .withColumn("anomaly_share", F.col("n_anomaly") / F.col("n")))


def schedule_adherence_by_stop(rows: DataFrame, early_s: int = EARLY_S, late_s: int = LATE_S) -> DataFrame:
    base = rows.filter(F.col("stopId").isNotNull() & F.col("service_delay").isNotNull()
                       & (F.col("currentStatus") == "STOPPED_AT"))
    d = F.col("service_delay")
    return (base.groupBy("stopId").agg(
                F.count(F.lit(1)).alias("n"), F.count_if(d < -early_s).alias("n_early"),
                F.count_if(on_time("service_delay", early_s, late_s)).alias("n_on_time"),
                F.count_if(d > late_s).alias("n_late"))
            .withColumn("on_time_share", F.col("n_on_time") / F.col("n")))


def delay_quantiles_approx(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles with rank error about ``1 / accuracy`` of the
    group size; the summaries merge across partitions, so memory per group
    stays bounded however large the route."""
    base = rows.filter(F.col("routeId").isNotNull() & F.col("service_delay").isNotNull())
    q = F.percentile_approx("service_delay", [0.5, 0.9, 0.99], accuracy)
    return (base.groupBy("routeId").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("routeId", "n", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))


def busiest_stops(rows: DataFrame, k: int = 20) -> DataFrame:
    """Heavy hitters by report count.  Counting per stop combines partial
    counts before the shuffle, so the state is one counter per stop per
    task and the counts are exact."""
    counts = rows.filter(F.col("stopId").isNotNull()).groupBy("stopId").agg(
        F.count(F.lit(1)).alias("n_approx"))
    return counts.orderBy(F.col("n_approx").desc(), F.col("stopId")).limit(k)


def crowding_hotspots(rows: DataFrame, k: int = 20, min_n: int = 20) -> DataFrame:
    base = rows.filter((F.col("currentStatus") == "STOPPED_AT") & F.col("stopId").isNotNull()
                       & F.col("occupancyStatus").isNotNull())
    per_stop = (base.groupBy("stopId").agg(
                    F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("occupancyStatus").isin(*CROWDED)).alias("n_crowded"))
                .filter(F.col("n") >= min_n)
                .withColumn("crowded_share", F.col("n_crowded") / F.col("n")))
    top = ranked(per_stop, k, F.col("crowded_share").desc(), F.col("stopId").asc())
    return top.select("rank", "stopId", "n", "n_crowded", "crowded_share")


def delay_outliers(rows: DataFrame, factor: float = 5.0, zone: str = AGENCY_ZONE) -> DataFrame:
    """Rows whose delay deviates from their (route, local hour) median by
    more than ``factor`` median absolute deviations.  Two exact grouped
    medians, joined back on their group."""
    base = with_local_hour(rows.filter(F.col("routeId").isNotNull()
                                       & F.col("service_delay").isNotNull()
                                       & signed_digits("timestamp")), zone)
    keys = ["routeId", "local_hour"]
    med = base.groupBy(*keys).agg(nearest_rank("service_delay", 0.5).alias("med"))
    dev = base.join(med, keys).withColumn(
        "absdev", F.abs(F.col("service_delay") - F.col("med")))
    mad = dev.groupBy(*keys).agg(nearest_rank("absdev", 0.5).alias("mad"))
    out = dev.join(mad, keys)
    return (out.filter((F.col("mad") > 0) & (F.col("absdev") > F.lit(factor) * F.col("mad")))
            .select("id", "timestamp", "routeId", "local_hour", "service_delay", "med", "mad"))


def stop_visits(rows: DataFrame) -> DataFrame:
    """One visit per (route, stop, trip, service date): its first report."""
    base = rows.filter((F.col("currentStatus") == "STOPPED_AT") & F.col("routeId").isNotNull()
                       & F.col("stopId").isNotNull() & F.col("tripId").isNotNull()
                       & F.col("startDate").isNotNull() & signed_digits("timestamp"))
    return base.groupBy("routeId", "stopId", "tripId", "startDate").agg(
        F.min(signed_long("timestamp")).alias("arrival_ts"))


def stop_headways(rows: DataFrame, bucket_s: int = 86400) -> DataFrame:
    """Time between consecutive visits of one route at one stop.  Visits are
    ordered inside daily buckets, so a busy stop is spread over many tasks."""
    from headway.operators.sequence import with_previous
    visits = stop_visits(rows)
    paired = with_previous(visits, ["routeId", "stopId"], ["arrival_ts", "tripId", "startDate"],
                           F.floor(F.col("arrival_ts") / bucket_s), [], prefix="_p_")
    return (paired.withColumnRenamed("_p_tripId", "prev_tripId").withColumnRenamed("_p_arrival_ts", "prev_ts")
            .filter(F.col("prev_ts").isNotNull())
            .select("routeId", "stopId", "tripId", "startDate", "arrival_ts", "prev_tripId",
                    (F.col("arrival_ts") - F.col("prev_ts")).alias("headway_s")))


def bus_bunching(headways: DataFrame, threshold_s: int = 60) -> DataFrame:
    return (headways.groupBy("routeId", "startDate").agg(
                F.count(F.lit(1)).alias("n_headways"),
                F.count_if(F.col("headway_s") < threshold_s).alias("n_bunched"))
            .withColumn("bunched_share", F.col("n_bunched") / F.col("n_headways")))


def segment_travel_times(rows: DataFrame) -> DataFrame:
    """Observed versus scheduled running time between consecutive stops."""
    from headway.functions.time import service_seconds
    base = rows.filter((F.col("currentStatus") == "STOPPED_AT") & F.col("stopId").isNotNull()
                       & F.col("tripId").isNotNull() & F.col("startDate").isNotNull()
                       & F.col("routeId").isNotNull() & F.col("currentStopSequence").isNotNull()
                       & signed_digits("timestamp"))
    first = F.min(F.struct(signed_long("timestamp").alias("ts"), F.col("stopId"), F.col("routeId"),
                           service_seconds(F.col("_st_arrival_time"), any_hour_digits=True)
                           .alias("sched"))).alias("a")
    arrivals = (base.groupBy("tripId", "startDate", "currentStopSequence").agg(first)
                .select("tripId", "startDate", F.col("currentStopSequence").alias("seq"),
                        "a.ts", "a.stopId", "a.routeId", "a.sched"))
    # A run has one arrival per sequence, so the next stop's is the next row: the reports are read once.
    run = Window.partitionBy("tripId", "startDate").orderBy("seq")
    following = F.lead(F.struct("seq", "ts", "stopId", "sched")).over(run)
    seg = (arrivals.withColumn("next", following)
           .filter(F.col("next.seq").cast("long") == F.col("seq").cast("long") + 1)
           .select("routeId", F.col("stopId").alias("from_stop_id"), F.col("next.stopId").alias("to_stop_id"),
                   (F.col("next.ts") - F.col("ts")).alias("observed_s"),
                   (F.col("next.sched") - F.col("sched")).alias("scheduled_s")))
    return seg.groupBy("routeId", "from_stop_id", "to_stop_id").agg(
        F.count(F.lit(1)).alias("n"),
        nearest_rank("observed_s", 0.5).alias("median_observed_s"),
        nearest_rank("scheduled_s", 0.5).alias("median_scheduled_s"))
