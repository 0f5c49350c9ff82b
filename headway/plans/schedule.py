"""Jobs over the static schedule and the stop network it forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.functions.text import parse_coordinate
from headway.operators import graph as G
from headway.operators import schedule as S
from headway.plans.timetable import busiest_date, calendar_service_days
from headway.session import checkpoint_root
from headway.sources.tables import Tables

DEFAULT_DEPARTURE = "08:00:00"


def stop_times_time_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every text form of arrival and departure times."""
    return S.time_audit(Tables(spark, folder).stop_times)


def scheduled_trip_spans(spark: SparkSession, folder: str) -> DataFrame:
    """First and last stop, start, end and duration of every scheduled trip."""
    return S.trip_spans(Tables(spark, folder).stop_times)


def scheduled_departures_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled departures per stop and service hour (hours past 24 kept)."""
    return S.departures_by_hour(Tables(spark, folder).stop_times)


def _network(spark: SparkSession, folder: str):
    checkpoint_root(spark)
    st = Tables(spark, folder).stop_times
    return st, G.stop_nodes(st), G.schedule_links(st)


def stop_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of the network of consecutive scheduled stops."""
    _, nodes, links = _network(spark, folder)
    return G.connected_components(nodes, links).select(
        F.col("node").alias("stop_id"), "component_id", F.col("component_size").cast("long"))


def stop_centrality_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of stops over directed scheduled links."""
    _, nodes, links = _network(spark, folder)
    return G.pagerank(nodes, links).select(F.col("node").alias("stop_id"), F.col("r").alias("score"))


def busiest_scheduled_stop(stop_times: DataFrame) -> DataFrame:
    """The stop with the most stop_times rows (ties to the smallest id)."""
    return (stop_times.groupBy(F.col("stop_id").alias("node")).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("node")).limit(1).select("node"))


def stop_hop_distance(spark: SparkSession, folder: str, source_stop_id: str | None = None) -> DataFrame:
    """Fewest scheduled hops from a source stop to every reachable stop."""
    st, _, links = _network(spark, folder)
    source = (spark.createDataFrame([(source_stop_id,)], "node string") if source_stop_id
              else busiest_scheduled_stop(st))
    return G.hop_distances(source, links).select(F.col("node").alias("stop_id"),
                                                 F.col("hops").cast("int"))


def earliest_arrival_isochrone(spark: SparkSession, folder: str, source_stop_id: str | None = None,
                               departure: str = DEFAULT_DEPARTURE, service_date: str | None = None) -> DataFrame:
    """Earliest arrival at every reachable stop from a stop and departure
    time, riding the trips of one service date (by default the one with most
    trips) with changes at stops."""
    checkpoint_root(spark)
    days = calendar_service_days(spark, folder)
    running = days.filter(F.col("service_date") == (service_date or busiest_date(days))).select("trip_id")
    st = Tables(spark, folder).stop_times.join(running, "trip_id", "left_semi")
    h, m, s = (int(x) for x in departure.split(":"))
    source = (spark.createDataFrame([(source_stop_id,)], "node string") if source_stop_id
              else busiest_scheduled_stop(st))
    reach = G.earliest_arrivals(st, source, h * 3600 + m * 60 + s)
    hh = F.lpad(F.floor(F.col("t") / 3600).cast("string"), 2, "0")
    mm = F.lpad((F.floor(F.col("t") / 60) % 60).cast("string"), 2, "0")
    ss = F.lpad((F.col("t") % 60).cast("string"), 2, "0")
    return reach.select("stop_id", F.col("t").alias("arrival_s"),
                        F.concat_ws(":", hh, mm, ss).alias("arrival_time"),
                        F.col("trips").cast("int").alias("n_trips"),
                        (F.col("t") - F.lit(h * 3600 + m * 60 + s)).alias("travel_s"))


def stop_zone_clustering(spark: SparkSession, folder: str, k: int = 12, seed: int = 7) -> DataFrame:
    """Geographic service zones: k-means over stop coordinates projected to
    a local plane (longitude scaled by the cosine of the mean latitude)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    stops = (Tables(spark, folder).stops
             .select("stop_id", parse_coordinate("stop_lat").alias("lat"), parse_coordinate("stop_lon").alias("lon"))
             .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
                     & (F.abs("lat") <= 90) & (F.abs("lon") <= 180)))
    mean_lat = stops.agg(F.avg("lat")).first()[0] or 0.0
    import math
    scale = math.cos(math.radians(mean_lat))
    pts = stops.withColumn("x", F.col("lon") * scale).withColumn("y", F.col("lat"))
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone").fit(vec)
    centres = spark.createDataFrame([(i, float(c[1]), float(c[0]) / scale) for i, c in
                                     enumerate(model.clusterCenters())], "zone int, zone_lat double, zone_lon double")
    from headway.functions.geo import haversine_m
    return (model.transform(vec).join(F.broadcast(centres), "zone")
            .select("stop_id", F.col("lat").alias("stop_lat"), F.col("lon").alias("stop_lon"),
                    F.col("zone").cast("int").alias("zone_id"), "zone_lat", "zone_lon",
                    haversine_m("lat", "lon", "zone_lat", "zone_lon").alias("distance_to_centre_m")))


# Reference SQL (DuckDB dialect) stating what three of the jobs above
# return, over a view named stop_times; tests compare the jobs with it.
DEPARTURES_BY_HOUR_SQL = """
SELECT stop_id,
       CAST(regexp_extract(departure_time, '^([0-9]+):[0-5][0-9]:[0-5][0-9]$', 1) AS INTEGER) AS service_hour,
       count(*) AS n
FROM (SELECT DISTINCT * FROM stop_times)
WHERE regexp_matches(departure_time, '^[0-9]+:[0-5][0-9]:[0-5][0-9]$')
GROUP BY 1, 2
"""

TIME_AUDIT_SQL = """
WITH times AS (
  SELECT 'arrival_time' AS column_name, arrival_time AS t FROM stop_times
  UNION ALL
  SELECT 'departure_time', departure_time FROM stop_times
)
SELECT column_name,
       CASE WHEN t = '' THEN 'empty'
            WHEN regexp_matches(t, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$') THEN 'strict'
            WHEN t = '24:00:00' THEN 'midnight24'
            WHEN regexp_matches(t, '^(2[4-9]|[3-9][0-9]):[0-5][0-9]:[0-5][0-9]$') THEN 'after24'
            WHEN regexp_matches(t, '^[0-9]:[0-5][0-9]:[0-5][0-9]$') THEN 'short_hour'
            ELSE 'other' END AS form,
       count(*) AS n
FROM times GROUP BY 1, 2
"""

TRIP_SPANS_SQL = """
WITH rows AS (
  SELECT trip_id, CAST(stop_sequence AS BIGINT) AS seq, stop_id, arrival_time, departure_time
  FROM stop_times WHERE regexp_matches(stop_sequence, '^[+-]?[0-9]+$')
), per_seq AS (
  SELECT trip_id, seq, min((stop_id, arrival_time, departure_time)) AS r FROM rows GROUP BY 1, 2
), secs AS (
  SELECT trip_id, seq, r[1] AS stop_id,
         CASE WHEN regexp_matches(r[2], '^[0-9]+:[0-5][0-9]:[0-5][0-9]$')
              THEN CAST(split_part(r[2], ':', 1) AS BIGINT) * 3600 + CAST(split_part(r[2], ':', 2) AS BIGINT) * 60
                   + CAST(split_part(r[2], ':', 3) AS BIGINT) END AS arr,
         CASE WHEN regexp_matches(r[3], '^[0-9]+:[0-5][0-9]:[0-5][0-9]$')
              THEN CAST(split_part(r[3], ':', 1) AS BIGINT) * 3600 + CAST(split_part(r[3], ':', 2) AS BIGINT) * 60
                   + CAST(split_part(r[3], ':', 3) AS BIGINT) END AS dep
  FROM per_seq
), ends AS (
  SELECT trip_id, count(*) AS n_stops, min(seq) AS first_seq, max(seq) AS last_seq FROM secs GROUP BY 1
)
SELECT e.trip_id, CAST(e.n_stops AS INTEGER) AS n_stops, f.stop_id AS first_stop_id, l.stop_id AS last_stop_id,
       CAST(f.dep AS INTEGER) AS start_s, CAST(l.arr AS INTEGER) AS end_s,
       CAST(l.arr - f.dep AS INTEGER) AS duration_s
FROM ends e
JOIN secs f ON f.trip_id = e.trip_id AND f.seq = e.first_seq
JOIN secs l ON l.trip_id = e.trip_id AND l.seq = e.last_seq
"""

_LINKS_CTE = """seqs AS (
  SELECT DISTINCT trip_id, CAST(stop_sequence AS BIGINT) AS seq, stop_id FROM stop_times
  WHERE regexp_full_match(stop_sequence, '[+-]?[0-9]+')
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY trip_id ORDER BY seq) AS r FROM seqs
), links AS (
  SELECT DISTINCT a.stop_id AS src, b.stop_id AS dst FROM ranked a JOIN ranked b
    ON a.trip_id = b.trip_id AND b.r = a.r + 1
  WHERE a.stop_id <> b.stop_id
), nodes AS (SELECT DISTINCT stop_id AS node FROM stop_times)"""

STOP_NETWORK_COMPONENTS_SQL = "WITH RECURSIVE " + _LINKS_CTE + """, undirected AS (
  SELECT src, dst FROM links UNION SELECT dst, src FROM links
), reach(a, b) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.a, u.dst FROM reach r JOIN undirected u ON r.b = u.src
), comp AS (SELECT a AS stop_id, min(b) AS component_id FROM reach GROUP BY 1)
SELECT stop_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""

STOP_HOP_DISTANCE_SQL = "WITH RECURSIVE " + _LINKS_CTE + """, source AS (
  SELECT stop_id AS node FROM stop_times GROUP BY 1 ORDER BY count(*) DESC, stop_id LIMIT 1
), bfs(node, hops) AS (
  SELECT node, 0 FROM source
  UNION
  SELECT l.dst, b.hops + 1 FROM bfs b JOIN links l ON l.src = b.node
  WHERE b.hops < (SELECT count(*) FROM nodes)
    AND l.dst NOT IN (SELECT node FROM source)
)
SELECT node AS stop_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY 1"""
