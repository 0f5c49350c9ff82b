"""Catalog jobs: changelog validation and compaction, version history,
as-of reconstruction and consistency checks between catalogs and feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.functions.text import parse_coordinate
from headway.operators import catalogs as C
from headway.operators.asof import enrich_as_of
from headway.operators.enrich import project_silver
from headway.operators.positions import drop_in_transit
from headway.plans.base import positions
from headway.schemas import STOPS_FIELDS, TOPIC_ROUTES, TOPIC_STOP_TIMES, TOPIC_STOPS
from headway.session import run_folder
from headway.sources.tables import Tables

DEFAULT_AS_OF = "2025-03-09 00:00:00"


def _parsed(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Parsed catalog messages; of one topic only, if given, so that the scan
    skips the others before any JSON is read."""
    messages = Tables(spark, folder).catalog_messages
    return C.parse_catalog_messages(messages.filter(F.col("topic") == topic) if topic else messages)


def catalog_message_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog message flagged as a complete catalog row or a reject."""
    return _parsed(spark, folder).select("topic", "kafka_partition", "kafka_offset", "is_valid")


def latest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The current routes table compacted from the routes topic."""
    return C.latest(_parsed(spark, folder, TOPIC_ROUTES), TOPIC_ROUTES)


def latest_stops(spark: SparkSession, folder: str) -> DataFrame:
    """The current stops table compacted from the stops topic."""
    return C.latest(_parsed(spark, folder, TOPIC_STOPS), TOPIC_STOPS)


def latest_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """The current schedule compacted from the stop-times topic."""
    return C.latest(_parsed(spark, folder, TOPIC_STOP_TIMES), TOPIC_STOP_TIMES)


def catalog_key_history(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of every catalog key."""
    return C.key_history(_parsed(spark, folder))


def route_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a route's long name between consecutive versions."""
    return C.route_renames(_parsed(spark, folder, TOPIC_ROUTES))


def stop_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a stop's coordinates, with the distance moved."""
    return C.stop_relocations(_parsed(spark, folder, TOPIC_STOPS))


def catalog_snapshot_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every catalog as it stood at ``as_of`` (UTC)."""
    return C.snapshot_as_of(_parsed(spark, folder), as_of)


def stops_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Stops added, removed or changed between the stops file and the topic."""
    return C.release_diff(Tables(spark, folder).stops, latest_stops(spark, folder), "stop_id", STOPS_FIELDS)


def silver_backfill_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Silver history rebuilt with the catalog versions in force when each
    position arrived."""
    return project_silver(backfill_rows(spark, folder))


def backfill_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of ``silver_backfill_as_of`` with their message's place in the topic."""
    pos = drop_in_transit(positions(spark, folder))
    # Parsed once: the lookups read every version several times.
    versions = _parsed(spark, folder).filter("is_valid").drop("msg_value")
    stored = f"{run_folder(spark, 'silver_backfill_as_of')}/versions"
    versions.write.partitionBy("topic").parquet(stored)
    return enrich_as_of(pos, spark.read.schema(versions.schema).parquet(stored))


def catalog_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of broken references between catalogs and the realtime feed."""
    t = Tables(spark, folder)
    st, stops, routes = t.stop_times, t.stops, t.routes
    stop_ids = stops.select(F.col("stop_id").alias("_sid")).distinct()
    served = st.select(F.col("stop_id").alias("_sid")).distinct()
    trips = st.select(F.col("trip_id").alias("tripId")).distinct()
    route_ids = routes.select(F.col("route_id").alias("routeId")).distinct()
    feed = positions(spark, folder).select("tripId", "routeId").distinct()
    lines = st.groupBy(*st.columns).agg(F.count(F.lit(1)).alias("c"))

    def one(name: str, df: DataFrame, n) -> DataFrame:
        return df.agg(n.cast("long").alias("n")).select(F.lit(name).alias("check"), "n")

    lat, lon = parse_coordinate("stop_lat"), parse_coordinate("stop_lon")
    checks = [
        one("stop_times_unknown_stop",
            st.join(stop_ids, st.stop_id == stop_ids._sid, "left_anti"), F.count(F.lit(1))),
        one("stop_times_conflicting_key",
            lines.groupBy("trip_id", "stop_sequence").agg(F.count(F.lit(1)).alias("k")).filter("k > 1"),
            F.count(F.lit(1))),
        one("stop_times_repeated_line", lines, F.coalesce(F.sum(F.col("c") - 1), F.lit(0))),
        one("stops_unserved", stops.join(served, stops.stop_id == served._sid, "left_anti"),
            F.count(F.lit(1))),
        one("stops_bad_coordinates", stops,
            F.count_if(lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon))),
        one("feed_trips_unscheduled",
            feed.select("tripId").filter(F.col("tripId").isNotNull()).distinct()
            .join(trips, "tripId", "left_anti"), F.count(F.lit(1))),
        one("feed_routes_unknown",
            feed.select("routeId").filter(F.col("routeId").isNotNull()).distinct()
            .join(route_ids, "routeId", "left_anti"), F.count(F.lit(1))),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB dialect) over a view catalog_messages; tests
# compare the jobs with it.
def _catalog_sql(select: str) -> str:
    from headway.schemas import CATALOG_FIELDS
    fields = list(dict.fromkeys(f for fs in CATALOG_FIELDS.values() for f in fs))
    leaves = ",\n    ".join(f"json_type(v, '$.{f}') AS k_{f}, json_extract_string(v, '$.{f}') AS t_{f}"
                            for f in fields)
    ok = {f: f"coalesce(k_{f} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)" for f in fields}
    valid = " OR ".join(f"(topic = '{t}' AND " + " AND ".join(ok[f] for f in fs) + ")"
                        for t, fs in CATALOG_FIELDS.items())
    values = ",\n    ".join(f"CASE WHEN {ok[f]} THEN t_{f} END AS {f}" for f in fields)
    return f"""WITH cat_raw AS (
  SELECT topic, kafka_partition, kafka_offset, append_ts, msg_value,
         CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) THEN msg_value END AS v
  FROM catalog_messages
), cat_leaves AS (
  SELECT topic, kafka_partition, kafka_offset, append_ts, msg_value,
    {leaves}
  FROM cat_raw
), cat AS (
  SELECT topic, kafka_partition, kafka_offset, append_ts, msg_value, coalesce({valid}, false) AS is_valid,
    {values}
  FROM cat_leaves
)
{select}"""


def _latest_sql(topic: str, keys: list[str], fields: list[str]) -> str:
    order = "(append_ts, kafka_partition, kafka_offset)"
    cols = ", ".join(k for k in keys)
    rest = ", ".join(f"arg_max({f}, {order}) AS {f}" for f in fields if f not in keys)
    return _catalog_sql(f"""SELECT {', '.join(fields)} FROM (
  SELECT {cols}, {rest} FROM cat WHERE is_valid AND topic = '{topic}' GROUP BY {cols})""")


CATALOG_MESSAGE_VALIDATION_SQL = _catalog_sql("SELECT topic, kafka_partition, kafka_offset, is_valid FROM cat")
LATEST_ROUTES_SQL = _latest_sql(TOPIC_ROUTES, ["route_id"], __import__("headway.schemas").schemas.ROUTES_FIELDS)
LATEST_STOPS_SQL = _latest_sql(TOPIC_STOPS, ["stop_id"], STOPS_FIELDS)
LATEST_STOP_TIMES_SQL = _latest_sql(TOPIC_STOP_TIMES, ["trip_id", "stop_sequence"],
                                    __import__("headway.schemas").schemas.STOP_TIMES_FIELDS)

ROUTE_RENAMES_SQL = _catalog_sql("""SELECT route_id, append_ts AS changed_at, prev_name AS old_name,
       route_long_name AS new_name
FROM (SELECT route_id, append_ts, route_long_name,
             lag(route_long_name) OVER (PARTITION BY route_id ORDER BY append_ts, kafka_partition, kafka_offset)
               AS prev_name,
             row_number() OVER (PARTITION BY route_id ORDER BY append_ts, kafka_partition, kafka_offset) AS rn
      FROM cat WHERE is_valid AND topic = 'cat_routes')
WHERE rn > 1 AND route_long_name <> prev_name""")

_KEY = ("CASE topic WHEN 'cat_routes' THEN route_id WHEN 'cat_stops' THEN stop_id "
        "WHEN 'cat_stop_times' THEN trip_id || '/' || stop_sequence END")


def _content_sql() -> str:
    from headway.schemas import CATALOG_FIELDS
    fields = list(dict.fromkeys(f for fs in CATALOG_FIELDS.values() for f in fs))
    parts = []
    for f in fields:
        topics = ", ".join(f"'{t}'" for t, fs in CATALOG_FIELDS.items() if f in fs)
        parts.append(f"CASE WHEN topic IN ({topics}) THEN {f} END")
    return "(" + ", ".join(parts) + ")"


CATALOG_KEY_HISTORY_SQL = _catalog_sql(f"""SELECT topic, catalog_key, count(*) AS n_messages,
       count(DISTINCT content) AS n_contents,
       count_if(prev IS NOT NULL AND content IS DISTINCT FROM prev) AS n_changes,
       min(append_ts) AS first_seen, max(append_ts) AS last_seen
FROM (SELECT topic, catalog_key, append_ts, content,
             lag(content) OVER (PARTITION BY topic, catalog_key ORDER BY append_ts, kafka_partition, kafka_offset) AS prev
      FROM (SELECT *, {_KEY} AS catalog_key, {_content_sql()} AS content FROM cat WHERE is_valid))
GROUP BY 1, 2""")

_COORD = ("CASE WHEN regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = 'NaN' "
          "THEN CAST('NaN' AS DOUBLE) "
          "WHEN regexp_full_match(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
          "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
          "THEN TRY_CAST(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE) END")

STOP_RELOCATIONS_SQL = _catalog_sql(f"""SELECT stop_id, changed_at, old_lat, old_lon, new_lat, new_lon,
       CASE WHEN NOT (isnan(old_lat) OR isnan(old_lon) OR isnan(new_lat) OR isnan(new_lon)) THEN
         2 * 6371000 * atan2(sqrt(pow(sin(radians(new_lat - old_lat) / 2), 2)
                                  + cos(radians(old_lat)) * cos(radians(new_lat))
                                    * pow(sin(radians(new_lon - old_lon) / 2), 2)),
                             sqrt(1 - (pow(sin(radians(new_lat - old_lat) / 2), 2)
                                  + cos(radians(old_lat)) * cos(radians(new_lat))
                                    * pow(sin(radians(new_lon - old_lon) / 2), 2)))) END AS moved_m
FROM (SELECT stop_id, append_ts AS changed_at, {_COORD.format(c='plat')} AS old_lat, {_COORD.format(c='plon')} AS old_lon,
             {_COORD.format(c='stop_lat')} AS new_lat, {_COORD.format(c='stop_lon')} AS new_lon
      FROM (SELECT stop_id, append_ts, stop_lat, stop_lon,
                   lag(stop_lat) OVER w AS plat, lag(stop_lon) OVER w AS plon,
                   row_number() OVER w AS rn
            FROM cat WHERE is_valid AND topic = 'cat_stops'
            WINDOW w AS (PARTITION BY stop_id ORDER BY append_ts, kafka_partition, kafka_offset))
      WHERE rn > 1 AND (stop_lat <> plat OR stop_lon <> plon))""")

CATALOG_SNAPSHOT_AS_OF_SQL = _catalog_sql(f"""SELECT topic, catalog_key, append_ts AS version_ts, msg_value
FROM (SELECT *, {_KEY} AS catalog_key,
             row_number() OVER (PARTITION BY topic, {_KEY}
                                ORDER BY append_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
      FROM cat WHERE is_valid AND append_ts <= TIMESTAMPTZ '2025-03-09 00:00:00+00')
WHERE rn = 1""")


def _release_diff_sql() -> str:
    diffs = ", ".join(f"CASE WHEN a.{f} IS DISTINCT FROM b.{f} THEN '{f}' END" for f in STOPS_FIELDS)
    latest = LATEST_STOPS_SQL.split("\n", 0)[0]
    body = latest[latest.index("SELECT stop_id, stop_code"):]
    return latest[:latest.index("SELECT stop_id, stop_code")].rstrip() + f""", latest AS (
{body}
)
SELECT coalesce(a.stop_id, b.stop_id) AS stop_id,
       CASE WHEN a.stop_id IS NULL THEN 'added' WHEN b.stop_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN a.stop_id IS NULL OR b.stop_id IS NULL THEN []::VARCHAR[]
            ELSE list_sort(list_filter([{diffs}], lambda x: x IS NOT NULL)) END AS changed_fields
FROM stops a FULL OUTER JOIN latest b ON a.stop_id = b.stop_id
WHERE a.stop_id IS NULL OR b.stop_id IS NULL
   OR len(list_filter([{diffs}], lambda x: x IS NOT NULL)) > 0"""


STOPS_RELEASE_DIFF_SQL = _release_diff_sql()

CATALOG_REFERENTIAL_INTEGRITY_SQL = """
WITH """ + __import__("headway.plans.silver", fromlist=["x"]).PARSED_POSITIONS_SQL.strip() + """
SELECT 'stop_times_unknown_stop' AS "check",
       (SELECT count(*) FROM stop_times WHERE stop_id NOT IN (SELECT stop_id FROM stops)) AS n
UNION ALL SELECT 'stop_times_conflicting_key',
       (SELECT count(*) FROM (SELECT trip_id, stop_sequence FROM (SELECT DISTINCT * FROM stop_times)
                              GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'stop_times_repeated_line',
       (SELECT count(*) FROM stop_times) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stop_times))
UNION ALL SELECT 'stops_unserved', (SELECT count(*) FROM stops WHERE stop_id NOT IN (SELECT stop_id FROM stop_times))
UNION ALL SELECT 'stops_bad_coordinates', (SELECT count(*) FROM (SELECT """ + _COORD.format(c="stop_lat") + """ AS la, """ + _COORD.format(c="stop_lon") + """ AS lo FROM stops)
                                           WHERE la IS NULL OR lo IS NULL OR isnan(la) OR isnan(lo))
UNION ALL SELECT 'feed_trips_unscheduled',
       (SELECT count(DISTINCT tripId) FROM parsed WHERE is_valid AND tripId IS NOT NULL
          AND tripId NOT IN (SELECT trip_id FROM stop_times))
UNION ALL SELECT 'feed_routes_unknown',
       (SELECT count(DISTINCT routeId) FROM parsed WHERE is_valid AND routeId IS NOT NULL
          AND routeId NOT IN (SELECT route_id FROM routes))
"""


def _backfill_sql() -> str:
    from headway.plans import silver as S
    t = S._SILVER_ROWS_TEMPLATE
    st2 = t[t.index("), st2 AS ("):t.index("), stop_lookup AS (")]
    arr_s = t[t.index("CASE WHEN s.m[2] = '24:00:00'"):t.index(" AS arr_s,") + len(" AS arr_s,")]
    arr_s = arr_s.replace("s.m[2]", "s.arrival_time")
    lat = t[t.index("CASE WHEN trim(stop_lat"):t.index(" AS lat,")]
    lon = t[t.index("CASE WHEN trim(stop_lon"):t.index(" AS lon\n")]
    dist = t[t.index("2 * 6371000 * atan2("):t.index(" AS dist")]

    def last_per_instant(topic: str, keys: str, cols: str) -> str:
        return f"""SELECT {keys}, append_ts AS v_ts, {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys}, append_ts ORDER BY kafka_partition DESC, kafka_offset DESC) AS rn
    FROM cat WHERE is_valid AND topic = '{topic}') WHERE rn = 1"""

    return _catalog_sql("").rstrip() + ", " + S.PARSED_POSITIONS_SQL.strip() + f""", st_v AS (
  {last_per_instant('cat_stop_times', 'trip_id, stop_sequence', 'stop_id, arrival_time')}
), sp_v AS (
  {last_per_instant('cat_stops', 'stop_id', 'stop_name, stop_lat, stop_lon')}
), rt_v AS (
  {last_per_instant('cat_routes', 'route_id', 'route_long_name')}
), kept AS (
  SELECT * FROM parsed WHERE is_valid AND currentStatus IS DISTINCT FROM 'IN_TRANSIT_TO'
), st AS (
  SELECT k.*, s.trip_id IS NOT NULL AS matched, s.stop_id AS st_stop, s.arrival_time AS st_arrival,
         {arr_s}
         CASE WHEN regexp_full_match(k."timestamp", '[+-]?[0-9]+') THEN TRY_CAST(k."timestamp" AS BIGINT) END AS ts_n
  FROM kept k ASOF LEFT JOIN st_v s
    ON k.tripId = s.trip_id AND CAST(k.currentStopSequence AS VARCHAR) = s.stop_sequence AND k.append_ts >= s.v_ts
{st2}), with_stop AS (
  SELECT st2.*, sp.stop_id IS NOT NULL AS stop_found, sp.stop_name AS stopName, {lat} AS stopLat, {lon} AS stopLon
  FROM st2 ASOF LEFT JOIN sp_v sp ON st2.stopId = sp.stop_id AND st2.append_ts >= sp.v_ts
), enriched AS (
  SELECT w.*, r.route_long_name AS routeName,
         {dist.replace('sp.lat', 'stopLat').replace('sp.lon', 'stopLon')} AS dist
  FROM with_stop w ASOF LEFT JOIN rt_v r ON w.routeId = r.route_id AND w.append_ts >= r.v_ts
)
SELECT id, currentStatus, currentStopSequence, occupancyStatus, latitude, longitude, speed, "timestamp",
       routeId, startDate, startTime, tripId, vehicleId, delay, stopId, stopName, routeName, stopLat, stopLon,
       coalesce(NOT isnan(dist) AND dist > 500, false) AS anomaly
FROM enriched"""


SILVER_BACKFILL_AS_OF_SQL = _backfill_sql()
