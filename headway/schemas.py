"""Fixed names and schemas of the data model.

Nothing is ever inferred: messages are parsed against these declarations
and unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

AGENCY_ZONE = "America/Montreal"

# Topics of the message bus.
TOPIC_REALTIME = "gtfs_realtime"
TOPIC_MIRROR = "vehiclepos"
TOPIC_STOP_TIMES = "cat_stop_times"
TOPIC_STOPS = "cat_stops"
TOPIC_ROUTES = "cat_routes"
TOPIC_ANOMALIES = "gtfs_anomalies"
TOPIC_ENRICHED = "gtfs_realtime_enriched"

# Declared fields of each catalog, in file order.
STOP_TIMES_FIELDS = ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"]
STOPS_FIELDS = ["stop_id", "stop_code", "stop_name", "stop_lat", "stop_lon", "stop_url",
                "location_type", "parent_station", "wheelchair_boarding"]
ROUTES_FIELDS = ["route_id", "agency_id", "route_short_name", "route_long_name", "route_type",
                 "route_url", "route_color", "route_text_color"]

CATALOG_FIELDS = {
    TOPIC_STOP_TIMES: STOP_TIMES_FIELDS,
    TOPIC_STOPS: STOPS_FIELDS,
    TOPIC_ROUTES: ROUTES_FIELDS,
}
CATALOG_KEYS = {
    TOPIC_STOP_TIMES: ["trip_id", "stop_sequence"],
    TOPIC_STOPS: ["stop_id"],
    TOPIC_ROUTES: ["route_id"],
}

# Vehicle stop status and occupancy names of the realtime feed, in enum order.
STOP_STATUSES = ["INCOMING_AT", "STOPPED_AT", "IN_TRANSIT_TO"]
OCCUPANCY_STATUSES = ["EMPTY", "MANY_SEATS_AVAILABLE", "FEW_SEATS_AVAILABLE",
                      "STANDING_ROOM_ONLY", "CRUSHED_STANDING_ROOM_ONLY", "FULL",
                      "NOT_ACCEPTING_PASSENGERS", "NO_DATA_AVAILABLE", "NOT_BOARDABLE"]

# Landed topic rows: the shape of a Kafka record with the value as text.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("append_ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
])

# The flat fields lifted from a vehicle position message.
POSITION_FIELDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("currentStatus", T.StringType()),
    T.StructField("currentStopSequence", T.IntegerType()),
    T.StructField("occupancyStatus", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("routeId", T.StringType()),
    T.StructField("startDate", T.StringType()),
    T.StructField("startTime", T.StringType()),
    T.StructField("tripId", T.StringType()),
    T.StructField("vehicleId", T.StringType()),
])

# The silver table: 13 message fields and 7 enrichment fields.
SILVER_SCHEMA = T.StructType(list(POSITION_FIELDS.fields) + [
    T.StructField("delay", T.StringType()),
    T.StructField("stopId", T.StringType()),
    T.StructField("stopName", T.StringType()),
    T.StructField("routeName", T.StringType()),
    T.StructField("stopLat", T.DoubleType()),
    T.StructField("stopLon", T.DoubleType()),
    T.StructField("anomaly", T.BooleanType(), nullable=False),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
POSITION_COLUMNS = [f.name for f in POSITION_FIELDS.fields]
