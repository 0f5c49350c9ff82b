"""Parse and validate raw realtime messages into vehicle positions.

A message is usable when it is one JSON object with a string ``id`` and an
object ``vehicle`` and every declared field that is present has a usable
kind.  Anything else (null or empty text, truncated JSON, trip updates,
alerts, deletion-only entities) is kept with ``is_valid = false`` so it can
be quarantined: parsing never fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from headway.functions.text import DECIMAL_TEXT, SIGNED_DIGITS, java_trim
from headway.operators import json_kinds as J
from headway.schemas import POSITION_COLUMNS

META_COLUMNS = ["kafka_partition", "kafka_offset", "append_ts", "topic", "msg_key", "msg_value"]
ORDER_COLUMNS = ["kafka_partition", "kafka_offset", "append_ts"]

# Declared text and decimal leaves of a vehicle position.
_STRING_FIELDS = ("currentStatus", "occupancyStatus", "timestamp", "routeId", "startDate", "startTime",
                  "tripId", "vehicleId")
_DOUBLE_FIELDS = ("latitude", "longitude", "speed")
_NUMERIC_WORDS = r"^(NaN|[+-]?Infinity)$"
_INT_MIN, _INT_MAX = -2147483648, 2147483647


# Each JSON object level is cast once to a struct of VARIANT fields; the
# leaves are then small variants whose kind and text are cheap to read.
_TOP_STRUCT = "struct<id: variant, vehicle: variant>"
_VEHICLE_STRUCT = ("struct<currentStatus: variant, currentStopSequence: variant, occupancyStatus: variant, "
                   "position: variant, timestamp: variant, trip: variant, vehicle: variant>")
_OBJECTS = {
    "position": "struct<latitude: variant, longitude: variant, speed: variant>",
    "trip": "struct<routeId: variant, startDate: variant, startTime: variant, tripId: variant>",
    "vehicle": "struct<id: variant>",
}
_LEAVES = {
    "currentStatus": "currentStatus", "currentStopSequence": "currentStopSequence",
    "occupancyStatus": "occupancyStatus", "timestamp": "timestamp",
    "latitude": "position.latitude", "longitude": "position.longitude", "speed": "position.speed",
    "routeId": "trip.routeId", "startDate": "trip.startDate", "startTime": "trip.startTime",
    "tripId": "trip.tripId", "vehicleId": "vehicle.id",
}

# The same leaves with the types that they mostly have, for messages that need no look at their kinds.
# A number written as text leaves the message unread here, so it is read by kinds.
_TEXT_SCHEMA = ("messages array<struct<id: variant, vehicle: struct<currentStatus: string, currentStopSequence: int, "
                "occupancyStatus: string, position: struct<latitude: double, longitude: double, speed: double>, "
                "timestamp: string, trip: struct<routeId: string, startDate: string, startTime: string, tripId: string>, "
                "vehicle: struct<id: string>>, mark: bigint>>, unread string")
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "unread"}
# Text that may stem from a boolean, an object, a list or a number that is written in another way.
_UNCLEAR = r"(?m)^([\[{tf\"]|-0|-?[0-9]+[.eE]|-?[0-9]{19})"


def _at(struct: Column, path: str) -> Column:
    for name in path.split("."):
        struct = struct[name]
    return struct


def _leaves(top: Column, vehicle: Column, objects: Column) -> Column:
    """Object checks, and kind and text of every declared leaf."""
    cols = [vehicle.isNotNull().alias("_ok_vehicle")]
    for name in _OBJECTS:
        raw = vehicle[name]
        cols.append((raw.isNull() | F.is_variant_null(raw) | objects[name].isNotNull()).alias(f"_ok_{name}_object"))
    leaves = {name: _at(objects if "." in path else vehicle, path) for name, path in _LEAVES.items()}
    for name, leaf in [("id", top["id"]), *leaves.items()]:
        cols += [F.schema_of_variant(leaf).alias(f"_k_{name}"),
                 F.try_variant_get(leaf, "$", "string").alias(f"_t_{name}")]
    return F.struct(*cols)


def _string_field(leaves: Column, name: str) -> tuple[Column, Column]:
    k, t = leaves[f"_k_{name}"], leaves[f"_t_{name}"]
    ok = J.missing(k) | J.is_string(k) | J.is_number(k)
    return ok, F.when(~J.missing(k), t)


def _double_field(leaves: Column, name: str) -> tuple[Column, Column]:
    k, t = leaves[f"_k_{name}"], leaves[f"_t_{name}"]
    trimmed = java_trim(t)
    numeric_text = J.is_string(k) & (trimmed.rlike(DECIMAL_TEXT) | trimmed.rlike(_NUMERIC_WORDS))
    value = (F.when(J.is_number(k), t.try_cast("double"))
              .when(numeric_text, trimmed.try_cast("double")))
    ok = J.missing(k) | J.is_number(k) | F.coalesce(numeric_text, F.lit(False))
    return ok, value


def _sequence_field(leaves: Column) -> tuple[Column, Column]:
    k, t = leaves["_k_currentStopSequence"], leaves["_t_currentStopSequence"]
    as_number = F.when(J.is_number(k), t.try_cast("double"))
    as_text = F.when(J.is_string(k) & t.rlike(SIGNED_DIGITS), t.try_cast("double"))
    d = F.coalesce(as_number, as_text)
    in_range = (d >= F.lit(_INT_MIN)) & (d < F.lit(_INT_MAX + 1.0))
    value = F.when(in_range, F.when(d < 0, F.ceil(d)).otherwise(F.floor(d)).cast("int"))
    ok = J.missing(k) | F.coalesce(in_range, F.lit(False))
    return ok, value


def _position_fields(leaves: Column) -> Column:
    """Flat position fields and the validity test, from the leaves of one message."""
    id_ok = J.is_string(leaves["_k_id"])
    checks = [id_ok, leaves["_ok_vehicle"]]
    for name in _OBJECTS:
        checks.append(leaves[f"_ok_{name}_object"])
    values = {"id": F.when(id_ok, leaves["_t_id"])}
    seq_ok, values["currentStopSequence"] = _sequence_field(leaves)
    checks.append(seq_ok)
    for name in _STRING_FIELDS:
        ok, values[name] = _string_field(leaves, name)
        checks.append(ok)
    for name in _DOUBLE_FIELDS:
        ok, values[name] = _double_field(leaves, name)
        checks.append(ok)
    is_valid = checks[0]
    for c in checks[1:]:
        is_valid = is_valid & c
    return F.struct(*[values[name].alias(name) for name in POSITION_COLUMNS],
                    F.coalesce(is_valid, F.lit(False)).alias("is_valid"))


def _read_by_kinds(text: Column) -> Column:
    """The fields of any message: each leaf is judged by its kind and its text."""
    def of_vehicle(top: Column, vehicle: Column) -> Column:
        objects = F.struct(*[F.try_variant_get(vehicle[n], "$", s).alias(n) for n, s in _OBJECTS.items()])
        return J.once(J.once(objects, lambda o: _leaves(top, vehicle, o)), _position_fields)

    return J.once(F.try_variant_get(J.parse(text), "$", _TOP_STRUCT), lambda top: J.once(
        F.try_variant_get(top["vehicle"], "$", _VEHICLE_STRUCT), lambda vehicle: of_vehicle(top, vehicle)))


def _listed(text: Column) -> Column:
    """A message as the first item of a list whose second holds the text's
    hash, so that it counts only if it is exactly one JSON value."""
    listed = F.concat(F.lit('{"messages":['), text, F.lit(',{"mark":'), F.xxhash64(text).cast("string"), F.lit("}]}"))
    return F.from_json(listed, _TEXT_SCHEMA, _STRICT_JSON)


def _fields(read: Column, text: Column) -> Column:
    """The fields of a message.  Most have numbers and texts where they are
    expected, which takes a fraction of the time; the others are read by kinds."""
    message = F.get(read["messages"], F.lit(0))
    leaf = {name: _at(message["vehicle"], path) for name, path in _LEAVES.items()}
    marked = F.get(read["messages"], F.lit(1))["mark"] == F.xxhash64(text)
    whole = read["unread"].isNull() & (F.size(read["messages"]) == 2) & marked
    clear = ~F.concat_ws("\n", *[leaf[name] for name in _STRING_FIELDS]).rlike(_UNCLEAR)
    id_ok = J.is_string(F.schema_of_variant(message["id"]))
    values = leaf | {"id": F.when(id_ok, F.try_variant_get(message["id"], "$", "string"))}
    plain = F.struct(*[values[name].alias(name) for name in POSITION_COLUMNS],
                     (id_ok & message["vehicle"].isNotNull()).alias("is_valid"))
    return F.when(whole & clear, plain).otherwise(_read_by_kinds(text))


def parse_positions(messages: DataFrame, keep_variant: bool = False, keep_raw: bool = False,
                    carry: Sequence[str] = ()) -> DataFrame:
    """Every message row with ``is_valid`` and the 13 flat position fields.

    The message position (partition, offset, append time) is carried
    through; ``keep_raw`` also keeps topic, key and raw text, ``carry`` names
    further columns to keep.  The JSON text is parsed once per message and
    its fields are taken in a projection, which Spark compiles.  A one-row
    generator hands them on: filters on the derived columns stay above it
    instead of being rewritten into repeated parses of the text.
    """
    wanted = [*(META_COLUMNS if keep_raw else ORDER_COLUMNS), *carry]
    meta = [c for c in wanted if c in messages.columns]
    m = [F.col(c) for c in meta]
    text = F.col("_text")
    variant = [J.parse(text).alias("_v")] if keep_variant else []
    return (messages.select(*m, F.col("msg_value").alias("_text"), _listed(F.col("msg_value")).alias("_read"))
            .select(*m, text, _fields(F.col("_read"), text).alias("_fields"))
            .select(*m, F.inline(F.array("_fields")), *variant))


def valid_positions(messages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Usable vehicle positions only."""
    return parse_positions(messages, carry=carry).filter("is_valid").drop("is_valid")


def validate_positions(messages: DataFrame) -> DataFrame:
    """One row per message: its key and whether it is a usable position."""
    return parse_positions(messages).select("kafka_partition", "kafka_offset", "is_valid")


def quarantine_positions(messages: DataFrame) -> DataFrame:
    """Rejected messages with their raw text, for a quarantine table."""
    return (parse_positions(messages, keep_raw=True).filter(~F.col("is_valid"))
            .select(*[c for c in META_COLUMNS if c in messages.columns]))


def drop_in_transit(positions: DataFrame) -> DataFrame:
    """Keep every status except exactly ``IN_TRANSIT_TO``; an absent status passes."""
    return positions.filter(~F.col("currentStatus").eqNullSafe("IN_TRANSIT_TO"))


def message_kind(v: Column, position_valid: Column) -> Column:
    """Kind of a parsed raw message: vehicle, trip_update, alert, other_entity
    or malformed, the first that applies."""
    has_id = J.is_string(J.kind(v, "$.id"))
    return (F.when(position_valid, F.lit("vehicle"))
             .when(has_id & J.is_object(J.kind(v, "$.tripUpdate")), F.lit("trip_update"))
             .when(has_id & J.is_object(J.kind(v, "$.alert")), F.lit("alert"))
             .when(has_id, F.lit("other_entity"))
             .otherwise(F.lit("malformed")))
