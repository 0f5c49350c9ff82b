"""Catalog changelog topics: validation, compaction and version history.

Catalog rows (stop times, stops, routes) arrive as JSON objects of strings,
one message per row; a later message for a key replaces the whole earlier
row.  Message order is append time, then partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from headway.functions.geo import haversine_m
from headway.functions.text import parse_coordinate
from headway.operators import json_kinds as J
from headway.operators.sequence import with_previous
from headway.schemas import CATALOG_FIELDS, CATALOG_KEYS, TOPIC_ROUTES, TOPIC_STOP_TIMES, TOPIC_STOPS

ORDER = ["append_ts", "kafka_partition", "kafka_offset"]
ALL_FIELDS = list(dict.fromkeys(f for fields in CATALOG_FIELDS.values() for f in fields))
META = ["topic", "kafka_partition", "kafka_offset", "append_ts", "msg_value"]


def parse_catalog_messages(messages: DataFrame) -> DataFrame:
    """Every catalog message with ``is_valid`` and all declared fields as text.

    Valid means one JSON object holding every field of its topic as a string
    (empty allowed) or a bare number (taken as its text).  The object is
    cast once to a struct of VARIANT fields; leaves are only inspected for
    the message's own topic, in a projection, which Spark compiles.  A
    one-row generator hands them on, so later filters cannot duplicate the parse.
    """
    meta = [c for c in META if c in messages.columns]
    struct_type = "struct<" + ", ".join(f"{name}: variant" for name in ALL_FIELDS) + ">"
    parsed = messages.select(*meta, F.try_variant_get(J.parse(F.col("msg_value")), "$", struct_type).alias("_o"))
    topic = F.col("topic")
    leaves = []
    for name in ALL_FIELDS:
        topics = [t for t, fields in CATALOG_FIELDS.items() if name in fields]
        wanted = topic.isin(*topics)
        leaf = F.col(f"_o.{name}")
        leaves += [F.when(wanted, F.schema_of_variant(leaf)).alias(f"_k_{name}"),
                   F.when(wanted, F.try_variant_get(leaf, "$", "string")).alias(f"_t_{name}")]
    rows = parsed.select(*meta, F.struct(*leaves).alias("_leaves")).select(*meta, F.inline(F.array("_leaves")))
    ok = {name: J.is_string(F.col(f"_k_{name}")) | J.is_number(F.col(f"_k_{name}"))
          for name in ALL_FIELDS}
    valid = F.lit(False)
    for t, fields in CATALOG_FIELDS.items():
        cond = topic == t
        for name in fields:
            cond = cond & ok[name]
        valid = valid | F.coalesce(cond, F.lit(False))
    values = [F.when(ok[name], F.col(f"_t_{name}")).alias(name) for name in ALL_FIELDS]
    return rows.select(*meta, valid.alias("is_valid"), *values)


def catalog_key(topic: Column | None = None) -> Column:
    """route_id, stop_id, or trip_id/stop_sequence, by topic."""
    t = F.col("topic") if topic is None else topic
    return (F.when(t == TOPIC_ROUTES, F.col("route_id"))
             .when(t == TOPIC_STOPS, F.col("stop_id"))
             .when(t == TOPIC_STOP_TIMES, F.concat_ws("/", "trip_id", "stop_sequence")))


def content(topic: Column | None = None) -> Column:
    """The declared fields of the message's topic, as one comparable value."""
    t = F.col("topic") if topic is None else topic
    return F.struct(*[F.when(t.isin(*[tp for tp, fs in CATALOG_FIELDS.items() if name in fs]),
                             F.col(name)).alias(name) for name in ALL_FIELDS])


def versions(parsed: DataFrame, topic: str) -> DataFrame:
    """Valid messages of one topic: its fields plus the message order."""
    return (parsed.filter(F.col("is_valid") & (F.col("topic") == topic))
            .select(*ORDER, *CATALOG_FIELDS[topic]))


def latest(parsed: DataFrame, topic: str) -> DataFrame:
    """The last whole version of every key of ``topic``.  ``max`` over a
    struct led by the message order is aggregated partially before the
    shuffle, so a key with many versions never gathers in one task."""
    keys, fields = CATALOG_KEYS[topic], CATALOG_FIELDS[topic]
    rest = [f for f in fields if f not in keys]
    last = F.max(F.struct(*ORDER, *rest)).alias("_last")
    return (versions(parsed, topic).groupBy(*keys).agg(last)
            .select(*[F.col(k) for k in keys], *[F.col(f"_last.{f}").alias(f) for f in rest])
            .select(*fields))


def key_history(parsed: DataFrame, bucket_s: int = 86400) -> DataFrame:
    """Per (topic, key): messages, distinct contents, real changes between
    consecutive messages, first and last publication."""
    rows = (parsed.filter("is_valid")
            .select("topic", catalog_key().alias("catalog_key"), *ORDER, content().alias("content")))
    bucket = F.floor(F.unix_micros("append_ts") / (bucket_s * 1_000_000))
    paired = with_previous(rows, ["topic", "catalog_key"], ORDER, bucket, ["content"])
    changed = F.col("prev_content").isNotNull() & (F.col("content") != F.col("prev_content"))
    return paired.groupBy("topic", "catalog_key").agg(
        F.count(F.lit(1)).alias("n_messages"), F.countDistinct("content").alias("n_contents"),
        F.count_if(changed).alias("n_changes"), F.min("append_ts").alias("first_seen"),
        F.max("append_ts").alias("last_seen"))


def route_renames(parsed: DataFrame, bucket_s: int = 86400) -> DataFrame:
    rows = versions(parsed, TOPIC_ROUTES).select("route_id", *ORDER, "route_long_name")
    bucket = F.floor(F.unix_micros("append_ts") / (bucket_s * 1_000_000))
    paired = with_previous(rows, ["route_id"], ORDER, bucket, ["route_long_name"])
    return (paired.filter(F.col("prev_append_ts").isNotNull()
                          & (F.col("route_long_name") != F.col("prev_route_long_name")))
            .select("route_id", F.col("append_ts").alias("changed_at"),
                    F.col("prev_route_long_name").alias("old_name"),
                    F.col("route_long_name").alias("new_name")))


def stop_relocations(parsed: DataFrame, bucket_s: int = 86400) -> DataFrame:
    rows = versions(parsed, TOPIC_STOPS).select("stop_id", *ORDER, "stop_lat", "stop_lon")
    bucket = F.floor(F.unix_micros("append_ts") / (bucket_s * 1_000_000))
    paired = with_previous(rows, ["stop_id"], ORDER, bucket, ["stop_lat", "stop_lon"])
    moved = (F.col("prev_append_ts").isNotNull()
             & ((F.col("stop_lat") != F.col("prev_stop_lat")) | (F.col("stop_lon") != F.col("prev_stop_lon"))))
    out = paired.filter(moved).select(
        "stop_id", F.col("append_ts").alias("changed_at"),
        parse_coordinate("prev_stop_lat").alias("old_lat"), parse_coordinate("prev_stop_lon").alias("old_lon"),
        parse_coordinate("stop_lat").alias("new_lat"), parse_coordinate("stop_lon").alias("new_lon"))
    pts = ["old_lat", "old_lon", "new_lat", "new_lon"]
    any_nan = F.lit(False)
    for c in pts:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    d = haversine_m(*pts)
    return out.withColumn("moved_m", F.when(~any_nan, d))


def snapshot_as_of(parsed: DataFrame, as_of: str) -> DataFrame:
    """Every catalog key's last version published at or before ``as_of``."""
    rows = parsed.filter(F.col("is_valid") & (F.col("append_ts") <= F.lit(as_of).cast("timestamp")))
    last = F.max(F.struct(*ORDER, "msg_value")).alias("_l")
    return (rows.groupBy("topic", catalog_key().alias("catalog_key")).agg(last)
            .select("topic", "catalog_key", F.col("_l.append_ts").alias("version_ts"),
                    F.col("_l.msg_value").alias("msg_value")))


def release_diff(current: DataFrame, compacted: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Rows added, removed or changed between two versions of a catalog,
    with the names of the fields whose text differs."""
    a = current.select(*[F.col(f).alias(f"a_{f}") for f in fields], F.lit(True).alias("_a"))
    b = compacted.select(*[F.col(f).alias(f"b_{f}") for f in fields], F.lit(True).alias("_b"))
    j = a.join(b, F.col(f"a_{key}") == F.col(f"b_{key}"), "full_outer")
    diffs = F.array_sort(F.filter(F.array(*[F.when(~F.col(f"a_{f}").eqNullSafe(F.col(f"b_{f}")), F.lit(f))
                                            for f in fields]), lambda x: x.isNotNull()))
    change = (F.when(F.col("_a").isNull(), F.lit("added"))
               .when(F.col("_b").isNull(), F.lit("removed"))
               .when(F.size(diffs) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (j.select(F.coalesce(F.col(f"a_{key}"), F.col(f"b_{key}")).alias(key),
                     change.alias("change"),
                     F.when(change == "changed", diffs).otherwise(empty).alias("changed_fields"))
            .filter(F.col("change").isNotNull()))
