"""Archived GTFS Realtime snapshots: decode on the executors, one row per
snapshot, entities as an array of JSON messages.

Decoding uses the standard ``protobuf`` package inside ``mapInPandas``
(Arrow batches); nothing is decoded on the driver.  A snapshot that is
null, empty, truncated or missing a required field is reported with
``decodes = false`` instead of failing the job.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from headway.sources import gtfs_realtime_schema
from headway.sources.gtfs_realtime_schema import build_feed_message_class

# The decoder runs in Python workers.  Shipping these two modules by value
# lets it run wherever pyspark and protobuf are installed, whether or not
# this package is installed on the executors.
cloudpickle.register_pickle_by_value(gtfs_realtime_schema)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTITY_KINDS = [("trip_update", "tripUpdate"), ("vehicle", "vehicle"), ("alert", "alert"),
                ("shape", "shape"), ("stop", "stop"), ("trip_modifications", "tripModifications")]

ENTITY_TYPE = T.StructType([
    T.StructField("entity_index", T.IntegerType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("entity_kind", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("has_vehicle", T.BooleanType()),
    T.StructField("has_trip_update", T.BooleanType()),
    T.StructField("has_alert", T.BooleanType()),
])
DECODED_FIELDS = [
    T.StructField("decodes", T.BooleanType()),
    T.StructField("header_ts", T.LongType()),
    T.StructField("entities", T.ArrayType(ENTITY_TYPE)),
]


def snapshot_file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Snapshot files (``.pb``) of a landing folder as they arrive, each read
    once: ``snapshot_path``, ``fetched_at`` (the file's time) and ``payload``."""
    reader = spark.readStream.format("binaryFile").option("pathGlobFilter", "*.pb").schema(
        "path string, modificationTime timestamp, length long, content binary")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(path).select(F.col("path").alias("snapshot_path"), F.col("modificationTime").alias("fetched_at"),
                                    F.col("content").alias("payload"))


def _decode_one(cls, payload):
    from google.protobuf import json_format
    if payload is None or len(payload) == 0:
        return False, None, None
    msg = cls()
    try:
        msg.ParseFromString(bytes(payload))
    except Exception:
        return False, None, None
    if not msg.IsInitialized():
        return False, None, None
    header_ts = msg.header.timestamp if msg.header.HasField("timestamp") else None
    entities = []
    for i, ent in enumerate(msg.entity):
        kind = next((json_name for field, json_name in ENTITY_KINDS if ent.HasField(field)), None)
        text = json.dumps(json_format.MessageToDict(ent), ensure_ascii=False, separators=(",", ":"))
        entities.append({"entity_index": i, "entity_id": ent.id, "entity_kind": kind, "msg_value": text,
                         "has_vehicle": ent.HasField("vehicle"), "has_trip_update": ent.HasField("trip_update"),
                         "has_alert": ent.HasField("alert")})
    return True, header_ts, entities


def decode_feed_snapshots(snapshots: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Adds ``decodes``, ``header_ts`` and ``entities`` and drops the payload.
    Other columns pass through unchanged."""
    keep = [f for f in snapshots.schema.fields if f.name != payload_col]
    out_schema = T.StructType(keep + DECODED_FIELDS)
    names = [f.name for f in keep]

    def decode(batches):
        import pandas as pd

        cls = build_feed_message_class()
        for pdf in batches:
            results = [_decode_one(cls, p) for p in pdf[payload_col]]
            out = pdf[names].copy()
            out["decodes"] = [r[0] for r in results]
            out["header_ts"] = pd.array([r[1] for r in results], dtype="Int64")
            out["entities"] = [r[2] for r in results]
            yield out

    return snapshots.mapInPandas(decode, out_schema)


def explode_entities(decoded: DataFrame, keys: list[str]) -> DataFrame:
    """One row per entity of decoded snapshots; a snapshot that does not
    decode gives one row with ``entity_index = -1`` and ``decode_failed``."""
    failed = F.array(F.struct(F.lit(-1).alias("entity_index"), F.lit(None).cast("string").alias("entity_id"),
                              F.lit(None).cast("string").alias("entity_kind"),
                              F.lit(None).cast("string").alias("msg_value"),
                              F.lit(None).cast("boolean").alias("has_vehicle"),
                              F.lit(None).cast("boolean").alias("has_trip_update"),
                              F.lit(None).cast("boolean").alias("has_alert")))
    items = F.when(F.col("decodes"), F.col("entities")).otherwise(failed)
    return (decoded.select(*keys, F.explode(items).alias("e"), (~F.col("decodes")).alias("decode_failed"))
            .select(*keys, "e.entity_index", "e.entity_id", "e.entity_kind", "e.msg_value", "decode_failed"))
