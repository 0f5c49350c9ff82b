"""Feed snapshot decoding and stream-versus-batch equality."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from headway.functions.geo import haversine_m
from headway.plans.base import enriched
from headway.plans.catalogs import silver_backfill_as_of
from headway.plans.delays import delay_summary_hourly, occupancy_trend
from headway.plans.silver import vehicle_silver_batch
from headway.plans.vehicles import vehicle_latest_state
from headway.schemas import MESSAGE_SCHEMA, SILVER_SCHEMA
from headway.sources.feed import decode_feed_snapshots, explode_entities
from headway.sources.gtfs_realtime_schema import feed_message_class
from headway.streaming import merge, silver as S, windows
from headway.streaming.windows import delay_summary_stream

from tests.helpers import messages, position


def _snapshot():
    # A made-up snapshot holding one entity of each of the six kinds.
    m = feed_message_class()()
    m.header.gtfs_realtime_version = "2.0"
    m.header.timestamp = 1741000000
    e = m.entity.add(id="tu")
    e.trip_update.trip.trip_id = "T1"
    u = e.trip_update.stop_time_update.add(stop_sequence=3, stop_id="S3")
    u.arrival.time = 1741000100
    e = m.entity.add(id="vp")
    e.vehicle.position.latitude = 45.5017
    e.vehicle.position.longitude = -73.5673
    e.vehicle.current_status = 1
    e.vehicle.timestamp = 1741000000
    e = m.entity.add(id="al")
    e.alert.header_text.translation.add(text="Détour", language="fr")
    m.entity.add(id="sh").shape.shape_id = "SH1"
    m.entity.add(id="st").stop.stop_id = "S9"
    m.entity.add(id="tm").trip_modifications.start_times.append("08:00:00")
    return m.SerializeToString()


def test_decode_six_kinds_and_failures(spark):
    good = _snapshot()
    rows = [(1, good), (2, good[:-7]), (3, b""), (4, None)]
    snaps = spark.createDataFrame(rows, "snapshot_id long, payload binary")
    out = explode_entities(decode_feed_snapshots(snaps), ["snapshot_id"]).orderBy("snapshot_id", "entity_index")
    got = out.collect()
    kinds = [r.entity_kind for r in got if r.snapshot_id == 1]
    assert kinds == ["tripUpdate", "vehicle", "alert", "shape", "stop", "tripModifications"]
    vp = json.loads(next(r.msg_value for r in got if r.entity_id == "vp"))
    assert vp["vehicle"]["position"]["latitude"] == 45.5017
    assert vp["vehicle"]["currentStatus"] == "STOPPED_AT" and vp["vehicle"]["timestamp"] == "1741000000"
    assert "congestionLevel" not in vp["vehicle"]
    failed = {(r.snapshot_id, r.entity_index, r.decode_failed) for r in got if r.snapshot_id != 1}
    assert failed == {(2, -1, True), (3, -1, True), (4, -1, True)}


def _multiset(df):
    from collections import Counter
    return Counter(tuple(r) for r in df.collect())


def test_silver_stream_equals_batch_and_restarts(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    batch = _multiset(vehicle_silver_batch(spark, folder))
    first = S.vehicle_silver_stream(spark, folder, output=scratch_dir)
    assert _multiset(first) == batch
    again = S.vehicle_silver_stream(spark, folder, output=scratch_dir)
    assert _multiset(again) == batch


def test_changelog_stream_equals_backfill(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    assert _multiset(S.vehicle_silver_changelog_stream(spark, folder, output=scratch_dir)) == \
        _multiset(silver_backfill_as_of(spark, folder))


def test_mirror_copies_everything_once(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    src = spark.read.parquet(f"{folder}/vehicle_messages.parquet").select("msg_key", "msg_value")
    S.topic_mirror(spark, folder, output=scratch_dir)
    mirror = S.topic_mirror(spark, folder, output=scratch_dir)
    assert mirror.count() == src.count()
    assert mirror.exceptAll(src).isEmpty() and src.exceptAll(mirror).isEmpty()


def test_delay_summary_stream_equals_batch(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    cols = ["routeId", "window_start", "n", "min_delay", "max_delay", "median_delay", "p90_delay"]
    stream = delay_summary_stream(spark, folder, output=scratch_dir).select(*cols)
    batch = delay_summary_hourly(spark, folder).select(*cols)
    assert _multiset(stream) == _multiset(batch)


def test_anomaly_routing_partitions_silver(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    msgs = S.silver_anomaly_routing(spark, folder, output=scratch_dir)
    silver = vehicle_silver_batch(spark, folder)
    assert msgs.count() == silver.count()
    anomalies = msgs.filter(F.col("topic") == "gtfs_anomalies").count()
    assert anomalies == silver.filter("anomaly").count()


def test_restart_while_topic_grows(spark, data_root, scratch_dir):
    """Stop after part of the topic has landed, restart after the rest has
    landed in the same folder: the final table equals one batch pass, with
    nothing lost or repeated."""
    folder = os.path.join(data_root, "sf0.001")
    msgs = spark.read.parquet(f"{folder}/vehicle_messages.parquet")
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    msgs.filter("kafka_partition < 2").write.parquet(landing)
    first = S.vehicle_silver_stream(spark, folder, output=out, source=landing)
    n_first = first.count()
    assert n_first > 0
    msgs.filter("kafka_partition >= 2").write.mode("append").parquet(landing)
    final = S.vehicle_silver_stream(spark, folder, output=out, source=landing)
    assert final.count() > n_first
    assert _multiset(final) == _multiset(vehicle_silver_batch(spark, folder))


# Made-up reports: a clock that says 2100, one beyond 64 bits, and one before 1970.
ODD_CLOCKS = ["4102444800", "99999999999999999999", "-5"]


def _part_files(spark, folder, scratch_dir):
    """The raw topic in five files, dealt by offset and latest messages first,
    so that copies come in later files than their originals or before them."""
    landing = f"{scratch_dir}/landing"
    msgs = spark.read.parquet(f"{folder}/vehicle_messages.parquet")
    odd = [(9, i, "2025-03-10 12:00:00", "gtfs_realtime", None, json.dumps(
        {"id": f"odd{i}", "vehicle": {"timestamp": clock, "vehicle": {"id": f"odd{i}"}, "trip": {"routeId": "1"}}}))
        for i, clock in enumerate(ODD_CLOCKS)]
    msgs = msgs.unionByName(spark.createDataFrame(odd, "kafka_partition int, kafka_offset long, append_ts string, "
                                                       "topic string, msg_key string, msg_value string").select(
        *[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA])).cache()
    whole = f"{scratch_dir}/tables"
    msgs.write.parquet(f"{whole}/vehicle_messages.parquet")
    for name in ("stop_times", "stops", "routes"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{whole}/{name}.parquet")
    turn = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(5))
    for k in range(3):
        msgs.filter(turn == k).orderBy(F.desc("append_ts")).coalesce(1).write.mode("append").parquet(landing)
    yield whole, landing
    for k in range(3, 5):
        msgs.filter(turn == k).coalesce(1).write.mode("append").parquet(landing)
    yield whole, landing


@pytest.mark.parametrize("stream, batch", [
    (S.live_anomaly_feed, None), (windows.delay_summary_stream, delay_summary_hourly),
    (windows.occupancy_trend_stream, occupancy_trend), (windows.vehicle_latest_state_stream, vehicle_latest_state),
    (merge.silver_dedup_merge, None)], ids=lambda job: getattr(job, "__name__", ""))
def test_any_order_and_cut_of_batches_gives_the_batch_result(spark, data_root, scratch_dir, stream, batch):
    for whole, landing in _part_files(spark, os.path.join(data_root, "sf0.001"), scratch_dir):
        # The second pass restarts the job where the first one stopped.
        result = stream(spark, whole, output=f"{scratch_dir}/out", source=landing, max_files=1)
    if batch is None:
        expected = enriched(spark, whole, dedupe=True)
        if stream is S.live_anomaly_feed:
            expected = expected.filter("anomaly").withColumn(
                "distance_m", haversine_m("latitude", "longitude", "stopLat", "stopLon"))
        expected = expected.select(*result.columns)
    else:
        expected = batch(spark, whole).select(*result.columns)
    got = rounded(result)
    assert got == rounded(expected) and sum(got.values()) > 3


def test_positions_wait_for_earlier_catalog_versions(spark, data_root, scratch_dir):
    folder, landing = os.path.join(data_root, "sf0.001"), f"{scratch_dir}/landing"
    msgs = spark.read.parquet(f"{folder}/vehicle_messages.parquet").unionByName(
        spark.read.parquet(f"{folder}/catalog_messages.parquet"))
    # Most positions come before most catalog messages.
    turn = F.when(F.col("topic").startswith("cat_"), 2).otherwise(0) + F.pmod(F.xxhash64("kafka_offset"), F.lit(2))
    for k in range(4):
        msgs.filter(turn == k).coalesce(1).write.mode("append").parquet(landing)
    for _ in range(2):
        result = S.vehicle_silver_changelog_stream(spark, folder, f"{scratch_dir}/out", source=landing, max_files=1)
        assert _multiset(result) == _multiset(silver_backfill_as_of(spark, folder))


def test_running_stream_holds_positions_back(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    query = S.vehicle_silver_changelog_stream(spark, folder, scratch_dir, once=False, max_wait_s=5 * 86400)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    early = spark.read.schema(SILVER_SCHEMA).parquet(f"{scratch_dir}/silver").count()
    rest = S.vehicle_silver_changelog_stream(spark, folder, scratch_dir)
    assert 0 < early < rest.count()
    assert _multiset(rest) == _multiset(silver_backfill_as_of(spark, folder))


def rounded(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_latest_state_stream_equals_batch(spark, data_root, scratch_dir):
    from headway.plans.vehicles import vehicle_latest_state
    from headway.streaming.windows import vehicle_latest_state_stream
    folder = os.path.join(data_root, "sf0.001")
    assert _multiset(vehicle_latest_state_stream(spark, folder, output=scratch_dir)) == \
        _multiset(vehicle_latest_state(spark, folder))
