"""Silences announced by the stream against those found afterwards."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from headway.plans.vehicles import vehicle_silence_alerts
from headway.streaming.silence import silences, vehicle_silence_stream
from tests.helpers import T0, messages, position


def test_a_silence_is_announced_once_and_then_closed():
    assert silences(None, False, [0, 5], 12, 10) == ([], 5, False)
    assert silences(5, False, [], 16, 10) == ([(5, None)], 5, True)
    assert silences(5, True, [], 99, 10) == ([], 5, True)
    assert silences(5, True, [100, 105, 120], 125, 10) == ([(5, 100), (105, None), (105, 120)], 120, False)
    # Exactly the limit is no silence.
    assert silences(5, False, [15], 25, 10) == ([], 15, False)


def test_open_silence_is_announced_and_closed_after_a_restart(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"

    def land(vehicle, minute):
        messages(spark, [position(vid=vehicle)], start=T0 + dt.timedelta(minutes=minute)).write.mode("append").parquet(landing)

    def found():
        rows = vehicle_silence_stream(spark, scratch_dir, out, source=landing).collect()
        minute = lambda at: at and (at.replace(tzinfo=None) - T0).total_seconds() / 60
        return sorted((r["vehicle_id"], minute(r["silent_from"]), minute(r["silent_until"]), r["gap_s"]) for r in rows)

    land("A", 0)
    land("B", 9)
    assert found() == []
    land("B", 13)
    assert found() == [("A", 0, None, None)]
    land("B", 15)
    assert found() == [("A", 0, None, None)]
    land("A", 16)
    land("B", 20)
    assert found() == [("A", 0, 16, 960)]
    assert spark.read.parquet(f"{out}/events").count() == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_closed_silences_equal_the_batch_job(spark, data_root, scratch_dir, folder):
    path = os.path.join(data_root, folder)
    stream = vehicle_silence_stream(spark, path, scratch_dir)
    end = spark.read.parquet(f"{path}/vehicle_messages.parquet").agg(F.max("append_ts")).first()[0]
    passed = F.col("silent_until") <= F.lit(end) - F.expr("interval 3 minutes")
    expected = sorted(map(tuple, vehicle_silence_alerts(spark, path).filter(passed).collect()))
    assert expected and sorted(map(tuple, stream.filter(passed).collect())) == expected
