"""Silent vehicles, announced while they are silent.

Every vehicle has a timer in the stream's state.  When no message of it arrived
for longer than the limit, the silence is announced; when the vehicle is back,
it is closed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from headway.operators.positions import valid_positions
from headway.session import run_folder
from headway.streaming.io import KafkaTopic, message_stream, write_messages
from headway.streaming.merge import run_batches

EVENT = "vehicle_id string, silent_from long, silent_until long"
# The last arrival that counted, whether the silence since then was announced,
# and arrivals that the watermark hasn't passed yet; all in microseconds.
STATE = "last long, told boolean, waiting array<long>"


def silences(last: int | None, told: bool, arrivals: list[int], now: int,
             limit: int) -> tuple[list[tuple[int, int | None]], int | None, bool]:
    """Follow one vehicle up to the time ``now``, by which all earlier arrivals
    are known.  Returns the events (silent_from, silent_until or None while it
    lasts), and the new ``last`` and ``told``."""
    events = []
    for at in arrivals:
        if last is not None and at - last > limit:
            events += [(last, at)] if told else [(last, None), (last, at)]
        last, told = at, False
    if last is not None and not told and now - last > limit:
        events.append((last, None))
        told = True
    return events, last, told


def silence_events(positions: DataFrame, limit_s: int, delay: str) -> DataFrame:
    """Events of all vehicles of a stream.  Messages may arrive out of order by
    ``delay``; later ones are ignored."""
    limit = limit_s * 1_000_000

    def follow(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, told, waiting = state.get if state.exists else (None, False, [])
        waiting = sorted([*waiting, *(int(at) for batch in batches for at in batch["at"])])
        now = state.getCurrentWatermarkMs() * 1000
        ready = [at for at in waiting if at <= now]
        waiting = waiting[len(ready):]
        events, last, told = silences(last, told, ready, now, limit)
        state.update((last, told, waiting))
        wake = waiting[:1] + ([] if last is None or told else [last + limit])
        if wake:
            state.setTimeoutTimestamp(min(wake) // 1000 + 1)
        if events:
            yield pd.DataFrame({"vehicle_id": [key[0]] * len(events),
                                "silent_from": pd.array([begin for begin, _ in events], "Int64"),
                                "silent_until": pd.array([end for _, end in events], "Int64")})

    arrivals = (positions.filter(F.col("vehicleId").isNotNull()).withWatermark("append_ts", delay)
                .select("vehicleId", "append_ts", F.unix_micros("append_ts").alias("at")))
    return arrivals.groupBy("vehicleId").applyInPandasWithState(
        follow, EVENT, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def vehicle_silence_stream(spark: SparkSession, folder: str, output: str | None = None, once: bool = True,
                           source: str | KafkaTopic | None = None, max_files: int | None = None, limit_s: int = 600,
                           delay: str = "2 minutes", target: KafkaTopic | None = None) -> DataFrame:
    """Vehicles that sent nothing for more than ``limit_s`` seconds of arrival
    time: one row per silence, ``silent_until`` being null while it lasts.

    An event is written as soon as the topic has passed its time by ``delay``,
    once, also across restarts, and is sent to ``target`` too if that is given.
    """
    out = output or run_folder(spark, "vehicle_silence_stream")

    def process(batch: DataFrame, batch_id: int) -> None:
        # The events are computed by one action, since it also moves the timers.
        batch.write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")
        if target:
            events = spark.read.schema(EVENT).parquet(f"{out}/events/batch={batch_id}")
            write_messages(events.select(F.col("vehicle_id").alias("msg_key"), F.to_json(F.struct("*")).alias("msg_value")),
                           target)

    positions = valid_positions(message_stream(spark, folder, source, max_files))
    query = run_batches(silence_events(positions, limit_s, delay), process, out, once)
    if not once:
        return query
    found = spark.read.schema(EVENT).parquet(f"{out}/events").groupBy("vehicle_id", "silent_from").agg(
        F.max("silent_until").alias("silent_until"))
    gap = F.floor((F.col("silent_until") - F.col("silent_from")) / 1_000_000).cast("long")
    return found.select("vehicle_id", F.timestamp_micros("silent_from").alias("silent_from"),
                        F.timestamp_micros("silent_until").alias("silent_until"), gap.alias("gap_s"))
