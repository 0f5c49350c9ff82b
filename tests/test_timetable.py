"""Dated timetable, odd alerts and repeated names on small made-up tables."""

import datetime as dt
import os
import random
from zoneinfo import ZoneInfo

from headway.operators.alerts import active_alerts_by_route_hour, flatten_alerts, flatten_trip_updates
from headway.operators.positions import valid_positions
from headway.plans.schedule import earliest_arrival_isochrone
from headway.plans.vehicles import vehicle_latest_state
from tests.helpers import messages, position

ZONE = ZoneInfo("America/Montreal")


def _tables(spark, folder, last_day):
    def save(name, ddl, *rows):
        spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    week = ", ".join(f"{d} string" for d in "monday tuesday wednesday thursday friday saturday sunday".split())
    save("calendar", f"service_id string, {week}, start_date string, end_date string",
         ("S", *"0000011", "20250301", last_day), ("bad", *"1111111", "20250230", "20250401"),
         ("back", *"1111111", "20250310", "20250301"))
    save("calendar_dates", "service_id string, date string, exception_type string",
         ("S", "20250302", "2"), ("S", "20250305", "1"), ("only", "20250304", "1"), ("S", "2025-3-6", "1"),
         ("S", "20250308", "9"))
    save("trips", "trip_id string, route_id string, service_id string",
         ("T", "R", "S"), ("O", "R", "only"), ("N", "R", "none"), ("B", "R", "bad"), ("K", "R", "back"))
    save("stop_times", "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence string",
         ("T", "08:00:00", "08:01:00", "b", "1"), ("T", "07:00:00", "07:00:00", "c", "1"),
         ("T", "25:10:00", "", "d", "2"), ("O", "8:61:00", "1:02:03", "e", "1"), ("N", "08:00:00", "08:00:00", "f", "1"))
    save("agency", "agency_timezone string", ("America/Montreal",))


def _noon(day):
    return int(dt.datetime(day.year, day.month, day.day, 12, tzinfo=ZONE).timestamp()) - 43200


def _alert(name, start, end):
    # A made-up alert.
    return {"id": name, "alert": {"activePeriod": [{"start": str(start), "end": str(end)}],
                                  "informedEntity": [{"routeId": "R"}]}}


def test_alerts_with_far_ends(spark):
    hour = 1741000000 // 3600
    alerts = [_alert("a", hour * 3600, hour * 3600 + 7200), _alert("never ends", hour * 3600, 2**63 - 1),
              _alert("b", hour * 3600 + 10, (hour + 200_000) * 3600)]
    rows = active_alerts_by_route_hour(flatten_alerts(messages(spark, alerts)))
    assert rows.count() == 200_000
    assert sorted(r.n_alerts for r in rows.orderBy("hour_start").limit(3).collect()) == [1, 2, 2]


def test_odd_positions(spark, scratch_dir):
    text = '{"id": "x", "id": "V9", "vehicle": {"timestamp": "5", "vehicle": {"id": "V9"}}}'
    rows = messages(spark, [text, position(vid="V1", ts="99999999999999999999"), position(vid="V1", ts="7")])
    assert [r.id for r in valid_positions(rows).filter("vehicleId = 'V9'").collect()] == ["V9"]
    rows.write.parquet(f"{scratch_dir}/vehicle_messages.parquet")
    assert {(r.vehicle_id, r.timestamp) for r in vehicle_latest_state(spark, scratch_dir).collect()} == {("V9", 5), ("V1", 7)}


def _plain_reach(calls, walks, origin, start, end):
    """Every journey by exhaustive search: (stop, last leg was a walk) -> earliest time."""
    best, todo = {(origin, False): start}, [(origin, False)]

    def arrive(stop, walked, at):
        if at <= end and at < best.get((stop, walked), end + 1):
            best[stop, walked] = at
            todo.append((stop, walked))

    while todo:
        stop, walked = todo.pop()
        at = best[stop, walked]
        for to, seconds in [] if walked else walks.get(stop, []):
            arrive(to, True, at + seconds)
        for trip in calls.values():
            for seq, place, _, departure in trip:
                if place == stop and departure is not None and at <= departure <= end:
                    for later, other, arrival, _ in trip:
                        if later > seq and arrival is not None and arrival >= departure:
                            arrive(other, False, arrival)
    return {stop: min(best[s, w] for s, w in best if s == stop) for stop, _ in best}


def test_only_messages_that_may_hold_trip_updates_are_parsed(spark):
    # Made-up messages; the second writes a letter of the field's name as an escape.
    update = '{"id": "u", "%s": {"trip": {"tripId": "T1"}, "stopTimeUpdate": [{"stopSequence": 1}]}}'
    rows = messages(spark, [update % "tripUpdate", update % "tr\\u0069pUpdate", '{"id": "a", "vehicle": {}}'])
    found = flatten_trip_updates(rows)
    assert [row["tripId"] for row in found.collect()] == ["T1", "T1"]
    assert "Contains(msg_value" in found._jdf.queryExecution().optimizedPlan().toString()
