"""Builders of small message tables for tests."""

import datetime as dt
import json

from headway.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2025, 1, 6, 12, 0, 0)


def messages(spark, values, topic="gtfs_realtime", start=T0, step_s=1):
    """One landed message per value (dicts are dumped as JSON, text kept)."""
    rows = []
    for i, v in enumerate(values):
        text = json.dumps(v) if isinstance(v, dict) else v
        rows.append((i % 4, i, start + dt.timedelta(seconds=i * step_s), topic, None, text))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def position(status="STOPPED_AT", seq=1, ts="1736168520", lat=45.5, lon=-73.6, trip="T1", route="R1",
             start_date="20250106", vid="V1", eid="V1", occupancy=None, speed=0.0):
    veh = {"trip": {"tripId": trip, "routeId": route, "startDate": start_date, "startTime": "08:00:00"},
           "vehicle": {"id": vid}}
    if status is not None:
        veh["currentStatus"] = status
    if seq is not None:
        veh["currentStopSequence"] = seq
    if ts is not None:
        veh["timestamp"] = ts
    if occupancy is not None:
        veh["occupancyStatus"] = occupancy
    pos = {}
    if lat is not None:
        pos["latitude"] = lat
    if lon is not None:
        pos["longitude"] = lon
    if speed is not None:
        pos["speed"] = speed
    if pos:
        veh["position"] = pos
    return {"id": eid, "vehicle": veh}
