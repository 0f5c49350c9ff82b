"""Hand-derived cases for the silver enrichment and the true delay.

Base catalogs schedule trip T1, sequence "1", at 08:00:00 at stop S1
(45.5, -73.6); the base report is STOPPED_AT there, sequence 1, service date
2025-01-06 and timestamp 1736168520 (08:02 in America/Montreal).
"""

import pytest

from headway.operators.enrich import enrich_positions, project_silver, with_service_delay
from headway.operators.positions import drop_in_transit, valid_positions

from tests.helpers import messages, position

STOP_TIMES_COLS = "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence string"
STOPS_COLS = ("stop_id string, stop_code string, stop_name string, stop_lat string, stop_lon string, "
              "stop_url string, location_type string, parent_station string, wheelchair_boarding string")
ROUTES_COLS = ("route_id string, agency_id string, route_short_name string, route_long_name string, "
               "route_type string, route_url string, route_color string, route_text_color string")


def run(spark, event, arrival="08:00:00", seq_text="1", stop_lat="45.5"):
    st = spark.createDataFrame([("T1", arrival, arrival, "S1", seq_text)], STOP_TIMES_COLS)
    stops = spark.createDataFrame([("S1", "1", "Stop one", stop_lat, "-73.6", "", "0", "", "1")], STOPS_COLS)
    routes = spark.createDataFrame([("R1", "A", "1", "Route one", "3", "", "000000", "FFFFFF")], ROUTES_COLS)
    pos = drop_in_transit(valid_positions(messages(spark, [event])))
    rows = with_service_delay(enrich_positions(pos, st, stops, routes)).collect()
    return rows


CASES = [
    # (report changes, catalog changes, delay, stopId, anomaly, true delay)
    ({}, {}, "18120", "S1", False, 120),
    ({"status": None}, {}, "18120", "S1", False, 120),
    ({"status": "INCOMING_AT"}, {}, "18120", "S1", False, 120),
    ({"trip": "T9"}, {}, None, None, False, None),
    ({}, {"seq_text": "01"}, None, None, False, None),
    ({"ts": "1736211720"}, {"arrival": "20:00:00"}, "-68280", "S1", False, 120),
    ({"ts": "1736226120"}, {"arrival": "24:00:00"}, "18120", "S1", False, 120),
    ({"ts": "1736230320"}, {"arrival": "25:10:00"}, None, None, False, 120),
    ({}, {"arrival": "8:00:00"}, None, None, False, 120),
    ({"ts": None}, {"arrival": "25:10:00"}, None, "S1", False, None),
    ({"ts": "n/a"}, {}, None, "S1", False, None),
    ({"start_date": "20250309", "ts": "1741521720"}, {}, "14520", "S1", False, 120),
    ({"lat": 45.5044}, {}, "18120", "S1", False, 120),
    ({"lat": 45.5045}, {}, "18120", "S1", True, 120),
    ({"lat": None, "lon": None}, {}, "18120", "S1", False, 120),
    ({}, {"stop_lat": ""}, "18120", "S1", False, 120),
    ({}, {"stop_lat": "NaN"}, "18120", "S1", False, 120),
    ({}, {"stop_lat": " 45.5 "}, "18120", "S1", False, 120),
]


@pytest.mark.parametrize("event,catalog,delay,stop_id,anomaly,true_delay", CASES)
def test_golden(spark, event, catalog, delay, stop_id, anomaly, true_delay):
    rows = run(spark, position(**event), **catalog)
    assert len(rows) == 1
    r = rows[0]
    assert (r.delay, r.stopId, r.anomaly, r.service_delay) == (delay, stop_id, anomaly, true_delay)
    assert r.routeName == "Route one"


def test_in_transit_dropped(spark):
    assert run(spark, position(status="IN_TRANSIT_TO")) == []


def test_silver_columns(spark):
    st = spark.createDataFrame([], STOP_TIMES_COLS)
    stops = spark.createDataFrame([], STOPS_COLS)
    routes = spark.createDataFrame([], ROUTES_COLS)
    out = project_silver(enrich_positions(valid_positions(messages(spark, [position()])), st, stops, routes))
    assert out.columns[:3] == ["id", "currentStatus", "currentStopSequence"] and len(out.columns) == 20
    r = out.first()
    assert r.stopId is None and r.routeName is None and r.anomaly is False
