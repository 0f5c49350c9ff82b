"""Catalog changelog, as-of lookups and CSV publication (made-up catalog rows)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from headway.operators import catalogs as C
from headway.operators.asof import enrich_as_of
from headway.operators.positions import valid_positions
from headway.schemas import MESSAGE_SCHEMA
from headway.sources.catalog_csv import CatalogFileError, publish_catalog, scan_catalog_csv

from tests.helpers import position

T0 = dt.datetime(2025, 3, 1, 0, 0, 0)


def route(rid, name, url=""):
    return {"route_id": rid, "agency_id": "A", "route_short_name": rid, "route_long_name": name,
            "route_type": "3", "route_url": url, "route_color": "", "route_text_color": ""}


def cat_rows(items):
    return [(p, o, T0 + dt.timedelta(seconds=s), topic, None, v if isinstance(v, str) or v is None else json.dumps(v))
            for (s, p, o, topic, v) in items]


def test_validation_and_latest(spark):
    stop_patch = {k: "x" for k in ["stop_id", "stop_code", "stop_name", "stop_lat", "stop_lon",
                                    "location_type", "parent_station", "wheelchair_boarding"]}
    rows = cat_rows([
        (0, 0, 0, "cat_routes", route("1", "Old")),
        (5, 1, 0, "cat_routes", route("1", "New")),
        (5, 0, 1, "cat_routes", route("1", "Same instant, lower partition")),
        (6, 0, 2, "cat_routes", {**route("2", "Num"), "route_type": 3}),
        (7, 0, 3, "cat_routes", {**route("3", "Missing"), "route_url": None}),
        (8, 0, 4, "cat_routes", None),
        (9, 0, 5, "cat_routes", "{trunc"),
        (10, 0, 6, "cat_stops", stop_patch),
        (11, 0, 7, "cat_routes", {**route(" 1", "Padded key"), "extra": {"a": 1}}),
    ])
    parsed = C.parse_catalog_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    valid = {r.kafka_offset + 10 * r.kafka_partition: r.is_valid for r in parsed.collect()}
    assert valid == {0: True, 10: True, 1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: True}
    latest = {r.route_id: r.route_long_name for r in C.latest(parsed, "cat_routes").collect()}
    assert latest == {"1": "New", "2": "Num", " 1": "Padded key"}
    renames = [(r.route_id, r.old_name, r.new_name) for r in C.route_renames(parsed).orderBy("changed_at").collect()]
    assert renames == [("1", "Old", "Same instant, lower partition"), ("1", "Same instant, lower partition", "New")]
    hist = {r.catalog_key: (r.n_messages, r.n_contents, r.n_changes) for r in C.key_history(parsed).collect()
            if r.topic == "cat_routes"}
    assert hist["1"] == (3, 3, 2)


def test_as_of_follows_arrival_order(spark):
    # Made-up interleaving: event, route v1, event, route v2, event.
    evt = json.dumps(position(route="R1"))
    rows = cat_rows([
        (0, 0, 0, "gtfs_realtime", evt),
        (10, 0, 1, "cat_routes", route("R1", "v1")),
        (20, 0, 2, "gtfs_realtime", evt),
        (30, 0, 3, "cat_routes", route("R1", "v2")),
        (30, 0, 4, "gtfs_realtime", evt),
    ])
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    parsed = C.parse_catalog_messages(msgs.filter(F.col("topic").startswith("cat_")))
    pos = valid_positions(msgs.filter(F.col("topic") == "gtfs_realtime"))
    out = enrich_as_of(pos, parsed).orderBy("kafka_offset").collect()
    assert [r.routeName for r in out] == [None, "v1", "v2"]


def test_csv_round_trip(spark, scratch_dir):
    # Made-up catalog text with accents, quoted commas, doubled quotes and empty cells.
    path = f"{scratch_dir}/routes.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write('route_id,route_long_name,route_url\n')
        f.write('1,"Côte-des-Neiges, Nord",\n')
        f.write('2,"Express ""Bélanger""", x \n')
        f.write('2,"Express ""Bélanger""", x \n')
    msgs = publish_catalog(scan_catalog_csv(spark, path), "cat_routes").collect()
    back = sorted(tuple(sorted(json.loads(m.msg_value).items())) for m in msgs)
    assert back == sorted([
        (("route_id", "1"), ("route_long_name", "Côte-des-Neiges, Nord"), ("route_url", "")),
        (("route_id", "2"), ("route_long_name", 'Express "Bélanger"'), ("route_url", " x ")),
        (("route_id", "2"), ("route_long_name", 'Express "Bélanger"'), ("route_url", " x "))])


@pytest.mark.parametrize("text", ["a,b\n1,2\n3\n", "a,b\n1,2,3\n", "a,b\n"])
def test_csv_rejects_ragged_or_empty(spark, scratch_dir, text):
    path = f"{scratch_dir}/bad.txt"
    with open(path, "w") as f:
        f.write(text)
    with pytest.raises(CatalogFileError):
        scan_catalog_csv(spark, path)


def test_catalog_fields_are_taken_in_a_projection(spark):
    rows = spark.createDataFrame(cat_rows([(0, 0, 0, "cat_routes", route("1", "One"))]), MESSAGE_SCHEMA)
    plan = C.parse_catalog_messages(rows)._jdf.queryExecution().optimizedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate" in line]
    assert generators and not any("SchemaOfVariant" in line for line in generators)
