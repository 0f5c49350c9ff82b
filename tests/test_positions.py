"""Validation of raw realtime messages (all messages here are made up for the test)."""

import json
import re

from pyspark.sql import functions as F

from headway.operators.positions import _read_by_kinds, parse_positions, valid_positions

from tests.helpers import messages, position


def _valid(spark, values):
    df = parse_positions(messages(spark, values)).orderBy("kafka_offset")
    return [(r.is_valid, r) for r in df.collect()]


def test_rejects_and_keeps(spark):
    cases = [
        (None, False), ("", False), ("{bad", False), ("[1, 2]", False),
        ({"vehicle": {}}, False),                                   # no id
        ({"id": 7, "vehicle": {}}, False),                          # id not a string
        ({"id": "a", "alert": {"effect": "DETOUR"}}, False),        # other entity kind
        ({"id": "a", "isDeleted": True}, False),                    # deletion only
        ({"id": "a", "vehicle": None}, False),
        ({"id": "a", "vehicle": {}}, True),
        ({"id": "a", "vehicle": {"congestionLevel": "X", "extra": {"deep": [1]}}}, True),
        ({"id": "a", "vehicle": {"currentStopSequence": "5"}}, True),
        ({"id": "a", "vehicle": {"currentStopSequence": 5.7}}, True),
        ({"id": "a", "vehicle": {"currentStopSequence": "5.5"}}, False),
        ({"id": "a", "vehicle": {"currentStopSequence": "five"}}, False),
        ({"id": "a", "vehicle": {"timestamp": True}}, False),
        ({"id": "a", "vehicle": {"timestamp": 1736168520}}, True),
        ({"id": "a", "vehicle": {"position": {"latitude": "45.5"}}}, True),
        ({"id": "a", "vehicle": {"position": {"latitude": "north"}}}, False),
        ({"id": "a", "vehicle": {"trip": "T1"}}, False),
        ({"id": "a", "vehicle": {"trip": {"tripId": {"x": 1}}}}, False),
        ('{"id": "a", "vehicle": {}} \n', True),
        ('{"id": "a", "vehicle": {}} xx', False),
        ('{"id": "a", "vehicle": {}}{"id": "b", "vehicle": {}}', False),
        ('{"id": "a", "vehicle": {}}, {"id": "b", "vehicle": {}}', False),
        ('{"id": "a", "vehicle": {}}] }', False),
        ({"id": "a", "vehicle": {"Trip": "not declared, names are case sensitive"}}, True),
    ]
    got = _valid(spark, [c[0] for c in cases])
    assert [g[0] for g in got] == [c[1] for c in cases]


def test_values(spark):
    got = _valid(spark, [
        {"id": "a", "vehicle": {"currentStopSequence": 5.7, "timestamp": 1736168520,
                                "position": {"latitude": "45.5", "longitude": -73.6, "speed": 1.25},
                                "trip": {"tripId": 12}, "vehicle": {"id": "V9"}}},
        position(seq=-3.9)])
    r = got[0][1]
    assert (r.currentStopSequence, r.timestamp, r.latitude, r.longitude, r.speed, r.tripId, r.vehicleId) == \
        (5, "1736168520", 45.5, -73.6, 1.25, "12", "V9")
    assert got[1][1].currentStopSequence == -3


def test_reading_is_compiled_by_the_jvm(spark, scratch_dir, capsys):
    # The JVM never compiles a method of more than 8,000 bytes: reading was ten times slower in one.
    messages(spark, [position()]).write.parquet(f"{scratch_dir}/m")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        valid_positions(spark.read.parquet(f"{scratch_dir}/m")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_plain_reading_equals_reading_by_kinds(spark):
    # Made-up messages with one odd value each, and texts that aren't exactly one object.
    values = ['"5"', "5", "5.7", "-2.5", '"5.7"', '"+5"', "1e1", '"1e1"', "null", "true", '"true"', "{}", "[]", '""', '" 5 "',
              '"NaN"', "NaN", "99999999999", "-0", "1.50", '"1.50"', "12345678901234567890", "1e400", '"{\\"a\\":1}"', '"a\\nb"']
    whole = json.dumps(position())
    texts = [whole + " ", whole + " x", whole + whole, f"{whole},{whole}", whole + "]}", whole[:-1], f"[{whole}]", "", None,
             whole.replace('"', "'"), '{"id": "a", "vehicle": 5}', '{"id": "a", "vehicle": {}}', '{"id": 5, "vehicle": {}}',
             '{"id": "a", "vehicle": {"trip": ""}}', '{"id": "a", "vehicle": {"position": null, "vehicle": [1]}}']
    for old in ('"currentStopSequence": 1', '"latitude": 45.5', '"timestamp": "1736168520"', '"tripId": "T1"', '"startTime": "08:00:00"'):
        assert old in whole
        texts += [whole.replace(old, f"{old.split(':')[0]}: {value}") for value in values]
    rows = messages(spark, texts)
    by_kinds = rows.select("kafka_partition", "kafka_offset", "append_ts", F.inline(F.array(_read_by_kinds(F.col("msg_value")))))
    found = parse_positions(rows)
    assert sorted(map(str, found.collect())) == sorted(map(str, by_kinds.select(found.columns).collect()))
    assert 0 < found.filter("is_valid").count() < len(texts)


def test_fields_are_taken_in_a_projection(spark):
    plan = valid_positions(messages(spark, [position()]))._jdf.queryExecution().optimizedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate" in line]
    assert generators and not any("from_json" in line for line in generators)
