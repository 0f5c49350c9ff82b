"""The silver table merged by service date."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from headway.schemas import SILVER_SCHEMA
from headway.streaming.compact import compact_silver, read_dates, silver_by_date

DATES = ["20250310", "20250311", None, "", "no/date"]


def _append(spark, path, first, n, files=6, dates=DATES):
    """Made-up silver rows, every second one repeated, of several dates in each file."""
    number = (F.floor(F.col("id") / 2) + first).cast("string")
    known = {"id": number, "startDate": F.get(F.array(*(F.lit(d) for d in dates)), (F.col("id") % len(dates)).cast("int"))}
    rows = spark.range(n).select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA))
    rows.repartition(files).write.mode("append").parquet(path)


def _rows(df):
    return Counter(tuple(r) for r in df.select(*SILVER_SCHEMA.names).collect())


def _report(df):
    return {r["startDate"]: (r["n_rows"], r["files_before"], r["files_after"]) for r in df.collect()}


def test_same_rows_in_fewer_files(spark, scratch_dir):
    appended, out = f"{scratch_dir}/appended", f"{scratch_dir}/out"
    _append(spark, appended, 0, 500)
    report = _report(compact_silver(spark, appended, out))
    assert report == {date: (100, 6, 1) for date in DATES}
    assert _rows(silver_by_date(spark, out).read()) == _rows(spark.read.parquet(appended))
    assert {r["startDate"] for r in read_dates(spark, out, [None, ""]).collect()} == {None, ""}
    # Nothing is new: no date is written again.
    parts = silver_by_date(spark, out).parts()
    assert _report(compact_silver(spark, appended, out)) == {date: (100, 1, 1) for date in DATES}
    assert silver_by_date(spark, out).parts() == parts
    # Only the date with new rows changes.
    _append(spark, appended, 1000, 50, files=3, dates=["20250311"])
    assert _report(compact_silver(spark, appended, out)) == {
        date: (150, 4, 1) if date == "20250311" else (100, 1, 1) for date in DATES}
    assert [part for part, batch in silver_by_date(spark, out).parts().items() if parts[part] != batch] == ["d20250311"]
    assert _rows(silver_by_date(spark, out).read()) == _rows(spark.read.parquet(appended))


def test_large_dates_keep_several_files_but_never_more_than_before(spark, scratch_dir, request):
    _append(spark, f"{scratch_dir}/appended", 0, 2000, files=4, dates=["20250310"])
    # Files as small as these would be joined otherwise.
    joining = "spark.sql.adaptive.coalescePartitions.enabled"
    request.addfinalizer(lambda: spark.conf.set(joining, "true"))
    spark.conf.set(joining, "false")
    (_, before, after), = _report(compact_silver(spark, f"{scratch_dir}/appended", f"{scratch_dir}/out", 700)).values()
    assert before == 4 and 1 < after <= 3
    (_, before, after), = _report(compact_silver(spark, f"{scratch_dir}/appended", f"{scratch_dir}/more", 10)).values()
    assert before == 4 and 1 < after <= 4
