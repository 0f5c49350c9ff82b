"""Quality rules of the learning jobs on held-out service days."""

import os

from headway.operators.analytics import segment_travel_times


def _read_once(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("FileScan") == 1


def test_segments_read_the_reports_once(spark, scratch_dir, capsys):
    reports = [("STOPPED_AT", "R1", "T1", "20250106", seq, f"S{seq}", str(1000 + 100 * seq), f"08:0{seq}:00")
               for seq in (1, 2, 4, 5)]  # no segment where stop 3 wasn't reported
    spark.createDataFrame(reports, "currentStatus string, routeId string, tripId string, startDate string, "
                          "currentStopSequence int, stopId string, timestamp string, _st_arrival_time string"
                          ).write.parquet(f"{scratch_dir}/r")
    out = segment_travel_times(spark.read.parquet(f"{scratch_dir}/r"))
    assert _read_once(out, capsys)
    assert sorted(map(tuple, out.collect())) == [("R1", "S1", "S2", 1, 100, 60), ("R1", "S4", "S5", 1, 100, 60)]
