"""Every batch job runs on the small tables with nulls, repeated rows and
repeated keys, and keeps its declared key unique where it has one."""

import os

import pytest

from headway.plans import alerts, catalogs, delays, feed, schedule, silver, vehicles

JOBS = [
    (silver.vehicle_silver_batch, None), (silver.service_delay, None), (silver.silver_funnel_counts, ["stage"]),
    (delays.delay_summary_hourly, ["routeId", "window_start"]), (delays.occupancy_trend,
                                                                ["routeId", "window_start", "occupancy_status"]),
    (delays.route_performance, ["routeId", "startDate"]), (delays.worst_stops_top20, ["rank"]),
    (delays.late_trips_top50, ["rank"]), (delays.stop_headways, ["routeId", "stopId", "tripId", "startDate"]),
    (delays.segment_travel_times, ["routeId", "from_stop_id", "to_stop_id"]),
    (delays.delay_outliers_robust, None),
    (vehicles.position_dedupe, ["kafka_partition", "kafka_offset"]),
    (vehicles.message_kind_census, ["hour", "kind"]), (vehicles.late_message_audit, ["hour"]),
    (vehicles.vehicle_silence_alerts, ["vehicle_id", "silent_from"]),
    (vehicles.gps_jump_detection, None), (vehicles.nearest_stop_match, ["kafka_partition", "kafka_offset"]),
    (vehicles.vehicle_latest_state, ["vehicle_id"]), (vehicles.trip_run_coverage, ["tripId", "startDate"]),
    (catalogs.latest_stops, ["stop_id"]), (catalogs.latest_stop_times, ["trip_id", "stop_sequence"]),
    (catalogs.catalog_key_history, ["topic", "catalog_key"]), (catalogs.stops_release_diff, ["stop_id"]),
    (catalogs.catalog_referential_integrity, ["check"]), (catalogs.silver_backfill_as_of, None),
    (schedule.scheduled_trip_spans, ["trip_id"]), (schedule.stop_times_time_audit, ["column_name", "form"]),
    (feed.snapshot_decode_audit, ["snapshot_id"]), (alerts.alert_flatten, ["alert_id", "entity_index"]),
    (alerts.trip_update_flatten, ["kafka_partition", "kafka_offset", "element_index"]),
]


@pytest.mark.parametrize("job,key", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_runs_on_odd_tables(spark, data_root, job, key):
    df = job(spark, os.path.join(data_root, "odd"))
    n = df.count()
    if key:
        assert df.select(*key).distinct().count() == n
