"""Test what unordered row comparisons cannot check: report sort order and non-deterministic columns."""

import time

import pytest

from fleetzones.plans import geofencing, reports, streams
from fleetzones.plans import sql_parts as sql
from tests.comparing import to_tuples, run_sql


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (reports.vehicle_history, "event_time", False),
        (reports.last_exit_history, "event_time", False),
        (reports.latest_alerts, "event_time", True),
        (reports.latest_density, "window_end", True),
        (reports.transition_stats, "cnt", True),
    ],
)
def test_reports_are_sorted(spark, odd_dir, report, column, descending):
    values = to_tuples(report(spark, odd_dir).toArrow(), [column])
    assert len(set(values)) > 1 and values == sorted(values, reverse=descending)


def test_deduplicated_positions_are_subset_of_source_messages(spark, odd_dir):
    source_sql = f"WITH {sql.TOPIC_PINGS_CTE} SELECT vehicle_id, t, latitude, longitude, partition_no, msg_offset FROM pings"
    deduplicated_rows = set(
        to_tuples(streams.stream_dedup_positions(spark, odd_dir).toArrow())
    )
    assert deduplicated_rows and deduplicated_rows <= set(
        to_tuples(run_sql(source_sql, odd_dir))
    )


def test_backfill_sets_processing_time_to_current_time_with_millisecond_precision(
    spark, odd_dir
):
    start = time.time()
    processing_times = to_tuples(
        geofencing.zone_events_backfill(spark, odd_dir).toArrow(), ["processing_time"]
    )
    assert processing_times and all(
        start <= micros / 1e6 <= time.time() and micros % 1_000 == 0
        for (micros,) in processing_times
    )
