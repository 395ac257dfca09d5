"""Compare the approximate queries with exact results."""

import math

import pytest
from fleetzones.plans import messages, reports, zones
from fleetzones.plans import sql_parts as sql
from tests.comparing import to_tuples, run_sql


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, num_key_columns: int) -> dict:
    rows = {row[:num_key_columns]: row[num_key_columns:] for row in to_tuples(table)}
    assert len(rows) == table.num_rows
    return rows


def test_visitor_estimates_are_within_tolerance_at_every_grain(spark, folder):
    grains = {
        "hour": ("zone_id", sql.period_start_sql("t", 3_600)),
        "day": ("zone_id", sql.period_start_sql("t", 86_400)),
        "zone": ("zone_id", "NULL"),
        "all": ("NULL", "NULL"),
    }
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', {zone}, {period}, count(DISTINCT vehicle_id), count(DISTINCT nullif(trip_id, ''))
        FROM hits GROUP BY ALL"""
        for grain, (zone, period) in grains.items()
    )
    exact = index_by_key(
        run_sql(
            f"WITH {sql.PINGS_CTE}, {sql.zone_hits_cte('pings')} {counts_sql}", folder
        ),
        3,
    )
    approximate = index_by_key(zones.approx_zone_visitors(spark, folder).toArrow(), 3)
    assert approximate.keys() == exact.keys()
    assert all(
        approximate[group] == pytest.approx(exact[group], rel=0.05, abs=2)
        for group in exact
    )


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, folder):
    latencies_sql = f"""
        WITH {sql.EVENTS_CTE}
        SELECT event_time::DATE AS event_day, event_type,
            list_sort(list(floor((epoch_us(processing_time) - epoch_us(event_time)) / 1000)::BIGINT))
        FROM stored_events GROUP BY GROUPING SETS ((event_day, event_type), (event_type))"""
    exact = index_by_key(run_sql(latencies_sql, folder), 2)
    approximate = index_by_key(
        reports.approx_storage_latency(spark, folder).toArrow(), 2
    )
    assert approximate.keys() == exact.keys()
    for group, (values,) in exact.items():
        count, *estimates, max_latency = approximate[group]
        assert (count, max_latency) == (
            len(values),
            values[-1],
        ) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
