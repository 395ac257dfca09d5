"""Visits of vehicles that stay whole and of those that are cut into slices, and what is shuffled to find them."""

import pytest

from fleetzones import schemas
from fleetzones.analytics.visits import stop_visits, build_zone_visits
from fleetzones.operators.pings import TIME_ORDER, to_pings
from fleetzones.operators.timeline import Timeline
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.session import (
    BROADCAST_BYTES,
    MIN_SLICE_ROWS,
    MAX_TASK_ROWS,
    configured,
)
from tests.builders import ZONES, collect, frame, make_track, write
from tests.comparing import assert_same_rows
from tests.measuring import measured

# The shared id is cut and the others are not.
SMALL_TASK_CONF = {MIN_SLICE_ROWS.key: "16", MAX_TASK_ROWS.key: "100"}
SHARED_ID_TRACK = make_track(
    "shared",
    " ".join(f"{'O' if second % 100 == 99 else 'A'}@{second}" for second in range(250)),
    1_000,
)


def make_overlapping_zone_index(spark) -> ZoneIndex:
    return ZoneIndex(
        frame(spark, [*ZONES, ZONES[0] | {"zone_id": "A2"}], schemas.ZONES)
    )


@pytest.mark.parametrize(
    "settings", [{}, SMALL_TASK_CONF, SMALL_TASK_CONF | {BROADCAST_BYTES.key: "0"}]
)
def test_odd_pings_give_the_same_visits_beside_a_cut_vehicle(spark, settings):
    records = (
        SHARED_ID_TRACK
        + make_track(None, "B@0 N@5", stop_id="B")
        + make_track("", "B@10 O@30", 2, route_id="R")
    )
    records += 2 * make_track(
        "twice", "C@0 C@0 B@20", 10, route_id="R", stop_id="B"
    ) + make_track("outside", "O@0 N@9", 20)
    pings = to_pings(frame(spark, records, schemas.VEHICLE_POSITIONS))
    with configured(spark, settings):
        found = collect(stop_visits(pings, make_overlapping_zone_index(spark)))
        routes = build_zone_visits(pings, make_overlapping_zone_index(spark))
        assert not collect(
            stop_visits(pings.limit(0), make_overlapping_zone_index(spark))
        )
    expected = [
        (0, "B", "unknown", 0, 30, 2, True),
        (10, "C", "twice", 0, 20, 4, False),
    ]
    expected += [(12, "B", "twice", 20, None, 2, True)]
    for start, dwell, count in ((0, 99, 99), (100, 99, 99), (200, None, 50)):
        expected += [
            (1_000 + start, zone, "shared", start, dwell, count, False)
            for zone in ("A", "A2")
        ]
    assert_same_rows(found, expected)
    assert set(collect(routes, "vehicle_id", "route_id")) == {
        ("unknown", ""),
        ("twice", "R"),
        ("shared", ""),
    }


def test_only_the_visits_of_a_cut_vehicle_are_shuffled_again(spark, tmp_path):
    records = SHARED_ID_TRACK + [
        ping
        for bus in range(200)
        for ping in make_track(f"bus {bus}", "A@0 B@1 A@2 C@3", 4 * bus)
    ]
    pings = to_pings(
        spark.read.parquet(
            write(tmp_path / "archive.parquet", records, schemas.VEHICLE_POSITIONS)
        )
    )
    index = make_overlapping_zone_index(spark).stored()
    with configured(spark, SMALL_TASK_CONF), measured(spark) as work:
        visits = collect(stop_visits(pings, index))
    assert len(visits) == 200 * 6 + 6
    assert len(records) < work.rows_shuffled < len(records) + len(visits) / 2
    assert work.rows_read < 4 * len(records)


def test_slices_planned_in_one_pass_stay_shorter_than_a_task(spark):
    rows = spark.range(400_000).selectExpr(
        "if(id % 5 = 0, -1, id) AS vehicle_id", "id AS event_time", "id AS seq"
    )
    with configured(spark, {MIN_SLICE_ROWS.key: "400", MAX_TASK_ROWS.key: "4000"}):
        timeline = Timeline.plan_in_one_pass(rows, ["vehicle_id"], TIME_ORDER)
    sizes = (
        timeline.slice(timeline.oversized(rows)).groupBy("vehicle_id", "_slice").count()
    )
    assert timeline.tasks >= 90 and max(collect(sizes, "count")) < (4_000,)
    assert set(collect(sizes, "vehicle_id")) == {(-1,)}
