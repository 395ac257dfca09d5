"""Test geofencing rules against hand-computed results. `A@60` is a ping in zone A at second 60; `O` is outside all zones."""

import pytest

from fleetzones import schemas
from fleetzones.operators.geofence import Geofence, DwellThresholds
from fleetzones.operators.pings import ARRIVAL_ORDER, to_pings
from fleetzones.operators.zone_index import ZoneIndex
from tests.brute_force import group_by_first_column
from tests.builders import PLACE_COORDINATES, ZONES, collect, frame, make_track

CASES = {
    "full visit": (
        "A@0 A@60 A@120 A@150 A@180 A@240 O@270 B@400",
        "ENTER A@0; DWELL A@120 120; ALERT A@180 180; DWELL A@180 180; DWELL A@240 240; EXIT A@270 270;"
        "ENTER B@400; A to B@400 130",
    ),
    "alert on exit": ("A@0 A@100 O@200", "ENTER A@0; EXIT A@200 200; ALERT A@200 200"),
    "re-entry uses up the exit": (
        "A@0 O@15 A@30 B@45",
        "ENTER A@0; EXIT A@15 15; ENTER A@30; ENTER B@45; EXIT A@45 15",
    ),
    "direct hops": (
        "A@0 B@15 C@45",
        "ENTER A@0; ENTER B@15; EXIT A@15 15; ENTER C@45; A to C@45 30; EXIT B@45 30",
    ),
    "uneven pings": (
        "A@0 A@130 A@185 A@195 A@250 A@255",
        "ENTER A@0; DWELL A@130 130; ALERT A@185 185; DWELL A@195 195; DWELL A@255 255",
    ),
    "repeats": ("A@0 A@0 A@120 A@120", "ENTER A@0; DWELL A@120 120"),
    "missing coordinates": ("A@0 N@60 A@120", "ENTER A@0; DWELL A@120 120"),
    "second visit": (
        "A@0 A@180 O@190 A@200 A@380",
        "ENTER A@0; ALERT A@180 180; DWELL A@180 180; EXIT A@190 190; ENTER A@200; ALERT A@380 180; DWELL A@380 180",
    ),
    "exit pending for days": (
        "A@0 O@10 B@900000",
        "ENTER A@0; EXIT A@10 10; ENTER B@900000; A to B@900000 899990",
    ),
}


def run(spark, records, zones=ZONES, **options):
    """Run the geofence and return each vehicle's events and transitions as sorted strings, plus the final state."""
    pings_df = to_pings(frame(spark, records, schemas.VEHICLE_POSITIONS))
    with Geofence(
        pings_df, ZoneIndex(frame(spark, zones, schemas.ZONES)), **options
    ) as geofence:
        events = collect(
            geofence.events(),
            "vehicle_id",
            "event_type",
            "zone_id",
            "event_time",
            "dwell_seconds",
        )
        transitions_df = geofence.transitions().selectExpr(
            "vehicle_id",
            "from_zone_id || ' to'",
            "to_zone_id",
            "transition_time",
            "travel_time_seconds",
        )
        results = group_by_first_column(events + collect(transitions_df))
        state = spark.createDataFrame(geofence.end_state().toArrow())
    return {
        vehicle: sorted(
            f"{label} {zone}@{time} {seconds}".removesuffix(" None")
            for label, zone, time, seconds in rows
        )
        for vehicle, rows in results.items()
    }, state


def lines(text: str) -> list[str]:
    return sorted(line.strip() for line in text.split(";"))


@pytest.fixture(scope="module")
def traced(spark):
    return run(
        spark,
        [
            record
            for name, (track_spec, _) in CASES.items()
            for record in make_track(name, track_spec)
        ],
    )[0]


@pytest.mark.parametrize("case", CASES)
def test_emits_expected_events_and_transitions(traced, case):
    assert traced[case] == lines(CASES[case][1])


def test_late_ping_triggers_exit_only_in_arrival_order(spark):
    records = make_track("bus", "A@100 O@40")
    assert run(spark, records)[0] == {"bus": ["ENTER A@100"]}
    assert run(spark, records, order=ARRIVAL_ORDER)[0] == {
        "bus": lines("ENTER A@100; EXIT A@40 -60")
    }


def test_overlapping_zones_are_processed_in_ascending_id_order(spark):
    lat, lon = PLACE_COORDINATES["A"]
    zones = [
        {"zone_id": name, "lat": lat, "lon": lon, "radius_m": radius}
        for name, radius in (("y", 1e3), ("x", 4e2))
    ]
    expected = "ENTER x@0; ENTER y@0; EXIT x@30 30; EXIT y@30 30; ENTER x@60; y to x@60 30; ENTER y@60"
    assert run(spark, make_track(None, "A@0 O@30 A@60"), zones)[0] == {
        "unknown": lines(expected)
    }


def test_dwell_thresholds_are_configurable_and_validated(spark):
    actual, _ = run(
        spark,
        make_track("bus", "A@0 A@10 A@14 A@15 A@20"),
        thresholds=DwellThresholds(10, 5, 14),
    )
    assert actual == {
        "bus": lines(
            "ENTER A@0; DWELL A@10 10; ALERT A@14 14; DWELL A@15 15; DWELL A@20 20"
        )
    }
    with pytest.raises(ValueError):
        DwellThresholds(dwell_repeat_seconds=0)


def test_resuming_from_state_at_any_ping_matches_single_batch(spark):
    first_batch, second_batch, expected = [], [], {}
    for name, (track_spec, results) in CASES.items():
        for split_index in range(1, len(track_spec.split())):
            records = make_track(f"{name} {split_index}", track_spec)
            first_batch = first_batch + records[:split_index]
            second_batch = second_batch + records[split_index:]
            expected[f"{name} {split_index}"] = lines(results)
    first_results, state = run(spark, first_batch)
    empty_batch_results, state = run(spark, [], state=state)
    second_results, _ = run(spark, second_batch, state=state)
    assert not empty_batch_results
    assert {
        vehicle: sorted(first_results[vehicle] + second_results.get(vehicle, []))
        for vehicle in first_results
    } == expected


def test_dwell_interval_is_preserved_across_slices(spark, tiny_slices):
    records = make_track(
        "bus", " ".join(f"A@{second}" for second in range(0, 2_500, 25)) + " O@2500"
    )
    first_results, state = run(spark, records[:10])
    second_results, _ = run(spark, records[10:], state=state)
    dwell_events = "".join(
        f"DWELL A@{second} {second};" for second in range(125, 2_500, 75)
    )
    assert sorted(first_results["bus"] + second_results["bus"]) == lines(
        f"ENTER A@0; ALERT A@200 200; {dwell_events} EXIT A@2500 2500"
    )
