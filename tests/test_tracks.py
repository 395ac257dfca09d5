"""Test stall detection and trip simplification against brute-force references, on sliced and unsliced tracks."""

import math

import pytest

from fleetzones.analytics.tracks import simplified_trips
from fleetzones.plans import sql_parts as sql
from fleetzones.plans import tracks as plans
from fleetzones.session import MIN_SLICE_ROWS, configured
from tests import brute_force
from tests.comparing import assert_same_rows, to_tuples, run_sql


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(spark, request):
    with configured(
        spark,
        {
            MIN_SLICE_ROWS.key: "10",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        },
    ):
        yield request.getfixturevalue(request.param)


def load_tracks(folder: str, key_column: str) -> dict[str, list[tuple]]:
    query = f"""
        WITH {sql.FIXES_CTE}, {sql.tagged_points_cte("fixes")}
        SELECT {key_column}, seq, t, latitude, longitude, len(zone_ids) > 0 FROM tagged WHERE {key_column} <> '' ORDER BY t, seq"""
    return brute_force.group_by_first_column(to_tuples(run_sql(query, folder)))


def test_stalls_match_brute_force(spark, folder):
    expected = []
    for vehicle_id, (first, *rest) in load_tracks(folder, "vehicle_id").items():
        groups = [[first]]
        for fix in rest:
            group = groups[-1]
            if (
                brute_force.great_circle_distance_m(*group[0][2:4], *fix[2:4]) <= 50
                and fix[1] - group[-1][1] <= 300e6
            ):
                group.append(fix)
            else:
                groups.append([fix])
        for group in groups:
            (seq, start, latitude, longitude, in_zone), end = group[0], group[-1][1]
            if end - start >= 180e6:
                expected.append(
                    (
                        seq,
                        vehicle_id,
                        start,
                        end,
                        latitude,
                        longitude,
                        len(group),
                        in_zone,
                    )
                )
    assert expected
    assert_same_rows(to_tuples(plans.vehicle_stalls(spark, folder).toArrow()), expected)


def test_simplified_trips_stay_within_tolerance_and_near_reference_point_count(
    spark, folder
):
    retained_seqs = plans.simplify_trips(spark, folder).toArrow()["seq"].to_pylist()
    unique_seqs = set(retained_seqs)
    reference_count = 0
    for fixes in load_tracks(folder, "trip_id").values():
        scale = math.cos(math.radians(fixes[0][2]))
        points = [
            (longitude * scale * 111_195, latitude * 111_195)
            for _, _, latitude, longitude, _ in fixes
        ]
        vertex_indices = [i for i, fix in enumerate(fixes) if fix[0] in unique_seqs]
        assert vertex_indices[0] == 0 and vertex_indices[-1] == len(fixes) - 1
        for start, end in zip(vertex_indices, vertex_indices[1:]):
            distances = [
                brute_force.distance_to_segment(point, points[start], points[end])
                for point in points[start:end]
            ]
            assert max(distances) <= 25.001
        reference_count += brute_force.douglas_peucker_count(points, 25)
    assert len(unique_seqs) == len(retained_seqs) <= 1.02 * reference_count


@pytest.mark.parametrize(
    "latitude, fixes, most_kept",
    [
        ("44 + id / 1e6", 300_000, 2),
        ("44 + sin(id / 300) / 50 + hash(id) / 1e13", 9_000, 999),
    ],
)
def test_simplification_is_independent_of_slicing(spark, latitude, fixes, most_kept):
    position_exprs = (
        f"{latitude} AS latitude",
        "id / 1e6 AS longitude",
        "timestamp_seconds(id) AS event_time",
    )
    track_df = spark.range(fixes).selectExpr(
        "id AS seq", "'trip' AS trip_id", *position_exprs
    )

    def simplify_track(min_slice_rows: int) -> list[tuple]:
        with configured(spark, {MIN_SLICE_ROWS.key: str(min_slice_rows)}):
            return sorted(to_tuples(simplified_trips(track_df).toArrow()))

    unsliced_points = simplify_track(fixes)
    assert (
        simplify_track(100) == unsliced_points
        and 2 <= len(unsliced_points) <= most_kept
    )
