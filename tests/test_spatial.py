import math
import random

import pytest

from fleetzones import schemas
from fleetzones.analytics import places
from fleetzones.operators.neighbours import find_nearest_within
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.plans import sql_parts as sql
from fleetzones.plans import zones as zone_plans
from fleetzones.session import BROADCAST_BYTES, configured
from tests import brute_force
from tests.brute_force import great_circle_distance_m
from tests.builders import collect, frame
from tests.comparing import assert_same_rows, to_tuples, run_sql

POINTS_SCHEMA = schemas.schema(
    seq=schemas.LONG, latitude=schemas.DOUBLE, longitude=schemas.DOUBLE
)
ANCHOR_POINTS = [
    (44.3, -33.6),
    (0.0, 0.0),
    (89.999, 0.0),
    (-90.0, 0.0),
    (-12.0, 180.0),
    (-12.0, -180.0),
]


def generate_scattered_points(count: int, seed: int) -> list[tuple[float, float]]:
    """Generate points at widely varying distances from a city, the origin, the poles and the antimeridian."""
    rng, points = random.Random(seed), []
    for _ in range(count):
        (lat, lon), max_offset = rng.choice(ANCHOR_POINTS), 10 ** rng.uniform(-5, 0)
        lat = lat + rng.uniform(-max_offset, max_offset)
        lon = lon + rng.uniform(-max_offset, max_offset)
        points.append((max(-89.99999, min(89.99999, lat)), (lon + 180) % 360 - 180))
    return points


def circles(count: int, widest: float) -> list[dict]:
    rng = random.Random(3)
    return [
        {
            "zone_id": f"z{i}",
            "lat": lat,
            "lon": lon,
            "radius_m": widest ** rng.random(),
            "catalog_index": -i,
        }
        for i, (lat, lon) in enumerate(generate_scattered_points(count, seed=4))
    ]


def make_points_df(spark, points):
    return frame(
        spark,
        [
            {"seq": i, "latitude": lat, "longitude": lon}
            for i, (lat, lon) in enumerate(points)
        ],
        POINTS_SCHEMA,
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 0])
def test_index_finds_all_containing_zones_at_any_location_and_radius(
    spark, broadcast_bytes
):
    zones = circles(80, widest=4e7)
    points = [*generate_scattered_points(400, seed=5), (91.0, 181.0), (404.3, 326.4)]
    expected = [
        (
            i,
            [
                zone["zone_id"]
                for zone in zones[::-1]
                if great_circle_distance_m(*point, zone["lat"], zone["lon"])
                <= zone["radius_m"]
            ],
        )
        for i, point in enumerate(points)
    ]
    with configured(spark, {BROADCAST_BYTES.key: str(broadcast_bytes)}):
        index = ZoneIndex(frame(spark, zones, schemas.ZONES), order_by="catalog_index")
    points_df = make_points_df(spark, points)
    assert_same_rows(collect(index.tag(points_df), "seq", "zone_ids"), expected)
    assert_same_rows(
        collect(index.join(points_df), "seq", "zone_id"),
        [(i, zone_id) for i, zone_ids in expected for zone_id in zone_ids],
    )


def test_zone_boundary_is_inclusive_and_null_or_non_finite_values_never_match(spark):
    centre = {"lat": 44.3, "lon": -33.6}
    point = (44.301, -33.6)
    wide_zone_index = ZoneIndex(
        frame(spark, [{"zone_id": "wide", "radius_m": 1e3, **centre}], schemas.ZONES)
    )
    ((distance,),) = collect(
        wide_zone_index.join(make_points_df(spark, [point])), "distance_m"
    )
    radii = {
        "edge": distance,
        "short": math.nextafter(distance, 0),
        "nan": math.nan,
        "inf": math.inf,
        "null": None,
    }
    zones_df = frame(
        spark,
        [{"zone_id": name, "radius_m": radii[name], **centre} for name in radii],
        schemas.ZONES,
    )
    points_df = make_points_df(
        spark, [point, (math.nan, -33.6), (44.3, math.inf), (None, None)]
    )
    assert_same_rows(
        collect(ZoneIndex(zones_df).tag(points_df), "seq", "zone_ids"),
        [(0, ["edge"]), (1, []), (2, []), (3, [])],
    )


@pytest.mark.parametrize("zone_count", [30, 400])
def test_nearest_zone_is_exact_for_small_and_large_catalogs(spark, zone_count):
    zones = circles(zone_count, widest=5e3)
    points = [*generate_scattered_points(300, seed=6), (20.0, 100.0), (90.0, 180.0)]
    expected = [
        (
            i,
            min(
                (
                    great_circle_distance_m(*point, zone["lat"], zone["lon"])
                    - zone["radius_m"],
                    zone["zone_id"],
                )
                for zone in zones
            )[1],
        )
        for i, point in enumerate(points)
    ]
    result_df = places.find_nearest_zone(
        make_points_df(spark, points), frame(spark, zones, schemas.ZONES)
    )
    assert_same_rows(collect(result_df, "seq", "zone_id"), expected)


def test_nearest_neighbours_are_exact_in_and_around_dense_clusters(spark):
    points = generate_scattered_points(500, seed=7)
    nearest_distances = [
        min(great_circle_distance_m(*a, *b) for j, b in enumerate(points) if j != i)
        for i, a in enumerate(points)
    ]
    result_df = find_nearest_within(
        make_points_df(spark, points).withColumnRenamed("seq", "id"), [], 200
    )
    expected = {
        i: distance for i, distance in enumerate(nearest_distances) if distance <= 200
    }
    assert dict(collect(result_df, "id", "nearest_m")) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_stop_clusters_are_connected_components_of_overlap_graph(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    self_edges = to_tuples(
        run_sql(
            f"WITH {sql.STOPS_CTE} SELECT zone_id, zone_id AS again FROM stops",
            input_dir,
        )
    )
    overlap_edges = to_tuples(
        run_sql(zone_plans.ZONE_OVERLAPS_SQL, input_dir), ["zone_a", "zone_b"]
    )
    cluster_by_zone = brute_force.components(self_edges + overlap_edges)
    zone_vehicles_sql = f"WITH {sql.PINGS_CTE}, {sql.STOPS_CTE}, {sql.zone_hits_cte('pings', 'stops')} SELECT DISTINCT zone_id, vehicle_id FROM hits"
    vehicles_by_cluster = brute_force.group_by_first_column(
        {
            (cluster_by_zone[zone], vehicle)
            for zone, vehicle in to_tuples(run_sql(zone_vehicles_sql, input_dir))
        }
    )
    zones_by_cluster = brute_force.group_by_first_column(
        (cluster, zone) for zone, cluster in cluster_by_zone.items()
    )
    expected = [
        (
            zone,
            cluster,
            len(zones_by_cluster[cluster]),
            len(vehicles_by_cluster[cluster]),
        )
        for zone, cluster in cluster_by_zone.items()
    ]
    assert_same_rows(collect(zone_plans.stop_clusters(spark, input_dir)), expected)
