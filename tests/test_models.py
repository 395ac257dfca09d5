"""Test model accuracy on held-out data and model behaviour on small cases with known results."""

import numpy as np
import pandas as pd
import pytest

from fleetzones import schemas
from fleetzones.models import crowding, next_zone, overstay, travel_time, zone_profiles
from fleetzones.models.store import load_model, save_model
from fleetzones.plans import models as plans
from fleetzones.plans import sql_parts as sql
from tests.builders import (
    START_EPOCH_SECONDS,
    ZONES,
    timestamp_at,
    collect,
    density,
    make_event,
    frame,
    make_transition,
    write,
)
from tests.comparing import run_sql

SPLIT_TIMESTAMP = "TIMESTAMP '2025-03-09'"


def table(query: str, folder: str) -> pd.DataFrame:
    return run_sql(query, folder).to_pandas()


def test_travel_time_model_beats_global_median_baseline(spark, data_dir):
    predictions = plans.travel_time_model(spark, data_dir).toPandas()
    transitions = table(
        f"WITH {sql.MOVES_CTE} SELECT *, transition_time < {SPLIT_TIMESTAMP} AS is_past FROM moves",
        data_dir,
    )
    baseline = transitions[transitions.is_past].travel_time_seconds.median()
    assert (
        len(predictions) == (~transitions.is_past).sum()
        and (predictions.predicted_seconds >= 0).all()
    )
    median_abs_error = (
        (predictions.predicted_seconds - predictions.travel_time_seconds).abs().median()
    )
    assert (
        median_abs_error
        <= 0.4 * (predictions.travel_time_seconds - baseline).abs().median()
    )


def test_overstay_model_meets_auc_threshold(spark, data_dir):
    predictions = plans.overstay_model(spark, data_dir).toPandas()
    positive_scores, negative_scores = (
        predictions.probability[predictions.overstayed == label].to_numpy()
        for label in (True, False)
    )
    assert predictions.probability.between(0, 1).all()
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.8


def test_density_forecast_beats_zone_mean_baseline(spark, data_dir):
    predictions = plans.density_forecast(spark, data_dir).toPandas()
    train = table(
        f"WITH {sql.COUNTS_CTE} FROM counts WHERE window_end < {SPLIT_TIMESTAMP}",
        data_dir,
    )
    baseline = predictions.zone_id.map(
        train.groupby("zone_id").vehicle_count.mean()
    ).fillna(train.vehicle_count.mean())
    assert (predictions.forecast - predictions.vehicle_count).abs().mean() <= 0.9 * (
        baseline - predictions.vehicle_count
    ).abs().mean()


def test_next_zone_model_beats_most_frequent_destination_baseline(spark, data_dir):
    predictions = plans.next_zone_model(spark, data_dir).toPandas()
    train = table(
        f"WITH {sql.MOVES_CTE} FROM moves WHERE transition_time < {SPLIT_TIMESTAMP}",
        data_dir,
    )
    baseline = predictions.from_zone_id.map(
        train.groupby("from_zone_id").to_zone_id.agg(lambda zones: zones.mode().min())
    )
    assert (predictions.predicted_zone_id == predictions.to_zone_id).mean() >= (
        baseline == predictions.to_zone_id
    ).mean() + 0.1


def test_route_inference_is_accurate_and_deterministic(spark, data_dir):
    first_run, second_run = (
        sorted(collect(plans.route_inference(spark, data_dir))) for _ in range(2)
    )
    train = table(
        "FROM vehicle_positions WHERE broker_time < TIMESTAMPTZ '2025-03-12 00:00:00+00'",
        data_dir,
    )
    known_routes = set(train.route_id)
    is_correct = [
        route == predicted
        for _, route, predicted in first_run
        if route and route in known_routes
    ]
    assert first_run == second_run and all(predicted for *_, predicted in first_run)
    assert len(is_correct) >= 30 and np.mean(is_correct) >= 0.8


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_every_zone_is_assigned_to_nearest_centroid(spark, request, tables):
    folder = request.getfixturevalue(tables)
    counts = table(
        f"WITH {sql.COUNTS_CTE} SELECT *, hour(window_end) AS h FROM counts WHERE vehicle_count >= 1",
        folder,
    )
    hourly_totals = counts.pivot_table(
        "vehicle_count", "zone_id", "h", aggfunc="sum", fill_value=0
    )
    profiles = hourly_totals.div(hourly_totals.sum(axis=1), axis=0)
    assignments = (
        plans.zone_profile_clusters(spark, folder)
        .toPandas()
        .set_index("zone_id")
        .loc[profiles.index]
    )

    centroids = profiles.groupby(assignments.cluster_no).mean()
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        set(centroids.index) <= {0, 1, 2, 3}
        and (
            centroids.index[squared_distances.argmin(axis=1)] == assignments.cluster_no
        ).all()
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.5 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert (assignments.peak_hour == profiles.idxmax(axis=1)).all()


def test_rare_zone_profile_forms_separate_cluster(spark):
    profile_expr = "transform(sequence(0, 23), hour -> double(hour = if(id < 3, 20, 8))) AS profile"
    zones_df = spark.range(12_000).selectExpr("string(id) AS zone_id", profile_expr)
    cluster_sizes_df = (
        zone_profiles.predict(zone_profiles.fit(zones_df), zones_df)
        .groupBy("cluster_no")
        .count()
    )
    assert sorted(collect(cluster_sizes_df, "count")) == [(3,), (11_997,)]


def test_models_use_fallbacks_for_unseen_inputs(spark, tmp_path):
    def make_transitions_df(*rows):
        return frame(spark, rows, schemas.ZONE_TRANSITIONS)

    train_df = make_transitions_df(
        *[make_transition(n, travel=time) for n, time in enumerate((50, 60, 9**9))],
        make_transition(3, "B", "C", 7),
    )
    test_df = make_transitions_df(
        make_transition(9, travel=-1),
        make_transition(10, "B", "new"),
        make_transition(11, "new", "new", route_id=""),
    )
    save_model(travel_time.fit(travel_time.examples(train_df)), str(tmp_path))
    predicted_times_df = travel_time.predict(
        load_model(spark, str(tmp_path)), travel_time.examples(test_df)
    )
    assert sorted(
        collect(predicted_times_df, "transition_time", "predicted_seconds")
    ) == [(9, 60), (10, 7), (11, 50)]
    predicted_zones_df = next_zone.predict(
        next_zone.fit(next_zone.build_examples(train_df)),
        next_zone.build_examples(test_df),
    )
    assert sorted(
        collect(predicted_zones_df, "transition_time", "predicted_zone_id")
    ) == [(9, "B"), (10, "C"), (11, "B")]

    counts_df = frame(
        spark,
        [density(300 * n, count) for n, count in enumerate((2, 4, 90), 1)],
        schemas.ZONE_DENSITY,
    )
    windows_df = frame(
        spark, [density(50_000), density(300, zone_id="new")], schemas.ZONE_DENSITY
    )
    assert collect(
        crowding.predict(crowding.fit(counts_df), windows_df), "forecast"
    ) == [(4,), (4,)]
    assert collect(
        crowding.predict(crowding.fit(counts_df.limit(0)), windows_df), "forecast"
    ) == [(0,), (0,)]

    zones_df = frame(spark, ZONES, schemas.ZONES)
    visits_df = overstay.examples(
        frame(
            spark,
            [make_event(9, "EXIT", zone_id="gone", dwell_seconds=180)],
            schemas.ZONE_EVENTS,
        )
    )
    assert collect(
        overstay.predict(
            overstay.fit(visits_df.limit(0), zones_df), visits_df, zones_df
        ),
        "probability",
    ) == [(0.5,)]


@pytest.fixture(scope="module")
def one_route(tmp_path_factory):
    """Write 12 typical and 4 irregular trips on a route that runs north through zones A, B and C, then east."""
    typical_path = [(44.30 + step / 1_000, -33.60) for step in range(41)]
    typical_path += [(44.34, -33.60 + step / 1_000) for step in range(1, 21)]
    trips = {f"usual {number}": typical_path for number in range(12)} | {
        "a glitch": [*typical_path[:50], (44.9, -33.0), *typical_path[50:]],
        "detour": typical_path[:41]
        + [(44.35 + step / 1_000, -33.62) for step in range(20)],
        "skipped_zones": typical_path[30:],
        "standing": typical_path[:10] + typical_path[10:11] * 60 + typical_path[10:],
    }
    points = [
        (trip, step, coordinates)
        for trip, path in trips.items()
        for step, coordinates in enumerate(path)
    ]
    records = [
        {
            "seq": seq,
            "trip_id": trip,
            "route_id": "R1",
            "latitude": lat,
            "longitude": lon,
        }
        | {
            "timestamp_s": START_EPOCH_SECONDS + 15 * step,
            "broker_time": timestamp_at(0),
        }
        for seq, (trip, step, (lat, lon)) in enumerate(points)
    ]
    folder = tmp_path_factory.mktemp("route")
    write(folder / "vehicle_positions.parquet", records, schemas.VEHICLE_POSITIONS)
    write(folder / "zones.parquet", ZONES, schemas.ZONES)
    return str(folder)


def test_route_shape_is_simplified_typical_path(spark, one_route):
    polyline = sorted(
        collect(
            plans.route_shapes(spark, one_route), "point_no", "latitude", "longitude"
        )
    )
    assert np.allclose(
        polyline,
        [(1, 44.30, -33.60), (2, 44.34, -33.60), (3, 44.34, -33.58)],
        rtol=0,
        atol=1e-9,
    )


def test_anomalous_trips_are_flagged_with_expected_reason(spark, one_route):
    reasons = dict(collect(plans.unusual_trips(spark, one_route), "trip_id", "reason"))
    assert len(reasons) == 16
    assert {trip: reason for trip, reason in reasons.items() if reason} == {
        reason: reason for reason in ("detour", "skipped_zones", "standing")
    }


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_all_trips_are_scored_including_short_trips_and_rare_routes(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    trips = table(
        f"WITH {sql.FIXES_CTE} SELECT DISTINCT trip_id FROM fixes WHERE trip_id <> ''",
        folder,
    )
    scores = plans.unusual_trips(spark, folder).toPandas()
    assert (
        sorted(scores.trip_id) == sorted(trips.trip_id) and scores.score.notna().all()
    )


def test_route_with_only_short_trips_has_shape(spark, tmp_path):
    records = [
        {
            "seq": 3 * trip + step,
            "trip_id": f"t{trip}",
            "route_id": "R1",
            "latitude": 44 + trip / 10 + step / 1_000,
        }
        | {
            "longitude": -33.6,
            "timestamp_s": START_EPOCH_SECONDS + 15 * step,
            "broker_time": timestamp_at(0),
        }
        for trip in range(8)
        for step in range(3)
    ]
    write(tmp_path / "vehicle_positions.parquet", records, schemas.VEHICLE_POSITIONS)
    assert sorted(
        collect(plans.route_shapes(spark, str(tmp_path)), "route_id", "point_no")
    ) == [("R1", 1), ("R1", 2)]
