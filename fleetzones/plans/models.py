"""Queries that train, save and apply a model. Forecasting models train on data before `split` and score the rest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetzones.models import (
    crowding,
    next_zone,
    overstay,
    route_lines,
    route_matching,
    travel_time,
    trip_habits,
    zone_profiles,
)
from fleetzones.models.store import save_model
from fleetzones.models.trips import label_trips
from fleetzones.operators.density import get_max_vehicle_counts
from fleetzones.plans.common import create_output_dir, read_trip_fixes, load_zone_index
from fleetzones.sources.inputs import read_input
from fleetzones.sources.storage import materialize

HISTORY_SPLIT = datetime(2025, 3, 9, tzinfo=UTC)
ARCHIVE_SPLIT = datetime(2025, 3, 12, tzinfo=UTC)


def travel_time_model(
    spark: SparkSession, data_dir: str, split: datetime = HISTORY_SPLIT
) -> DataFrame:
    """Predict a vehicle's travel time between two zones as of its departure from the origin zone."""
    examples = travel_time.examples(read_input(spark, data_dir, "transition_history"))
    is_train = col("transition_time") < split
    model = save_model(
        travel_time.fit(examples.where(is_train)),
        create_output_dir(spark, "travel-time-model"),
    )
    return travel_time.predict(model, examples.where(~is_train)).drop("departure_time")


def overstay_model(
    spark: SparkSession, data_dir: str, split: datetime = HISTORY_SPLIT
) -> DataFrame:
    """Predict at zone entry whether a visit will trigger an overstay alert."""
    visits = overstay.examples(read_input(spark, data_dir, "event_history"))
    zones = read_input(spark, data_dir, "zones")
    is_train = col("exit_time") < split
    model = save_model(
        overstay.fit(visits.where(is_train), zones),
        create_output_dir(spark, "overstay-model"),
    )
    return overstay.predict(model, visits.where(~is_train), zones)


def density_forecast(
    spark: SparkSession, data_dir: str, split: datetime = HISTORY_SPLIT
) -> DataFrame:
    """Forecast each zone's vehicle counts from its daily and weekly seasonality."""
    counts = get_max_vehicle_counts(read_input(spark, data_dir, "density_history"))
    is_train = col("window_end") < split
    model = save_model(
        crowding.fit(counts.where(is_train)), create_output_dir(spark, "density-model")
    )
    return crowding.predict(model, counts.where(~is_train))


def next_zone_model(
    spark: SparkSession, data_dir: str, split: datetime = HISTORY_SPLIT
) -> DataFrame:
    """Predict at zone exit which zone a vehicle will enter next."""
    examples = materialize(
        next_zone.build_examples(read_input(spark, data_dir, "transition_history"))
    )
    is_train = col("transition_time") < split
    model = save_model(
        next_zone.fit(examples.where(is_train)),
        create_output_dir(spark, "next-zone-model"),
    )
    return next_zone.predict(model, examples.where(~is_train)).drop("came_from")


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by their daily density profile, for example into commuter, midday and night zones."""
    profiles = materialize(
        zone_profiles.build_profiles(read_input(spark, data_dir, "density_history"))
    )
    model = save_model(
        zone_profiles.fit(profiles), create_output_dir(spark, "zone-profile-model")
    )
    return zone_profiles.predict(model, profiles).drop("profile")


def route_inference(
    spark: SparkSession, data_dir: str, split: datetime = ARCHIVE_SPLIT
) -> DataFrame:
    """Learn routes from GPS tracks, and predict the route of trips that start from `split` onward or have no route id."""
    fixes = read_trip_fixes(spark, data_dir)
    trips = materialize(label_trips(fixes))
    is_train = col("route_id").isNotNull() & (col("first_heard") < split)
    model = save_model(
        route_matching.fit(fixes, trips.where(is_train)),
        create_output_dir(spark, "route-model"),
    )
    return route_matching.predict(
        model, fixes, trips.where(~is_train).select("trip_id", "route_id")
    )


def route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each route's typical polyline from GPS tracks, and return it as numbered points for dashboard maps."""
    return save_model(
        route_lines.fit(read_trip_fixes(spark, data_dir)),
        create_output_dir(spark, "route-lines"),
    )


def unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline per route, and score every trip for detours, skipped zones and abnormal stationary time."""
    observations = materialize(
        trip_habits.build_observations(
            read_trip_fixes(spark, data_dir), load_zone_index(spark, data_dir)
        )
    )
    return trip_habits.score(
        save_model(
            trip_habits.fit(observations), create_output_dir(spark, "trip-habits")
        ),
        observations,
    )
