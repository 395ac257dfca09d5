"""Standard reports on the events, density and transitions tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, avg, col, count, desc

from fleetzones import schemas
from fleetzones.functions.times import floor_seconds_between
from fleetzones.operators.density import deduplicate_density
from fleetzones.operators.geofence import ALERT
from fleetzones.operators.visits import EXIT


def vehicle_history(events: DataFrame, vehicle_id: str | Column) -> DataFrame:
    """Return one vehicle's events ordered by event time."""
    vehicle_events = events.where(col("vehicle_id") == vehicle_id)
    return vehicle_events.select(
        "event_time", "vehicle_id", "zone_name", "event_type", "dwell_seconds"
    ).orderBy("event_time")


def get_last_exit_history(events: DataFrame) -> DataFrame:
    """Return the history of the vehicle that most recently exited a zone, breaking ties by smallest vehicle id."""
    last_exit = (
        events.where(col("event_type") == EXIT)
        .orderBy(desc("event_time"), "vehicle_id")
        .limit(1)
    )
    return vehicle_history(events, last_exit.select("vehicle_id").scalar())


def latest_alerts(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest overstay alerts. All columns are used as tiebreakers, so the result is deterministic."""
    tiebreaker_cols = (
        "processing_time",
        "route_id",
        "zone_name",
        "latitude",
        "longitude",
        "dwell_seconds",
    )
    alerts = events.where(col("event_type") == ALERT).select(*schemas.ZONE_EVENTS.names)
    return alerts.orderBy(
        desc("event_time"), "vehicle_id", "zone_id", *tiebreaker_cols
    ).limit(limit)


def get_latest_density(density: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest density rows across all zones."""
    order_cols = (
        desc("window_end"),
        "zone_id",
        desc("vehicle_count"),
        array_join("route_ids", ","),
        "zone_name",
    )
    return density.select(*schemas.ZONE_DENSITY.names).orderBy(*order_cols).limit(limit)


def get_latest_density_per_zone(density: DataFrame) -> DataFrame:
    """Return each zone's latest row, with `age_seconds` relative to the latest window in the table."""
    max_window_end = density.agg(F.max("window_end")).scalar()
    return deduplicate_density(density, "zone_id").withColumn(
        "age_seconds", floor_seconds_between("window_end", max_window_end)
    )


def compute_transition_stats(transitions: DataFrame) -> DataFrame:
    """Compute the transition count and mean travel time per pair of stored zone names, most frequent first."""
    return (
        transitions.groupBy("from_zone_name", "to_zone_name")
        .agg(count("*").alias("cnt"), avg("travel_time_seconds").alias("avg_time"))
        .orderBy(desc("cnt"))
    )
