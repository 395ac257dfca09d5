"""Detect trips that deviate from their route's baseline through detours, skipped zones or excess stationary time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    greatest,
    lit,
)

from fleetzones.analytics.tracks import MAX_GAP_SECONDS, compute_track_steps
from fleetzones.models.trips import (
    CELL_COLUMNS,
    CORRIDOR_CELLS_PER_DEGREE,
    label_trips,
    with_grid_cell,
)
from fleetzones.operators.lookup import fits_broadcast, join_lookup
from fleetzones.operators.quantiles import compute_median_and_mad
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.sources.storage import materialize

# Minimum trips for a route to get its own baseline. Other trips are scored against the fleet-wide baseline.
MIN_TRIPS = 5
FLEET_ROUTE_ID = ""

_STATIONARY_SPEED_M_S = 0.5
_RARE_CELL_SHARE = 0.05
_USUAL_ZONE_SHARE = 0.8
_MIN_SPREAD_SECONDS = 30

# Each threshold corresponds to a score of 1. Trips that score 1 or more are flagged as anomalous.
_DETOUR_SHARE_THRESHOLD = 0.2
_SKIPPED_SHARE_THRESHOLD = 0.5
_STATIONARY_SCORE_THRESHOLD = 6


def build_observations(trip_fixes: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return one row per trip and grid cell and one per trip and zone, with fix counts and stationary seconds."""
    is_stationary = f"seconds <= {MAX_GAP_SECONDS} AND distance_m <= {_STATIONARY_SPEED_M_S} * seconds"
    steps = with_grid_cell(
        compute_track_steps(trip_fixes, "trip_id", zones), CORRIDOR_CELLS_PER_DEGREE
    )
    location_stats = (
        steps.selectExpr("*", "explode(array_prepend(zone_ids, NULL)) AS zone_id")
        .groupBy(
            "trip_id",
            "zone_id",
            *[
                F.expr(f"if(zone_id IS NULL, {axis}, NULL) AS {axis}")
                for axis in CELL_COLUMNS
            ],
        )
        .agg(
            count("*").alias("fixes"),
            F.expr(f"sum(if({is_stationary}, bigint(seconds), 0)) AS standing_seconds"),
        )
    )
    return location_stats.join(
        label_trips(trip_fixes, least_fixes=1).select("trip_id", "route_id"), "trip_id"
    )


def fit(observations: DataFrame) -> DataFrame:
    """Fit baselines, keyed by `habits`, for each route with enough trips and for the fleet (`FLEET_ROUTE_ID`).

    `observations` must be materialized. Each output row gives how many of the baseline's `trips` visit a cell or
    zone (`passes`), along with the `median` and `mad` of stationary time per trip.
    """
    exploded = observations.withColumn(
        "habits", explode(array_compact(array("route_id", lit(FLEET_ROUTE_ID))))
    )
    stationary_times = (
        _filter_cell_rows(exploded)
        .groupBy("habits", "trip_id")
        .agg(F.sum("standing_seconds").alias("seconds"))
    )
    stats = compute_median_and_mad(
        stationary_times, ["habits"], "seconds"
    ).withColumnRenamed("total", "trips")
    baselines = materialize(
        stats.where((col("trips") >= MIN_TRIPS) | (col("habits") == FLEET_ROUTE_ID))
    )
    trip_counts = exploded.groupBy("habits", "zone_id", *CELL_COLUMNS).agg(
        count("*").alias("passes")
    )
    return join_lookup(trip_counts, baselines, ["habits"])


def score(model: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each trip's three anomaly metrics, the highest `score`, and its `reason` if that score is at least 1.

    `by_fleet_habits` flags trips scored against the fleet-wide baseline because their route is missing or has too
    few trips.
    """
    # Require more than one trip per cell, because a single one may be the trip that is being scored.
    is_known_cell = f"passes > 1 AND (habits = '{FLEET_ROUTE_ID}' OR passes >= {_RARE_CELL_SHARE} * trips)"
    is_expected_zone = f"zone_id IS NOT NULL AND passes >= {_USUAL_ZONE_SHARE} * trips"
    known_cells = (
        _filter_cell_rows(model)
        .where(is_known_cell)
        .select("habits", *CELL_COLUMNS, "passes")
    )
    baselines = model.groupBy("habits", "median", "mad").agg(
        F.expr(f"count_if({is_expected_zone}) AS usual_zones")
    )
    can_broadcast = fits_broadcast(model)
    routes = baselines.selectExpr("habits AS route_id", "habits")
    observations = join_lookup(
        observations, routes, ["route_id"], "left", can_broadcast
    ).fillna({"habits": FLEET_ROUTE_ID})
    trip_stats = (
        join_lookup(
            _filter_cell_rows(observations),
            known_cells,
            ["habits", *CELL_COLUMNS],
            "left",
            can_broadcast,
        )
        .groupBy("trip_id", "route_id", "habits")
        .agg(
            F.sum("fixes").alias("fixes"),
            F.expr("sum(if(passes IS NULL, fixes, 0)) / sum(fixes) AS detour_share"),
            F.sum("standing_seconds").alias("standing_seconds"),
        )
    )
    visited_zones = join_lookup(
        observations,
        model.where(is_expected_zone),
        ["habits", "zone_id"],
        "left_semi",
        can_broadcast,
    )
    features = join_lookup(
        trip_stats.join(visited_zones.groupBy("trip_id").count(), "trip_id", "left"),
        baselines,
        ["habits"],
        "left",
        can_broadcast,
    ).withColumn("skipped_zones", F.expr("usual_zones - coalesce(count, 0)"))
    spread = f"greatest(mad, {_MIN_SPREAD_SECONDS})"
    score_exprs = {
        "detour": f"detour_share / {_DETOUR_SHARE_THRESHOLD}",
        "skipped_zones": f"skipped_zones / greatest(usual_zones, 1) / {_SKIPPED_SHARE_THRESHOLD}",
        "standing": f"(standing_seconds - median) / {spread} / {_STATIONARY_SCORE_THRESHOLD}",
    }
    top_score = greatest(
        *[
            F.expr(f"struct({expr} AS score, '{reason}' AS reason)")
            for reason, expr in score_exprs.items()
        ]
    )
    return features.withColumn("strongest", top_score).selectExpr(
        "trip_id",
        "route_id",
        "fixes",
        "detour_share",
        "skipped_zones",
        "standing_seconds",
        "median AS usual_standing_seconds",
        f"habits = '{FLEET_ROUTE_ID}' AS by_fleet_habits",
        "strongest.score",
        "if(strongest.score >= 1, strongest.reason, NULL) AS reason",
    )


def _filter_cell_rows(df: DataFrame) -> DataFrame:
    return df.where("zone_id IS NULL")
