"""Representative polyline for each route, for display on maps.

Averaging tracks would cut corners and mix the two directions of travel. Instead, the polyline is the actual track
of the route's most representative trip, filtered to the route's corridor and simplified for rendering.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, lit, struct

from fleetzones.analytics.tracks import MAX_SPEED_M_S
from fleetzones.functions.geo import distance_m
from fleetzones.functions.times import seconds_between
from fleetzones.models.trips import (
    CELL_COLUMNS,
    CORRIDOR_CELLS_PER_DEGREE,
    get_trip_routes,
    get_trip_cells,
    with_grid_cell,
)
from fleetzones.operators.lookup import join_lookup
from fleetzones.operators.pings import TIME_ORDER
from fleetzones.operators.polylines import simplify_tracks
from fleetzones.operators.timeline import Timeline, running_sum
from fleetzones.sources.storage import materialize

# A cell belongs to a route's corridor if its trip count is at least this fraction of the route's busiest cell's.
_MIN_CORRIDOR_SHARE = 0.2


def fit(trip_fixes: DataFrame, tolerance_m: float = 25) -> DataFrame:
    """Return each route's polyline points, numbered by `point_no`, with its trip count (`trips`) and source `trip_id`."""
    trip_cells = materialize(
        get_trip_cells(trip_fixes, CORRIDOR_CELLS_PER_DEGREE).join(
            get_trip_routes(trip_fixes), "trip_id"
        )
    )
    trip_counts = trip_cells.groupBy("route_id").agg(
        count_distinct("trip_id").alias("trips")
    )
    cell_counts = trip_cells.groupBy("route_id", *CELL_COLUMNS).count()
    thresholds = cell_counts.groupBy("route_id").agg(
        expr(f"{_MIN_CORRIDOR_SHARE} * max(count) AS least_usual")
    )
    cell_stats = materialize(
        cell_counts.join(trip_counts, "route_id").join(thresholds, "route_id")
    )

    # Frequent cells raise a trip's score and rare cells lower it, which favours complete trips without detours.
    best_trips = (
        join_lookup(trip_cells, cell_stats, ["route_id", *CELL_COLUMNS])
        .groupBy("route_id", "trip_id")
        .agg(
            expr("sum(count - least_usual) AS fit"),
            expr("every(count < least_usual) AS is_astray"),
        )
        .groupBy("route_id")
        .agg(expr("min(struct(is_astray, -fit, trip_id)).trip_id AS trip_id"))
    )
    corridor_cells = cell_stats.where("count >= least_usual").join(
        best_trips, "route_id"
    )
    fixes_with_cells = with_grid_cell(
        trip_fixes.drop("route_id"), CORRIDOR_CELLS_PER_DEGREE
    )
    corridor_fixes = join_lookup(
        fixes_with_cells, materialize(corridor_cells), ["trip_id", *CELL_COLUMNS]
    )
    track = materialize(
        corridor_fixes.select(
            "route_id", "trips", "trip_id", *TIME_ORDER, "latitude", "longitude"
        )
    )

    timeline = Timeline.plan(track, ["route_id"], TIME_ORDER)
    polyline = simplify_tracks(_drop_gps_jumps(track, timeline), timeline, tolerance_m)
    numbered_points = timeline.scan(
        timeline.slice(polyline), point_no=running_sum(lit(1))
    )
    return numbered_points.select(
        "route_id", "point_no", "latitude", "longitude", "trips", "trip_id"
    )


def _drop_gps_jumps(track: DataFrame, timeline: Timeline) -> DataFrame:
    """Drop fixes that imply an impossible speed. The corridor filter misses these on routes with few trips."""
    steps = timeline.with_previous(
        track, before=struct("event_time", "latitude", "longitude")
    )
    step_distance_m = distance_m(
        "before.latitude", "before.longitude", "latitude", "longitude"
    )
    is_jump = step_distance_m > MAX_SPEED_M_S * seconds_between(
        "before.event_time", "event_time"
    )
    return steps.where(~is_jump.eqNullSafe(True)).select(*track.columns)
