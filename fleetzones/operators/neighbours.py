"""Exact nearest-neighbour search within a radius that avoids all-pairs comparison, even in dense areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lag, lit

from fleetzones.functions.geo import (
    cube_key,
    distance_m,
    to_centre_sql,
    explode_nearby_cubes,
)
from fleetzones.operators.timeline import Timeline
from fleetzones.sources.storage import materialize

# A point is in a dense area if it has this many close neighbours. Its search radius then shrinks by a fixed factor
# per step.
_DENSE_POINT_THRESHOLD = 8
_RADIUS_SHRINK_FACTOR = 4
_MAX_SHRINK_STEPS = 7
# Cells of about 3 cm: the finest grid whose two interleaved coordinates fit in 64 bits.
_Z_ORDER_CELLS_PER_DEGREE = 2**22


def find_nearest_within(
    points: DataFrame, keys: Sequence[str], max_distance_m: float
) -> DataFrame:
    """Find each point's nearest neighbour in the same group within `max_distance_m`.

    Returns `keys`, `id`, `nearest_id` and `nearest_m`, omitting points that have no such neighbour.

    `points` must be materialized and have an `id` that is unique per group. Points with close neighbours use a smaller
    search radius, so few points probe any one cube and the number of candidate pairs stays linear in the input size.
    """
    query_points = materialize(
        _with_search_radius(
            points.select(*keys, "id", "latitude", "longitude"), keys, max_distance_m
        )
    )
    radii = [
        radius for (radius,) in query_points.select("reach_m").distinct().collect()
    ] or [float(max_distance_m)]
    cube_size_sql = "reach_m * 2"
    probes = explode_nearby_cubes(
        query_points, "latitude", "longitude", "reach_m", cube_size_sql, slack_m=1e-4
    )
    targets = (
        points.selectExpr(
            *keys,
            "id AS nearest_id",
            "latitude AS other_latitude",
            "longitude AS other_longitude",
        )
        .withColumn("reach_m", explode(lit(radii)))
        .withColumn(
            "cube", cube_key("other_latitude", "other_longitude", cube_size_sql)
        )
    )
    return (
        probes.join(targets.hint("merge"), [*keys, "reach_m", "cube"])
        .withColumn(
            "nearest_m",
            distance_m("latitude", "longitude", "other_latitude", "other_longitude"),
        )
        .where("id <> nearest_id AND nearest_m <= reach_m")
        .groupBy(*keys, "id")
        .agg(expr("min(struct(nearest_m, nearest_id)) AS nearest"))
        .select(*keys, "id", "nearest.nearest_id", "nearest.nearest_m")
    )


def _with_search_radius(
    points: DataFrame, keys: Sequence[str], max_distance_m: float
) -> DataFrame:
    """Add the search radius `reach_m`: `max_distance_m`, or one of a few fixed fractions of it in dense areas.

    Points adjacent on a Z-order curve are usually close in space, and their distance is an upper bound on the
    nearest-neighbour distance.
    """
    # Parsing binary digits as base 4 inserts a zero between the bits, so that two numbers can be interleaved.
    row_bits, column_bits = (
        f"bigint(conv(bin(floor(({axis} + 180) * {_Z_ORDER_CELLS_PER_DEGREE})), 4, 10))"
        for axis in ("latitude", "longitude")
    )
    z_order_df = points.selectExpr(
        "*",
        f"{row_bits} * 2 + {column_bits} AS curve",
        "struct(latitude AS lat, longitude AS lon) AS spot",
    )
    timeline = Timeline.plan(z_order_df, keys, ["curve", "id"])
    lag_offsets = {
        "behind": 1,
        "ahead": -1,
        "far_behind": _DENSE_POINT_THRESHOLD,
        "far_ahead": -_DENSE_POINT_THRESHOLD,
    }
    lagged_df = timeline.slice(z_order_df).withColumns(
        {
            name: lag("spot", offset).over(timeline.window)
            for name, offset in lag_offsets.items()
        }
    )
    behind_m, ahead_m, far_behind_m, far_ahead_m = map(to_centre_sql, lag_offsets)
    # A single close neighbour does not shrink the radius, because all points are replicated once per distinct radius.
    density_radius = f"coalesce(least({far_behind_m}, {far_ahead_m}) / {_RADIUS_SHRINK_FACTOR}, {max_distance_m})"
    min_radius = (
        f"greatest(least({behind_m}, {ahead_m}) * 1.001, {density_radius}, 1e-9)"
    )
    shrink_steps = f"greatest(0, least({_MAX_SHRINK_STEPS}, floor(log({_RADIUS_SHRINK_FACTOR}, {max_distance_m} / {min_radius}))))"
    return lagged_df.selectExpr(
        *points.columns,
        f"{max_distance_m} / pow({_RADIUS_SHRINK_FACTOR}, {shrink_steps}) AS reach_m",
    )
