"""Trip features shared by the route models: route labels and visited grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fleetzones.functions.geo import MAP_CELLS_PER_DEGREE, map_cell

CELL_COLUMNS = ["cell_lat", "cell_lon"]
MIN_FIXES = 20
# Cells of about 400 m exceed the distance between consecutive fixes, so a trip has a fix in every cell it crosses.
CORRIDOR_CELLS_PER_DEGREE = 250


def label_trips(trip_fixes: DataFrame, least_fixes: int = MIN_FIXES) -> DataFrame:
    """Label each trip that has at least `least_fixes` fixes with its most frequent non-empty `route_id`, if any.

    `first_heard` is the trip's earliest broker time.
    """
    return (
        trip_fixes.groupBy("trip_id", "route_id")
        .agg(count("*").alias("fixes"), F.min("broker_time").alias("first_heard"))
        .groupBy("trip_id")
        .agg(
            expr(
                "min(if(route_id = '', NULL, struct(-fixes, route_id))).route_id AS route_id"
            ),
            F.sum("fixes").alias("fixes"),
            F.min("first_heard").alias("first_heard"),
        )
        .where(col("fixes") >= least_fixes)
    )


def get_trip_routes(trip_fixes: DataFrame) -> DataFrame:
    """Return the `trip_id` and `route_id` of every trip that has a route, regardless of its number of fixes."""
    return (
        label_trips(trip_fixes, least_fixes=1)
        .where("route_id IS NOT NULL")
        .select("trip_id", "route_id")
    )


def with_grid_cell(
    fixes: DataFrame, cells_per_degree: int = MAP_CELLS_PER_DEGREE
) -> DataFrame:
    return fixes.withColumns(
        dict(
            zip(
                CELL_COLUMNS,
                (
                    map_cell(axis, cells_per_degree)
                    for axis in ("latitude", "longitude")
                ),
            )
        )
    )


def get_trip_cells(
    trip_fixes: DataFrame, cells_per_degree: int = MAP_CELLS_PER_DEGREE
) -> DataFrame:
    """Return the distinct grid cells in which each trip has a fix."""
    return (
        with_grid_cell(trip_fixes, cells_per_degree)
        .select("trip_id", *CELL_COLUMNS)
        .distinct()
    )
