"""Predict a trip's route from its GPS track alone, by matching it against learned route footprints.

A footprint is a unit vector over grid cells, and routes are ranked by cosine similarity with the trip's cells. Using
the cell as the join key means that a trip is only compared with the routes that it overlaps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from fleetzones.models.trips import CELL_COLUMNS, get_trip_cells
from fleetzones.operators.lookup import join_lookup


def fit(trip_fixes: DataFrame, trips: DataFrame) -> DataFrame:
    """Learn a `weight` per route and grid cell from the labelled `trips` (`trip_id`, `route_id`)."""
    cell_counts = (
        get_trip_cells(trip_fixes)
        .join(trips, "trip_id")
        .groupBy("route_id", *CELL_COLUMNS)
        .count()
    )
    totals = cell_counts.groupBy("route_id").agg(F.sum("count").alias("total"))
    return cell_counts.join(totals, "route_id").selectExpr(
        "route_id", *CELL_COLUMNS, "sqrt(count / total) AS weight", "total"
    )


def predict(model: DataFrame, trip_fixes: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `predicted_route_id` for each `trip_id`. Trips with no matching cells fall back to the busiest route."""
    # Integer sums do not depend on the order of addition, so near ties resolve deterministically.
    matches = (
        join_lookup(
            get_trip_cells(trip_fixes).join(trips, "trip_id", "left_semi"),
            model,
            CELL_COLUMNS,
        )
        .groupBy("trip_id", "route_id")
        .agg(expr("sum(bigint(weight * 1e9)) AS score"))
        .groupBy("trip_id")
        .agg(expr("min(struct(-score, route_id)).route_id AS best_match"))
    )
    busiest_route = model.selectExpr("min(struct(-total, route_id)).route_id").scalar()
    prediction = coalesce("best_match", busiest_route).alias("predicted_route_id")
    return trips.join(matches, "trip_id", "left").select(*trips.columns, prediction)
