"""Predict the next zone a bus enters, using a Markov chain over its route, current zone and previous zone.

The previous zone indicates the direction of travel along the route.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from fleetzones.models.contexts import (
    get_context_columns,
    explode_context_levels,
    join_level_estimates,
)
from fleetzones.operators.timeline import Timeline

_CONTEXT_LEVELS = (
    ("from_zone_id", "route_id", "came_from"),
    ("from_zone_id", "route_id"),
    ("from_zone_id", "came_from"),
    ("from_zone_id",),
    (),
)


def build_examples(transitions: DataFrame) -> DataFrame:
    """Deduplicate transitions and add `came_from`.

    `came_from` is the origin zone of the vehicle's latest strictly earlier transition, or empty if there is none.
    """
    key_cols = ["vehicle_id", "transition_time"]
    df = transitions.select(
        "transition_time", "vehicle_id", "route_id", "from_zone_id", "to_zone_id"
    )
    origins = df.groupBy(*key_cols).agg(F.min("from_zone_id").alias("origin"))
    history = Timeline.plan(df, ["vehicle_id"], ["transition_time"]).with_previous(
        origins, came_from="origin"
    )
    return (
        df.distinct()
        .join(history, key_cols)
        .selectExpr(*df.columns, "coalesce(came_from, '') AS came_from")
    )


def fit(examples: DataFrame) -> DataFrame:
    """Return the most frequent destination for each context, breaking ties by the smallest zone id."""
    context_cols = get_context_columns(_CONTEXT_LEVELS)
    counts = (
        explode_context_levels(examples, _CONTEXT_LEVELS, "to_zone_id")
        .groupBy(*context_cols, "to_zone_id")
        .count()
    )
    return counts.groupBy(*context_cols).agg(
        expr("min(struct(-count, to_zone_id)).to_zone_id AS estimate")
    )


def predict(model: DataFrame, departures: DataFrame) -> DataFrame:
    """Add a `predicted_zone_id` column to rows with `from_zone_id`, `route_id` and `came_from`."""
    joined, destinations = join_level_estimates(
        departures, model, _CONTEXT_LEVELS, "destination"
    )
    return joined.select(
        *departures.columns, coalesce(*destinations).alias("predicted_zone_id")
    )
