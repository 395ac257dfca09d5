"""Predict travel time between two zones as the pair's median, scaled by a factor for the hour of departure.

Medians are robust to outliers, such as multi-day transitions during which a bus was parked.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, rint

from fleetzones.analytics.travel import ZONE_PAIR_KEY, departure_time_of_week
from fleetzones.functions.times import is_weekend, utc_hour
from fleetzones.models.contexts import fit_medians, join_level_estimates
from fleetzones.sources.storage import materialize

_ZONE_LEVELS = (("from_zone_id", "to_zone_id"), ("from_zone_id",), ())
_HOUR_LEVELS = (("weekend", "hour"), ())
_MIN_MOVES_PER_HOUR = 10


def examples(transitions: DataFrame) -> DataFrame:
    """Deduplicate transitions and add a `departure_time` with the correct day of week and time of day."""
    deduplicated = transitions.select(
        "transition_time",
        "vehicle_id",
        "route_id",
        *ZONE_PAIR_KEY,
        "travel_time_seconds"
    ).distinct()
    return deduplicated.withColumn("departure_time", departure_time_of_week())


def fit(training_df: DataFrame) -> DataFrame:
    """Fit median travel times in seconds (`part` is `zones`) and hourly scaling percentages (`part` is `hours`)."""
    training_df = _with_time_features(training_df).where("travel_time_seconds >= 0")
    zone_medians = materialize(
        fit_medians(training_df, _ZONE_LEVELS, "travel_time_seconds", least_examples=1)
    )
    baseline_df, (median_seconds,) = join_level_estimates(
        training_df, zone_medians, _ZONE_LEVELS[:1], "typical"
    )
    percent = rint(col("travel_time_seconds") / greatest(median_seconds, lit(1)) * 100)
    hourly_factors = fit_medians(
        baseline_df.withColumn("percent", percent),
        _HOUR_LEVELS,
        "percent",
        _MIN_MOVES_PER_HOUR,
    )
    return zone_medians.withColumn("part", lit("zones")).unionByName(
        hourly_factors.withColumn("part", lit("hours")), allowMissingColumns=True
    )


def predict(model: DataFrame, departures: DataFrame) -> DataFrame:
    """Add `predicted_seconds` to rows with `from_zone_id`, `to_zone_id` and `departure_time`."""
    df, medians = join_level_estimates(
        _with_time_features(departures),
        model.where("part = 'zones'"),
        _ZONE_LEVELS,
        "typical",
    )
    df, percentages = join_level_estimates(
        df, model.where("part = 'hours'"), _HOUR_LEVELS, "percent"
    )
    seconds = coalesce(*medians, lit(0.0)) * coalesce(*percentages, lit(100.0)) / 100
    return df.select(*departures.columns, seconds.alias("predicted_seconds"))


def _with_time_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"weekend": is_weekend("departure_time"), "hour": utc_hour("departure_time")}
    )
