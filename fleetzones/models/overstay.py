"""Predict, at entry time, the probability that a visit ends in an overstay alert.

The model holds overstay rates for increasingly specific contexts. Each rate is shrunk towards the broader context's,
so contexts with few visits have little effect, and an unseen zone falls back to the rate for zones of similar size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, floor, lit, struct

from fleetzones.functions.times import is_weekend, subtract_seconds, utc_hour
from fleetzones.models.contexts import (
    get_context_columns,
    explode_context_levels,
    join_level_estimates,
)
from fleetzones.operators.geofence import DwellThresholds
from fleetzones.operators.lookup import join_lookup
from fleetzones.operators.visits import EXIT

_CONTEXT_LEVELS = (
    (),
    ("size_class",),
    ("zone_id",),
    ("zone_id", "weekend", "part_of_day"),
)
# Prior strength: the broader context's rate is weighted as this many visits.
_PRIOR_VISITS = 10
_HOURS_PER_DAY_PART = 3


def examples(
    events: DataFrame, alert_seconds: int = DwellThresholds.alert_seconds
) -> DataFrame:
    """Return the distinct completed visits with an `overstayed` label."""
    exits = events.where((col("event_type") == EXIT) & col("dwell_seconds").isNotNull())
    return exits.select(
        "vehicle_id",
        "route_id",
        "zone_id",
        subtract_seconds("event_time", col("dwell_seconds")).alias("entry_time"),
        col("event_time").alias("exit_time"),
        (col("dwell_seconds") >= alert_seconds).alias("overstayed"),
    ).distinct()


def fit(visits: DataFrame, zones: DataFrame) -> DataFrame:
    counts = struct(
        count_if("overstayed").alias("overstays"), count("*").alias("visits")
    )
    exploded = explode_context_levels(
        _with_features(visits, zones), _CONTEXT_LEVELS, "overstayed"
    )
    return exploded.groupBy(*get_context_columns(_CONTEXT_LEVELS)).agg(
        counts.alias("estimate")
    )


def predict(model: DataFrame, entries: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a `probability` column to rows with `zone_id` and `entry_time`."""
    joined, level_counts = join_level_estimates(
        _with_features(entries, zones), model, _CONTEXT_LEVELS, "tally"
    )
    probability = lit(0.5)
    for counts in level_counts:
        overstays, visits = (
            coalesce(counts[field], lit(0)) for field in ("overstays", "visits")
        )
        probability = (overstays + probability * _PRIOR_VISITS) / (
            visits + _PRIOR_VISITS
        )
    return joined.select(*entries.columns, probability.alias("probability"))


def _with_features(entries: DataFrame, zones: DataFrame) -> DataFrame:
    zone_sizes = zones.selectExpr(
        "zone_id", "try_cast(2 * log2(radius_m) AS INT) AS size_class"
    )
    return join_lookup(entries, zone_sizes, ["zone_id"], "left").withColumns(
        {
            "size_class": coalesce("size_class", lit(0)),
            "weekend": is_weekend("entry_time"),
            "part_of_day": floor(utc_hour("entry_time") / _HOURS_PER_DAY_PART),
        }
    )
