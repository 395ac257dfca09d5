"""Forecast a zone's vehicle count in a future window as its median for that hour and day type (weekday or weekend)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, lit

from fleetzones.functions.times import is_weekend, subtract_seconds, utc_hour
from fleetzones.models.contexts import fit_medians, join_level_estimates

_CONTEXT_LEVELS = (
    ("zone_id", "weekend", "hour"),
    ("zone_id", "weekend"),
    ("zone_id",),
    (),
)
_MIN_WINDOWS = 3


def fit(counts: DataFrame) -> DataFrame:
    """Fit the model on one `vehicle_count` per `zone_id` and `window_end`."""
    return fit_medians(
        _with_time_features(counts), _CONTEXT_LEVELS, "vehicle_count", _MIN_WINDOWS
    )


def predict(model: DataFrame, windows: DataFrame) -> DataFrame:
    """Add a `forecast` column to rows with `zone_id` and `window_end`."""
    joined, medians = join_level_estimates(
        _with_time_features(windows), model, _CONTEXT_LEVELS, "median"
    )
    return joined.select(
        *windows.columns, greatest(coalesce(*medians), lit(0.0)).alias("forecast")
    )


def _with_time_features(windows: DataFrame) -> DataFrame:
    window_last_second = subtract_seconds("window_end", 1)
    return windows.withColumns(
        {
            "weekend": is_weekend(window_last_second),
            "hour": utc_hour(window_last_second),
        }
    )
