"""Clean position records into pings and fixes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, timestamp_seconds, when

from fleetzones.functions.geo import is_valid_fix
from fleetzones.functions.ids import empty_if_null, vehicle_or_unknown

MAX_CLOCK_SECONDS = 4_294_967_295

# Sort keys for a vehicle's archived pings: by event time or by arrival order.
TIME_ORDER = ("event_time", "seq")
ARRIVAL_ORDER = ("seq",)


def vehicle_clock_seconds() -> Column:
    """Return the vehicle-reported timestamp, or null if it is missing, zero or too large to be epoch seconds."""
    return when(col("timestamp_s").between(1, MAX_CLOCK_SECONDS), col("timestamp_s"))


def is_before(end: datetime) -> Column:
    """Return a predicate for records whose event time is before `end`, which must be a whole second.

    It compares the raw columns so that it can be pushed down and evaluated against Parquet statistics.
    """
    timestamp_s = col("timestamp_s")
    has_valid_timestamp = (
        timestamp_s.isNotNull()
        & (timestamp_s >= 1)
        & (timestamp_s <= MAX_CLOCK_SECONDS)
    )
    return (has_valid_timestamp & (timestamp_s < int(end.timestamp()))) | (
        ~has_valid_timestamp & (col("broker_time") < end)
    )


def to_pings(positions: DataFrame) -> DataFrame:
    """Keep records that have both coordinates, fill missing ids with defaults and add `event_time`.

    The event time is the vehicle's timestamp if valid, otherwise the broker's. Coordinate ranges are not validated.
    """
    located_df = positions.where(
        col("latitude").isNotNull() & col("longitude").isNotNull()
    )
    return located_df.withColumns(
        {
            "vehicle_id": vehicle_or_unknown(),
            "route_id": empty_if_null("route_id"),
            "event_time": coalesce(
                timestamp_seconds(vehicle_clock_seconds()), "broker_time"
            ),
        }
    )


def to_fixes(positions: DataFrame) -> DataFrame:
    """Return the pings that have valid coordinates."""
    return to_pings(positions.where(is_valid_fix()))


def to_trip_fixes(positions: DataFrame) -> DataFrame:
    """Return the fixes that have a non-empty `trip_id`."""
    return to_fixes(positions.where(col("trip_id") != ""))
