"""Distinct vehicles and routes per zone and time window, for batch and streaming.

The aggregation has two stages. The first deduplicates to one row per vehicle and one per route in each zone and window,
which spreads a skewed zone across all partitions and is the only state that a stream needs. The second counts those rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bitwise_not,
    collect_list,
    count,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    unix_micros,
)

from fleetzones import schemas
from fleetzones.functions.ids import null_if_empty
from fleetzones.functions.times import WINDOW_SECONDS, window_end
from fleetzones.operators.zone_index import ZoneIndex


def zone_density(
    pings: DataFrame, zones: ZoneIndex, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return a density table row for every zone and tumbling window that contains a ping."""
    members = get_window_members(
        zones.join(pings), window_end("event_time", window_seconds).alias("window_end")
    )
    return count_members(members, zones)


def get_window_members(zone_pings: DataFrame, window: Column) -> DataFrame:
    """Return one row per `vehicle_id` and one per `route_id` in each `window` and zone, with the other ID null."""
    null_id = lit(None).cast("string")
    members = array(
        struct("vehicle_id", null_id.alias("route_id")),
        struct(
            null_id.alias("vehicle_id"), null_if_empty("route_id").alias("route_id")
        ),
    )
    exploded = zone_pings.select("event_time", "zone_id", inline(members))
    return exploded.groupBy(window, "zone_id", "vehicle_id", "route_id").count()


def count_members(members: DataFrame, zones: ZoneIndex) -> DataFrame:
    counts = members.groupBy("window_end", "zone_id").agg(
        count("vehicle_id").alias("vehicle_count"),
        sort_array(collect_list("route_id")).alias("route_ids"),
    )
    return zones.with_names(counts).select(*schemas.ZONE_DENSITY.names)


def get_max_vehicle_counts(density: DataFrame) -> DataFrame:
    """Return the maximum `vehicle_count` per zone and window, since a window may have been written more than once."""
    return density.groupBy("zone_id", "window_end").agg(
        F.max("vehicle_count").alias("vehicle_count")
    )


def deduplicate_density(density: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per `keys`, preferring the latest window, then the highest count, then the first by routes and name."""
    sort_key = struct(
        -unix_micros("window_end"),
        bitwise_not("vehicle_count"),
        array_join("route_ids", ","),
        "zone_name",
    )
    best_row = min_by(struct(*schemas.ZONE_DENSITY.names), sort_key)
    return density.groupBy(*keys).agg(best_row.alias("best")).select("best.*")
