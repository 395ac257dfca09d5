"""Vehicle and trip track analytics: distance, speed, GPS jumps, stalls and bus bunching."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    size,
    struct,
    timestamp_micros,
    unix_micros,
)

from fleetzones.functions.geo import EARTH_RADIUS_M, distance_m
from fleetzones.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    seconds_between,
    period_start,
    utc_hour,
)
from fleetzones.operators.anchors import AnchorRule, with_anchors
from fleetzones.operators.neighbours import find_nearest_within
from fleetzones.operators.pings import TIME_ORDER
from fleetzones.operators.polylines import simplify_tracks
from fleetzones.operators.timeline import Timeline
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.session import register_pickle_by_value
from fleetzones.sources.storage import materialize

register_pickle_by_value(__name__)

MAX_SPEED_M_S = 40
MAX_GAP_SECONDS = 300

_IS_PLAUSIBLE_STEP = f"seconds > 0 AND distance_m <= {MAX_SPEED_M_S} * seconds"


def compute_track_steps(
    fixes: DataFrame, partition_col: str, zones: ZoneIndex
) -> DataFrame:
    """Add each fix's `zone_ids` and its distance and elapsed time from the previous fix within `partition_col`.

    `previous_seq`, `zones_before`, `distance_m` and `seconds` are null for a track's first fix.
    """
    lagged = Timeline.plan(fixes, [partition_col], TIME_ORDER).with_previous(
        zones.tag(fixes),
        previous_seq="seq",
        zones_before="zone_ids",
        time_before="event_time",
        latitude_before="latitude",
        longitude_before="longitude",
    )
    return lagged.withColumns(
        {
            "distance_m": distance_m(
                "latitude_before", "longitude_before", "latitude", "longitude"
            ),
            "seconds": seconds_between("time_before", "event_time"),
        }
    )


def summarize_trips(trip_fixes: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return each trip's first vehicle and route, start and end times, distance, and zones in order of first entry."""
    # Each fix yields one row with a null zone_id, which feeds the trip totals, and one row per zone entered.
    exploded = compute_track_steps(trip_fixes, "trip_id", zones).selectExpr(
        "*",
        "explode(array_prepend(array_except(zone_ids, coalesce(zones_before, array())), NULL)) AS zone_id",
    )
    per_zone = exploded.groupBy("trip_id", "zone_id").agg(
        F.min(struct(*TIME_ORDER, "vehicle_id", "route_id")).alias("first_fix"),
        F.max("event_time").alias("end_time"),
        count_if(col("zone_id").isNull()).alias("fixes"),
        expr(
            f"sum(if(zone_id IS NULL AND {_IS_PLAUSIBLE_STEP}, distance_m, 0)) AS distance_m"
        ),
    )
    return per_zone.groupBy("trip_id").agg(
        expr("min(first_fix).vehicle_id AS vehicle_id"),
        expr("min(first_fix).route_id AS route_id"),
        expr("min(first_fix).event_time AS start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("fixes").alias("fixes"),
        F.sum("distance_m").alias("distance_m"),
        expr(
            "array_compact(sort_array(collect_list(struct(first_fix, zone_id))).zone_id) AS zone_ids"
        ),
    )


def compute_speed_profile(trip_fixes: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Compute average speed per zone and hour of day, over plausible steps that start and end inside the zone."""
    return (
        compute_track_steps(trip_fixes, "trip_id", zones)
        .where(
            f"size(zone_ids) > 0 AND seconds <= {MAX_GAP_SECONDS} AND {_IS_PLAUSIBLE_STEP}"
        )
        .withColumn("zone_id", explode(array_intersect("zone_ids", "zones_before")))
        .groupBy("zone_id", utc_hour("event_time").alias("hour_of_day"))
        .agg(
            count("*").alias("step_count"),
            *[F.sum(name).alias(name) for name in ("distance_m", "seconds")],
        )
        .withColumn("speed_kmh", 3.6 * col("distance_m") / col("seconds"))
    )


def gps_jumps(
    fixes: DataFrame, zones: ZoneIndex, min_distance_m: float = 200
) -> DataFrame:
    """Find steps that imply an implausible speed, and flag those that would trigger a spurious zone event."""
    return (
        compute_track_steps(fixes, "vehicle_id", zones)
        .where(
            col("distance_m")
            > greatest(lit(min_distance_m), MAX_SPEED_M_S * col("seconds"))
        )
        .withColumn("changes_zones", col("zone_ids") != col("zones_before"))
        .select(
            "seq",
            "previous_seq",
            "vehicle_id",
            "event_time",
            "distance_m",
            "seconds",
            "changes_zones",
        )
    )


def detect_stalls(
    fixes: DataFrame, zones: ZoneIndex, radius_m: float = 50, min_seconds: int = 180
) -> DataFrame:
    """Find periods in which a vehicle keeps reporting from within `radius_m` of the period's first fix."""
    stationary_rule = AnchorRule(
        label="seq",
        columns=("micros", "latitude", "longitude"),
        within_reach=lambda anchor, fix: _haversine_m(anchor, fix) <= radius_m,
        breaks=lambda previous, fix: (
            (fix["micros"] - previous["micros"] > MAX_GAP_SECONDS * MICROS_PER_SECOND)
            # The previous fix is within the anchor's radius, so a step this long must end outside it.
            | (_haversine_m(previous, fix) > 2 * radius_m + 1)
        ),
    )
    track = fixes.select(
        "vehicle_id",
        unix_micros("event_time").alias("micros"),
        "seq",
        "latitude",
        "longitude",
    )
    stalls = (
        with_anchors(
            track,
            Timeline.plan(track, ["vehicle_id"], ["micros", "seq"]),
            stationary_rule,
        )
        .groupBy(col("anchor").alias("anchor_seq"), "vehicle_id")
        .agg(
            timestamp_micros(F.min("micros")).alias("start_time"),
            timestamp_micros(F.max("micros")).alias("end_time"),
            expr("max(latitude) FILTER (WHERE seq = anchor) AS latitude"),
            expr("max(longitude) FILTER (WHERE seq = anchor) AS longitude"),
            count("*").alias("fixes"),
        )
        .where(seconds_between("start_time", "end_time") >= min_seconds)
    )
    return (
        zones.tag(stalls).withColumn("in_zone", size("zone_ids") > 0).drop("zone_ids")
    )


def detect_bunching(fixes: DataFrame, max_distance_m: float = 200) -> DataFrame:
    """Find each bus's nearest neighbour on the same route within `max_distance_m`, per minute."""
    group_cols = ["minute_start", "route_id"]
    position_cols = [*group_cols, "latitude", "longitude"]
    buses = materialize(
        fixes.groupBy(
            period_start("event_time", MINUTE).alias("minute_start"),
            col("vehicle_id").alias("id"),
        )
        .agg(
            F.max(struct(*TIME_ORDER, "route_id", "latitude", "longitude")).alias(
                "last_fix"
            )
        )
        .select(
            "minute_start",
            "id",
            "last_fix.route_id",
            "last_fix.latitude",
            "last_fix.longitude",
        )
        .where("route_id <> ''")
    )
    # Buses with identical coordinates are each other's nearest neighbours, so the search needs only one per position.
    positions = materialize(
        buses.groupBy(*position_cols).agg(
            F.min("id").alias("id"), F.max("id").alias("last_id")
        )
    )
    shared_positions = positions.where("id <> last_id")
    colocated_pairs = buses.join(
        shared_positions.withColumnRenamed("id", "first_id"), position_cols
    ).selectExpr(
        *group_cols,
        "id",
        "if(id = first_id, last_id, first_id) AS nearest_id",
        "0D AS nearest_m",
    )
    nearby_pairs = find_nearest_within(positions, group_cols, max_distance_m).join(
        shared_positions, [*group_cols, "id"], "left_anti"
    )
    return colocated_pairs.unionByName(nearby_pairs).selectExpr(
        "minute_start",
        "id AS vehicle_id",
        "route_id",
        "nearest_id AS nearest_vehicle_id",
        "nearest_m",
    )


def simplified_trips(trip_fixes: DataFrame, tolerance_m: float = 25) -> DataFrame:
    """Simplify each trip's polyline, keeping the fixes needed to draw it within `tolerance_m`."""
    track = trip_fixes.select("seq", "trip_id", "event_time", "latitude", "longitude")
    return simplify_tracks(
        track, Timeline.plan(track, ["trip_id"], TIME_ORDER), tolerance_m
    )


def _haversine_m(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    cos_lat_product = np.cos(np.radians(a["latitude"])) * np.cos(
        np.radians(b["latitude"])
    )
    sin_half_dlat, sin_half_dlon = (
        np.sin(np.radians(b[axis] - a[axis]) / 2) for axis in ("latitude", "longitude")
    )
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(
            np.sqrt(
                np.minimum(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2, 1)
            )
        )
    )
