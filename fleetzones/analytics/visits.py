"""Zone visit analytics on the archived pings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, expr, lit

from fleetzones.functions.times import (
    HOUR,
    period_start,
    utc_day,
    floor_seconds_between,
)
from fleetzones.operators.pings import TIME_ORDER
from fleetzones.operators.timeline import running_sum, scan, with_previous
from fleetzones.operators.visits import ENTER, EXIT, Passages, find_visits
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.sources.storage import materialize

ALERT_THRESHOLDS = (180, 300, 600, 900, 1800)


def detect_zone_changes(pings: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return, per ping, the zones that the vehicle entered, exited and stayed in since its previous ping."""
    return (
        Passages.of(pings, zones)
        .changes()
        .select("seq", "vehicle_id", "event_time", "entered", "exited", "stayed")
    )


def find_direct_hops(pings: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Find direct zone-to-zone moves between consecutive pings, which do not produce a transition."""
    return (
        Passages.of(pings, zones)
        .changes()
        .withColumn("from_zone_id", explode("exited"))
        .withColumn("to_zone_id", explode("entered"))
        .withColumns(
            {
                "hop_time": col("event_time"),
                "gap_seconds": floor_seconds_between("time_before", "event_time"),
            }
        )
        .select(
            "seq",
            "from_zone_id",
            "to_zone_id",
            "vehicle_id",
            "route_id",
            "hop_time",
            "gap_seconds",
        )
    )


def build_zone_visits(pings: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return one row per vehicle visit to a zone."""
    time_cols = ("entry_time", "last_inside_time", "exit_time", "dwell_seconds")
    return find_visits(pings, zones).select(
        "entry_seq", "zone_id", "vehicle_id", "route_id", *time_cols, "pings"
    )


def stop_visits(pings: DataFrame, stops: ZoneIndex) -> DataFrame:
    """Return one row per stop visit; `announced` is true if the bus reported that `stop_id` during the visit."""
    announced_expr = f"move <> '{EXIT}' AND stop_id <=> zone_id"
    visits = find_visits(
        pings,
        stops,
        greatest={"announced": announced_expr},
        from_entry=(),
        overlapping=True,
    )
    return visits.select(
        "entry_seq",
        "zone_id",
        "vehicle_id",
        "entry_time",
        "dwell_seconds",
        "pings",
        "announced",
    )


def build_debounced_visits(
    pings: DataFrame, zones: ZoneIndex, debounce_seconds: int = 30
) -> DataFrame:
    """Merge visits separated by brief spurious exits; `pieces` is the number of raw visits merged into each row."""
    return find_visits(pings, zones, debounce_seconds).selectExpr(
        "entry_seq",
        "zone_id",
        "vehicle_id",
        "entry_time",
        "exit_time",
        "dwell_seconds",
        "entries AS pieces",
    )


def sweep_alert_thresholds(
    pings: DataFrame, zones: ZoneIndex, thresholds: Sequence[int] = ALERT_THRESHOLDS
) -> DataFrame:
    """Count visits, the alerts they would trigger and those triggered only on exit, per catalog zone and threshold."""
    exploded_thresholds = explode(lit(list(thresholds)))
    reached_inside, reached_by_exit = (
        col(name) >= col("threshold_seconds")
        for name in ("inside_seconds", "dwell_seconds")
    )
    counts = (
        find_visits(pings, zones)
        .select(
            "zone_id",
            "dwell_seconds",
            floor_seconds_between("entry_time", "last_inside_time").alias(
                "inside_seconds"
            ),
        )
        .withColumn("threshold_seconds", exploded_thresholds)
        .groupBy("zone_id", "threshold_seconds")
        .agg(
            count("*").alias("visits"),
            count_if(reached_inside | reached_by_exit).alias("alerts"),
            count_if(~reached_inside & reached_by_exit).alias("alerts_on_exit"),
        )
    )
    zone_thresholds = zones.zones.select(
        "zone_id", exploded_thresholds.alias("threshold_seconds")
    )
    return zone_thresholds.join(
        counts, ["zone_id", "threshold_seconds"], "left"
    ).fillna(0)


def compute_peak_occupancy(pings: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Compute the peak occupancy at entry times and when it first occurred, per zone and hour with an entry.

    Occupancy is a running sum over each zone's arrivals and departures (a sweep line), which avoids a self-join.
    """
    # A vehicle can end one visit and start another at the same timestamp; count at most one arrival and departure.
    endpoints = find_visits(pings, zones).selectExpr(
        "zone_id",
        "vehicle_id",
        "entry_time < last_inside_time AS lasts",
        "stack(2, entry_time, true, last_inside_time, false) AS (instant, is_entry)",
    )
    deltas = (
        endpoints.groupBy("zone_id", "vehicle_id", "instant")
        .agg(
            count_if("is_entry").alias("entries"),
            expr("NOT any(lasts AND NOT is_entry) AS arrives"),
            expr("NOT any(lasts AND is_entry) AS leaves"),
        )
        .groupBy("zone_id", "instant")
        .agg(
            F.sum("entries").alias("entries"),
            count_if("arrives").alias("come"),
            count_if("leaves").alias("go"),
        )
    )
    occupancy = scan(
        materialize(deltas),
        ["zone_id"],
        ["instant"],
        staying=running_sum(col("come") - col("go")),
    )
    return (
        occupancy.where("entries > 0")
        .groupBy("zone_id", period_start("instant", HOUR).alias("hour_start"))
        .agg(
            F.sum("entries").alias("entries"),
            expr("max(staying + go) AS peak_vehicles"),
            expr("min_by(instant, struct(-staying - go, instant)) AS peak_time"),
        )
    )


def compute_route_headways(
    pings: DataFrame, zones: ZoneIndex, bunching_threshold_seconds: int = 120
) -> DataFrame:
    """Compute headways between consecutive arrivals and count bunched arrivals, per route, zone and day."""
    group_cols = ["route_id", "zone_id", "service_day"]
    entries = (
        Passages.of(pings, zones).moves().where(f"move = '{ENTER}' AND route_id <> ''")
    )
    arrivals = entries.withColumn("service_day", utc_day("event_time")).select(
        *group_cols, "vehicle_id", *TIME_ORDER
    )
    return (
        with_previous(
            materialize(arrivals),
            group_cols,
            TIME_ORDER,
            time_before="event_time",
            vehicle_before="vehicle_id",
        )
        .where("time_before IS NOT NULL")
        .withColumn("headway", floor_seconds_between("time_before", "event_time"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("headways"),
            avg("headway").alias("mean_seconds"),
            F.max("headway").alias("max_seconds"),
            expr(
                f"count_if(headway <= {bunching_threshold_seconds:d} AND vehicle_id <> vehicle_before) AS bunched"
            ),
        )
    )
