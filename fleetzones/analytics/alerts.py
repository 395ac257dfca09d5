"""Dwell time and overstay alert analytics on the stored zone events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    try_divide,
    when,
)

from fleetzones import schemas
from fleetzones.functions.times import (
    WINDOW_SECONDS,
    subtract_seconds,
    utc_day,
    utc_hour,
    window_end,
)
from fleetzones.operators.density import get_max_vehicle_counts
from fleetzones.operators.geofence import ALERT, DwellThresholds
from fleetzones.operators.lookup import join_lookup
from fleetzones.operators.quantiles import median, quantile, compute_value_counts
from fleetzones.operators.visits import ENTER, EXIT
from fleetzones.sources.storage import materialize


def compute_dwell_time_stats(
    events: DataFrame, overstay_seconds: int = DwellThresholds.alert_seconds
) -> DataFrame:
    """Compute dwell time statistics and overstay counts for completed visits, per zone and hour of day."""
    exits = _deduplicate_events(events, EXIT).where("dwell_seconds IS NOT NULL")
    group_cols = ["zone_id", "hour_of_day"]
    return (
        compute_value_counts(
            exits.withColumn("hour_of_day", utc_hour("event_time")),
            group_cols,
            "dwell_seconds",
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("visits"),
            expr("sum(double(dwell_seconds) * count) / sum(count) AS mean_seconds"),
            median("dwell_seconds").alias("median_seconds"),
            quantile("dwell_seconds", 95).alias("p95_seconds"),
            F.max("dwell_seconds").alias("max_seconds"),
            expr(
                f"sum(if(dwell_seconds >= {overstay_seconds:d}, count, 0)) AS overstays"
            ),
        )
    )


def compute_alert_rollup(events: DataFrame) -> DataFrame:
    """Roll up entry and alert counts by zone, route and day; `depth` is the number of grouping columns in a row."""
    is_alert = col("event_type") == ALERT
    group_cols = ("zone_id", "route_id", "event_day")
    totals = (
        _deduplicate_events(events, ENTER, ALERT)
        .withColumn("event_day", utc_day("event_time"))
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - bit_count(grouping_id())).alias("depth"),
            count_if(~is_alert).alias("entries"),
            count_if(is_alert).alias("alerts"),
            count_distinct(when(is_alert, col("vehicle_id"))).alias("alerted_vehicles"),
        )
    )
    alert_rate = try_divide("alerts", "entries").alias("alert_rate")
    return totals.select(
        "depth", *group_cols, "entries", "alerts", "alerted_vehicles", alert_rate
    )


def enrich_alerts_with_density(events: DataFrame, density: DataFrame) -> DataFrame:
    """Join each alert to its zone's current and previous window vehicle counts and current window alert count."""
    join_keys = ["zone_id", "window_end"]
    alerts = (
        events.where(col("event_type") == ALERT)
        .select("vehicle_id", "zone_id", "event_time")
        .distinct()
        .withColumn("window_end", window_end("event_time"))
    )
    vehicle_counts = get_max_vehicle_counts(density)
    window_stats = (
        alerts.groupBy(*join_keys)
        .agg(count("*").alias("window_alerts"))
        .join(vehicle_counts, join_keys, "left")
        .withColumn("previous_end", subtract_seconds("window_end", WINDOW_SECONDS))
        .join(
            vehicle_counts.toDF("zone_id", "previous_end", "previous_count"),
            ["zone_id", "previous_end"],
            "left",
        )
    )
    enriched = join_lookup(alerts, materialize(window_stats), join_keys)
    return enriched.select(
        *alerts.columns, "vehicle_count", "previous_count", "window_alerts"
    )


def _deduplicate_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return distinct events of the given types, ignoring `processing_time`, which can differ between retries."""
    filtered = events.where(col("event_type").isin(*event_types))
    return (
        filtered.select(*schemas.ZONE_EVENTS.names).drop("processing_time").distinct()
    )
