"""Trends and peaks in the stored density. Input is first deduplicated to one row per zone and window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    session_window,
    timestamp_seconds,
    try_multiply,
    unix_micros,
)

from fleetzones.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    WINDOW_SECONDS,
    period_index,
    utc_day,
    utc_hour,
)
from fleetzones.operators.density import get_max_vehicle_counts
from fleetzones.operators.quantiles import median, compute_value_counts
from fleetzones.session import get_shuffle_partitions

_WINDOWS_PER_DAY = DAY // WINDOW_SECONDS
_WINDOWS_PER_HOUR = _WINDOWS_PER_DAY // 24
_WINDOWS_PER_BLOCK = 14 * _WINDOWS_PER_DAY


def build_density_series(density: DataFrame) -> DataFrame:
    """Build a zero-filled time series per zone, with a one-hour rolling mean and the count from a day earlier.

    Each series runs from the zone's first window to its last. It is partitioned into two-week blocks, each with
    a one-day lookback, so that no task holds a zone's whole history.
    """
    aligned = density.where(
        unix_micros("window_end") % (WINDOW_SECONDS * MICROS_PER_SECOND) == 0
    )
    stored_counts = get_max_vehicle_counts(aligned).select(
        "zone_id",
        period_index("window_end", WINDOW_SECONDS).alias("step"),
        col("vehicle_count").alias("stored"),
    )
    time_spine = (
        stored_counts.groupBy("zone_id")
        .agg(F.min("step").alias("first_step"), F.max("step").alias("last_step"))
        .selectExpr(
            "*",
            f"explode(sequence(first_step, last_step, {_WINDOWS_PER_BLOCK})) AS block",
        )
        .repartition(get_shuffle_partitions(density.sparkSession), "zone_id", "block")
        .selectExpr(
            "zone_id",
            "block",
            f"explode(sequence(greatest(first_step, block - {_WINDOWS_PER_DAY}),"
            f" least(last_step, block + {_WINDOWS_PER_BLOCK - 1}))) AS step",
        )
    )
    window_spec = Window.partitionBy("zone_id", "block").orderBy("step")
    return (
        time_spine.join(stored_counts, ["zone_id", "step"], "left")
        .withColumn("vehicle_count", coalesce("stored", lit(0)))
        .withColumns(
            {
                "window_end": timestamp_seconds(col("step") * WINDOW_SECONDS),
                "was_stored": col("stored").isNotNull(),
                "hour_mean": avg("vehicle_count").over(
                    window_spec.rowsBetween(1 - _WINDOWS_PER_HOUR, 0)
                ),
                "day_before": lag("vehicle_count", _WINDOWS_PER_DAY).over(window_spec),
            }
        )
        .where("step >= block")
        .select(
            "zone_id",
            "window_end",
            "vehicle_count",
            "was_stored",
            "hour_mean",
            "day_before",
        )
    )


def detect_density_spikes(
    density: DataFrame, min_count: int = 5, median_multiplier: int = 2
) -> DataFrame:
    """Find runs of windows with at least `median_multiplier` times the zone's median count for that hour of day."""
    group_cols = ["zone_id", "hour_of_day"]
    counts = get_max_vehicle_counts(density).withColumn(
        "hour_of_day", utc_hour("window_end")
    )
    baseline = (
        compute_value_counts(counts, group_cols, "vehicle_count")
        .groupBy(*group_cols)
        .agg(median("vehicle_count").alias("usual"))
    )
    return (
        counts.where(col("vehicle_count") >= min_count)
        .join(baseline, group_cols)
        .where(col("vehicle_count") >= try_multiply("usual", lit(median_multiplier)))
        .groupBy("zone_id", session_window("window_end", f"{WINDOW_SECONDS} seconds"))
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("windows"),
            F.max("vehicle_count").alias("peak_count"),
        )
        .drop("session_window")
    )


def rank_busiest_zones(density: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` zones by vehicle count summed over windows, with their peak and route count."""
    service_day = utc_day("window_end").alias("service_day")
    window_spec = Window.partitionBy("service_day").orderBy(
        desc("vehicle_windows"), "zone_id"
    )
    top_zones = (
        get_max_vehicle_counts(density)
        .groupBy(service_day, "zone_id")
        .agg(
            F.sum("vehicle_count").alias("vehicle_windows"),
            F.max("vehicle_count").alias("peak_count"),
            expr(
                "max_by(window_end, struct(vehicle_count, -unix_micros(window_end))) AS peak_window_end"
            ),
        )
        .withColumn("place", row_number().over(window_spec))
        .where(col("place") <= top_n)
    )
    route_counts = (
        density.select(service_day, "zone_id", explode("route_ids").alias("route_id"))
        .where("route_id <> ''")
        .groupBy("service_day", "zone_id")
        .agg(count_distinct("route_id").alias("routes"))
    )
    return top_zones.join(route_counts, ["service_day", "zone_id"], "left").selectExpr(
        "service_day",
        "place",
        "zone_id",
        "vehicle_windows",
        "peak_count",
        "peak_window_end",
        "coalesce(routes, 0) AS route_count",
    )
