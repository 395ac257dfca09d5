"""Data quality checks on the result tables: internal, cross-table and zone catalog consistency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    try_subtract,
    unix_micros,
    unix_seconds,
    when,
)

from fleetzones import schemas
from fleetzones.functions.times import (
    MICROS_PER_SECOND,
    WINDOW_SECONDS,
    micros_of_second,
    period_index,
)
from fleetzones.operators.geofence import ALERT, DWELL, EVENT_TYPES
from fleetzones.operators.timeline import Timeline, last_non_null_before, scan
from fleetzones.operators.visits import ENTER, EXIT
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.sources.storage import materialize


def find_event_sequence_errors(events: DataFrame) -> DataFrame:
    """Find events that are invalid given the preceding ones, which indicates lost inserts or state lost on restart.

    `problem` is `double_enter` or `double_alert` within an open visit, or `no_enter` outside one.
    """
    event_type = col("event_type")
    event_cols = ("vehicle_id", "zone_id", "event_time", "event_type")
    type_order = array_position(lit(list(EVENT_TYPES)), event_type)
    known_events = events.where(event_type.isin(*EVENT_TYPES)).select(
        *event_cols, type_order.alias("step")
    )
    timeline = Timeline.plan(
        known_events, ["vehicle_id", "zone_id"], ["event_time", "step"]
    )
    with_state = timeline.scan(
        timeline.slice(known_events.distinct()),
        is_open=last_non_null_before(
            when(event_type.isin(ENTER, EXIT), event_type == ENTER)
        ),
        has_alerted=last_non_null_before(
            when(event_type != DWELL, event_type == ALERT)
        ),
    )
    is_open = coalesce("is_open", lit(False))
    error_type = (
        when(event_type == ENTER, when(is_open, "double_enter"))
        .when(~is_open, "no_enter")
        .when((event_type == ALERT) & col("has_alerted"), "double_alert")
    )
    return with_state.select(*event_cols, error_type.alias("problem")).where(
        "problem IS NOT NULL"
    )


def find_orphan_transitions(transitions: DataFrame, events: DataFrame) -> DataFrame:
    """Find distinct transitions that lack a matching EXIT or ENTER event; `has_exit` and `has_enter` show which."""
    transition_cols = (
        "vehicle_id",
        "transition_time",
        "from_zone_id",
        "to_zone_id",
        "travel_time_seconds",
    )
    deduplicated = transitions.select(*transition_cols).distinct()
    entries = events.where(col("event_type") == ENTER).selectExpr(
        "vehicle_id",
        "zone_id AS to_zone_id",
        "event_time AS transition_time",
        "true AS entered",
    )
    # Travel times are floored, so the exit falls in (departure - 1s, departure] for the nominal departure: either
    # in the same epoch second at an equal or smaller microsecond offset, or in the previous second at a larger one.
    offset_micros = micros_of_second("transition_time")
    has_exit = (col("earliest") <= offset_micros) | (
        col("latest_before") > offset_micros
    )
    return (
        deduplicated.join(
            entries.distinct(), ["vehicle_id", "to_zone_id", "transition_time"], "left"
        )
        .withColumn(
            "second",
            try_subtract(unix_seconds("transition_time"), "travel_time_seconds"),
        )
        .join(
            _aggregate_exits_by_second(events),
            ["vehicle_id", "from_zone_id", "second"],
            "left",
        )
        .select(
            *transition_cols,
            has_exit.eqNullSafe(True).alias("has_exit"),
            col("entered").isNotNull().alias("has_enter"),
        )
        .where("NOT (has_exit AND has_enter)")
    )


def refresh_zone_names(transitions: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return transitions with the catalog's current zone names; `renamed` flags rows where either name changed."""
    with_stored_names = transitions.selectExpr(
        "*", "from_zone_name AS stored_from", "to_zone_name AS stored_to"
    )
    return zones.with_names(with_stored_names, "from_zone", "to_zone").selectExpr(
        *schemas.ZONE_TRANSITIONS.names,
        "NOT (from_zone_name <=> stored_from AND to_zone_name <=> stored_to) AS renamed",
    )


def detect_job_outages(
    events: DataFrame, transitions: DataFrame, density: DataFrame, min_windows: int = 3
) -> DataFrame:
    """Find gaps where one streaming `job` wrote nothing while the other had output in at least `min_windows` windows.

    `other_windows` counts those windows. A gap is `ongoing` if it extends to the last window with any output.
    """
    density_window_index = (
        ceil(unix_micros("window_end") / (WINDOW_SECONDS * MICROS_PER_SECOND)) - 1
    )
    event_times = events.select("event_time").union(
        transitions.select("transition_time")
    )
    outputs = event_times.select(
        period_index("event_time", WINDOW_SECONDS).alias("window"),
        lit("geofencing").alias("by"),
    )
    outputs = outputs.union(density.select(density_window_index, lit("density")))
    jobs_by_window = outputs.groupBy("window").agg(collect_set("by").alias("by"))
    job_windows = jobs_by_window.selectExpr(
        "*", "explode(array('geofencing', 'density')) AS job"
    )
    job_windows = materialize(
        job_windows.selectExpr(
            "job", "window", "if(array_contains(by, job), window, NULL) AS own"
        )
    )
    return (
        scan(
            job_windows,
            ["job"],
            ["window"],
            own_before=last_non_null_before(col("own")),
        )
        .groupBy("job", "own_before")
        .agg(
            expr(
                f"timestamp_seconds(coalesce(own_before + 1, min(window)) * {WINDOW_SECONDS}) AS gap_start"
            ),
            expr(
                f"timestamp_seconds(coalesce(max(own), max(window) + 1) * {WINDOW_SECONDS}) AS gap_end"
            ),
            expr("count_if(own IS NULL) AS other_windows"),
            expr("max(own) IS NULL AS ongoing"),
        )
        .where(col("other_windows") >= min_windows)
        .drop("own_before")
    )


def _aggregate_exits_by_second(events: DataFrame) -> DataFrame:
    """Return the microsecond offsets of each epoch second's `earliest` exit and the previous second's latest exit."""
    exits = events.where(col("event_type") == EXIT).withColumn(
        "fraction", micros_of_second("event_time")
    )
    return (
        exits.selectExpr(
            "*", "explode(if(fraction = 0, array(0), array(0, 1))) AS shift"
        )
        .groupBy(
            "vehicle_id",
            expr("zone_id AS from_zone_id"),
            expr("unix_seconds(event_time) + shift AS second"),
        )
        .agg(
            expr("min(fraction) FILTER (WHERE shift = 0) AS earliest"),
            expr("max(fraction) FILTER (WHERE shift = 1) AS latest_before"),
        )
    )
