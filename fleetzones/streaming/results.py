"""Streaming jobs that consume the geofencing job's output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from fleetzones.functions.times import (
    DAY,
    HOUR,
    subtract_seconds,
    utc_day,
    floor_seconds_between,
)
from fleetzones.operators.geofence import ALERT
from fleetzones.operators.visits import EXIT
from fleetzones.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema
from fleetzones.session import cached
from fleetzones.sources.day_table import DayTable, TableLayout
from fleetzones.streaming.runner import MicroBatch, StreamSettings, start_stream

RESOLVED_ALERTS = TableLayout(
    name="resolved_alerts",
    schema=schema(
        vehicle_id=STRING,
        zone_id=STRING,
        entry_time=TIMESTAMP,
        alert_time=TIMESTAMP,
        exit_time=TIMESTAMP,
        open_seconds=LONG,
    ),
    time_column="exit_time",
    sort_columns=("zone_id", "vehicle_id", "exit_time"),
)

DAILY_MOVES = TableLayout(
    name="daily_moves",
    schema=schema(
        service_day=DATE,
        from_zone_id=STRING,
        to_zone_id=STRING,
        cnt=LONG,
        total_seconds=LONG,
        avg_time=DOUBLE,
        last_time=TIMESTAMP,
    ),
    time_column="last_time",
    sort_columns=("from_zone_id", "to_zone_id"),
)

_ALERTS_AND_EXITS = TableLayout(
    name="alerts_and_exits",
    schema=schema(
        vehicle_id=STRING,
        zone_id=STRING,
        entry_second=LONG,
        event_type=STRING,
        event_time=TIMESTAMP,
        batch=LONG,
    ),
    time_column="event_time",
    sort_columns=("zone_id", "vehicle_id", "entry_second"),
)

_VISIT_KEY = ["vehicle_id", "zone_id", "entry_second"]
_EVENT_KEY = [*_VISIT_KEY, "event_type", "event_time"]
_MOVE_KEY = ["service_day", "from_zone_id", "to_zone_id"]


def start_alert_resolution(
    events: DataFrame, settings: StreamSettings, max_open_hours: int = 4
) -> list[StreamingQuery]:
    """Join each ALERT in a stream of events to its visit's EXIT, regardless of arrival order or lateness.

    Both event types are buffered in a day-partitioned table. Each batch reads only the partitions within
    `max_open_hours` of its own events.
    """
    spark = events.sparkSession
    table = DayTable(spark, settings.output, RESOLVED_ALERTS).create()
    state_table = DayTable(
        spark, settings.checkpoint_of(RESOLVED_ALERTS.name), _ALERTS_AND_EXITS
    ).create()
    state_table.finish_interrupted()
    max_open_seconds = max_open_hours * HOUR
    lookup_times = array(
        *[
            subtract_seconds("event_time", shift)
            for shift in (
                *range(-max_open_seconds, max_open_seconds, DAY),
                max_open_seconds,
            )
        ]
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows.distinct()) as batch_events:
            lookup_days = state_table.days_of(
                batch_events.select(explode(lookup_times).alias("event_time"))
            )
            previous_events = (
                state_table.read(lookup_days)
                .where(col("batch") < batch.number)
                .drop("day_key")
            )
            new_events = batch_events.join(
                previous_events, _EVENT_KEY, "left_anti"
            ).withColumn("batch", lit(batch.number))
            resolved_alerts = _match_alerts_to_exits(
                batch.number, new_events.unionByName(previous_events), max_open_hours
            )
            batch.store(table, resolved_alerts)
            batch.remember(state_table, new_events)

    alerts_and_exits = events.where(
        col("event_type").isin(ALERT, EXIT) & col("dwell_seconds").isNotNull()
    )
    keyed_events = alerts_and_exits.withColumn(
        "entry_second", expr("unix_seconds(event_time) - dwell_seconds")
    ).select(*_EVENT_KEY)
    return [start_stream(RESOLVED_ALERTS.name, keyed_events, process_batch, settings)]


def start_daily_moves(
    transitions: DataFrame, settings: StreamSettings
) -> list[StreamingQuery]:
    """Maintain a daily origin-destination summary of a stream of transitions, however late they arrive.

    Spark's state store holds the totals and each batch upserts the changed ones, so a replay cannot double-count.
    """
    table = DayTable(transitions.sparkSession, settings.output, DAILY_MOVES).create()
    totals = (
        transitions.withColumn("service_day", utc_day("transition_time"))
        .groupBy(*_MOVE_KEY)
        .agg(
            count("*").alias("cnt"),
            F.sum("travel_time_seconds").alias("total_seconds"),
            F.max("transition_time").alias("last_time"),
        )
        .withColumn("avg_time", col("total_seconds") / col("cnt"))
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as updated_totals:
            table.upsert(updated_totals, _MOVE_KEY)

    return [start_stream(DAILY_MOVES.name, totals, process_batch, settings, "update")]


def _match_alerts_to_exits(
    batch_number: int, events: DataFrame, max_open_hours: int
) -> DataFrame:
    def select_events(event_type: str, prefix: str) -> DataFrame:
        filtered = events.where(col("event_type") == event_type)
        return filtered.selectExpr(
            *_VISIT_KEY, f"event_time AS {prefix}_time", f"batch AS {prefix}_batch"
        )

    return (
        select_events(ALERT, "alert")
        .join(select_events(EXIT, "exit"), _VISIT_KEY)
        .where(greatest("alert_batch", "exit_batch") == batch_number)
        .where(
            f"exit_time >= alert_time AND exit_time <= alert_time + INTERVAL {max_open_hours:d} HOURS"
        )
        .withColumn("entry_time", timestamp_seconds("entry_second"))
        .withColumn("open_seconds", floor_seconds_between("alert_time", "exit_time"))
        .select(*RESOLVED_ALERTS.schema.names)
    )
