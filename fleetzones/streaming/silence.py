"""Streaming jobs based on reporting gaps: vehicle sessionization and silence detection inside zones."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    lead,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from fleetzones.functions.ids import null_if_empty
from fleetzones.functions.times import seconds_between, period_index
from fleetzones.operators.messages import filter_accepted, parse_pings
from fleetzones.operators.pings import to_pings
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    extend_schema,
    schema,
)
from fleetzones.session import cached, run_concurrently
from fleetzones.sources.day_table import DayTable, TableLayout
from fleetzones.sources.topic import Topic
from fleetzones.streaming.consumer import ConsumerGroup
from fleetzones.streaming.fleet_time import StoredWatermark
from fleetzones.streaming.runner import MicroBatch, StreamSettings, start_stream

SESSIONS = TableLayout(
    name="vehicle_sessions",
    schema=schema(
        vehicle_id=STRING,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        pings=LONG,
        route_ids=STRING_ARRAY,
    ),
    time_column="session_end",
    sort_columns=("vehicle_id", "session_start"),
)

SILENCES = TableLayout(
    name="zone_silences",
    schema=schema(
        vehicle_id=STRING,
        zone_id=STRING,
        last_seen=TIMESTAMP,
        route_id=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    time_column="last_seen",
    sort_columns=("zone_id", "vehicle_id", "last_seen"),
)

# The ordering columns come first, so the maximum of this struct is the latest ping.
_PING = schema(
    event_time=TIMESTAMP,
    partition_no=INT,
    msg_offset=LONG,
    route_id=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
_LAST_SEEN_STATE = extend_schema(_PING, vehicle_id=STRING, warned=BOOLEAN)


@dataclass(frozen=True)
class SilenceSettings:
    """A silence is a reporting gap longer than `gap_seconds`. Pings may be up to `delay_seconds` out of order."""

    gap_seconds: int = 300
    delay_seconds: int = 10


def start_sessions(
    spark: SparkSession,
    topic: Topic,
    settings: StreamSettings,
    silence: SilenceSettings = SilenceSettings(),
) -> list[StreamingQuery]:
    """Sessionize each vehicle's pings and write each session once a silence closes it.

    Only open sessions are kept in state. A late ping is dropped if its session would already have closed.
    """
    table = DayTable(spark, settings.output, SESSIONS).create()
    state_table = settings.state_table(spark, SESSIONS.name, SESSIONS.schema)
    watermark = StoredWatermark(spark, settings, SESSIONS.name)

    def is_expired(time_column: str, as_of: Column) -> Column:
        return (
            seconds_between(time_column, as_of)
            >= silence.gap_seconds + silence.delay_seconds
        ).eqNullSafe(True)

    def process_batch(batch: MicroBatch) -> None:
        pings = to_pings(filter_accepted(batch.rows))
        previous_watermark, current_watermark = watermark.advance(batch, pings)
        on_time_pings = pings.where(~is_expired("event_time", previous_watermark))
        with cached(
            _merge_open_sessions(on_time_pings, batch.state_in(state_table), silence)
        ) as sessions:
            run_concurrently(
                spark,
                [
                    lambda: batch.store(
                        table,
                        sessions.where(is_expired("session_end", current_watermark)),
                    ),
                    lambda: state_table.write(
                        sessions.where(~is_expired("session_end", current_watermark)),
                        batch.number,
                    ),
                ],
            )

    return [ConsumerGroup(spark, topic, settings, SESSIONS.name).start(process_batch)]


def start_silence_detection(
    spark: SparkSession,
    topic: Topic,
    zones: ZoneIndex,
    settings: StreamSettings,
    silence: SilenceSettings = SilenceSettings(),
) -> list[StreamingQuery]:
    """Emit one warning for each in-zone ping that is followed by a silence.

    A silence is detected when the vehicle reports again, or when fleet-wide event time passes the gap plus the allowed
    delay. The state holds each vehicle's latest ping; older pings that arrive in a later batch are dropped.
    """
    table = DayTable(spark, settings.output, SILENCES).create()
    state_table = settings.state_table(spark, SILENCES.name, _LAST_SEEN_STATE)
    zones = zones.stored()

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            _get_silence_candidates(
                parse_pings(batch.rows), batch.state_in(state_table), silence
            )
        ) as candidates:
            max_event_time = candidates.agg(F.max("event_time")).scalar()
            is_silent = coalesce(
                seconds_between("event_time", "next_time") > silence.gap_seconds,
                seconds_between("event_time", max_event_time)
                > silence.gap_seconds + silence.delay_seconds,
            )
            warnings = zones.join(
                candidates.where(is_silent & ~col("warned"))
            ).withColumnRenamed("event_time", "last_seen")
            latest_pings = candidates.where("next_time IS NULL").withColumn(
                "warned", is_silent
            )
            run_concurrently(
                spark,
                [
                    lambda: batch.store(table, warnings.select(*SILENCES.schema.names)),
                    lambda: state_table.write(latest_pings, batch.number),
                ],
            )

    messages = ConsumerGroup(spark, topic, settings, SILENCES.name).stream()
    return [start_stream(SILENCES.name, messages, process_batch, settings)]


def _merge_open_sessions(
    pings: DataFrame, open_sessions: DataFrame, silence: SilenceSettings
) -> DataFrame:
    """Merge new pings with the open sessions, starting a new session after each silence.

    A period of `gap_seconds` cannot contain a silence, so pings are pre-aggregated to one row per vehicle and period.
    """
    partial_sessions = pings.groupBy(
        "vehicle_id", period_index("event_time", silence.gap_seconds)
    ).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        count("*").alias("pings"),
        collect_set(null_if_empty("route_id")).alias("route_ids"),
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.select(*SESSIONS.schema.names)
        .union(open_sessions)
        .withColumn(
            "after_silence",
            seconds_between(previous_end, "session_start") > silence.gap_seconds,
        )
        .withColumn("session_no", count_if("after_silence").over(vehicle_window))
        .groupBy("vehicle_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("pings").alias("pings"),
            sort_array(array_distinct(flatten(collect_set("route_ids")))).alias(
                "route_ids"
            ),
        )
        .drop("session_no")
    )


def _get_silence_candidates(
    pings: DataFrame, state: DataFrame, silence: SilenceSettings
) -> DataFrame:
    """Return the pings that could start a silence, each with the vehicle's `next_time` and a `warned` flag.

    A period of `gap_seconds` cannot contain a silence, so only the last ping of each period can start one. This leaves
    one row per vehicle and period, even when a shared vehicle ID is a hot key.
    """
    last_ping_per_period = (
        pings.groupBy("vehicle_id", period_index("event_time", silence.gap_seconds))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max(struct(*_PING.names)).alias("ping"),
        )
        .select("vehicle_id", "first_time", "ping.*")
    )
    state_pings = state.selectExpr(
        "*", "event_time AS first_time", "event_time AS held_time"
    )
    vehicle_window = Window.partitionBy("vehicle_id")
    return (
        last_ping_per_period.unionByName(state_pings, allowMissingColumns=True)
        .withColumns(
            {
                "next_time": lead("first_time").over(
                    vehicle_window.orderBy("event_time", "partition_no", "msg_offset")
                ),
                "held_time": F.max("held_time").over(vehicle_window),
                "warned": F.max("warned").over(vehicle_window),
            }
        )
        .where("held_time IS NULL OR event_time >= held_time")
        .withColumn("warned", expr("event_time <=> held_time AND warned"))
    )
