"""Streaming density: distinct vehicles per zone and event-time window, written once when the window closes.

A window closes when the latest ping, inside a zone or not, is `delay_seconds` past its end. The state holds one row
per window, zone and vehicle or route rather than a set, so a busy zone does not skew a single partition. All rows of a
window are evicted from the state and counted in the same batch.

The density job keeps that state in a table, because the topic is parsed once for both the counts and the quarantine.
Its variants have a single output, and use Spark's watermarks and state store.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, window
from pyspark.sql.streaming import StreamingQuery

from fleetzones.functions.times import (
    MINUTE,
    WINDOW_SECONDS,
    subtract_seconds,
    window_end,
)
from fleetzones.operators.density import count_members, get_window_members
from fleetzones.operators.messages import (
    MESSAGE_ID_COLUMNS,
    filter_accepted,
    parse_pings,
    filter_rejected,
)
from fleetzones.operators.pings import to_pings
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.schemas import LONG, STRING, TIMESTAMP, schema
from fleetzones.session import cached, run_concurrently
from fleetzones.sources.day_table import DayTable, TableLayout
from fleetzones.sources.quarantine import create_rejected_messages_table
from fleetzones.sources.result_tables import ResultTables
from fleetzones.sources.topic import Topic
from fleetzones.streaming.consumer import ConsumerGroup
from fleetzones.streaming.fleet_time import StoredWatermark
from fleetzones.streaming.runner import MicroBatch, StreamSettings, start_stream

JOB_NAME = "density"

ROLLING_DENSITY_LAYOUT = TableLayout(
    name="rolling_density",
    schema=schema(
        window_end=TIMESTAMP, zone_id=STRING, vehicle_count=LONG, route_count=LONG
    ),
    time_column="window_end",
    sort_columns=("zone_id", "window_end"),
)

COUNTED_PINGS_LAYOUT = TableLayout(
    name="counted_pings",
    schema=schema(window_end=TIMESTAMP, zone_id=STRING, vehicle_count=LONG, pings=LONG),
    time_column="window_end",
    sort_columns=("zone_id", "window_end"),
)

_OPEN_WINDOWS_SCHEMA = schema(
    window_end=TIMESTAMP, zone_id=STRING, vehicle_id=STRING, route_id=STRING
)

# To support chained stateful operators, Spark accepts late rows for a closed window for one more micro-batch.
# These queries have a single stateful operator, so they can drop late pings as soon as the window closes.
_IMMEDIATE_WINDOW_CLOSE_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


@dataclass(frozen=True)
class WindowConfig:
    """The window interval and the watermark delay allowed for out-of-order pings."""

    seconds: int = WINDOW_SECONDS
    delay_seconds: int = 10

    def __post_init__(self) -> None:
        if self.seconds < 1 or self.delay_seconds < 0:
            raise ValueError(
                f"windows need a positive length and a delay that is not negative: {self}"
            )


def start_density(
    spark: SparkSession,
    topic: Topic,
    zones: ZoneIndex,
    settings: StreamSettings,
    window_config: WindowConfig = WindowConfig(),
) -> list[StreamingQuery]:
    """Write tumbling-window counts to the density table and quarantine malformed messages."""
    table = ResultTables(spark, settings.output).density.create()
    quarantine_table = create_rejected_messages_table(spark, settings.output, JOB_NAME)
    state_table = settings.state_table(spark, JOB_NAME, _OPEN_WINDOWS_SCHEMA)
    watermark = StoredWatermark(spark, settings, JOB_NAME)
    zones = zones.stored()

    def write_results(
        batch: MicroBatch, closed_members: DataFrame, open_members: DataFrame
    ) -> None:
        # Write sequentially so that the second write reuses the cached members instead of recomputing them.
        batch.store(table, count_members(closed_members, zones))
        state_table.write(open_members, batch.number)

    def process_batch(batch: MicroBatch) -> None:
        pings = to_pings(filter_accepted(batch.rows))
        was_closed, is_closed = (
            (
                col("window_end") <= subtract_seconds(time, window_config.delay_seconds)
            ).eqNullSafe(True)
            for time in watermark.advance(batch, pings)
        )
        new_members = get_window_members(
            zones.join(pings),
            window_end("event_time", window_config.seconds).alias("window_end"),
        )
        members = new_members.where(~was_closed).select(*_OPEN_WINDOWS_SCHEMA.names)
        with cached(members.union(batch.state_in(state_table)).distinct()) as members:
            run_concurrently(
                spark,
                [
                    lambda: write_results(
                        batch, members.where(is_closed), members.where(~is_closed)
                    ),
                    lambda: quarantine_table.append(
                        filter_rejected(batch.rows), batch.load_id
                    ),
                ],
            )

    return [ConsumerGroup(spark, topic, settings, JOB_NAME).start(process_batch)]


def start_rolling_density(
    spark: SparkSession,
    topic: Topic,
    zones: ZoneIndex,
    settings: StreamSettings,
    window_config: WindowConfig = WindowConfig(),
    span_seconds: int = 15 * MINUTE,
) -> list[StreamingQuery]:
    """Count distinct vehicles and routes per zone in windows of `span_seconds` that slide by `window_config.seconds`."""
    table = DayTable(spark, settings.output, ROLLING_DENSITY_LAYOUT).create()
    sliding_window = window(
        "event_time", f"{span_seconds} seconds", f"{window_config.seconds} seconds"
    )
    consumer = ConsumerGroup(spark, topic, settings, ROLLING_DENSITY_LAYOUT.name)
    members = get_window_members(
        _join_pings_to_zones(consumer, zones, window_config), sliding_window
    )

    def write_counts(batch: MicroBatch) -> None:
        counts = [
            count("vehicle_id").alias("vehicle_count"),
            count("route_id").alias("route_count"),
        ]
        batch.store(
            table,
            _with_window_end(batch.rows).groupBy("window_end", "zone_id").agg(*counts),
        )

    return [
        start_stream(
            ROLLING_DENSITY_LAYOUT.name,
            members,
            write_counts,
            settings,
            spark_settings=_IMMEDIATE_WINDOW_CLOSE_CONF,
        )
    ]


def start_counted_pings(
    spark: SparkSession,
    topic: Topic,
    zones: ZoneIndex,
    settings: StreamSettings,
    window_config: WindowConfig = WindowConfig(),
) -> list[StreamingQuery]:
    """Compute density along with each window's message count, to show the effect of dropping late data."""
    table = DayTable(spark, settings.output, COUNTED_PINGS_LAYOUT).create()
    # Group by message id to deduplicate. `dropDuplicates` would also drop late pings whose window is still open.
    tumbling_window = window("event_time", f"{window_config.seconds} seconds")
    consumer = ConsumerGroup(spark, topic, settings, COUNTED_PINGS_LAYOUT.name)
    messages = (
        _join_pings_to_zones(consumer, zones, window_config)
        .groupBy(tumbling_window, "zone_id", "vehicle_id", *MESSAGE_ID_COLUMNS)
        .count()
    )

    def write_counts(batch: MicroBatch) -> None:
        counts = [
            count_distinct("vehicle_id").alias("vehicle_count"),
            count("*").alias("pings"),
        ]
        batch.store(
            table,
            _with_window_end(batch.rows).groupBy("window_end", "zone_id").agg(*counts),
        )

    return [
        start_stream(
            COUNTED_PINGS_LAYOUT.name,
            messages,
            write_counts,
            settings,
            spark_settings=_IMMEDIATE_WINDOW_CLOSE_CONF,
        )
    ]


def _join_pings_to_zones(
    consumer: ConsumerGroup, zones: ZoneIndex, window_config: WindowConfig
) -> DataFrame:
    """Join streamed pings to zones. The watermark is set first so that pings outside every zone also advance it."""
    pings = parse_pings(consumer.stream()).withWatermark(
        "event_time", f"{window_config.delay_seconds} seconds"
    )
    return zones.stored().join(pings)


def _with_window_end(df: DataFrame) -> DataFrame:
    return df.withColumn("window_end", col("window.end"))
