"""Streaming jobs that store vehicle positions: the archive, the deduplicated reports and the live map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, first, lit, struct
from pyspark.sql.streaming import StreamingQuery

from fleetzones import schemas
from fleetzones.functions.ids import decode_utf8
from fleetzones.operators.messages import (
    MESSAGE_ID_COLUMNS,
    filter_accepted,
    parse_pings,
    filter_rejected,
)
from fleetzones.operators.pings import to_pings
from fleetzones.operators.timeline import SLICE_COLUMN, Timeline, running_sum
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.schemas import DOUBLE, INT, LONG, STRING, STRING_ARRAY, TIMESTAMP
from fleetzones.session import run_concurrently
from fleetzones.sources.day_table import DayTable, TableLayout
from fleetzones.sources.quarantine import create_rejected_messages_table
from fleetzones.sources.topic import Topic
from fleetzones.sources.versioned_table import VersionedTable
from fleetzones.streaming.consumer import ConsumerGroup
from fleetzones.streaming.runner import (
    SKIP_EMPTY_BATCHES,
    MicroBatch,
    StreamSettings,
    start_stream,
)

ARCHIVE = TableLayout(
    name="position_archive",
    schema=schemas.extend_schema(
        schemas.VEHICLE_POSITIONS, partition_no=INT, msg_offset=LONG, msg_key=STRING
    ),
    time_column="broker_time",
    sort_columns=MESSAGE_ID_COLUMNS,
    clustered=False,
)

REPORTS = TableLayout(
    name="position_reports",
    schema=schemas.schema(
        vehicle_id=STRING,
        event_time=TIMESTAMP,
        latitude=DOUBLE,
        longitude=DOUBLE,
        partition_no=INT,
        msg_offset=LONG,
    ),
    time_column="event_time",
    sort_columns=("vehicle_id", "event_time"),
)

# `origin`, `partition_no` and `number` (the offset, or the archive's seq) break ties between equal event times.
LIVE_MAP = schemas.schema(
    vehicle_id=STRING,
    event_time=TIMESTAMP,
    origin=STRING,
    partition_no=INT,
    number=LONG,
    route_id=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    zone_ids=STRING_ARRAY,
)


def start_archive(
    spark: SparkSession, topic: Topic, settings: StreamSettings
) -> list[StreamingQuery]:
    """Archive each valid message once as a typed row with its arrival sequence number `seq`, and quarantine the rest."""
    archive_table = DayTable(spark, settings.output, ARCHIVE).create()
    quarantine_table = create_rejected_messages_table(
        spark, settings.output, ARCHIVE.name
    )
    seq_counter = settings.note(spark, ARCHIVE.name, "arrivals")

    def process_batch(batch: MicroBatch) -> None:
        records = filter_accepted(batch.rows).withColumn(
            "msg_key", decode_utf8("msg_key")
        )
        timeline = Timeline.plan(records, [], topic.arrival_order, batch.size)
        with_batch_seq = timeline.scan(
            timeline.slice(records), seq=running_sum(lit(1))
        ).drop(SLICE_COLUMN)
        with_global_seq = with_batch_seq.withColumn(
            "seq", col("seq") + batch.reserve(seq_counter, batch.size)
        )
        run_concurrently(
            spark,
            [
                lambda: batch.store(archive_table, with_global_seq),
                lambda: quarantine_table.append(
                    filter_rejected(batch.rows), batch.load_id
                ),
            ],
        )

    return [
        ConsumerGroup(spark, topic, settings, ARCHIVE.name).start(
            process_batch, schemas.POSITION_FIELDS.names
        )
    ]


def read_archived_positions(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `start_archive` in the position schema that the batch jobs expect."""
    return (
        DayTable(spark, output, ARCHIVE).read().select(*schemas.VEHICLE_POSITIONS.names)
    )


def start_report_dedup(
    spark: SparkSession,
    topic: Topic,
    settings: StreamSettings,
    watermark_delay: str | None = None,
) -> list[StreamingQuery]:
    """Deduplicate reports by vehicle, event time and position, across repeated polls and redeliveries.

    Without a `watermark_delay` the state keeps every report. With one, such as `2 days`, the state stays bounded and
    reports older than that are dropped.
    """
    table = DayTable(spark, settings.output, REPORTS).create()
    messages = ConsumerGroup(spark, topic, settings, REPORTS.name).stream()
    pings = parse_pings(messages).withColumn("batch_time", current_timestamp())
    if watermark_delay:
        pings = pings.withWatermark("event_time", watermark_delay)
    # Unlike `dropDuplicates`, an aggregation combines a stuck device's duplicates before the shuffle. A report is new
    # if it was first seen in the current micro-batch; Spark reuses the original timestamp when it replays a batch.
    reports = pings.groupBy("vehicle_id", "event_time", "latitude", "longitude").agg(
        first("partition_no").alias("partition_no"),
        first("msg_offset").alias("msg_offset"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.store(table, batch.rows.where("is_new").drop("is_new"))

    return [
        start_stream(
            REPORTS.name, reports, process_batch, settings, "update", SKIP_EMPTY_BATCHES
        )
    ]


def get_live_map_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/live_map", LIVE_MAP)


def start_live_map(
    spark: SparkSession,
    topic: Topic,
    zones: ZoneIndex,
    settings: StreamSettings,
    archive: DataFrame,
) -> list[StreamingQuery]:
    """Maintain each vehicle's latest ping and its zones. The table is initialized from `archive` if it does not exist.

    The merge takes a maximum, so replays, redeliveries and batch order do not affect the result.
    """
    table, zones = get_live_map_table(spark, settings.output), zones.stored()
    if not table.exists():
        archived_pings = to_pings(archive).selectExpr(
            "*", "'archive' AS origin", "0 AS partition_no", "seq AS number"
        )
        table.write(_get_latest_ping_per_vehicle(archived_pings, zones))

    def process_batch(batch: MicroBatch) -> None:
        pings = parse_pings(batch.rows).selectExpr(
            "*", "'topic' AS origin", "msg_offset AS number"
        )
        table.write(
            _get_latest_ping_per_vehicle(
                pings.unionByName(table.read(), allowMissingColumns=True), zones
            )
        )

    return [
        start_stream(
            "live_map",
            ConsumerGroup(spark, topic, settings, "live_map").stream(),
            process_batch,
            settings,
        )
    ]


def _get_latest_ping_per_vehicle(pings: DataFrame, zones: ZoneIndex) -> DataFrame:
    ping = struct(
        "event_time",
        "origin",
        "partition_no",
        "number",
        "route_id",
        "latitude",
        "longitude",
    )
    return zones.tag(
        pings.groupBy("vehicle_id")
        .agg(F.max(ping).alias("newest"))
        .select("vehicle_id", "newest.*")
    )
