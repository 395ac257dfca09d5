"""The ingest job: publishes polled feed snapshots to the position topic as keyed JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.streaming import StreamingQuery

from fleetzones.operators.feed import (
    decode_snapshots,
    failed_snapshots,
    feed_positions,
    feed_stats,
)
from fleetzones.operators.messages import with_encoded_message
from fleetzones.operators.timeline import Timeline, running_sum
from fleetzones.schemas import INT, LONG, STRING, TIMESTAMP, schema
from fleetzones.session import BROADCAST_BYTES, cached, run_concurrently
from fleetzones.sources.day_table import DayTable, TableLayout
from fleetzones.sources.quarantine import create_failed_snapshots_table
from fleetzones.sources.snapshots import SnapshotSource
from fleetzones.sources.topic import Topic, partition_by_publish_order
from fleetzones.streaming.runner import MicroBatch, StreamSettings, start_stream

JOB = "ingest"

# Sent with each message so that it can be traced back to its feed response.
HEADERS = {"snapshot_id": LONG, "entity_index": INT}

# One row per poll. `positions` is also the number of messages published for that poll.
POLLS = TableLayout(
    name="feed_polls",
    schema=schema(
        snapshot_id=LONG,
        feed_id=STRING,
        fetched_at=TIMESTAMP,
        outcome=STRING,
        n_bytes=LONG,
        entities=LONG,
        vehicle_entities=LONG,
        positions=LONG,
    ),
    time_column="fetched_at",
    sort_columns=("feed_id", "fetched_at"),
)

_BYTES_PER_START_OFFSET = 64


def start_ingest(
    spark: SparkSession, source: SnapshotSource, topic: Topic, settings: StreamSettings
) -> list[StreamingQuery]:
    """Publish the positions from every decodable snapshot in fetch order, and record statistics for each poll."""
    topic.create(spark)
    polls_table = DayTable(spark, settings.output, POLLS).create()
    quarantine_table = create_failed_snapshots_table(spark, settings.output)
    offset_counter = settings.note(spark, JOB, "next_offset")

    def process_batch(batch: MicroBatch) -> None:
        with cached(decode_snapshots(batch.rows)) as decoded, cached(
            feed_stats(decoded)
        ) as stats:
            snapshot_count, entity_count = stats.agg(
                count("*"), F.sum("entities")
            ).first()
            messages = _build_messages_with_offsets(
                decoded,
                stats,
                snapshot_count,
                entity_count or 0,
                batch.reserve(offset_counter, entity_count or 0),
            )
            run_concurrently(
                spark,
                [
                    lambda: topic.publish(messages, batch.load_id, tuple(HEADERS)),
                    lambda: quarantine_table.append(
                        failed_snapshots(decoded), batch.load_id
                    ),
                    lambda: batch.store(polls_table, stats.select(*POLLS.schema.names)),
                ],
            )

    return [
        start_stream(
            JOB, source.stream(spark), process_batch, settings, cut_by="fetched_at"
        )
    ]


def _build_messages_with_offsets(
    decoded: DataFrame,
    stats: DataFrame,
    snapshot_count: int,
    entity_count: int,
    first_offset: int,
) -> DataFrame:
    """Assign each snapshot its start offset before exploding it into messages, to avoid shuffling the messages."""
    snapshot_sizes = stats.selectExpr(
        "snapshot_id", "fetched_at", "coalesce(entities, 0) AS size"
    )
    timeline = Timeline.plan(
        snapshot_sizes, [], ["fetched_at", "snapshot_id"], snapshot_count
    )
    cumulative_sizes = timeline.scan(
        timeline.slice(snapshot_sizes), so_far=running_sum(col("size"))
    )
    start_offsets = cumulative_sizes.selectExpr(
        "snapshot_id", f"{first_offset} + so_far - size AS start"
    )
    if snapshot_count * _BYTES_PER_START_OFFSET <= BROADCAST_BYTES.of(
        decoded.sparkSession
    ):
        start_offsets = broadcast(start_offsets)
    partitioned = partition_by_publish_order(
        decoded.join(start_offsets, "snapshot_id"), "start", entity_count, first_offset
    )
    positions = feed_positions(partitioned, "start")
    return with_encoded_message(positions).selectExpr(
        "*", "start + entity_index AS msg_offset", "fetched_at AS broker_time"
    )
