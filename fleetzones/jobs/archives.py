"""Batch jobs over archived snapshots, messages and positions."""

from pyspark.sql import DataFrame

from fleetzones import schemas
from fleetzones.operators.feed import decode_snapshots, failed_snapshots, feed_entities
from fleetzones.operators.messages import (
    PING_FIELDS,
    parse_messages,
    filter_rejected,
    with_encoded_message,
)
from fleetzones.schemas import BOOLEAN, INT, LONG, TIMESTAMP
from fleetzones.session import cached, run_concurrently
from fleetzones.sources.day_table import DayTable, TableLayout
from fleetzones.sources.quarantine import (
    create_failed_snapshots_table,
    create_rejected_messages_table,
)
from fleetzones.sources.topic import Topic, partition_by_publish_order

FEED_ENTITIES = TableLayout(
    name="feed_entities",
    schema=schemas.schema(
        snapshot_id=LONG,
        entity_index=INT,
        feed_time_s=LONG,
        has_report=BOOLEAN,
        has_position=BOOLEAN,
        **{
            field.name: field.dataType
            for field in schemas.POSITION_FIELDS
            if field.name != "ingested_at"
        },
        fetched_at=TIMESTAMP,
    ),
    time_column="fetched_at",
    sort_columns=("snapshot_id", "entity_index"),
    clustered=False,
)


def decode_archive(snapshots_df: DataFrame, output_path: str, load_id: str) -> DayTable:
    """Write the entities of all decodable snapshots, quarantine the failed snapshots, and return the entity table."""
    spark = snapshots_df.sparkSession
    entities_table = DayTable(spark, output_path, FEED_ENTITIES).create()
    failures_table = create_failed_snapshots_table(spark, output_path)
    with cached(decode_snapshots(snapshots_df)) as decoded_df:
        run_concurrently(
            spark,
            [
                lambda: entities_table.append(feed_entities(decoded_df), load_id),
                lambda: failures_table.append(failed_snapshots(decoded_df), load_id),
            ],
        )
    return entities_table


def quarantine_rejects(
    messages_df: DataFrame, output_path: str, load_id: str
) -> DayTable:
    """Quarantine a topic dump's distinct malformed messages with their raw bytes and rejection reason. Return the table."""
    table = create_rejected_messages_table(
        messages_df.sparkSession, output_path, "validation"
    )
    table.append(
        filter_rejected(parse_messages(messages_df, PING_FIELDS)).distinct(), load_id
    )
    return table


def republish_positions(positions_df: DataFrame, topic: Topic, load_id: str) -> None:
    """Republish archived positions with non-null coordinates to the topic, in arrival order."""
    with_coords_df = positions_df.where(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    partitioned_df = partition_by_publish_order(
        with_coords_df, "seq", with_coords_df.count()
    )
    topic.publish(
        with_encoded_message(partitioned_df).withColumnRenamed("seq", "msg_offset"),
        load_id,
    )
