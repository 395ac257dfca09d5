"""Quarantine tables that store rejected input with the rejection reason, for inspection and replay."""

from pyspark.sql import SparkSession

from fleetzones import schemas
from fleetzones.sources.day_table import DayTable, TableLayout
from fleetzones.sources.result_tables import ResultLayout


def get_quarantine_path(output_dir: str) -> str:
    return f"{output_dir}/quarantine"


def create_rejected_messages_table(
    spark: SparkSession, output_dir: str, job_name: str
) -> DayTable:
    """Create a job's table of rejected messages. Jobs consume the topic independently, so each has its own table."""
    schema = schemas.extend_schema(schemas.MESSAGES, reason=schemas.STRING)
    return _create_quarantine_table(
        spark,
        output_dir,
        TableLayout(
            f"{job_name}_messages",
            schema,
            "broker_time",
            ("partition_no", "msg_offset"),
        ),
    )


def create_failed_snapshots_table(spark: SparkSession, output_dir: str) -> DayTable:
    schema = schemas.extend_schema(schemas.FEED_SNAPSHOTS, outcome=schemas.STRING)
    return _create_quarantine_table(
        spark,
        output_dir,
        TableLayout("snapshots", schema, "fetched_at", ("feed_id", "fetched_at")),
    )


def create_rejected_rows_table(
    spark: SparkSession, output_dir: str, layout: ResultLayout
) -> DayTable:
    schema = schemas.extend_schema(layout.record, reason=schemas.STRING)
    return _create_quarantine_table(
        spark,
        output_dir,
        TableLayout(layout.name, schema, layout.time_column, layout.sort_columns),
    )


def create_unrouted_results_table(spark: SparkSession, output_dir: str) -> DayTable:
    schema = schemas.extend_schema(
        schemas.RESULT_MESSAGES,
        reason=schemas.STRING,
        processing_time=schemas.TIMESTAMP,
    )
    return _create_quarantine_table(
        spark,
        output_dir,
        TableLayout(
            "result_messages", schema, "processing_time", ("reason", "message_id")
        ),
    )


def _create_quarantine_table(
    spark: SparkSession, output_dir: str, layout: TableLayout
) -> DayTable:
    return DayTable(spark, get_quarantine_path(output_dir), layout).create()
