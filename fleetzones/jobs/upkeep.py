"""Maintenance jobs for the result tables: retention, compaction, deduplication and density repair.

Each job rewrites only the day partitions it changes and can be rerun after an interruption without losing rows.
"""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fleetzones import schemas
from fleetzones.functions.times import WINDOW_SECONDS
from fleetzones.operators.density import zone_density
from fleetzones.operators.pings import to_pings
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.session import cached, run_concurrently
from fleetzones.sources.day_table import DayTable
from fleetzones.sources.result_tables import ResultTables
from fleetzones.sources.storage import materialize

RETENTION_DAYS = 7
DENSITY_KEY = ["window_end", "zone_id"]


def expire_results(
    tables: ResultTables, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> None:
    """Delete rows that are at least `retention_days` old at `as_of` from all three tables."""
    if as_of.tzinfo is None or retention_days < 0:
        raise ValueError("as_of needs a time zone, and days must not be negative")
    cutoff = as_of.astimezone(UTC) - timedelta(days=retention_days)
    run_concurrently(
        tables.spark, [partial(expire_rows, table, cutoff) for table in tables]
    )


def expire_rows(table: DayTable, cutoff: datetime) -> None:
    """Delete rows at or before the UTC `cutoff`. Only the day partition containing the cutoff is read."""
    table.finish_interrupted()
    cutoff_day = int(f"{cutoff:%Y%m%d}")
    is_retained = col(table.layout.time_column) > lit(cutoff)
    # `take` stops at the first partition that has an expired row, whereas `isEmpty` opens them all.
    if table.read([cutoff_day]).where(~is_retained).select("day_key").take(1):
        table.rewrite_days([cutoff_day], lambda df: df.where(is_retained))
    table.empty_days(day for day in table.days() if day < cutoff_day)


def compact_results(tables: ResultTables, as_of: datetime) -> None:
    """Compact the completed day partitions (those before the UTC date of `as_of`) of all three tables."""
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    today = int(f"{as_of.astimezone(UTC):%Y%m%d}")
    run_concurrently(tables.spark, [partial(compact, table, today) for table in tables])


def compact(table: DayTable, before_day: int) -> None:
    """Compact the loads (e.g. one per micro-batch) of each day before `before_day` into a few sorted files."""
    table.finish_interrupted()
    table.rewrite_days(day for day in table.scattered_days() if day < before_day)


def deduplicate_stored_events(table: DayTable, days: list[int] | None = None) -> None:
    """Deduplicate events that differ only in `processing_time`, keeping the earliest and the count in `copies`."""
    table.finish_interrupted()
    dedup_columns = [
        name for name in schemas.ZONE_EVENTS.names if name != "processing_time"
    ]
    deduplicated_df = (
        table.read(days)
        .groupBy("day_key", "seq", *dedup_columns)
        .agg(
            F.min("processing_time").alias("processing_time"),
            F.sum(coalesce("copies", lit(1))).alias("copies"),
            count("*").alias("stored_rows"),
        )
    )
    with cached(deduplicated_df):
        days_with_duplicates = table.days_of(deduplicated_df.where("stored_rows > 1"))
        if days_with_duplicates:
            table.replace_days(
                deduplicated_df.where(col("day_key").isin(days_with_duplicates))
            )


def repair_density(
    table: DayTable,
    positions_df: DataFrame,
    zone_index: ZoneIndex,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Recompute density from archived positions, including late arrivals, and upsert it into the density table.

    Returns the upserted rows with an `origin` column: `replaced` for existing keys and `inserted` for new ones.
    """
    table.create().finish_interrupted()
    existing_keys_df = (
        table.read()
        .select(*DENSITY_KEY)
        .distinct()
        .withColumn("origin", lit("replaced"))
    )
    density_df = zone_density(to_pings(positions_df), zone_index, window_seconds)
    changes_df = materialize(
        density_df.join(existing_keys_df, DENSITY_KEY, "left").fillna(
            {"origin": "inserted"}
        )
    )
    table.upsert(changes_df, DENSITY_KEY)
    return changes_df
