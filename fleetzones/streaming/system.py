"""End-to-end streaming pipeline.

Ingest publishes to the topic, geofencing and density consume it independently, and table maintenance runs alongside.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetzones.functions.times import HOUR
from fleetzones.jobs.upkeep import RETENTION_DAYS, compact_results, expire_results
from fleetzones.operators.geofence import DwellThresholds
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.sources.result_tables import ResultTables
from fleetzones.sources.snapshots import SnapshotSource
from fleetzones.sources.topic import Topic
from fleetzones.streaming import density, geofence
from fleetzones.streaming.consumer import ConsumerGroup
from fleetzones.streaming.density import WindowConfig
from fleetzones.streaming.ingest import start_ingest
from fleetzones.streaming.runner import StreamSettings, await_all

LIVE_JOBS = (geofence.JOB, density.JOB_NAME)

Clock = Callable[[list[ConsumerGroup]], datetime | None]


def wall_clock(_: list[ConsumerGroup]) -> datetime:
    return datetime.now(UTC)


def broker_clock(groups: list[ConsumerGroup]) -> datetime | None:
    """Return the latest broker timestamp consumed so far. Use this clock when replaying a historical dump."""
    return max(
        filter(None, (group.newest_broker_time() for group in groups)), default=None
    )


@dataclass(frozen=True)
class MaintenanceSettings:
    """Retention period, run interval and clock for expiring old rows and compacting completed days."""

    retention_days: int = RETENTION_DAYS
    interval_seconds: float = HOUR
    clock: Clock = wall_clock


def run_system(
    spark: SparkSession,
    source: SnapshotSource | None,
    topic: Topic,
    zones: ZoneIndex,
    settings: StreamSettings,
    thresholds: DwellThresholds = DwellThresholds(),
    windows: WindowConfig = WindowConfig(),
    upkeep: MaintenanceSettings | None = None,
) -> ResultTables:
    """Run the jobs until they terminate. Each has its own checkpoint, so it can also be resumed independently.

    Without a `source`, an external producer must populate the topic. With `upkeep`, table maintenance runs periodically
    while the jobs are active and once more after they terminate.
    """
    tables = ResultTables(spark, settings.output).create()
    for table in tables if upkeep else ():
        table.finish_interrupted()
    if source:
        topic.create(spark)
    # A new consumer of a live topic starts at the latest offset, so both groups join before anything is published.
    groups = [ConsumerGroup(spark, topic, settings, job).join() for job in LIVE_JOBS]

    def run_maintenance() -> None:
        if upkeep and (now := upkeep.clock(groups)):
            expire_results(tables, now, upkeep.retention_days)
            compact_results(tables, now)

    queries: list[StreamingQuery] = (
        start_ingest(spark, source, topic, settings) if source else []
    )
    try:
        if not settings.follow:
            # An availableNow query reads only what is on the topic when it starts, so ingest must finish first.
            await_all(queries)
        zones = zones.stored()
        queries += geofence.start_geofence(spark, topic, zones, settings, thresholds)
        queries += density.start_density(spark, topic, zones, settings, windows)
        await_all(queries, run_maintenance, upkeep.interval_seconds if upkeep else None)
    finally:
        for query in queries:
            query.stop()
    run_maintenance()
    return tables
