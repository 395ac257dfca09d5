"""Shared streaming infrastructure: job settings, query lifecycle and result sinks."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetzones.functions.times import period_index
from fleetzones.session import cached, configured, is_local
from fleetzones.sources.console import print_rows
from fleetzones.sources.database import Database
from fleetzones.sources.day_table import DayTable, make_batch_load_id
from fleetzones.sources.result_tables import ResultLayout
from fleetzones.sources.storage import (
    Location,
    JsonStateFile,
    create_work_folder,
    create_empty_df,
)
from fleetzones.sources.versioned_table import VersionedTable

# For jobs that use the watermark only to evict state, where a no-data micro-batch would emit nothing.
SKIP_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# Store state on executor disks rather than on the JVM heap.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BATCHES_PER_MERGE = 360

_ADAPTIVE = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class StreamSettings:
    """Output, checkpoint and trigger settings for a streaming job.

    A job processes the available input and stops, unless `follow` keeps it triggering every `trigger_seconds`. In both
    modes, a restart with the same `checkpoints` (by default a directory under `output`) resumes where it stopped.
    `console` also prints the results, and `database` also receives the rows of the three result tables.

    With `batch_seconds`, a backlog is processed in spans of that much broker or fetch time, oldest first. This bounds
    the amount of cached data without affecting results. `groups` overrides a job's consumer group, which defaults to
    the job name; a job with a new group starts from a new checkpoint.
    """

    output: str
    checkpoints: str | None = None
    follow: bool = False
    trigger_seconds: int = 5
    console: bool = False
    database: Database | None = None
    spark_settings: Mapping[str, str] = field(default_factory=dict)
    batch_seconds: int | None = None
    groups: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len(set(self.groups.values())) < len(self.groups):
            raise ValueError("each job needs a consumer group of its own")

    def group_of(self, job: str) -> str:
        return self.groups.get(job, job)

    def checkpoint_of(self, job: str) -> str:
        return (
            f"{self.checkpoints or self.output + '/_checkpoints'}/{self.group_of(job)}"
        )

    def note(self, spark: SparkSession, job: str, name: str) -> JsonStateFile:
        return JsonStateFile(Location(spark, self.checkpoint_of(job)), name)

    def state_table(
        self, spark: SparkSession, job: str, schema: StructType
    ) -> VersionedTable:
        """Return the job's cross-batch state table, stored with the checkpoint whose batch numbers version it."""
        return VersionedTable(spark, f"{self.checkpoint_of(job)}/handed_on", schema)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, or one time span of it. A replay after a failure has the same rows, `number` and `load_id`.

    Batches are numbered from 0. `ends_backlog` marks the last batch of a backlog, the only point at which windows may
    close. `size`, if known, is an upper bound on the row count.
    """

    rows: DataFrame
    number: int
    load_id: str
    settings: StreamSettings
    ends_backlog: bool = True
    size: int | None = None

    def state_in(self, table: VersionedTable) -> DataFrame:
        """Read the state written by the previous batch, or return an empty DataFrame for the first batch."""
        return (
            table.read(self.number - 1)
            if self.number
            else create_empty_df(table.spark, table.schema)
        )

    def reserve(self, counter: JsonStateFile, count: int) -> int:
        """Reserve `count` sequence numbers and return the first. Ranges are disjoint and increase across batches."""
        state = counter.read()
        range_start = (
            state["first"]
            if state.get("batch") == self.number
            else state.get("next", 0)
        )
        counter.write(
            {"batch": self.number, "first": range_start, "next": range_start + count}
        )
        return range_start

    def remember(self, table: DayTable, rows: DataFrame) -> None:
        """Append to a table private to this job, compacting it periodically to keep lookups cheap."""
        table.append(rows, self.load_id)
        if (self.number + 1) % BATCHES_PER_MERGE == 0:
            table.rewrite_days(table.scattered_days())

    def store(self, table: DayTable, results: DataFrame) -> None:
        """Append this batch's results exactly once. The console and database sinks are at-least-once."""
        database = (
            self.settings.database if isinstance(table.layout, ResultLayout) else None
        )
        if not (database or self.settings.console):
            table.append(results, self.load_id)
            return
        with cached(results):
            table.append(results, self.load_id)
            if database:
                database.insert(results, table.layout)
            if self.settings.console:
                print_rows(results)


def start_stream(
    job: str,
    rows: DataFrame,
    handler: Callable[[MicroBatch], None],
    settings: StreamSettings,
    output_mode: str = "append",
    spark_settings: Mapping[str, str] | None = None,
    cut_by: str | None = None,
) -> StreamingQuery:
    """Start a checkpointed query that passes each micro-batch of `rows` to `handler`.

    If `settings.batch_seconds` is set, micro-batches are split into spans on the time column `cut_by`.
    """
    spark = rows.sparkSession
    adaptive_enabled = spark.conf.get(_ADAPTIVE)
    progress_file = settings.note(spark, job, "begun")

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a run with a new checkpoint cannot overwrite earlier loads.
        stream_id = (
            f"{job}-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')[:8]}"
        )
        # A replayed micro-batch reuses its original span length and resumes at the last span started.
        progress = progress_file.read()
        if progress.get("micro_batch") != batch_id:
            span_seconds = settings.batch_seconds if cut_by else None
            progress = {
                "micro_batch": batch_id,
                "seconds": span_seconds,
                "span": 0,
                "number": progress.get("number", -1) + 1,
            }
        # Spark disables adaptive query execution for stateful streams, but the handler's own jobs benefit from it.
        with (
            configured(batch_df.sparkSession, {_ADAPTIVE: adaptive_enabled}),
            _split_by_time_span(batch_df, cut_by, progress["seconds"]) as spans,
        ):
            for batch_no, span_no in enumerate(
                range(progress["span"], len(spans)), progress["number"]
            ):
                progress_file.write({**progress, "span": span_no, "number": batch_no})
                handler(
                    MicroBatch(
                        spans[span_no],
                        batch_no,
                        make_batch_load_id(stream_id, batch_no),
                        settings,
                        span_no == len(spans) - 1,
                    )
                )

    trigger = (
        {"processingTime": f"{settings.trigger_seconds} seconds"}
        if settings.follow
        else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_micro_batch)
    )
    with configured(
        spark,
        {
            **_get_state_store_defaults(spark),
            **(spark_settings or {}),
            **settings.spark_settings,
        },
    ):
        return writer.start(checkpointLocation=settings.checkpoint_of(job))


def await_all(
    queries: Sequence[StreamingQuery],
    periodic_task: Callable[[], None] | None = None,
    interval_seconds: float | None = None,
) -> None:
    """Wait for all queries to terminate, running `periodic_task` every `interval_seconds`.

    On any failure, stop all queries and propagate the error.
    """
    try:
        running, last_task_time = list(queries), time.monotonic()
        while running := [query for query in running if not query.awaitTermination(1)]:
            if (
                interval_seconds is not None
                and time.monotonic() - last_task_time >= interval_seconds
            ):
                periodic_task()
                last_task_time = time.monotonic()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _split_by_time_span(
    rows: DataFrame, column: str | None, seconds: int | None
) -> Iterator[list[DataFrame]]:
    """Split `rows` into one DataFrame per period of a time column, oldest first.

    The rows are written once, partitioned by span, so each span can be read without scanning the others.
    """
    if not seconds:
        yield [rows]
        return
    work_dir = create_work_folder(rows.sparkSession, "backlog")
    try:
        rows.withColumn("span", period_index(column, seconds)).write.partitionBy(
            "span"
        ).parquet(work_dir.path)
        partitions = sorted(
            work_dir.find("span=*"), key=lambda name: int(name.removeprefix("span="))
        )
        yield [
            rows.sparkSession.read.schema(rows.schema).parquet(
                f"{work_dir.path}/{name}"
            )
            for name in partitions
        ]
    finally:
        work_dir.remove()


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset session options: RocksDB on a cluster, one state partition per core in local mode."""
    local_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    defaults = local_defaults if is_local(spark) else ROCKSDB_STATE
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
