"""Per-job consumer state for the position topic: starting offsets, progress and lag.

Spark reads each Kafka offset once, but a folder topic can redeliver a message after any delay. To deduplicate without
dropping old messages, a consumer group stores the consumed message ids in a day-partitioned table. Nearly all messages
are above the highest offset seen in their partition; only the rest need a lookup, pruned to their broker-time days.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from fleetzones.functions.times import day_key, seconds_between
from fleetzones.operators.messages import (
    MESSAGE_ID_COLUMNS,
    PING_FIELDS,
    parse_messages,
)
from fleetzones.schemas import INT, LONG, TIMESTAMP, schema
from fleetzones.session import cached, run_concurrently
from fleetzones.sources.day_table import DayTable, TableLayout
from fleetzones.sources.storage import Location, materialized
from fleetzones.sources.topic import BROKER_ORDER, FolderTopic, Topic
from fleetzones.streaming.runner import (
    MicroBatch,
    StreamSettings,
    await_all,
    start_stream,
)

BROKER_RETENTION_SECONDS = 600

_SEEN_MESSAGES_LAYOUT = TableLayout(
    name="seen_messages",
    schema=schema(broker_time=TIMESTAMP, partition_no=INT, msg_offset=LONG, batch=LONG),
    time_column="broker_time",
    sort_columns=MESSAGE_ID_COLUMNS,
    clustered=False,
)
# Sentinel batch number for messages that were already on the topic when the group first started.
_SKIPPED_BATCH = -1


class ConsumerGroup:
    """Consumes `topic` for one `job`. Progress is stored with the job's checkpoint, independently of other jobs."""

    def __init__(
        self, spark: SparkSession, topic: Topic, settings: StreamSettings, job: str
    ):
        self.spark = spark
        self.topic = topic
        self.settings = settings
        self.job = job
        self._reads_folder = isinstance(topic, FolderTopic)
        self._seen = DayTable(spark, settings.checkpoint_of(job), _SEEN_MESSAGES_LAYOUT)
        self._progress = settings.note(spark, job, "progress")

    def join(self) -> "ConsumerGroup":
        """Record the starting offsets if they are not set yet. No message published after this call is missed."""
        checkpoint = self.settings.checkpoint_of(self.job)
        if self._reads_folder:
            self._seen.create().finish_interrupted()
        if self._progress.read() or Location(self.spark, checkpoint).find(
            "offsets/[0-9]*"
        ):
            return self
        if not self._reads_folder:
            # Spark checkpoints a Kafka query's starting offsets on its first run.
            writer = (
                self._source().writeStream.trigger(availableNow=True).format("noop")
            )
            await_all([writer.start(checkpointLocation=checkpoint)])
            self._progress.write({"offsets": {}})
        elif self.topic.live:
            skipped_messages = self.topic.read(self.spark).withColumn(
                "batch", lit(_SKIPPED_BATCH)
            )
            self._seen.append(skipped_messages, "skipped")
            self._advance(skipped_messages)
        return self

    def start(
        self,
        batch_handler: Callable[[MicroBatch], None],
        fields: Sequence[str] = PING_FIELDS,
    ) -> StreamingQuery:
        """Pass each message to `batch_handler` once, parsed into `fields`, in cached micro-batches with `size` set."""

        def process_batch(batch: MicroBatch) -> None:
            parsed = parse_messages(batch.rows, fields)
            with cached(
                parsed.distinct() if self._reads_folder else parsed
            ) as messages:
                row_count, lookup_days = self._advance(messages)
                if not self._reads_folder:
                    batch_handler(replace(batch, rows=messages, size=row_count))
                    return
                with self._unseen(messages, lookup_days, batch.number) as new_messages:
                    mark_seen = partial(
                        batch.remember,
                        self._seen,
                        new_messages.withColumn("batch", lit(batch.number)),
                    )
                    run_concurrently(
                        self.spark,
                        [
                            partial(
                                batch_handler,
                                replace(batch, rows=new_messages, size=row_count),
                            ),
                            mark_seen,
                        ],
                    )

        return start_stream(
            self.job,
            self.join()._source(),
            process_batch,
            self.settings,
            cut_by="broker_time",
        )

    def stream(self) -> DataFrame:
        """Stream raw messages from the starting offsets, for jobs whose results are unaffected by redeliveries."""
        if not (self._reads_folder and self.topic.live):
            return self._source()
        return self._source().join(
            self.join()._seen.read(), list(BROKER_ORDER), "left_anti"
        )

    def newest_broker_time(self) -> datetime | None:
        """Return the latest broker time that the group has seen, if any."""
        micros = self._progress.read().get("newest_micros")
        return (
            None
            if micros is None
            else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
        )

    def lag(self, retention_seconds: int = BROKER_RETENTION_SECONDS) -> DataFrame:
        """Count `skipped`, `consumed` and `unread` messages per partition of a folder topic, using the stored progress.

        `last_offset` is the highest consumed offset. Unread messages are `overdue` if they are more than
        `retention_seconds` older than the topic's latest message, so a broker would have expired them.
        """
        if not self._reads_folder:
            raise ValueError(
                "a Kafka job reports its lag in the progress of its streaming query"
            )
        messages = self.topic.read(self.spark).select(*BROKER_ORDER)
        is_expired = (
            seconds_between("broker_time", messages.agg(F.max("broker_time")).scalar())
            > retention_seconds
        )
        return (
            messages.unionByName(
                self._seen.read(self._seen.days()), allowMissingColumns=True
            )
            .groupBy(*BROKER_ORDER)
            .agg(F.min("batch").alias("batch"))
            .withColumn("is_old", is_expired)
            .groupBy(lit(self.job).alias("job"), "partition_no")
            .agg(
                expr(f"count_if(batch = {_SKIPPED_BATCH}) AS skipped"),
                expr(f"count_if(batch > {_SKIPPED_BATCH}) AS consumed"),
                expr("count_if(batch IS NULL) AS unread"),
                expr(
                    f"max(msg_offset) FILTER (WHERE batch > {_SKIPPED_BATCH}) AS last_offset"
                ),
                expr("count_if(batch IS NULL AND is_old) AS overdue"),
            )
        )

    def _source(self) -> DataFrame:
        return self.topic.stream(self.spark, self.settings.group_of(self.job))

    def _advance(self, messages: DataFrame) -> tuple[int, set[int]]:
        """Save the highest offsets and broker time. Return the row count and the days that may contain duplicates."""
        previous_progress = self._progress.read()
        offsets = dict(previous_progress.get("offsets", {}))
        broker_times = [previous_progress.get("newest_micros")]
        offset_ranges = messages.groupBy(
            col("partition_no").cast("string"), day_key("broker_time")
        ).agg(
            F.count("*"),
            F.min("msg_offset"),
            F.max("msg_offset"),
            F.max(unix_micros("broker_time")),
        )
        row_count, lookup_days = 0, set()
        for (
            partition,
            day,
            count,
            min_offset,
            max_offset,
            latest_micros,
        ) in offset_ranges.collect():
            if min_offset <= previous_progress.get("offsets", {}).get(
                partition, min_offset - 1
            ):
                lookup_days.add(day)
            offsets[partition] = max(max_offset, offsets.get(partition, max_offset))
            broker_times.append(latest_micros)
            row_count += count
        latest_micros = max(
            (time for time in broker_times if time is not None), default=None
        )
        self._progress.write({"offsets": offsets, "newest_micros": latest_micros})
        return row_count, lookup_days

    @contextmanager
    def _unseen(
        self, messages: DataFrame, lookup_days: set[int], batch_number: int
    ) -> Iterator[DataFrame]:
        """Yield the messages not seen in earlier batches. A replayed batch must ignore ids from its own first attempt."""
        if not lookup_days:
            yield messages
            return
        seen_ids = self._seen.read(lookup_days).where(col("batch") < batch_number)
        with materialized(
            messages.select(*BROKER_ORDER).join(seen_ids, list(BROKER_ORDER))
        ) as duplicates:
            yield messages.join(duplicates, list(BROKER_ORDER), "left_anti")
