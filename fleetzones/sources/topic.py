"""The vehicle position topic, backed by Kafka or by a folder of Parquet files that emulates it.

Both backends return rows in the `MESSAGES` schema. Rows to publish must have `msg_key`, `msg_value`, `broker_time`
and a `msg_offset` that increases in publish order.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.types import DataType

from fleetzones import schemas
from fleetzones.session import get_sort_task_count
from fleetzones.sources.inputs import stream_parquet
from fleetzones.sources.storage import Location, ManagedFolder

DEFAULT_TOPIC = "vehicle-positions"
DEFAULT_PARTITIONS = 12

BROKER_ORDER = ("broker_time", "partition_no", "msg_offset")
# In a folder written by `publish`, offsets are global across partitions, which preserves the exact publish order.
PUBLISH_ORDER = ("broker_time", "msg_offset", "partition_no")


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic: either a static dump or a folder that published messages are appended to.

    New consumers start from the earliest message. If `live` is set, they start from the latest offset, as with Kafka.
    """

    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    arrival_order: tuple[str, ...] = BROKER_ORDER
    live: bool = False

    def create(self, spark: SparkSession) -> None:
        Location(spark, self.path).make_folder()

    def read(self, spark: SparkSession, **headers: DataType) -> DataFrame:
        """Read all messages published so far, including the extra columns declared in `headers`."""
        reader = spark.read.schema(schemas.extend_schema(schemas.MESSAGES, **headers))
        return reader.option("recursiveFileLookup", True).parquet(self.path)

    def stream(self, spark: SparkSession, group_id: str | None = None) -> DataFrame:
        """Read the folder as a stream. `group_id` is ignored because each `ConsumerGroup` tracks its own progress."""
        return stream_parquet(spark, self.path, schemas.MESSAGES)

    def publish(
        self, messages_df: DataFrame, load_id: str, headers: tuple[str, ...] = ()
    ) -> None:
        """Publish `messages_df` atomically. Do nothing if `load_id` was already published."""
        spark = messages_df.sparkSession
        load_folder = Location(spark, f"{self.path}/load_id={load_id}")
        if load_folder.exists():
            return
        partition = pmod(F.hash("msg_key"), lit(self.partitions))
        routed_df = messages_df.withColumns(
            {"topic": lit(self.name), "partition_no": partition}
        )
        sorted_df = routed_df.select(
            *schemas.MESSAGES.names, *headers
        ).sortWithinPartitions("partition_no", "msg_offset")
        staging_folder = ManagedFolder(spark, self.path, "_sending")
        sorted_df.write.parquet(staging_folder.path)
        staging_folder.reveal(load_folder)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` package. Keys in `client_options` are Kafka property names.

    `messages_per_batch` splits a backlog into micro-batches, so windows can close before the whole backlog is read.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    messages_per_batch: int | None = None
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    arrival_order: tuple[str, ...] = BROKER_ORDER

    def create(self, spark: SparkSession) -> None:
        """Do nothing, since brokers create topics automatically."""

    def source_options(self, group_id: str | None = None) -> dict[str, str]:
        options = {
            "subscribe": self.name,
            "startingOffsets": "latest",
            **self._client({}),
        }
        if group_id:
            options["kafka.group.id"] = group_id
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options

    def sink_options(self) -> dict[str, str]:
        # Allow only one in-flight request so that retries cannot reorder messages with the same key.
        producer_options = {
            "acks": "1",
            "retries": "3",
            "max.in.flight.requests.per.connection": "1",
        }
        return {"topic": self.name, **self._client(producer_options)}

    def stream(self, spark: SparkSession, group_id: str | None = None) -> DataFrame:
        """Stream the topic. A new query starts at the latest offset; a restarted one resumes from its checkpoint."""
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.source_options(group_id))
            .load()
        )

    def publish(
        self, messages_df: DataFrame, load_id: str, headers: tuple[str, ...] = ()
    ) -> None:
        """Publish `messages_df` to Kafka. Delivery is at-least-once: retrying a load sends duplicates."""
        to_kafka_records(messages_df, headers).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def _client(self, defaults: Mapping[str, str]) -> dict[str, str]:
        options = {"bootstrap.servers": self.servers, **defaults, **self.client_options}
        return {f"kafka.{name}": value for name, value in options.items()}


Topic = FolderTopic | KafkaTopic


def partition_by_publish_order(
    records_df: DataFrame,
    order_column: str,
    message_count: int,
    start_value: int | None = None,
) -> DataFrame:
    """Range-partition `records_df` on `order_column` to limit how many messages each publishing task has to sort.

    Call this before encoding, since raw records are much cheaper to shuffle than encoded messages.
    If `order_column` numbers the messages without gaps, pass its `start_value` to skip the range sampling pass.
    """
    num_tasks = get_sort_task_count(records_df.sparkSession, message_count)
    if not num_tasks:
        return records_df
    if start_value is None:
        return records_df.repartitionByRange(num_tasks, order_column)
    return records_df.repartitionById(
        num_tasks,
        expr(
            f"int(({order_column} - {start_value}) * {num_tasks} DIV {message_count + 1})"
        ),
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        "offset", "partition", "topic", "key", "value", "timestamp"
    ).toDF(*schemas.MESSAGES.names)


def to_kafka_records(
    messages_df: DataFrame, headers: tuple[str, ...] = ()
) -> DataFrame:
    """Convert messages to Kafka records. Brokers keep arrival order, so each key is sent by one task in offset order."""
    columns = [col("msg_key").alias("key"), col("msg_value").alias("value")]
    if headers:
        header_exprs = [
            f"named_struct('key', '{name}', 'value', binary(string({name})))"
            for name in headers
        ]
        columns.append(expr(f"array({', '.join(header_exprs)}) AS headers"))
    return (
        messages_df.repartition("msg_key")
        .sortWithinPartitions("msg_offset")
        .select(*columns)
    )
