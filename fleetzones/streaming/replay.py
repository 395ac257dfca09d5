"""Replay a topic dump in micro-batches by broker time, to see how a job behaves on a live, out-of-order stream."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetzones import schemas
from fleetzones.functions.times import period_index
from fleetzones.sources.storage import create_work_folder, create_empty_df
from fleetzones.sources.topic import FolderTopic
from fleetzones.streaming.runner import SKIP_EMPTY_BATCHES, StreamSettings

_FINAL_DELIVERY = "end"


def replay_in_micro_batches(
    messages: DataFrame,
    batch_seconds: int,
    settings: StreamSettings,
    start_job: Callable[[FolderTopic, StreamSettings], list[StreamingQuery]],
) -> None:
    """Run a job over `messages` with one micro-batch per `batch_seconds` of broker time, oldest first.

    Windows closed by one batch are written in the next, so the replay ends with an empty batch to flush them.
    """
    spark = messages.sparkSession
    work_dir = create_work_folder(spark, "replay")
    staging_dir = work_dir.child("waiting")
    topic_dir = work_dir.child("delivered")
    with_period = messages.withColumn(
        "period", period_index("broker_time", batch_seconds)
    )
    with_period.write.partitionBy("period").parquet(staging_dir.path)
    create_empty_df(spark, schemas.MESSAGES).write.parquet(
        staging_dir.child(_FINAL_DELIVERY).path
    )
    partition_names = sorted(
        staging_dir.find("period=*"), key=lambda name: int(name.removeprefix("period="))
    )

    topic_dir.make_folder()
    spark_conf = {**settings.spark_settings, **SKIP_EMPTY_BATCHES}
    replay_settings = replace(
        settings, follow=True, trigger_seconds=0, spark_settings=spark_conf
    )
    queries = start_job(FolderTopic(topic_dir.path), replay_settings)
    try:
        for name in (*partition_names, _FINAL_DELIVERY):
            work_dir.reveal(topic_dir.child(name), part=f"waiting/{name}")
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
        work_dir.remove()
