"""Collect Spark task metrics for a block of code, measuring rows and bytes rather than elapsed time."""

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from fleetzones.session import get_java_class


@dataclass
class TaskMetrics:
    """Metrics summed over all tasks. Scans of cached data count each batch as one row read.

    `cache_fills` maps each cached RDD's ID to the number of stages run to materialize it.
    """

    rows_read: int = 0
    bytes_read: int = 0
    rows_shuffled: int = 0
    cache_fills: Counter = field(default_factory=Counter)


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield task metrics for the `with` block. They are populated from the event log after the block exits."""
    metrics = TaskMetrics()
    with tempfile.TemporaryDirectory() as log_dir:
        with _capture_event_log(spark, Path(log_dir), "events"):
            yield metrics
        for line in Path(log_dir, "events").read_bytes().splitlines():
            event = json.loads(line)
            if task_metrics := event.get("Task Metrics"):
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.bytes_read += task_metrics["Input Metrics"]["Bytes Read"]
                metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
            elif event["Event"] == "SparkListenerStageCompleted":
                rdd_info = event["Stage Info"]["RDD Info"][0]
                if rdd_info["Storage Level"]["Use Memory"]:
                    metrics.cache_fills[rdd_info["RDD ID"]] += 1


@contextmanager
def _capture_event_log(spark: SparkSession, folder: Path, name: str) -> Iterator[None]:
    jvm_context = spark.sparkContext._jsc.sc()
    conf = (
        jvm_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = get_java_class(spark, "org.apache.spark.scheduler.EventLoggingListener")(
        name,
        jvm_context.applicationAttemptId(),
        get_java_class(spark, "java.net.URI")(folder.as_uri()),
        conf,
    )
    listener.start()
    jvm_context.listenerBus().waitUntilEmpty()
    jvm_context.addSparkListener(listener)
    try:
        yield
    finally:
        jvm_context.listenerBus().waitUntilEmpty()
        jvm_context.removeSparkListener(listener)
        listener.stop()
