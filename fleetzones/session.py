"""SparkSession helpers and the size thresholds read from the Spark configuration."""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from py4j.java_gateway import JavaClass
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Jobs rerun many of the same stages, especially across micro-batches, so avoid recompiling the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class StrategyThreshold:
    """A size threshold at which an operator switches execution strategy. It does not affect correctness."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = StrategyThreshold(
    "spark.fleetzones.broadcastBytes", 128 * 1024 * 1024
)
MIN_SLICE_ROWS = StrategyThreshold("spark.fleetzones.minSliceRows", 25_000)
MAX_SINGLE_TASK_EDGES = StrategyThreshold("spark.fleetzones.singleTaskEdges", 200_000)
MAX_TASK_ROWS = StrategyThreshold("spark.fleetzones.taskRows", 250_000)


def build_session(
    app_name: str = "fleetzones",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_sort_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks to sort `row_count` rows with, or None if a single task is enough.

    The count is high enough to use all cores and to limit each task to roughly `MAX_TASK_ROWS` rows.
    """
    num_tasks = math.ceil(row_count / MAX_TASK_ROWS.of(spark))
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where every task runs in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a JVM class through Py4J, for the few APIs that PySpark does not expose."""
    return getattr(spark._jvm, name)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply `settings` to the clone only, so that they do not affect concurrent jobs."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings for the duration of a `with` block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Cached partitions are recomputed if an executor is lost."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and wait for all of them. Raise if any action fails."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that the module does not have to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
