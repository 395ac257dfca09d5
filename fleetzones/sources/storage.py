"""Shared storage helpers, built on the Hadoop FileSystem API so that any URI scheme works."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fleetzones.session import is_local, get_java_class

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_TORN_FILE_ERRORS = ("ChecksumException", "EOFException")


class Location:
    """A path to a file or folder, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(
            self.path
        )
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is the same for equivalent forms of the path."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def file_bytes(self) -> int:
        return self._files.getFileStatus(self._hadoop_path).getLen()

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._hadoop_path.suffix(f"/{pattern}")) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def merge_into(self, target: "Location") -> None:
        """Recursively move this folder's files into `target`, keeping existing files. Safe to retry if interrupted."""
        if not target.exists():
            self._files.mkdirs(target._hadoop_path.getParent())
            if not self._files.rename(self._hadoop_path, target._hadoop_path):
                raise OSError(f"could not rename {self.path} to {target.path}")
        elif not self.is_file():
            for name in self.find("*"):
                self.child(name).merge_into(target.child(name))


class JsonStateFile:
    """A small JSON state record. Writes alternate between two files, so a crash mid-write leaves one copy intact."""

    def __init__(self, folder: Location, name: str):
        self._copies = [folder.child(f"{name}.{index}.json") for index in range(2)]

    def read(self) -> dict:
        """Return the latest state, or an empty dict if none has been written."""
        return self._newest()[1]

    def write(self, content: dict) -> None:
        revision = self._newest()[0] + 1
        self._copies[revision % 2].write_text(json.dumps([revision, content]))

    def _newest(self) -> tuple[int, dict]:
        revisions = {-1: {}}
        for state_file in filter(Location.exists, self._copies):
            try:
                revisions.update([json.loads(state_file.read_text())])
            except json.JSONDecodeError:
                continue
            except Py4JJavaError as error:
                if (
                    error.java_exception.getClass().getSimpleName()
                    not in _TORN_FILE_ERRORS
                ):
                    raise
        return max(revisions), revisions[max(revisions)]


class ManagedFolder(Location):
    """A uniquely named folder owned by the current run. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._hadoop_path)

    def reveal(self, target: Location, part: str = "") -> None:
        """Publish the folder, or its subpath `part`, by renaming it to `target` so that its files appear atomically."""
        if target.exists() or not self._files.rename(
            self.child(part)._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not rename {self.child(part).path} to {target.path}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetzones-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a uniquely named work folder under the shared folder."""
    return ManagedFolder(spark, f"{get_shared_folder(spark)}/fleetzones", purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back. The files survive executor loss and are deleted on exit."""
    folder = create_work_folder(rows.sparkSession, "step")
    materialized_df = _store(rows, folder)
    folder.remove_at_exit()
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block. Use this for repeated steps in long-running jobs."""
    folder = create_work_folder(rows.sparkSession, "step")
    try:
        yield _store(rows, folder)
    finally:
        folder.remove()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the row count, which comes from the Parquet footers without a scan."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition `rows` if there are fewer partitions than cores. Use this before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def _store(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
