"""Parquet tables partitioned by UTC day, with sorted files and idempotent writes.

The partition layout is `day_key=<yyyymmdd>/load_id=<name>/`. An append overwrites its own load partition, so a retry
adds no duplicates. A rewrite stages whole day partitions and then swaps them in for their source loads. The table's
journal records those loads as absorbed, so they are not appended again, and lets a later run recover an interrupted
rewrite.

Only one job may rewrite a table at a time: starting a rewrite while another job is staging makes the earlier job fail.
During a rewrite, jobs in the same application may append to any day, but other applications may append only to days
that are not being rewritten. Folders that were not created as a `DayTable` are never modified.
"""

import math
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from fleetzones.functions.times import day_key
from fleetzones.schemas import INT, STRING, extend_schema
from fleetzones.session import clone_session
from fleetzones.sources.storage import Location, JsonStateFile, create_empty_df

ROWS_PER_FILE = 2_000_000

_SCHEMA_FILE = "_schema.json"
_REPLACED, _MERGED = "base", "merged"
_BATCH_SUFFIX = re.compile(r"\.batch\d{12}\Z")
_LOCKS: dict[str, RLock] = {}
# Only the DataSource V2 Parquet reader supports aggregate pushdown, which reads row counts from file footers.
_COUNT_FROM_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

LoadsByDay = dict[int, list[str]]


@dataclass(frozen=True)
class TableLayout:
    """A table's name, its schema, the time column it is partitioned on, and the sort order within each file.

    Writers may omit `optional_columns`, which default to null. If `clustered` is false, the table is written without
    a shuffle, which suits input that is already grouped by day.
    """

    name: str
    schema: StructType
    time_column: str
    sort_columns: tuple[str, ...]
    optional_columns: tuple[str, ...] = ()
    clustered: bool = True


def make_batch_load_id(stream_name: str, number: int) -> str:
    """Build the load ID for a micro-batch. Streams replay only their latest batch, so the journal drops older IDs."""
    return f"{stream_name}.batch{number:012d}"


class DayTable:
    """A day-partitioned Parquet table, defined by a `TableLayout` and stored under a root folder."""

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout):
        self.spark = spark
        self.layout = layout
        self.path = f"{root}/{layout.name}"
        self._stored_schema = extend_schema(layout.schema, day_key=INT, load_id=STRING)
        self._folder = Location(spark, self.path)
        self._stage = self._folder.child("_staging")
        self._journal = JsonStateFile(self._folder, "_journal")
        self._lock = _LOCKS.setdefault(self._folder.uri(), RLock())

    def exists(self) -> bool:
        return self._folder.child(_SCHEMA_FILE).exists()

    def create(self) -> "DayTable":
        """Create the table if it does not exist, and save its schema for external tools."""
        if not self.exists():
            if self._folder.find("[!_.]*"):
                raise FileExistsError(
                    f"{self.path} holds files, but is not a table made by this library"
                )
            self._folder.child(_SCHEMA_FILE).write_text(self.layout.schema.json())
        return self

    def read(self, days: Iterable[int] | None = None) -> DataFrame:
        """Read the table, including `day_key`. If `days` is given, only those partitions are listed and read."""
        if days is None:
            return self._load(self.path).drop("load_id")
        return self._load_days(self.spark, days).drop("load_id")

    def days(self) -> list[int]:
        """List the day partitions from their folder names, without reading any data."""
        return _list_day_partitions(self._folder)

    def scattered_days(self) -> list[int]:
        """List the days that need compaction: those with multiple files, unless compacted with no appends since."""
        return [
            day
            for day, (first_load, *other_loads) in self._loads().items()
            if other_loads
            or not (
                first_load.startswith(f"{_MERGED}-")
                or len(self._folder.find(f"day_key={day}/*/part-*")) == 1
            )
        ]

    def days_of(self, rows: DataFrame) -> list[int]:
        """Return the day partitions that `rows` would be written to."""
        return sorted(
            day
            for (day,) in rows.select(day_key(self.layout.time_column))
            .distinct()
            .collect()
        )

    def holds(self, load_id: str) -> bool:
        return bool(
            self._folder.find(f"day_key=*/load_id={_validate_load_id(load_id)}")
            or self._days_that_absorbed(load_id)
        )

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append `rows` idempotently as `load_id`, overwriting any earlier attempt and skipping days that absorbed it."""
        self._require_own_table()
        with self._lock:
            prepared_df = self._placed(rows, _validate_load_id(load_id))
            if absorbed_days := self._days_that_absorbed(load_id):
                prepared_df = prepared_df.where(~col("day_key").isin(absorbed_days))
            self._write(self._clustered(prepared_df), self._folder, "dynamic")

    def replace_days(self, rows: DataFrame) -> list[int]:
        """Overwrite the day partitions present in `rows`, and return those days."""
        self.finish_interrupted()
        prepared_df = self._clustered(self._placed(rows, _generate_load_id(_REPLACED)))
        existing_loads = self._loads()
        if not existing_loads:
            self._write(prepared_df, self._folder, "dynamic")
            return self.days()
        self._stage_days(prepared_df)
        days = _list_day_partitions(self._stage)
        self._commit({day: existing_loads.get(day, []) for day in days})
        return days

    def rewrite_days(
        self,
        days: Iterable[int],
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Apply `transform` to the given day partitions and compact them. Concurrently appended loads are preserved."""
        self.finish_interrupted()
        with self._lock:
            existing_loads = self._loads()
            replaced_loads = {day: existing_loads.get(day, []) for day in days}
            if not replaced_loads:
                return
            source_df = self._load_days(self._rewriting_session, replaced_loads)
            self._record(replaced_loads)
        row_counts = _count_rows_by_day(source_df)
        self._stage_days(
            self._merged(
                self._placed(
                    transform(source_df.drop("load_id")), _generate_load_id(_MERGED)
                ),
                row_counts,
            )
        )
        self._commit(replaced_loads)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Replace existing rows that match `rows` on `keys`, and insert the rest. The keys must determine the day."""
        self.finish_interrupted()
        columns = self.layout.schema.names
        with self._lock:
            unchanged_df = self.read(self.days_of(rows)).join(
                rows, list(keys), "left_anti"
            )
            self.replace_days(
                rows.select(*columns).unionByName(unchanged_df.select(*columns))
            )

    def empty_days(self, days: Iterable[int]) -> None:
        """Truncate the given day partitions without reading them."""
        self.finish_interrupted()
        existing_loads = self._loads()
        if replaced_loads := {day: existing_loads.get(day, []) for day in days}:
            self._commit(replaced_loads)

    def finish_interrupted(self) -> None:
        """Recover an interrupted rewrite: publish it if it was committed, or discard its staged data if it was not."""
        self._require_own_table()
        journal = self._journal.read()
        if "pending" in journal:
            self._publish(
                {int(day): load_ids for day, load_ids in journal["pending"].items()}
            )
        elif "staging" in journal:
            self._record({})
            self._write(
                create_empty_df(self.spark, self._stored_schema), self._stage, "static"
            )

    @cached_property
    def _rewriting_session(self) -> SparkSession:
        return clone_session(self.spark, _COUNT_FROM_FOOTERS)

    def _stage_days(self, prepared_df: DataFrame) -> None:
        staging_token = uuid.uuid4().hex
        self._record({}, staging=staging_token)
        self._write(prepared_df, self._stage, "static")
        if self._journal.read().get("staging") != staging_token:
            raise RuntimeError(
                f"another job began to rewrite {self.path} meanwhile; this one has changed nothing"
            )

    def _commit(self, replaced_loads: LoadsByDay) -> None:
        """Commit and publish a rewrite. The commit point is the journal write that marks `replaced_loads` as pending."""
        with self._lock:
            self._record(replaced_loads, pending=replaced_loads)
            self._publish(replaced_loads)

    def _publish(self, replaced_loads: LoadsByDay) -> None:
        """Swap staged partitions in for their source loads. Concurrently appended loads are moved to staging first."""
        with self._lock:
            for day, load_ids in self._loads().items():
                retained_load_ids = sorted(
                    set(load_ids) - set(replaced_loads.get(day, ()))
                )
                if len(retained_load_ids) == len(load_ids):
                    continue
                if retained_load_ids:
                    self._record({day: retained_load_ids}, pending=replaced_loads)
                for partition_path in (
                    f"day_key={day}/load_id={load_id}" for load_id in retained_load_ids
                ):
                    self._folder.child(partition_path).merge_into(
                        self._stage.child(partition_path)
                    )
                self._empty(day)
            for day in _list_day_partitions(self._stage):
                self._stage.child(f"day_key={day}").merge_into(
                    self._folder.child(f"day_key={day}")
                )
            self._record({})

    def _record(self, absorbed: LoadsByDay, **rewrite_state: LoadsByDay | str) -> None:
        """Update the journal with the rewrite state and the `absorbed` loads, which must not be appended again."""
        with self._lock:
            absorbed_by_day = self._journal.read().get("absorbed", {})
            for day, load_ids in absorbed.items():
                appended_ids = sorted(
                    name
                    for name in (*absorbed_by_day.get(str(day), ()), *load_ids)
                    if not _is_reserved_load_id(name)
                )
                absorbed_by_day[str(day)] = list(
                    {
                        _BATCH_SUFFIX.sub(".batch", name): name for name in appended_ids
                    }.values()
                )
            self._journal.write({"absorbed": absorbed_by_day, **rewrite_state})

    def _days_that_absorbed(self, load_id: str) -> list[int]:
        return [
            int(day)
            for day, load_ids in self._journal.read().get("absorbed", {}).items()
            if load_id in load_ids
        ]

    def _empty(self, day: int) -> None:
        """Truncate a day partition by overwriting it with an empty result."""
        null_columns = ", ".join(["NULL"] * (len(self.layout.schema) + 1))
        view_name = f"{self.layout.name}_{uuid.uuid4().hex}"
        self._load(self.path, partitionOverwriteMode="static").createTempView(view_name)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {view_name} PARTITION (day_key = {day:d}, load_id) SELECT {null_columns} LIMIT 0"
            )
        finally:
            self.spark.catalog.dropTempView(view_name)

    def _require_own_table(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"{self.path} is not a table made by this library")

    def _loads(self) -> LoadsByDay:
        loads_by_day = defaultdict(list)
        for partition_path in self._folder.find("day_key=*/load_id=*"):
            day_folder, load_id = partition_path.split("/load_id=")
            loads_by_day[_parse_day_key(day_folder)].append(load_id)
        return dict(loads_by_day)

    def _placed(self, rows: DataFrame, load_id: str) -> DataFrame:
        missing_columns = set(self.layout.optional_columns) - set(rows.columns)
        cast_exprs = [
            f"CAST({'NULL' if field.name in missing_columns else field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.layout.schema
        ]
        partition_columns = {
            "day_key": day_key(self.layout.time_column),
            "load_id": lit(load_id),
        }
        return rows.selectExpr(*cast_exprs).withColumns(partition_columns)

    def _clustered(self, prepared_df: DataFrame) -> DataFrame:
        """Rebalance a clustered table to colocate each zone's rows, split skewed partitions and coalesce small ones."""
        return (
            prepared_df.hint("rebalance", "day_key", self.layout.sort_columns[0])
            if self.layout.clustered
            else prepared_df
        )

    def _merged(self, prepared_df: DataFrame, row_counts: dict[int, int]) -> DataFrame:
        """Repartition to one file per day. Days over `ROWS_PER_FILE` rows are range-partitioned on the sort columns."""
        large_days = [
            day for day, row_count in row_counts.items() if row_count > ROWS_PER_FILE
        ]
        if not large_days:
            return prepared_df.repartition(max(len(row_counts), 1), "day_key")
        range_columns = [
            when(col("day_key").isin(large_days), col(name))
            for name in self.layout.sort_columns
        ]
        return prepared_df.repartitionByRange(
            math.ceil(sum(row_counts.values()) / ROWS_PER_FILE),
            "day_key",
            *range_columns,
        )

    def _write(
        self, prepared_df: DataFrame, folder: Location, overwrite_mode: str
    ) -> None:
        sorted_df = prepared_df.sortWithinPartitions(
            "day_key", "load_id", *self.layout.sort_columns
        )
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy("day_key", "load_id").parquet(folder.path)

    def _load(self, *paths: str, **options: str) -> DataFrame:
        return (
            self.spark.read.schema(self._stored_schema)
            .options(**options)
            .parquet(*paths)
        )

    def _load_days(self, spark: SparkSession, days: Iterable[int]) -> DataFrame:
        partition_paths = [
            f"{self.path}/day_key={day}" for day in set(days) & set(self.days())
        ]
        return (
            spark.read.schema(self._stored_schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )


def _count_rows_by_day(df: DataFrame) -> dict[int, int]:
    """Count rows per day. Aggregate pushdown requires grouping by all partition columns, so loads are summed here."""
    row_counts = Counter()
    for day, _, count in df.groupBy("day_key", "load_id").count().collect():
        row_counts[day] += count
    return row_counts


def _list_day_partitions(folder: Location) -> list[int]:
    return [_parse_day_key(name) for name in folder.find("day_key=*")]


def _parse_day_key(folder_name: str) -> int:
    return int(folder_name.removeprefix("day_key="))


def _generate_load_id(kind: str) -> str:
    return f"{kind}-{uuid.uuid4().hex[:12]}"


def _is_reserved_load_id(load_id: str) -> bool:
    return load_id.partition("-")[0] in (_REPLACED, _MERGED)


def _validate_load_id(load_id: str) -> str:
    if _is_reserved_load_id(load_id):
        raise ValueError(
            f"load ids that start with {_REPLACED!r} or {_MERGED!r} are kept for rewritten days"
        )
    if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
        raise ValueError("a load id is made of letters, digits, '_', '.' and '-'")
    return load_id
