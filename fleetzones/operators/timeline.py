"""Ordered window functions that stay parallel under key skew.

`Window.partitionBy(key)` sends all of a key's rows to one task, and a factory-default id shared by many buses can
account for a large part of a table. A `Timeline` detects such hot keys in a bounded sample and range-partitions each
into consecutive slices, over which the window then runs. The sample only determines the slice boundaries: every row is
processed, and the results match those of the unsplit window. Two operations work across slice boundaries:

* `with_previous` lags by one row. Each boundary row is duplicated into the next slice, at negligible cost.
* `scan` computes running aggregates. A second pass over only the hot keys carries forward one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lag,
    last,
    lit,
    max_by,
    struct,
    when,
)

from fleetzones.session import (
    BROADCAST_BYTES,
    MIN_SLICE_ROWS,
    MAX_TASK_ROWS,
    cached,
    get_shuffle_partitions,
    get_sort_task_count,
)

SLICE_COLUMN = "_slice"

_SAMPLES_PER_SLICE = 16
_SLICES_PER_PARTITION = 4
_BYTES_PER_CARRY = 256


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed slice by slice.

    `fold` aggregates values over an ordered window, `summarise` aggregates a whole slice given each row's sort key,
    and `combine` merges a row's result within its slice with the aggregate of all preceding slices.
    """

    value: Column
    includes_row: bool
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def last_non_null(value: Column) -> RunningAggregate:
    """Return a running aggregate of the last non-null value up to and including the current row."""
    return RunningAggregate(
        value,
        includes_row=True,
        fold=lambda values: last(values, ignorenulls=True),
        summarise=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def last_non_null_before(value: Column) -> RunningAggregate:
    """Return a running aggregate of the last non-null value before the current row."""
    return replace(last_non_null(value), includes_row=False)


def max_before(value: Column) -> RunningAggregate:
    """Return a running maximum that excludes the current row."""
    return RunningAggregate(
        value,
        includes_row=False,
        fold=F.max,
        summarise=lambda values, _: F.max(values),
        combine=greatest,
    )


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum of a non-null integer or boolean column, including the current row."""
    return RunningAggregate(
        value.cast("long"),
        includes_row=True,
        fold=F.sum,
        summarise=lambda values, _: F.sum(values),
        combine=lambda slice_sum, prefix_sum: slice_sum + coalesce(prefix_sum, lit(0)),
    )


@dataclass(frozen=True)
class Timeline:
    """A window plan for rows partitioned by non-null `keys` and ordered without ties by `order`.

    `cuts` holds the slice boundaries, with one row per hot key, or is None if there are no hot keys. `slice_count` is
    the total number of slices across hot keys and `most_slices` is the maximum for one key; both are bounded by a few
    per partition. `tasks` is the partition count that keeps per-task sorts small for a large keyed table, or None to
    use the session default.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    slice_count: int = 0
    most_slices: int = 1
    tasks: int | None = None

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
        min_slice_rows: int | None = None,
    ) -> "Timeline":
        """Choose slice boundaries from a sample of about 64 rows per shuffle partition or task, whichever is more.

        `rows` is counted first unless an approximate `row_count` is given. Sampling is skipped if there are too few
        rows for two slices.
        """
        spark = rows.sparkSession
        row_count = rows.count() if row_count is None else row_count
        tasks = get_sort_task_count(spark, row_count) if keys else None
        target_slice_rows = row_count // (
            _SLICES_PER_PARTITION * max(get_shuffle_partitions(spark), tasks or 0)
        )
        slice_rows = max(min_slice_rows or MIN_SLICE_ROWS.of(spark), target_slice_rows)
        if row_count < 2 * slice_rows:
            return cls(tuple(keys), tuple(order), tasks=tasks)
        samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
        sample_df = rows.select(*keys, struct(*order).alias("place")).sample(
            fraction=samples_per_slice / slice_rows, seed=1
        )
        boundaries = (
            sample_df.groupBy(*keys)
            .agg(expr("sort_array(collect_list(place)) AS places"))
            .where(f"size(places) >= {2 * samples_per_slice}")
            .selectExpr(
                *keys,
                f"array_distinct(filter(places, (place, i) -> (i + 1) % {samples_per_slice} = 0)) AS _cuts",
            )
            .toArrow()
        )
        if not boundaries.num_rows:
            return cls(tuple(keys), tuple(order), tasks=tasks)
        slice_counts = [
            len(key_boundaries) + 1 for key_boundaries in boundaries["_cuts"]
        ]
        return cls(
            tuple(keys),
            tuple(order),
            spark.createDataFrame(boundaries),
            sum(slice_counts),
            max(slice_counts),
            tasks,
        )

    @classmethod
    def plan_in_one_pass(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Like `plan` for keyed rows, but estimate the row count from the sample instead of running a full count."""
        spark = rows.sparkSession
        slice_rows = MIN_SLICE_ROWS.of(spark)
        task_rows = MAX_TASK_ROWS.of(spark)
        rows_per_sample = max(min(slice_rows, task_rows) // _SAMPLES_PER_SLICE, 1)
        with cached(
            rows.select(*keys, *order).sample(fraction=1 / rows_per_sample, seed=0)
        ) as sample_df:
            row_count = sample_df.count() * rows_per_sample
            # Once every shuffle partition reaches the task row limit, scale the task count instead of the slice size.
            capped_row_count = min(row_count, task_rows * get_shuffle_partitions(spark))
            timeline = cls.plan(
                sample_df,
                keys,
                order,
                capped_row_count // rows_per_sample,
                slice_rows // rows_per_sample,
            )
        return replace(timeline, tasks=get_sort_task_count(spark, row_count))

    @property
    def is_cut(self) -> bool:
        return self.cuts is not None

    @property
    def window(self) -> WindowSpec:
        """The window spec for one slice. Successive windows over the same slices share one shuffle."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def per(self, key: str, max_cardinality: int) -> "Timeline":
        """Add a partition key with at most `max_cardinality` distinct values. Only for already sliced rows."""
        return replace(
            self, keys=(*self.keys, key), slice_count=self.slice_count * max_cardinality
        )

    def then_by(self, *columns: str) -> "Timeline":
        """Append tie-breaker columns to the sort order. Only for already sliced rows."""
        return replace(self, order=(*self.order, *columns))

    def slice(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`: 0 for unsplit keys, and 1, 2, ... for the consecutive slices of a hot key."""
        return (
            self._locate(rows).drop("_at_cut")
            if self.is_cut
            else rows.withColumn(SLICE_COLUMN, lit(0))
        )

    def deal(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        """Repartition `rows` into `tasks` partitions, if set, by the keys and `extra_keys`.

        Windows partitioned by those columns then need no further shuffle.
        """
        return (
            rows.repartition(self.tasks, *self.keys, *extra_keys)
            if self.tasks
            else rows
        )

    def with_previous(self, rows: DataFrame, **columns: Column | str) -> DataFrame:
        """Slice `rows` and add `columns` lagged by one row. `rows` must contain every row used for planning."""
        window = self.window
        lagged_columns = {
            name: lag(column).over(window) for name, column in columns.items()
        }
        if not self.is_cut:
            return self.slice(self.deal(rows)).withColumns(lagged_columns)
        overlapping_df = (
            self._locate(rows)
            .selectExpr("*", "explode(if(_at_cut, array(0, 1), array(0))) AS _repeat")
            .withColumn(SLICE_COLUMN, expr(f"{SLICE_COLUMN} + _repeat"))
        )
        return (
            self.deal(overlapping_df, SLICE_COLUMN)
            .withColumns(lagged_columns)
            .where("_repeat = 0")
            .drop("_at_cut", "_repeat")
        )

    def scan(self, sliced_df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate to already sliced rows."""
        scanned_df = self.scan_slices(sliced_df, **aggregates)
        return (
            self.carry_over(
                scanned_df, self.carries(sliced_df, **aggregates), **aggregates
            )
            if self.is_cut
            else scanned_df
        )

    def scan_slices(
        self, sliced_df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Compute each running aggregate independently within each slice (the first phase of `scan`)."""
        window = self.window
        return sliced_df.withColumns(
            {
                name: agg.fold(agg.value).over(_running_frame(window, agg.includes_row))
                for name, agg in aggregates.items()
            }
        )

    def carries(
        self, sliced_df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """For each slice of a hot key, compute each aggregate over the preceding slices as `_carried_<name>`."""
        sort_key = struct(*self.order)
        preceding_slices = _running_frame(
            Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN), includes_row=False
        )
        slice_aggs = [
            agg.summarise(agg.value, sort_key).alias(name)
            for name, agg in aggregates.items()
        ]
        prefix_aggs = [
            agg.fold(name).over(preceding_slices).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ]
        return (
            self.oversized(sliced_df)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*slice_aggs)
            .select(*self.keys, SLICE_COLUMN, *prefix_aggs)
        )

    def carry_over(
        self,
        scanned_df: DataFrame,
        carries_df: DataFrame,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Merge the output of `carries` into the columns from `scan_slices` (the second phase of `scan`)."""
        if self.slice_count * _BYTES_PER_CARRY <= BROADCAST_BYTES.of(
            scanned_df.sparkSession
        ):
            carries_df = broadcast(carries_df)
        combined_columns = {
            name: agg.combine(col(name), col(f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
        joined_df = scanned_df.join(carries_df, [*self.keys, SLICE_COLUMN], "left")
        return joined_df.withColumns(combined_columns).drop(
            *[f"_carried_{name}" for name in aggregates]
        )

    def oversized(self, rows: DataFrame) -> DataFrame:
        """Return the rows of the hot keys, which are split into slices."""
        hot_keys = self.cuts.drop("_cuts")
        return (
            rows.join(broadcast(hot_keys), hot_keys.columns, "left_semi")
            if hot_keys.columns
            else rows
        )

    def whole(self, rows: DataFrame) -> DataFrame:
        """Return the rows of the keys that are not split."""
        hot_keys = self.cuts.drop("_cuts")
        return (
            rows.join(broadcast(hot_keys), hot_keys.columns, "left_anti")
            if hot_keys.columns
            else rows.limit(0)
        )

    def _locate(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN` and `_at_cut`, which flags the last row before a slice boundary."""
        if self.keys:
            sliced_df = rows.join(broadcast(self.cuts), list(self.keys), "left")
            boundaries = col("_cuts")
        else:
            sliced_df, boundaries = rows, self.cuts.scalar()
        slice_id = col(SLICE_COLUMN)
        sort_key = col("_place")
        sliced_df = sliced_df.withColumns(
            {
                SLICE_COLUMN: boundaries.isNotNull().cast("int"),
                "_place": struct(*self.order),
            }
        )
        # Binary search over the key's boundaries, unrolled so that it stays within whole-stage codegen.
        for power in reversed(range((self.most_slices - 1).bit_length())):
            step = 2**power
            is_past_boundary = get(boundaries, slice_id + (step - 2)) < sort_key
            sliced_df = sliced_df.withColumn(
                SLICE_COLUMN,
                when(is_past_boundary, slice_id + step).otherwise(slice_id),
            )
        return sliced_df.withColumn(
            "_at_cut", get(boundaries, slice_id - 1) == sort_key
        ).drop("_cuts", "_place")


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **columns: Column | str
) -> DataFrame:
    """Add `columns` lagged by one row. `rows` is read twice, so it should be materialized or cheap to compute."""
    return (
        Timeline.plan(rows, keys, order)
        .with_previous(rows, **columns)
        .drop(SLICE_COLUMN)
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates. `rows` is read more than once, so it should be materialized or cheap to compute."""
    timeline = Timeline.plan(rows, keys, order)
    return timeline.scan(timeline.slice(rows), **aggregates).drop(SLICE_COLUMN)


def _running_frame(window: WindowSpec, includes_row: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if includes_row else -1
    )
