"""Exact quantiles from value counts.

Rows are first counted per value, with map-side aggregation, so a task processes a group's distinct values, such as
whole seconds, rather than all its rows. The p-quantile of n values is the ceil(p * n)-th smallest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def compute_value_counts(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the `count`, cumulative count (`rank`) and group size (`total`) for each group and value."""
    return with_cumulative_rank(
        df.groupBy(*keys, value_column).count(), keys, value_column
    )


def with_cumulative_rank(
    counts: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add `rank`, the running sum of `count` ordered by `value_column`, and `total`, its sum over the group."""
    window = Window.partitionBy(*keys).orderBy(value_column)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "rank": F.sum("count").over(window),
            "total": F.sum("count").over(unbounded_window),
        }
    )


def quantile(value_column: str, percent: int) -> Column:
    """Return a quantile aggregate over ranked value counts. An integer `percent` keeps the rank comparison exact."""
    return F.min(when(col("rank") * 100 >= col("total") * percent, col(value_column)))


def median(value_column: str) -> Column:
    return quantile(value_column, 50)


def compute_median_and_mad(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's size (`total`), `median` and median absolute deviation (`mad`)."""
    counts = compute_value_counts(df, keys, value_column).withColumn(
        "median", median(value_column).over(Window.partitionBy(*keys))
    )
    deviations = with_cumulative_rank(
        counts.withColumn("deviation", F.abs(col(value_column) - col("median"))),
        keys,
        "deviation",
    )
    return deviations.groupBy(*keys, "total", "median").agg(
        median("deviation").alias("mad")
    )
