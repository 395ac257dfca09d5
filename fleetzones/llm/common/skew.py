"""Skew-resistant joins, running sums and pairwise comparisons that stay parallel when one key dominates the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fleetzones.operators.timeline import SLICE_COLUMN, Timeline, running_sum
from fleetzones.session import get_shuffle_partitions

_ROWS_PER_SALT = 128
_HOT_GROUPS_PER_PARTITION = 8


def salted_join(
    df: DataFrame, groups_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `groups_df`, a materialized table with one row per `key` and its row count in `group_size`.

    Hot keys are salted by hashing the `salt_by` column of `df`. The broadcast list of hot keys has at most eight
    entries per shuffle partition, so any key that is not on it fills less than an eighth of a partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys_df = broadcast(
        groups_df.where(col("group_size") > _ROWS_PER_SALT)
        .orderBy(desc("group_size"), key)
        .limit(_HOT_GROUPS_PER_PARTITION * num_partitions)
        .select(
            key,
            least(
                ceil(col("group_size") / _ROWS_PER_SALT), lit(4 * num_partitions)
            ).alias("_salts"),
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "_salt", deterministic_salt(salt_by, num_salts)
    )
    replicated_df = groups_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add `so_far`, the inclusive running sum of `value` within each group, to a materialized `df`.

    The rows are narrow and cheap to read twice, so any group that would fill much of a partition is summed in slices.
    """
    timeline = Timeline.plan(df, keys, order_by, min_slice_rows=_ROWS_PER_SALT)
    return timeline.scan(timeline.slice(df), so_far=running_sum(value)).drop(
        SLICE_COLUMN
    )


def deterministic_salt(column: str, num_salts: Column) -> Column:
    """Hash `column` to a uniform salt in [0, num_salts). A retried task assigns its rows the same salts."""
    return pmod(xxhash64(column), num_salts)


def assign_tiles(
    members_df: DataFrame, is_probe: Column, probe_count: Column, side: int
) -> DataFrame:
    """Replicate each `bucket`'s members across tiles so that every (probe, member) pair is in exactly one `tile`.

    `members_df` has a `node` id and the bucket's `group_size`. Regardless of bucket size, a tile has at most about
    `side` rows flagged `as_probe` and as many flagged `as_member`, and its rows are contiguous within one partition.
    """
    num_cols = ceil(col("group_size") / side)
    num_rows = ceil(probe_count / side)
    grid_row = deterministic_salt("node", num_rows)
    grid_col = deterministic_salt("node", num_cols)
    col_tiles = sequence(grid_col, num_rows * num_cols - 1, num_cols)
    row_tiles = sequence(grid_row * num_cols, grid_row * num_cols + num_cols - 1)
    tiles = when(is_probe, array_union(row_tiles, col_tiles)).otherwise(col_tiles)
    role_flags = {
        "as_probe": is_probe & (floor(col("tile") / num_cols) == grid_row),
        "as_member": col("tile") % num_cols == grid_col,
    }
    tiled_df = members_df.withColumn("tile", explode(tiles)).withColumns(role_flags)
    return tiled_df.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "node"
    )
