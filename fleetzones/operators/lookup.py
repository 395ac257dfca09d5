"""Skew-tolerant joins of a large DataFrame to a lookup table, such as zones or routes."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit, sequence, spark_partition_id

from fleetzones.session import BROADCAST_BYTES, get_shuffle_partitions

_BYTES_PER_FIELD = 16
_MIN_SALT_BUCKETS = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within `BROADCAST_BYTES`.

    This scans `df`, so it should be materialized or cheap to compute.
    """
    row_bytes_sql = (
        f"octet_length(string(struct(*))) + {_BYTES_PER_FIELD * len(df.columns)}"
    )
    ((size_bytes,),) = df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").collect()
    return size_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    use_broadcast: bool | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df` without sending all rows of a hot key to one task.

    Supports inner, left, semi and anti joins. The lookup table is broadcast if `use_broadcast` is true, which by
    default is decided from its size. Otherwise a salted sort-merge join is used, with more salt buckets on a larger
    cluster. Adaptive query execution handles any remaining skew.
    """
    if fits_broadcast(lookup_df) if use_broadcast is None else use_broadcast:
        return df.join(broadcast(lookup_df), list(keys), how)
    salt_buckets = max(
        _MIN_SALT_BUCKETS, math.isqrt(get_shuffle_partitions(df.sparkSession))
    )
    salted_df = df.withColumn("_salt", spark_partition_id() % salt_buckets)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(salt_buckets - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
