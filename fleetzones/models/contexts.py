"""Back-off models: one estimate per context, from the most specific level down to the global one.

A level is a tuple of non-null feature columns. A model is a single DataFrame with one row per `level` and combination
of that level's feature values. Features that are not part of the level are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fleetzones.operators.lookup import fits_broadcast, join_lookup
from fleetzones.operators.quantiles import median, compute_value_counts

ContextLevels = Sequence[tuple[str, ...]]


def get_context_columns(levels: ContextLevels) -> list[str]:
    return ["level", *dict.fromkeys(feature for level in levels for feature in level)]


def explode_context_levels(
    examples: DataFrame, levels: ContextLevels, value_col: str
) -> DataFrame:
    """Emit each example's `value_col` once per level, so that a single aggregation can fit all levels."""
    columns = get_context_columns(levels)
    stack_args = [
        expr
        for level_index, level in enumerate(levels)
        for expr in (
            str(level_index),
            *(feature if feature in level else "NULL" for feature in columns[1:]),
        )
    ]
    return examples.selectExpr(
        f"stack({len(levels)}, {', '.join(stack_args)}) AS ({', '.join(columns)})",
        value_col,
    )


def fit_medians(
    examples: DataFrame, levels: ContextLevels, value_col: str, least_examples: int
) -> DataFrame:
    """Return the median of the integer `value_col` as `estimate` for each context.

    Contexts with fewer than `least_examples` examples are dropped, except at the last level.
    """
    context_cols = get_context_columns(levels)
    counts = compute_value_counts(
        explode_context_levels(examples, levels, value_col), context_cols, value_col
    )
    eligible_counts = counts.where(
        (col("total") >= least_examples) | (col("level") == len(levels) - 1)
    )
    return eligible_counts.groupBy(*context_cols).agg(
        median(value_col).cast("double").alias("estimate")
    )


def join_level_estimates(
    df: DataFrame, model: DataFrame, levels: ContextLevels, prefix: str
) -> tuple[DataFrame, list[Column]]:
    """Join each level's `estimate` to `df`. Return the result and one column per level, null for unseen contexts."""
    estimates = []
    can_broadcast = fits_broadcast(model)
    for i, level in enumerate(levels):
        lookup = model.where(col("level") == i).select(
            *level, col("estimate").alias(f"{prefix}_{i}")
        )
        if level:
            df = join_lookup(df, lookup, level, "left", can_broadcast)
        estimates.append(col(f"{prefix}_{i}") if level else lookup.scalar())
    return df, estimates
