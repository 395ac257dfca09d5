"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source gets a word budget, which is first filled with as many full epochs as fit. For the remainder, every document
is assigned the sampling key -ln(u) / quality, and documents are selected in key order until the running sum of their
sizes reaches the budget. `u` is a hash of the document, so sampling is deterministic across reruns and task retries.
The running sum is computed in slices, so a source of any size is distributed across the cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetzones.llm.common.columns import (
    DOCUMENT_KEY_TYPE,
    document_key,
    text_or_empty,
    split_words,
)
from fleetzones.llm.common.skew import with_running_sum
from fleetzones.llm.common.steps import stored_steps
from fleetzones.operators.lookup import join_lookup
from fleetzones.sources.storage import materialize

_MIN_QUALITY = 1e-6


@dataclass(frozen=True)
class MixConfig:
    """The size of the mix as a `share` of the total word count, the epoch limit per source, and the sampling seed."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def plain_text_score() -> Column:
    """Return a cheap quality heuristic for use as a sampling weight.

    The score is the fraction of characters that are not ASCII uppercase letters, digits or punctuation, raised to the
    fourth power.
    """
    text = text_or_empty()
    non_plain_count = octet_length(regexp_replace(text, r"[^!-`{-~]+", ""))
    return F.pow(1 - try_divide(non_plain_count, length(text)), 4)


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, with sources in code point order and null last."""
    sources = materialize(
        docs.select("source").distinct().withColumn("is_null", col("source").isNull())
    )
    ranked = with_running_sum(sources, [], ["is_null", "source"], lit(1))
    weight_index = ((col("so_far") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, `source_size`, source `target` and number of `copies`.

    `weights` has a `weight` per `source`. Targets are proportional to weight but capped at `max_epochs` times the
    source size, and the excess is redistributed. A source without a positive weight is not sampled, and null is treated
    as a regular source. Documents are never split, so a source's word count is within half a document of its target.

    `quality` is an expression over `docs` and defaults to `plain_text_score`. Documents whose quality is null, NaN or
    not positive get the lowest sampling weight. A text that is null or has no words has size 0. Duplicate rows are
    counted separately.
    """
    return _build_plan(docs, weights, quality, config).select(
        "key.document.doc_id", "key.source", "size", "source_size", "target", "copies"
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Return the rows of `docs`, each repeated the number of times given by `plan_mix`.

    Rows with the same id, text and source are treated as interchangeable.
    """
    copy_counts = (
        _build_plan(docs, weights, quality, config)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    distinct_docs = docs.select(
        _mix_key().alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    sampled = distinct_docs.join(copy_counts.where("copies > 0"), "key")
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _mix_key() -> Column:
    return struct(document_key(), "source").cast(
        f"struct<document {DOCUMENT_KEY_TYPE}, source string>"
    )


def _build_plan(
    docs: DataFrame, weights: DataFrame, quality: Column | None, config: MixConfig
) -> DataFrame:
    quality = (plain_text_score() if quality is None else quality).cast("double")
    uniform = (
        shiftrightunsigned(xxhash64(_mix_key(), lit(config.seed)), 12) + 0.5
    ) / 2.0**52
    sampling_key = -log(uniform) / greatest(nanvl(quality, lit(0.0)), lit(_MIN_QUALITY))
    # Wrap the source in a struct to get a null-safe join and grouping key.
    source_key = struct("source").alias("pool")
    word_count = size(split_words(text_or_empty())).cast("long")
    with stored_steps() as store:
        doc_stats = store(
            docs.select(
                _mix_key().alias("key"),
                source_key,
                word_count.alias("size"),
                sampling_key.alias("draw"),
            )
        )
        source_sizes = doc_stats.groupBy("pool").agg(F.sum("size").alias("source_size"))
        source_weights = (
            weights.where("weight > 0")
            .groupBy(source_key)
            .agg(F.sum(col("weight").cast("double")).alias("weight"))
        )
        targets = store(
            _allocate_targets(
                store(
                    source_sizes.join(source_weights, "pool", "left").fillna(
                        {"weight": 0.0}
                    )
                ),
                config,
            )
        )

        ranked = with_running_sum(doc_stats, ["pool"], ["draw", "key"], col("size"))
        full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        remaining_budget = col("target") - full_epochs * col("source_size")
        is_sampled = col("so_far") - col("size") / 2 < remaining_budget
        plan = join_lookup(ranked, targets, ["pool"]).withColumn(
            "copies", full_epochs + is_sampled.cast("long")
        )
        return materialize(
            plan.select("key", "size", "source_size", "target", "copies")
        )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate each source's word budget by water-filling.

    The words per unit of weight are increased until the uncapped sources absorb the excess from the capped ones.
    """
    capacity = col("source_size").cast("double") * config.max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * config.share
            - F.sum(when(is_capped, capacity).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.select(
                "pool",
                "source_size",
                least(capacity, weight * words_per_weight).alias("target"),
            )
        words_per_weight = remaining_budget / uncapped_weight
