"""Weighted PageRank by power iteration, with one join and one aggregation per iteration.

Teleportation is modelled with a virtual hub node: each node sends the hub the share of its score that does not follow
a link, and the hub redistributes its score uniformly. In this Markov chain the other nodes' scores are proportional to
their PageRank. An iteration needs no global sum, so several run as one job before lineage is truncated and convergence
is checked.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, when

from fleetzones.session import cached, get_shuffle_partitions
from fleetzones.sources.storage import materialize, materialize_with_count

STEPS_PER_JOB = 8

_HUB = -1
# A self-loop on the hub prevents scores from oscillating between the hub and dangling nodes.
_HUB_KEEPS = 0.25
_LINKS_PER_PARTITION = 500_000


def compute_pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return the PageRank `score` of each `node`.

    `links` must be materialized and have `source`, `target` and a positive `weight`. Dangling nodes distribute their
    score over all nodes, and the scores sum to 1. Iteration stops when the L1 change in scores over a whole job is
    at most `tolerance`.
    """
    endpoints = links.selectExpr(
        "stack(2, source, weight, target, weight * 0) AS (node, weight)"
    )
    out_weights = endpoints.groupBy("node").agg(F.sum("weight").alias("weight_out"))
    nodes, node_count = materialize_with_count(
        out_weights.withColumn("id", monotonically_increasing_id())
    )
    scores = nodes.select("id", lit(1 / max(node_count, 1)).alias("score"))
    num_partitions = min(
        links.count() // _LINKS_PER_PARTITION + 1,
        get_shuffle_partitions(links.sparkSession),
    )
    with cached(
        _build_transition_matrix(links, nodes, node_count, damping).repartition(
            num_partitions, "id"
        )
    ) as transitions:
        residual = 1.0 if node_count else 0.0
        while residual > tolerance:
            previous_scores = scores
            for _ in range(STEPS_PER_JOB):
                contributions = transitions.join(scores.hint("shuffle_hash"), "id")
                scores = (
                    contributions.groupBy("next_id")
                    .agg(expr("sum(score * share)"))
                    .toDF("id", "score")
                )
            scores = materialize(scores)
            deltas = (
                scores.union(previous_scores.selectExpr("id", "-score"))
                .groupBy("id")
                .agg(F.sum("score").alias("by"))
            )
            (residual,) = deltas.agg(F.sum(F.abs("by"))).first()
    total_score = scores.where(col("id") != _HUB).agg(F.sum("score")).scalar()
    return nodes.join(scores, "id").select(
        "node", (col("score") / total_score).alias("score")
    )


def _build_transition_matrix(
    links: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the transition probability (`share`) from each `id` to each `next_id`."""
    link_transitions = (
        links.join(nodes.withColumnRenamed("node", "source"), "source")
        .join(nodes.selectExpr("node AS target", "id AS next_id"), "target")
        .select(
            "id",
            "next_id",
            (damping * col("weight") / col("weight_out")).alias("share"),
        )
    )
    to_hub = nodes.select(
        "id", lit(_HUB), when(col("weight_out") > 0, 1 - damping).otherwise(1.0)
    )
    from_hub = nodes.select(lit(_HUB), "id", lit((1 - _HUB_KEEPS) / max(node_count, 1)))
    hub_self_loop = links.sparkSession.range(1).select(
        lit(_HUB), lit(_HUB), lit(_HUB_KEEPS)
    )
    return materialize(
        link_transitions.union(to_hub).union(from_hub).union(hub_self_loop)
    )
