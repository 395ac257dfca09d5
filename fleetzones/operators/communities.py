"""Community detection on a weighted graph by parallel greedy modularity merging, implemented with joins.

In each iteration, every community selects the neighbour with the highest modularity gain. Some communities act as merge
targets. Those that selected a target merge into it in descending order of gain, provided that the gain is still positive
after all earlier candidates have merged. As a result, every iteration increases modularity, a hub absorbs all its leaves
at once, and every community is connected.

Normally a community merges into a higher-degree partner whose own best partner does not have a higher degree still. A
chain of increasing weights would then contract by only one edge per iteration, so every third iteration chooses targets
by hash instead, among pairs that are almost mutual best partners.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from fleetzones.operators.timeline import running_sum, scan
from fleetzones.sources.storage import materialize, materialize_with_count

_ALMOST_MUTUAL = 0.9


def detect_communities(links: DataFrame) -> DataFrame:
    """Return each `node` with its `community`, identified by the community's minimum node ID.

    `links` must be materialized, with one row per node pair: `a`, `b` and an integer `weight`.
    """
    members = (
        links.selectExpr("explode(array(a, b)) AS node")
        .distinct()
        .selectExpr("node", "node AS name")
    )
    for iteration in count(1):
        best_partners, candidate_count = materialize_with_count(
            _find_best_partners(links)
        )
        if not candidate_count:
            community_ids = members.groupBy("name").agg(
                F.min("node").alias("community")
            )
            return members.join(materialize(community_ids), "name").select(
                "node", "community"
            )
        merges = materialize(_merges(best_partners, iteration))
        members = materialize(_apply_merges(members, "name", merges))
        relabelled = _apply_merges(_apply_merges(links, "a", merges), "b", merges)
        contracted = relabelled.groupBy(least("a", "b"), greatest("a", "b")).sum(
            "weight"
        )
        links = materialize(contracted.toDF("a", "b", "weight"))


def _find_best_partners(links: DataFrame) -> DataFrame:
    """Return the best `partner` of each `node` with a positive gain, defined as `pull` minus the product of degrees."""
    directed_edges = links.selectExpr(
        "stack(2, a, b, b, a) AS (node, partner)", "weight"
    )
    degrees = directed_edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    total_weight = directed_edges.agg(F.sum("weight").cast("double")).scalar()
    # The tie-breaker is symmetric, so the endpoints of the globally best edge always select each other.
    tie_break = xxhash64(least("node", "partner"), greatest("node", "partner")).alias(
        "tie_break"
    )
    return (
        directed_edges.where("node <> partner")
        .join(degrees, "node")
        .join(degrees.toDF("partner", "partner_degree"), "partner")
        .withColumn("pull", col("weight") * total_weight)
        .withColumn("gain", expr("pull - double(degree) * partner_degree"))
        .where("gain > 0")
        .groupBy("node", "degree")
        .agg(
            F.max(struct("gain", tie_break, "partner", "partner_degree", "pull")).alias(
                "best"
            )
        )
        .select("node", "degree", "best.*")
    )


def _merges(best_partners: DataFrame, number: int) -> DataFrame:
    """Return each `node` that merges into its `partner` in iteration `number`."""

    def is_merge_target(node_col: str) -> Column:
        return xxhash64(node_col, lit(number)) < 0

    partner_ranks_higher = expr(
        "partner_degree > degree OR (partner_degree = degree AND partner < node)"
    )
    partner_choices = best_partners.select("node", "gain", partner_ranks_higher).toDF(
        "partner", "partner_gain", "partner_looks_up"
    )
    if number % 3:
        can_merge = partner_ranks_higher & ~col("partner_looks_up")
    else:
        can_merge = (
            is_merge_target("partner")
            & ~is_merge_target("node")
            & (col("gain") >= _ALMOST_MUTUAL * col("partner_gain"))
        )
    candidates = (
        best_partners.join(partner_choices, "partner")
        .where(can_merge)
        .withColumn("loss", -col("gain"))
    )
    cumulative = scan(
        candidates, ["partner"], ["loss", "node"], joined=running_sum(col("degree"))
    )
    return cumulative.where(
        "pull > double(degree) * (partner_degree + joined - degree)"
    ).select("node", "partner")


def _apply_merges(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = rows.join(merges.toDF(column, "partner"), column, "left")
    return joined.withColumn(column, coalesce("partner", column)).drop("partner")
