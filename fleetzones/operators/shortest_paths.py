"""All-pairs shortest paths using iterative joins.

Iteration `k` extends the paths found in iteration `k - 1` by one link, and materializes only those that cost less than
every path with fewer links. Earlier results are never rewritten; a pair's shortest path is its most recent entry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fleetzones.sources.storage import materialize_with_count

_PAIR_KEYS = ["source", "target"]


def find_shortest_paths(links: DataFrame) -> DataFrame:
    """Return the minimum total `cost`, and the fewest `hops` at that cost, for each pair of distinct connected nodes.

    `links` must be materialized and have `source`, `target` and a non-negative `cost`.
    """
    links = links.select(*_PAIR_KEYS, "cost").where("source <> target")
    next_links = links.toDF("target", "next_node", "next_cost")
    paths = frontier = links.withColumn("hops", lit(1))
    while True:
        extended_paths = frontier.join(next_links, "target").where(
            "source <> next_node"
        )
        extended_paths = extended_paths.selectExpr(
            "source",
            "next_node AS target",
            "cost + next_cost AS cost",
            "hops + 1 AS hops",
        )
        min_costs = (
            extended_paths.unionByName(
                paths.selectExpr(*_PAIR_KEYS, "cost AS cost_before"),
                allowMissingColumns=True,
            )
            .groupBy(*_PAIR_KEYS)
            .agg(*[F.min(name).alias(name) for name in ("cost", "hops", "cost_before")])
        )
        improved_paths = min_costs.where(
            "cost < cost_before OR cost_before IS NULL"
        ).drop("cost_before")
        frontier, improved_count = materialize_with_count(improved_paths)
        if not improved_count:
            return paths.groupBy(*_PAIR_KEYS).agg(
                F.min("cost").alias("cost"), F.max("hops").alias("hops")
            )
        paths = paths.union(frontier)
