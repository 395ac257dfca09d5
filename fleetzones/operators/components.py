"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node takes the minimum-hash node among itself and its neighbours as its representative, and the
edges are relabelled to match. This shrinks any graph by a constant factor, including long chains. Once at most
`MAX_SINGLE_TASK_EDGES` edges remain, a single task finishes with a local union-find.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, xxhash64

from fleetzones.operators.lookup import join_lookup
from fleetzones.schemas import schema
from fleetzones.session import MAX_SINGLE_TASK_EDGES, register_pickle_by_value
from fleetzones.sources.storage import materialize, materialize_with_count

register_pickle_by_value(__name__)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the undirected edges (`a`, `b`) with its `component`, identified by its minimum node ID."""
    return _compute_components(edges.select("a", "b"), seed=0)


def _compute_components(edges: DataFrame, seed: int) -> DataFrame:
    edges, edge_count = materialize_with_count(edges)
    if edge_count <= MAX_SINGLE_TASK_EDGES.of(edges.sparkSession):
        node_type = edges.schema["a"].dataType
        return edges.coalesce(1).mapInPandas(
            _run_local_union_find, schema(node=node_type, component=node_type)
        )

    neighbourhoods = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
    )
    representative = min_by("other", xxhash64("other", lit(seed)))
    mapping = materialize(
        neighbourhoods.groupBy("node").agg(representative.alias("name"))
    )
    relabelled = (
        edges.join(mapping.toDF("a", "name_a"), "a")
        .join(mapping.toDF("b", "name_b"), "b")
        .where("name_a <> name_b")
    )
    contracted = relabelled.selectExpr(
        "least(name_a, name_b) AS a", "greatest(name_a, name_b) AS b"
    ).distinct()

    node_labels = mapping.join(
        _compute_components(contracted, seed + 1).toDF("name", "label"), "name", "left"
    )
    node_labels = materialize(
        node_labels.selectExpr("node", "coalesce(label, name) AS label")
    )
    component_ids = materialize(
        node_labels.groupBy("label").agg(F.min("node").alias("component"))
    )
    return join_lookup(node_labels, component_ids, ["label"]).drop("label")


def _run_local_union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each root to its smallest neighbouring root and compress paths, until no edge connects two trees."""
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    codes, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]]), sort=True)
    a, b = codes.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "component": nodes[root]})
