"""Cluster near-duplicate embeddings as connected components of pairs with cosine similarity >= 0.95 (by default).

Identical vectors are collapsed into one node. Each node is list-decoded to the cap filters it passes and bucketed by
filter, shuffling only ids. Vectors are joined only to buckets with multiple nodes, after deduplicating buckets with
identical members. Buckets are verified by matrix multiplication in bounded tiles, and a pair is counted only in its
first shared bucket. A tile emits one count and one edge per vector rather than every matching pair.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from fleetzones.llm.common.batches import Batches, make_int64_batch, rebatch_by_group
from fleetzones.llm.common.ragged import Ragged
from fleetzones.llm.common.skew import salted_join, assign_tiles
from fleetzones.llm.common.steps import Materializer, stored_steps
from fleetzones.llm.embeddings.filters import CapFilters, normalize_rows
from fleetzones.operators.components import find_connected_components
from fleetzones.sources.storage import materialize

TILE_SIDE = 1024


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.95,
    miss_rate: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vectors_df` (`vec_id`, `embedding`).

    `n_links` is the number of other rows it matches directly, and `component_id` is the minimum id in its component.
    Cosine similarity is exact, in double precision. A pair at exactly `min_cosine` is missed with probability about
    `miss_rate`, and closer pairs far less often. Vectors that are null, empty or zero, or contain a null or non-finite
    value, match nothing, and vectors of different lengths never match. A row with a null id matches nothing, has a
    null `component_id` and is kept. Rows with the same id are counted separately and belong to the same component.
    """
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    fingerprint = struct(
        xxhash64("embedding").alias("high"), xxhash64(lit(1), "embedding").alias("low")
    )
    df = vectors_df.select(
        col("vec_id").cast("long"),
        "embedding",
        when(is_valid, fingerprint).alias("fingerprint"),
    )
    valid_df = df.where(col("fingerprint").isNotNull())
    with stored_steps() as store:
        nodes_df = store(
            valid_df.groupBy("fingerprint")
            .agg(
                F.min("vec_id").alias("least_id"),
                F.count("*").alias("copies"),
                first("embedding").alias("vector"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        entries_df = _assign_buckets(nodes_df, min_cosine, miss_rate, seed)
        edges_df = store(
            _verify_candidates(
                _get_candidate_buckets(store(entries_df), store), nodes_df, min_cosine
            )
        )
        components_df = store(_assign_components(nodes_df, edges_df))
        joined_df = salted_join(
            valid_df.drop("embedding"), components_df, "fingerprint", "vec_id", "left"
        )
        return materialize(
            joined_df.unionByName(
                df.where(col("fingerprint").isNull()).select("vec_id"),
                allowMissingColumns=True,
            )
            .selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component, vec_id) AS component_id",
            )
            .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        )


def _assign_buckets(
    nodes_df: DataFrame, min_cosine: float, miss_rate: float, seed: int
) -> DataFrame:
    """Return a (`node`, `bucket`) row for each filter a node passes. Each vector dimension has its own filters."""
    dim_counts = nodes_df.groupBy(size("vector")).count().collect()
    filters_by_dim = {
        dim: CapFilters.design(dim, count, min_cosine, miss_rate, seed)
        for dim, count in dim_counts
    }

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            vectors = Ragged.from_arrow(batch["vector"])
            for dim in np.unique(vectors.sizes).tolist():
                rows = np.flatnonzero(vectors.sizes == dim)
                buckets = filters_by_dim[dim].passed_by(_to_unit_matrix(vectors, rows))
                yield make_int64_batch(
                    node=batch["node"].to_numpy()[rows][buckets.owners],
                    bucket=buckets.values,
                )

    return nodes_df.select("node", "vector").mapInArrow(
        decode, "node long, bucket long"
    )


def _get_candidate_buckets(entries: DataFrame, store: Materializer) -> DataFrame:
    """Return the entries of buckets with multiple nodes, keeping only the first of buckets with identical members."""
    buckets_df = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("group_size"), bit_xor(xxhash64("node")).alias("members")
        )
        .where("group_size > 1")
        .groupBy("group_size", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    return store(
        salted_join(entries, store(buckets_df.drop("members")), "bucket", "node")
    )


def _verify_candidates(
    members_df: DataFrame, nodes_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Return verified edges: a `node`, its id `a`, a connected id `b` and a partial match count in `links`."""
    node_buckets_df = members_df.groupBy("node").agg(
        collect_list("bucket").alias("buckets")
    )
    candidates_df = members_df.join(
        nodes_df.drop("fingerprint").join(node_buckets_df, "node"), "node"
    )
    tiles_df = assign_tiles(candidates_df, lit(True), col("group_size"), TILE_SIDE)
    edges_df = tiles_df.mapInArrow(
        partial(_verify_tiles, min_cosine=min_cosine),
        "node long, a long, b long, links long",
    )
    return edges_df.groupBy("node", "a", "b").agg(F.sum("links").alias("links"))


def _assign_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return `n_links` and `component` by `fingerprint` for nodes that have exact duplicates or edges."""
    components_df = find_connected_components(edges_df.where("a <> b")).toDF(
        "least_id", "component"
    )
    return (
        nodes_df.join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components_df, "least_id", "left")
        .selectExpr(
            "fingerprint",
            "copies AS group_size",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, least_id) AS component",
            "least_id",
        )
        .where("n_links > 0 OR component <> least_id")
    )


def _verify_tiles(tiles: Batches, min_cosine: float) -> Batches:
    for batch, groups in rebatch_by_group(tiles, "bucket", "tile"):
        bucket, node, least_id, copies, as_probe, as_member = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in (
                "bucket",
                "node",
                "least_id",
                "copies",
                "as_probe",
                "as_member",
            )
        )
        vectors = Ragged.from_arrow(batch["vector"])
        buckets = Ragged.from_arrow(batch["buckets"])
        links = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for rows in groups:
            normed = _to_unit_matrix(vectors, rows)
            probes = rows[as_probe[rows]]
            members = rows[as_member[rows]]
            is_match = (
                normed[as_probe[rows]] @ normed[as_member[rows]].T >= min_cosine
            ) & (probes[:, None] != members)
            if is_match.any():
                earlier_buckets = _build_incidence_matrix(
                    buckets.take(rows), below=bucket[rows[0]]
                )
                is_match &= (
                    earlier_buckets[as_probe[rows]] @ earlier_buckets[as_member[rows]].T
                    == 0
                )
                links[probes] = is_match @ copies[members]
                _merge_components(roots, probes, members, is_match)
        matched = np.flatnonzero((links > 0) | (roots != np.arange(len(batch))))
        yield make_int64_batch(
            node=node[matched],
            a=least_id[matched],
            b=least_id[roots[matched]],
            links=links[matched],
        )


def _to_unit_matrix(vectors: Ragged, rows: np.ndarray) -> np.ndarray:
    return normalize_rows(vectors.take(rows).values.reshape(len(rows), -1))


def _build_incidence_matrix(buckets: Ragged, below: int) -> np.ndarray:
    """Build the row-by-bucket incidence matrix for buckets that have an id less than `below` and multiple rows."""
    bucket_ids, columns, counts = np.unique(
        buckets.values, return_inverse=True, return_counts=True
    )
    is_relevant = (bucket_ids < below) & (counts > 1)
    matrix = np.zeros((len(buckets), is_relevant.sum()), np.float32)
    matrix[
        buckets.owners[is_relevant[columns]],
        (np.cumsum(is_relevant) - 1)[columns[is_relevant[columns]]],
    ] = 1
    return matrix


def _merge_components(
    roots: np.ndarray, probes: np.ndarray, members: np.ndarray, is_match: np.ndarray
) -> None:
    """Update `roots` in place so each row points to the lowest row index of its connected component in the tile."""
    src, dst = np.nonzero(is_match)
    src, dst = probes[src], members[dst]
    while (roots[src] != roots[dst]).any():
        min_roots = roots[np.minimum(roots[src], roots[dst])]
        np.minimum.at(roots, src, min_roots)
        np.minimum.at(roots, dst, min_roots)
