"""Near-duplicate detection: connected components of documents whose shingle sets have Jaccard similarity >= 80%.

Documents with identical shingle sets are collapsed into one node. Sketches are split into LSH bands, and nodes that
match in a band share a bucket. Buckets are never expanded into all their pairs. Edges are found in two passes, and each
is verified against the full shingle sets:

1. Compare every node with the pivots (minimum nodes) of its buckets. This connects most of any duplicate group in
   linear time.
2. Search buckets that still span multiple components exhaustively, in tiles. Each node outside the bucket's largest
   component has its sketch compared with all bucket members, and is then verified against every size-bounded block of
   another component that contains a similar sketch.

An edge is skipped only if its endpoints are already connected, so the components are the same as if every pair in each
bucket had been compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fleetzones.llm.common.skew import salted_join, deterministic_salt, assign_tiles
from fleetzones.llm.common.steps import Materializer, stored_steps
from fleetzones.llm.minhash.tasks import SimilarityConfig
from fleetzones.operators.components import find_connected_components
from fleetzones.sources.storage import materialize

TILE_SIDE = 512
BLOCK_SHINGLES = 2**16
PROBES_PER_BLOCK = 256

_FIRST_TRIES = 3


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in the group) and a `kept` flag for each row.

    Text is split on ASCII whitespace, A-Z is lowercased, and long texts are never truncated. A text that is null or has
    no words has no shingles and forms its own group. A row with a null id belongs to no group: its `component_id` is
    null and it is kept. Rows that share an id are treated as one document, which can match on any of its texts.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    with stored_steps() as store:
        sketch_schema = (
            "doc_id long, n_shingles long, fingerprint binary, sketch binary"
        )
        sketches = store(texts.mapInArrow(config.sketch, sketch_schema))
        is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        nodes = store(
            sketches.where(is_matchable)
            .groupBy("fingerprint", "n_shingles", "sketch")
            .agg(F.min("doc_id").alias("node"), count("*").alias("group_size"))
        )
        components = _find_components(nodes, texts.toDF("node", "text"), config, store)
        duplicate_sets = store(
            nodes.join(components, "node", "left")
            .where("group_size > 1 OR component IS NOT NULL")
            .select(
                "fingerprint",
                "group_size",
                coalesce("component", "node").alias("component"),
            )
        )
        fingerprints = sketches.drop("sketch")
        labelled = salted_join(
            fingerprints.where(is_matchable),
            duplicate_sets,
            "fingerprint",
            "doc_id",
            "left",
        )
        return materialize(
            labelled.unionByName(
                fingerprints.where(~is_matchable), allowMissingColumns=True
            )
            .select(
                "doc_id",
                "n_shingles",
                coalesce("component", "doc_id").alias("component_id"),
            )
            .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum id in each group. Ties are broken arbitrarily."""
    kept_ids = find_near_duplicate_groups(docs, config).where("kept").select("doc_id")
    docs_with_id = docs.where(col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    return docs.where(col("doc_id").isNull()).unionByName(
        docs_with_id.join(kept_ids, "doc_id", "left_semi")
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""
    buckets = store(_build_lsh_buckets(nodes, config, store))
    texts = store(
        texts.join(buckets.select("node").distinct(), "node", "left_semi").where(
            col("text").rlike(r"\S")
        )
    )
    initial_components = store(
        find_connected_components(
            _verify_candidates(*_build_pivot_candidates(buckets), texts, config)
        )
    )

    node_blocks = store(
        _assign_blocks(
            nodes.join(texts, "node", "left_semi"), initial_components, store
        )
    )
    probes = store(
        _find_cross_component_candidates(buckets, node_blocks, config, store)
    )
    edges = _verify_candidates(*_salt_hot_blocks(probes, node_blocks), texts, config)
    return find_connected_components(edges.union(initial_components.toDF("a", "b")))


def _build_lsh_buckets(
    nodes: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return each `node` of each multi-node `bucket`, with the bucket's `group_size` and `pivot` (minimum node)."""
    band_width = config.bins_per_band
    bands = nodes.select(
        "node", "sketch", explode(sequence(lit(0), lit(config.bands - 1))).alias("band")
    )
    bucket = xxhash64(
        "band", col("sketch").substr(col("band") * band_width + 1, lit(band_width))
    )
    memberships = bands.select(bucket.alias("bucket"), "node")
    bucket_stats = memberships.groupBy("bucket").agg(
        count("*").alias("group_size"), F.min("node").alias("pivot")
    )
    return salted_join(
        memberships, store(bucket_stats.where("group_size > 1")), "bucket", "node"
    )


def _build_pivot_candidates(buckets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return probes and single-node blocks that pair each node with its most frequent pivots.

    A pivot must be the node's pivot in at least two buckets; the second pass covers all other pairs. To avoid skew, the
    pivot of a large bucket is replicated across salted blocks, and its probes are distributed among them.
    """
    node_pivots = buckets.where("node <> pivot").groupBy("node")
    node_pivots = node_pivots.agg(
        collect_list("pivot").alias("pivots"), F.max("group_size").alias("crowd")
    )
    pivot_counts = transform(
        array_distinct("pivots"),
        lambda pivot: struct(
            (size("pivots") - size(array_remove("pivots", pivot))).alias("votes"),
            pivot.alias("pivot"),
        ),
    )
    probes = node_pivots.select(
        "node",
        "crowd",
        inline(F.slice(sort_array(pivot_counts, asc=False), 1, _FIRST_TRIES)),
    )
    block = xxhash64(
        "pivot", deterministic_salt("node", ceil(col("crowd") / PROBES_PER_BLOCK))
    )
    probes = probes.where("votes > 1").withColumn("block", block)
    return probes, probes.select("block", col("pivot").alias("node")).distinct()


def _assign_blocks(
    nodes: DataFrame, components: DataFrame, store: Materializer
) -> DataFrame:
    """Return each node's `sketch`, `component` and `block`.

    A block is a subset of a component with at most roughly `BLOCK_SHINGLES` shingles.
    """
    labelled = store(
        nodes.join(components, "node", "left").select(
            "node",
            "sketch",
            "n_shingles",
            coalesce("component", "node").alias("component"),
        )
    )
    num_blocks = ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts")
    oversized = store(
        labelled.groupBy("component")
        .agg(count("*").alias("group_size"), num_blocks)
        .where("parts > 1")
    )
    block = xxhash64(
        "component", deterministic_salt("node", coalesce("parts", lit(1)))
    ).alias("block")
    return salted_join(labelled, oversized, "component", "node", "left").select(
        "node", "sketch", "component", block
    )


def _find_cross_component_candidates(
    buckets: DataFrame,
    node_blocks: DataFrame,
    config: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Return (`block`, `node`) pairs from different components whose sketches are similar enough to verify."""
    component_counts = (
        buckets.join(node_blocks.select("node", "component"), "node")
        .groupBy("bucket", "component")
        .count()
    )
    unresolved_buckets = store(
        component_counts.groupBy("bucket")
        .agg(
            F.sum("count").alias("group_size"),
            F.max(struct("count", "component")).alias("largest"),
        )
        .selectExpr(
            "bucket",
            "group_size",
            "group_size - largest.count AS strays",
            "largest.component AS main",
        )
        .where("strays > 0")
    )
    members = salted_join(
        buckets.select("bucket", "node"), unresolved_buckets, "bucket", "node"
    ).join(node_blocks, "node")
    members = members.withColumn("is_stray", col("component") != col("main"))
    tiles = assign_tiles(members, col("is_stray"), col("strays"), TILE_SIDE)
    return tiles.mapInArrow(config.screen, "block long, node long").distinct()


def _salt_hot_blocks(
    probes: DataFrame, node_blocks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and the blocks they target, replicating hot blocks and salting probes across the replicas."""
    replica_counts = probes.groupBy("block").agg(
        ceil(count("*") / PROBES_PER_BLOCK).alias("copies")
    )
    salted = probes.join(replica_counts, "block").withColumn(
        "copy", deterministic_salt("node", col("copies"))
    )
    replicated = node_blocks.join(replica_counts, "block").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    return tuple(
        df.select(xxhash64("block", "copy").alias("block"), "node")
        for df in (salted, replicated)
    )


def _verify_candidates(
    probes: DataFrame, blocks: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges (`a`, `b`) from probes to members of their blocks.

    Each text is shuffled once per block rather than once per pair.
    """
    candidates = blocks.select("block", "node", lit(False).alias("is_probe"))
    candidates = candidates.union(probes.select("block", "node", lit(True))).join(
        texts, "node"
    )
    partitioned = candidates.repartition("block").sortWithinPartitions(
        "block", "is_probe"
    )
    return partitioned.mapInArrow(config.confirm, "a long, b long")
