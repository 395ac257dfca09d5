"""Spatial analytics: nearest zones, heatmaps, route coverage, zone overlaps and hotspots."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    least,
    lit,
    min_by,
    size,
    when,
    xxhash64,
)

from fleetzones.functions.geo import cube_key, is_valid_circle, map_cell
from fleetzones.functions.ids import null_if_empty
from fleetzones.functions.times import HOUR, period_start
from fleetzones.operators.components import find_connected_components
from fleetzones.operators.lookup import join_lookup
from fleetzones.operators.nearest import with_nearest_zone
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.sources.storage import materialize, ensure_min_partitions

# Row stride for map cell ids: ids sort by latitude, then longitude, and adjacency never wraps between rows.
_CELLS_PER_ROW = 1_000_000


def find_nearest_zone(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each fix's nearest valid zone by boundary, the distance to its centre and whether the fix is inside."""
    nearest = with_nearest_zone(
        fixes.select("seq", "latitude", "longitude"), zones.where(is_valid_circle())
    )
    return nearest.selectExpr(
        "seq", "zone_id", "distance_m", "distance_m <= radius_m AS is_inside"
    )


def build_heatmap(fixes: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count fixes, distinct vehicles and fixes inside any zone, per hour and map cell."""
    group_cols = (
        period_start("event_time", HOUR).alias("hour_start"),
        *_map_cell_columns(),
    )
    return (
        zones.tag(fixes)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("fixes"),
            count_distinct("vehicle_id").alias("vehicles"),
            count_if(size("zone_ids") > 0).alias("covered"),
        )
    )


def compute_route_coverage(pings: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count pings, distinct vehicles and trips per route and zone, with the zone's share of the route's pings."""
    route_pings = pings.where("route_id <> ''")
    per_zone = (
        zones.join(route_pings)
        .groupBy(
            "route_id",
            "zone_id",
            "vehicle_id",
            null_if_empty("trip_id").alias("trip_id"),
        )
        .count()
        .groupBy("route_id", "zone_id")
        .agg(
            F.sum("count").alias("pings"),
            count_distinct("vehicle_id").alias("vehicles"),
            count_distinct("trip_id").alias("trips"),
        )
    )
    with_totals = per_zone.join(route_pings.groupBy("route_id").count(), "route_id")
    return with_totals.withColumn("route_share", col("pings") / col("count")).drop(
        "count"
    )


def find_overlapping_circles(circles: DataFrame) -> DataFrame:
    """Find pairs of valid circles that intersect, with their centre distance and whether one contains the other."""
    valid_circles = circles.where(is_valid_circle())
    # If two circles intersect, the smaller one's centre is within twice the larger one's radius.
    buffered_index = ZoneIndex(
        valid_circles.withColumn(
            "radius_m", least(col("radius_m") * 2, lit(sys.float_info.max))
        )
    )
    centres = ensure_min_partitions(
        valid_circles.select("zone_id", "lat", "lon", "radius_m")
    )
    return (
        buffered_index.join(
            centres.toDF("small_id", "latitude", "longitude", "small_radius")
        )
        .withColumn("radius_m", col("radius_m") / 2)
        .where(
            "(small_radius, small_id) < (radius_m, zone_id) AND distance_m <= small_radius + radius_m"
        )
        .selectExpr(
            "least(small_id, zone_id) AS zone_a",
            "greatest(small_id, zone_id) AS zone_b",
            "distance_m",
            "distance_m + small_radius <= radius_m AS nested",
        )
    )


def cluster_circles(circles: DataFrame, pings: DataFrame) -> DataFrame:
    """Assign each valid circle to a connected component of intersecting circles.

    Each row has the cluster's id (its smallest zone id), size and distinct vehicle count.
    """
    members = materialize(_with_clique_id(circles.where(is_valid_circle())))
    clique_circles = members.groupBy("heap_id", "lat", "lon").agg(
        F.max("radius_m").alias("radius_m")
    )
    clique_circles = materialize(
        clique_circles.selectExpr(
            "heap_id AS zone_id", "heap_id AS zone_name", "lat", "lon", "radius_m"
        )
    )
    edges = (
        find_overlapping_circles(clique_circles)
        .where("zone_a <> zone_b")
        .selectExpr("zone_a AS a", "zone_b AS b")
        .distinct()
    )
    cliques = materialize(
        members.groupBy("heap_id")
        .count()
        .join(
            find_connected_components(edges).toDF("heap_id", "chain_id"),
            "heap_id",
            "left",
        )
        .selectExpr("heap_id", "count", "coalesce(chain_id, heap_id) AS cluster_id")
    )
    matched_pings = join_lookup(
        ZoneIndex(clique_circles).join(pings).withColumnRenamed("zone_id", "heap_id"),
        cliques,
        ["heap_id"],
    )
    vehicle_counts = matched_pings.groupBy("cluster_id").agg(
        count_distinct("vehicle_id").alias("cluster_vehicles")
    )
    sizes = cliques.groupBy("cluster_id").agg(F.sum("count").alias("cluster_size"))
    clusters = materialize(sizes.join(vehicle_counts, "cluster_id", "left").fillna(0))
    clustered = join_lookup(members.join(cliques, "heap_id"), clusters, ["cluster_id"])
    return clustered.select("zone_id", "cluster_id", "cluster_size", "cluster_vehicles")


def detect_hotspots(
    fixes: DataFrame, zones: ZoneIndex, mean_multiplier: int = 3
) -> DataFrame:
    """Find contiguous groups of dense map cells, counting only fixes outside all zones.

    A cell is dense if it has at least `mean_multiplier` times the mean fix count of non-empty cells.
    """
    sum_cols = ("fixes", "latitude", "longitude")
    unmatched_fixes = (
        zones.tag(fixes).where("size(zone_ids) = 0").withColumn("fixes", lit(1))
    )
    cell_vehicle_totals = materialize(
        unmatched_fixes.groupBy(*_map_cell_columns(), "vehicle_id")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .withColumn(
            "cell", col("cell_lat").cast("long") * _CELLS_PER_ROW + col("cell_lon")
        )
    )
    cell_counts = cell_vehicle_totals.groupBy("cell").agg(F.sum("fixes").alias("fixes"))
    threshold = cell_counts.selectExpr(
        f"(sum(fixes) * {mean_multiplier:d} + count(*) - 1) DIV greatest(count(*), 1)"
    )
    dense_cells = cell_counts.where(col("fixes") >= threshold.scalar())

    # Link each cell to its neighbours with higher ids, and add a self-loop so isolated cells also form components.
    offsets = lit([0, 1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1])
    candidate_edges = dense_cells.select(
        "cell", explode(offsets).alias("step")
    ).selectExpr("cell AS a", "cell + step AS b")
    components = find_connected_components(
        candidate_edges.join(dense_cells.selectExpr("cell AS b"), "b")
    ).toDF("cell", "first_cell")
    return (
        join_lookup(cell_vehicle_totals, materialize(components), ["cell"])
        .groupBy("first_cell")
        .agg(
            min_by("cell_lat", "cell").alias("cell_lat"),
            min_by("cell_lon", "cell").alias("cell_lon"),
            count_distinct("cell").alias("cells"),
            F.sum("fixes").alias("fixes"),
            count_distinct("vehicle_id").alias("vehicles"),
            expr("sum(latitude) / sum(fixes) AS lat"),
            expr("sum(longitude) / sum(fixes) AS lon"),
        )
        .drop("first_cell")
    )


def _map_cell_columns() -> list[Column]:
    return [
        map_cell("latitude").alias("cell_lat"),
        map_cell("longitude").alias("cell_lon"),
    ]


def _with_clique_id(circles: DataFrame) -> DataFrame:
    """Add `heap_id`, the smallest zone id in a clique of circles that are guaranteed to intersect.

    A clique contains circles of similar size whose centres share a grid cube no wider than their radii, so no
    edges are needed between its members.
    """
    size_class = "floor(log2(radius_m))"
    cube = when(col("radius_m") >= 1, cube_key("lat", "lon", f"pow(2, {size_class})"))
    bucketed = circles.withColumns(
        {"size_class": expr(size_class), "cube": cube.otherwise(xxhash64("lat", "lon"))}
    )
    cliques = bucketed.groupBy("size_class", "cube").agg(
        F.min("zone_id").alias("heap_id")
    )
    return join_lookup(bucketed, cliques, ["size_class", "cube"])
