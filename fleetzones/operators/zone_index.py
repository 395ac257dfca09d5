"""Point-in-circle spatial join: an equi-join on 3D grid cells (cubes), followed by an exact distance filter."""

import copy
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    log2,
    octet_length,
    sort_array,
    struct,
    when,
)

from fleetzones.functions.arrays import filter_and_project_sql
from fleetzones.functions.geo import (
    EARTH_RADIUS_M,
    cube_key,
    is_finite,
    to_centre_sql,
    explode_nearby_cubes,
)
from fleetzones.operators.lookup import join_lookup
from fleetzones.session import BROADCAST_BYTES
from fleetzones.sources.storage import materialize

_MIN_REACH_M = 16.0
_TIER_RADIUS_RATIO = 8
_BYTES_PER_ENTRY = 64


@dataclass
class _RadiusTier:
    """A group of similarly sized circles that share one grid, with a cube side of half the largest radius."""

    side_m: float
    size_classes: list[int]
    index_bytes: int = 0


class ZoneIndex:
    """A spatial index of circular zones, for lookups from batch or streaming rows with `latitude` and `longitude`.

    Each cube lists the circles that overlap it, so a point is tested only against nearby circles and the join does
    not multiply rows. A single aggregation over the catalog gives an upper bound on the index size. If it fits in
    `BROADCAST_BYTES`, the index is broadcast and the points are never shuffled; otherwise lookups use a shuffle
    join, salted to handle skewed cubes.

    `order_by` is the catalog column used to sort each point's zones.
    """

    def __init__(self, zones: DataFrame, order_by: str = "zone_id"):
        self.zones = zones
        clamped_radius = expr(
            f"least(greatest(radius_m, {_MIN_REACH_M}), {2 * EARTH_RADIUS_M})"
        )
        is_indexable = is_finite("lat", "lon", "radius_m") & (col("radius_m") >= 0)
        classified_zones = zones.withColumns(
            {
                "reach_m": clamped_radius,
                "size_class": when(is_indexable, ceil(log2(clamped_radius))),
            }
        )
        class_stats = _compute_size_class_stats(classified_zones)
        tiers = _group_into_tiers(class_stats)

        broadcast_threshold = BROADCAST_BYTES.of(zones.sparkSession)
        self.zone_count = sum(stats.zones for stats in class_stats)
        self._cubes_fit = sum(tier.index_bytes for tier in tiers) <= broadcast_threshold
        self._names_fit = (
            sum(stats.entry_bytes + stats.name_bytes for stats in class_stats)
            <= broadcast_threshold
        )
        circle_struct = struct(
            *dict.fromkeys((order_by, "zone_id", "lat", "lon", "radius_m"))
        )
        self._grids = [
            (tier.side_m, _group_circles_by_cube(classified_zones, tier, circle_struct))
            for tier in tiers
        ]
        self._is_stored = False

    @property
    def is_broadcast(self) -> bool:
        """Whether lookups use a broadcast join and so do not shuffle the points."""
        return self._cubes_fit

    def stored(self) -> "ZoneIndex":
        """Return this index with its grids materialized to the shared folder, for jobs that reuse it many times."""
        if self._is_stored:
            return self
        index = copy.copy(self)
        index._grids, index._is_stored = [
            (side_m, materialize(grid)) for side_m, grid in self._grids
        ], True
        return index

    def tag(self, points: DataFrame) -> DataFrame:
        """Add `zone_ids`, the array of zones that contain each point. It is empty for points outside every zone."""
        zone_ids_sql = filter_and_project_sql(
            "_nearby",
            lambda circle: f"{to_centre_sql(circle)} <= {circle}.radius_m",
            "zone_id",
        )
        return (
            self._with_nearby(points)
            .withColumn("zone_ids", expr(zone_ids_sql))
            .drop("_nearby")
        )

    def join(self, points: DataFrame) -> DataFrame:
        """Return one row per point and containing zone, with `zone_id`, `radius_m` and `distance_m` from the centre."""
        candidates = self._with_nearby(points).selectExpr(
            "*", "explode(_nearby) AS _circle"
        )
        distance_sql = f"{to_centre_sql('_circle')} AS distance_m"
        distances_df = candidates.selectExpr(
            "*", "_circle.zone_id", "_circle.radius_m", distance_sql
        )
        return distances_df.where("distance_m <= radius_m").drop("_nearby", "_circle")

    def with_names(self, df: DataFrame, *prefixes: str) -> DataFrame:
        """Look up `<prefix>_name` by `<prefix>_id` (default prefix: `zone`), falling back to the id if it has no name."""
        for prefix in prefixes or ("zone",):
            id_col = f"{prefix}_id"
            name_col = f"{prefix}_name"
            names_df = self.zones.select(
                col("zone_id").alias(id_col), col("zone_name").alias("_name")
            )
            joined_df = join_lookup(df, names_df, [id_col], "left", self._names_fit)
            df = joined_df.withColumn(name_col, coalesce("_name", id_col)).drop("_name")
        return df

    def _with_nearby(self, points: DataFrame) -> DataFrame:
        nearby_sql = "coalesce(_circles, array())"
        for side_m, grid in self._grids:
            keyed_df = points.withColumn(
                "cube", cube_key("latitude", "longitude", side_m)
            )
            joined_df = join_lookup(keyed_df, grid, ["cube"], "left", self._cubes_fit)
            points = joined_df.withColumn("_nearby", expr(nearby_sql)).drop(
                "cube", "_circles"
            )
            nearby_sql = "sort_array(concat(_nearby, coalesce(_circles, array())))"
        return points


def _compute_size_class_stats(classified_zones: DataFrame) -> list[Row]:
    """Collect statistics per size class. Classes are power-of-two radius buckets, so there are about twenty at most."""
    return (
        classified_zones.groupBy("size_class")
        .agg(
            count("*").alias("zones"),
            F.max("reach_m").alias("reach_m"),
            F.sum(octet_length("zone_id") + _BYTES_PER_ENTRY).alias("entry_bytes"),
            F.sum(coalesce(octet_length("zone_name"), lit(0))).alias("name_bytes"),
        )
        .collect()
    )


def _group_into_tiers(class_stats: list[Row]) -> list[_RadiusTier]:
    """Group size classes into tiers with separate grids, so a few huge circles do not coarsen the grid for small ones."""
    tiers: list[_RadiusTier] = []
    for stats in sorted(
        (row for row in class_stats if row.size_class is not None),
        key=lambda row: -row.reach_m,
    ):
        if not tiers or stats.reach_m * _TIER_RADIUS_RATIO < 2 * tiers[-1].side_m:
            tiers.append(_RadiusTier(stats.reach_m / 2, []))
        tier = tiers[-1]
        tier.size_classes.append(stats.size_class)
        tier.index_bytes += (
            stats.entry_bytes * (math.floor(2 * stats.reach_m / tier.side_m) + 2) ** 3
        )
    return tiers or [_RadiusTier(_MIN_REACH_M, [])]


def _group_circles_by_cube(
    classified_zones: DataFrame, tier: _RadiusTier, circle_struct: Column
) -> DataFrame:
    tier_zones = classified_zones.where(col("size_class").isin(tier.size_classes))
    zone_cubes = explode_nearby_cubes(tier_zones, "lat", "lon", "reach_m", tier.side_m)
    return zone_cubes.groupBy("cube").agg(
        sort_array(collect_list(circle_struct)).alias("_circles")
    )
