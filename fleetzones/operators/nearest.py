"""Find the nearest zone to each fix, at any distance, without a cross join of fixes and zones."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetzones.functions.arrays import min_by_sql
from fleetzones.functions.geo import METRES_PER_DEGREE, distance_m, to_centre_sql
from fleetzones.operators.lookup import join_lookup
from fleetzones.sources.storage import materialize

# The finest grid has 1,024 cells per degree; right-shifting a cell index by `n` bits gives cells 2**n times as wide.
_FINEST_CELLS_PER_DEGREE = 1_024
_WORLD_BITS = 18
# A small catalog is pruned at one grid level, with cells of about 400 m; a larger one at four, down to about 100 m.
_SMALL_CATALOG_MAX_ZONES = 256
_SMALL_CATALOG_BITS = (2,)
_LARGE_CATALOG_BITS = (12, 8, 4, 0)


def with_nearest_zone(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the `zone_id`, `distance_m` and `radius_m` of the zone with the nearest boundary, at any distance.

    Each occupied grid cell is first assigned the few candidate zones that could be nearest to a point in it, and
    each fix is compared only with those. Ties are broken by the smallest zone id.
    """
    levels = (
        _SMALL_CATALOG_BITS
        if zones.count() <= _SMALL_CATALOG_MAX_ZONES
        else _LARGE_CATALOG_BITS
    )
    cells_per_degree = _FINEST_CELLS_PER_DEGREE >> levels[-1]
    gridded_fixes = fixes.selectExpr(
        "*",
        f"floor(latitude * {cells_per_degree}) AS row_no",
        f"floor(longitude * {cells_per_degree}) AS column_no",
    )
    circles_agg = expr(
        "sort_array(collect_list(struct(zone_id, lat, lon, radius_m))) AS circles"
    )
    candidates = _find_candidate_zones(
        gridded_fixes.select("row_no", "column_no").distinct(), zones, levels
    )
    candidates_by_cell = materialize(
        candidates.groupBy("row_no", "column_no").agg(circles_agg)
    )

    nearest_sql = min_by_sql(
        "circles", lambda zone: f"{to_centre_sql(zone)} - {zone}.radius_m"
    )
    return (
        join_lookup(gridded_fixes, candidates_by_cell, ["row_no", "column_no"])
        .selectExpr("*", f"{nearest_sql} AS zone")
        .selectExpr(
            *fixes.columns,
            "zone.zone_id",
            f"{to_centre_sql('zone')} AS distance_m",
            "zone.radius_m",
        )
    )


def _find_candidate_zones(
    cells: DataFrame, zones: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Prune candidate zones from coarse to fine grid levels; each cell considers only its parent's candidates."""
    if len(levels) > 1:
        cells = materialize(cells)
    zone_columns = ("zone_id", "lat", "lon", "radius_m")
    # At the root level, four cells around the origin cover the world, and every zone is a candidate in each.
    candidates = zones.selectExpr(
        "stack(4, -1L, -1L, -1L, 0L, 0L, -1L, 0L, 0L) AS (row_no, column_no)",
        *zone_columns,
    )
    for parent_bits, bits in zip((_WORLD_BITS, *levels), levels):
        coarse_cells = cells.selectExpr(
            *[
                f"shiftright({name}, {bits - levels[-1]}) AS {name}"
                for name in ("row_no", "column_no")
            ]
        )
        child_cells = (
            cells if bits == levels[-1] else coarse_cells.distinct()
        ).selectExpr(
            "*",
            f"shiftright(row_no, {parent_bits - bits}) AS parent_row",
            f"shiftright(column_no, {parent_bits - bits}) AS parent_column",
        )
        cell_degrees = 2**bits / _FINEST_CELLS_PER_DEGREE
        centre_distance = distance_m(
            f"((row_no + 0.5D) * {cell_degrees})",
            f"((column_no + 0.5D) * {cell_degrees})",
            "lat",
            "lon",
        )
        parent_keys = ["parent_row", "parent_column"]
        parent_candidates = (
            candidates if parent_bits == _WORLD_BITS else materialize(candidates)
        )
        cell_zone_pairs = join_lookup(
            child_cells,
            parent_candidates.toDF(*parent_keys, *zone_columns),
            parent_keys,
        )
        # A zone's distance from any point in the cell is within half a diagonal of its distance from the cell centre,
        # so the difference between two zones' distances can shrink by at most one diagonal.
        candidates = (
            cell_zone_pairs.withColumn("gap", centre_distance - col("radius_m"))
            .withColumn(
                "least_gap",
                F.min("gap").over(Window.partitionBy("row_no", "column_no")),
            )
            .where(
                f"gap <= least_gap + {math.sqrt(2) * cell_degrees * METRES_PER_DEGREE}"
            )
            .select("row_no", "column_no", *zone_columns)
        )
    return candidates
