"""Douglas-Peucker simplification of tracks. Spark sorts the points, and NumPy simplifies one Arrow batch at a time.

A track that is too long for one task is first split repeatedly at its farthest point, using aggregations, until every
segment fits. These splits are the algorithm's own first steps, so the result does not depend on the size limit.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, min_by, struct

from fleetzones.functions.geo import METRES_PER_DEGREE
from fleetzones.operators.anchors import get_group_start_mask
from fleetzones.operators.lookup import join_lookup
from fleetzones.operators.timeline import Timeline, running_sum
from fleetzones.session import register_pickle_by_value
from fleetzones.sources.storage import materialize, materialize_with_count

register_pickle_by_value(__name__)

# The distance of `_point` from the segment between `_a` and `_b`.
_DOT_PRODUCT_SQL = (
    "(_point.x - _a.x) * (_b.x - _a.x) + (_point.y - _a.y) * (_b.y - _a.y)"
)
_SEGMENT_FRACTION_SQL = f"least(greatest(try_divide({_DOT_PRODUCT_SQL}, pow(_b.x - _a.x, 2) + pow(_b.y - _a.y, 2)), 0), 1)"
_SEGMENT_DISTANCE_SQL = f"hypot(_point.x - _a.x - {_SEGMENT_FRACTION_SQL} * (_b.x - _a.x), _point.y - _a.y - {_SEGMENT_FRACTION_SQL} * (_b.y - _a.y))"


def simplify_tracks(
    points: DataFrame, timeline: Timeline, tolerance_m: float
) -> DataFrame:
    """Simplify each track so that every dropped point is within `tolerance_m` of the segment that replaces it.

    Distances use an equirectangular projection scaled at the track's first latitude.
    """
    segment_points = points.selectExpr(
        "*", "0L AS _piece", "double(NULL) AS _first_latitude", "false AS _is_repeat"
    )
    if timeline.is_cut:
        segment_points = timeline.whole(segment_points).unionByName(
            _split_oversized_tracks(timeline.oversized(points), timeline, tolerance_m)
        )
    group_keys = [*timeline.keys, "_piece"]

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tracks in _rebatch_by_group(batches, group_keys):
            yield tracks.filter(
                _run_douglas_peucker(
                    tracks, get_group_start_mask(tracks, group_keys), tolerance_m
                )
            )

    sorted_points = segment_points.repartition(*group_keys).sortWithinPartitions(
        *group_keys, *timeline.order
    )
    return (
        sorted_points.mapInArrow(simplify_batches, segment_points.schema)
        .where("NOT _is_repeat")
        .select(*points.columns)
    )


def _split_oversized_tracks(
    points: DataFrame, timeline: Timeline, tolerance_m: float
) -> DataFrame:
    """Split oversized tracks into segments identified by `_piece`, and return the points that may still be retained.

    Each segment after the first starts with a duplicate of the previous segment's last point.
    """
    keys = list(timeline.keys)
    projected_points, point_count = materialize_with_count(
        _with_projected_point(points, timeline)
    )
    max_points = 2 * point_count // timeline.slice_count + 2
    binned_points = projected_points.withColumn(
        "_block", expr(f"_point.n DIV {max_points}")
    )

    def join_segment_points(segments: DataFrame) -> DataFrame:
        binned_segments = segments.withColumn(
            "_block",
            expr(f"explode(sequence(_a.n DIV {max_points}, _b.n DIV {max_points}))"),
        )
        return join_lookup(binned_points, binned_segments, [*keys, "_block"]).where(
            "_point.n BETWEEN _a.n AND _b.n"
        )

    segments = materialize(
        projected_points.groupBy(*keys).agg(
            *map(
                expr,
                ("min(_point) AS _a", "max(_point) AS _b", "false AS _is_straight"),
            )
        )
    )
    is_final = expr(f"_is_straight OR _b.n - _a.n <= {max_points}")
    farthest_sql = f"max(struct({_SEGMENT_DISTANCE_SQL} AS offset, -abs(2 * _point.n - _a.n - _b.n), -_point.n, _point AS at)) AS far"
    split_sql = f"""inline(if(far.offset > {tolerance_m},
        array(struct(_a, far.at AS _b, false AS _is_straight), struct(far.at AS _a, _b, false AS _is_straight)),
        array(struct(_a, _b, true AS _is_straight))))"""
    while not segments.where(~is_final).isEmpty():
        split_points = (
            join_segment_points(segments.where(~is_final))
            .groupBy(*keys, "_a", "_b")
            .agg(expr(farthest_sql))
        )
        segments = materialize(
            segments.where(is_final)
            .union(split_points.selectExpr(*keys, split_sql))
            .hint("rebalance")
        )
    return (
        join_segment_points(segments)
        .where("NOT _is_straight OR _point.n IN (_a.n, _b.n)")
        .selectExpr(
            *points.columns,
            "_a.n AS _piece",
            "_first_latitude",
            "_point.n = _a.n AND _a.n > 1 AS _is_repeat",
        )
    )


def _with_projected_point(points: DataFrame, timeline: Timeline) -> DataFrame:
    """Add `_point`, a struct of the 1-based index `n` in the track and the projected `x` and `y` in metres."""
    first_latitude = min_by("latitude", struct(*timeline.order)).alias(
        "_first_latitude"
    )
    numbered_df = timeline.scan(timeline.slice(points), _n=running_sum(lit(1)))
    joined_df = numbered_df.join(
        broadcast(points.groupBy(*timeline.keys).agg(first_latitude)),
        list(timeline.keys),
    )
    x = f"longitude * cos(radians(_first_latitude)) * {METRES_PER_DEGREE}"
    y = f"latitude * {METRES_PER_DEGREE}"
    return joined_df.selectExpr(
        *points.columns,
        "_first_latitude",
        f"struct(_n AS n, {x} AS x, {y} AS y) AS _point",
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted record batches so that no group spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = np.flatnonzero(get_group_start_mask(batch, group_keys))[-1]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _run_douglas_peucker(
    tracks: pa.RecordBatch, start_mask: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep.

    Each iteration splits every segment that exceeds the tolerance at its farthest point.
    """
    latitude = tracks["latitude"].to_numpy()
    group_first_lat = latitude[start_mask][np.cumsum(start_mask) - 1]
    track_first_lat = tracks["_first_latitude"].to_numpy(zero_copy_only=False)
    scale = np.cos(
        np.radians(
            np.where(np.isnan(track_first_lat), group_first_lat, track_first_lat)
        )
    )
    coords = (
        tracks["longitude"].to_numpy() * scale + 1j * latitude
    ) * METRES_PER_DEGREE

    keep_mask = start_mask | np.roll(start_mask, -1)
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        vertices = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(vertices, pending)
        distances = _distance_to_segment(
            coords[pending],
            coords[vertices[segment_ids - 1]],
            coords[vertices[segment_ids]],
        )
        _, segment_starts, segment_sizes = np.unique(
            segment_ids, return_index=True, return_counts=True
        )
        max_distances = np.repeat(
            np.maximum.reduceat(distances, segment_starts), segment_sizes
        )
        needs_split = max_distances > tolerance_m
        # Break ties by the most central point; otherwise an oscillating track needs one iteration per point.
        farthest = np.flatnonzero(needs_split & (distances == max_distances))
        centre_offsets = np.abs(
            2 * pending[farthest]
            - vertices[segment_ids[farthest] - 1]
            - vertices[segment_ids[farthest]]
        )
        farthest = farthest[np.argsort(centre_offsets, kind="stable")]
        keep_mask[
            pending[farthest[np.unique(segment_ids[farthest], return_index=True)[1]]]
        ] = True
        pending = pending[needs_split & ~keep_mask[pending]]
    return keep_mask


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to its segment, with 2D coordinates represented as complex numbers."""
    segment_vector = end - start
    point_vector = point - start
    squared_length = (segment_vector * segment_vector.conjugate()).real
    fraction = (point_vector * segment_vector.conjugate()).real / np.where(
        squared_length > 0, squared_length, 1
    )
    return np.abs(point_vector - np.clip(fraction, 0, 1) * segment_vector)
