"""Greedy grouping of ordered rows: a row is assigned to the current anchor if in range, or else becomes the next anchor.

Each assignment depends on the previous one, so this cannot be expressed with a window frame. Spark slices and sorts
the rows, and NumPy scans one Arrow batch at a time, so task memory is independent of group size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from fleetzones.operators.timeline import SLICE_COLUMN, Timeline, last_non_null_before
from fleetzones.schemas import LONG, extend_schema
from fleetzones.session import register_pickle_by_value
from fleetzones.sources.storage import materialized

register_pickle_by_value(__name__)

RowPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Flags a row copied from an earlier slice or batch only to restore the scan state.
_IS_CARRYOVER = "_borrowed"
_LOOKAHEAD_ROWS = 8


@dataclass(frozen=True)
class AnchorRule:
    """Rule for assigning rows to anchors. Both predicates take NumPy record arrays of the numeric `columns`.

    `label` is an integer column that identifies a row within its group. `within_reach(anchor, row)` tests whether the
    row belongs to the anchor. The optional `breaks(preceding, row)` forces a new anchor regardless of the current one.
    """

    label: str
    columns: tuple[str, ...]
    within_reach: RowPredicate
    breaks: RowPredicate | None = None


def with_anchors(df: DataFrame, timeline: Timeline, rule: AnchorRule) -> DataFrame:
    """Add an `anchor` column with the label of each row's anchor. Anchor rows get their own label."""
    sliced = timeline.slice(df).withColumn(_IS_CARRYOVER, lit(False))
    if timeline.is_cut:
        sliced = sliced.unionByName(_resolve_slice_carryover(sliced, timeline, rule))
    return _scan_slices(sliced, timeline, rule).select(*df.columns, "anchor")


def _resolve_slice_carryover(
    sliced: DataFrame, timeline: Timeline, rule: AnchorRule
) -> DataFrame:
    """Return the two carryover rows for each slice: the anchor active at its start and the row preceding it.

    Uses fixed-point iteration, scanning all slices in parallel until the carryover stops changing. Each iteration
    finalizes at least one more slice per key. Scans that reach the same anchor agree from then on, so it usually
    converges in two or three iterations.
    """
    row = struct(
        *[
            name
            for name in sliced.columns
            if name not in (*timeline.keys, SLICE_COLUMN, _IS_CARRYOVER)
        ]
    )
    is_anchor = col("anchor") == col(rule.label)
    aggregates = {
        "anchor": last_non_null_before(when(is_anchor, row)),
        "preceding": last_non_null_before(row),
    }
    with materialized(timeline.oversized(sliced)) as oversized:
        scan_input, previous_state = oversized, None
        for _ in range(timeline.most_slices):
            carries = timeline.carries(
                _scan_slices(scan_input, timeline, rule), **aggregates
            )
            state = carries.toArrow().sort_by(
                [(name, "ascending") for name in (*timeline.keys, SLICE_COLUMN)]
            )
            carryover_rows = sliced.sparkSession.createDataFrame(state).select(
                *timeline.keys,
                SLICE_COLUMN,
                inline(array_compact(array("_carried_anchor", "_carried_preceding"))),
                lit(True).alias(_IS_CARRYOVER),
            )
            if previous_state is not None and state.equals(previous_state):
                break
            scan_input, previous_state = oversized.unionByName(carryover_rows), state
    return carryover_rows


def _scan_slices(sliced: DataFrame, timeline: Timeline, rule: AnchorRule) -> DataFrame:
    group_keys = [*timeline.keys, SLICE_COLUMN]
    sorted_df = sliced.repartition(*group_keys).sortWithinPartitions(
        *group_keys, *timeline.order
    )
    return sorted_df.mapInArrow(
        lambda batches: _scan_batches(batches, group_keys, rule),
        extend_schema(sliced.schema, anchor=LONG),
    )


def _scan_batches(
    batches: Iterator[pa.RecordBatch], group_keys: Sequence[str], rule: AnchorRule
) -> Iterator[pa.RecordBatch]:
    carryover: list[pa.RecordBatch] = []
    for input_batch in batches:
        batch = pa.concat_batches([*carryover, input_batch])
        output_mask = ~batch[_IS_CARRYOVER].to_numpy(zero_copy_only=False)
        output_mask[: len(batch) - len(input_batch)] = False
        values = np.rec.fromarrays(
            [batch[name].to_numpy() for name in rule.columns], names=rule.columns
        )

        is_anchor = get_group_start_mask(batch, group_keys)
        if rule.breaks:
            is_anchor[1:] |= rule.breaks(values[:-1], values[1:]) & output_mask[1:]
        _mark_anchors(np.asarray(values), is_anchor, rule.within_reach)

        anchor_indices = np.flatnonzero(is_anchor)[np.cumsum(is_anchor) - 1]
        yield batch.append_column(
            "anchor", batch[rule.label].take(anchor_indices)
        ).filter(output_mask)
        carryover = [batch.take([anchor_indices[-1], len(batch) - 1])]


def get_group_start_mask(
    batch: pa.RecordBatch, group_keys: Sequence[str]
) -> np.ndarray:
    """Return a boolean mask of the rows that start a new group in a sorted batch."""
    is_start = np.zeros(len(batch), dtype=bool)
    is_start[0] = True
    for name in group_keys:
        is_start[1:] |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_start


def _mark_anchors(
    values: np.ndarray, is_anchor: np.ndarray, in_range: RowPredicate
) -> None:
    """Scan all segments between existing anchors in lockstep, marking new anchors in `is_anchor` in place."""
    anchors = np.flatnonzero(is_anchor)
    cursors = anchors + 1
    ends = np.append(anchors[1:], len(values))
    while (active := cursors < ends).any():
        anchors = anchors[active]
        cursors = cursors[active]
        ends = ends[active]
        lookahead = np.minimum(
            cursors[:, None] + np.arange(_LOOKAHEAD_ROWS), ends[:, None] - 1
        )
        out_of_range = ~in_range(values[anchors, None], values[lookahead])
        has_new_anchor = out_of_range.any(axis=1)
        anchors = np.where(
            has_new_anchor, cursors + out_of_range.argmax(axis=1), anchors
        )
        cursors = np.where(has_new_anchor, anchors + 1, cursors + _LOOKAHEAD_ROWS)
        is_anchor[anchors] = True
