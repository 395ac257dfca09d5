"""Detect zone entries and exits at each ping, and sessionize them into zone visits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, last, lead, when

from fleetzones.functions.times import seconds_between, floor_seconds_between
from fleetzones.operators.pings import TIME_ORDER
from fleetzones.operators.timeline import SLICE_COLUMN, Timeline
from fleetzones.operators.zone_index import ZoneIndex

# Move types for a (ping, zone) pair. ENTER sorts before EXIT, matching the processing order within a ping.
ENTER = "ENTER"
EXIT = "EXIT"
STAY = "STAY"

# Fast path: true for most pings, and much cheaper than the array set operations it skips.
_ZONES_UNCHANGED_SQL = "zone_ids = zones_before"
_IS_ENTER_SQL = f"move = '{ENTER}'"
_IS_EXIT_SQL = f"move = '{EXIT}'"
_IS_INSIDE_SQL = f"move <> '{EXIT}'"


class Passages:
    """Detect zone changes by comparing each ping with the same vehicle's previous ping.

    `tagged_pings` must be the pings that `timeline` was planned on, with `zone_ids` added. Other columns pass through.
    """

    def __init__(self, tagged_pings: DataFrame, timeline: Timeline):
        self.timeline = timeline
        self._pings = timeline.with_previous(
            tagged_pings, zones_before="zone_ids", time_before="event_time"
        ).withColumn("zones_before", expr("coalesce(zones_before, array())"))

    @classmethod
    def of(
        cls,
        pings: DataFrame,
        zones: ZoneIndex,
        order: Sequence[str] = TIME_ORDER,
        timeline: Timeline | None = None,
    ) -> "Passages":
        """Build an instance from untagged `pings`. If `timeline` is omitted, plan one per vehicle, sorted by `order`."""
        return cls(
            zones.tag(pings), timeline or Timeline.plan(pings, ["vehicle_id"], order)
        )

    def changes(self) -> DataFrame:
        """Return every ping with `time_before` and the `entered`, `exited` and `stayed` arrays of zone ids."""
        return self._pings.selectExpr(
            "*",
            f"if({_ZONES_UNCHANGED_SQL}, array(), array_except(zone_ids, zones_before)) AS entered",
            f"if({_ZONES_UNCHANGED_SQL}, array(), array_except(zones_before, zone_ids)) AS exited",
            f"if({_ZONES_UNCHANGED_SQL}, zone_ids, array_intersect(zone_ids, zones_before)) AS stayed",
        )

    def moves(self) -> DataFrame:
        """Return one row per ping and current or previous `zone_id`, with `move` set to ENTER, STAY or EXIT."""
        move_sql = f"""
            CASE WHEN NOT array_contains(zones_before, zone_id) THEN '{ENTER}'
                 WHEN array_contains(zone_ids, zone_id) THEN '{STAY}'
                 ELSE '{EXIT}' END AS move"""
        zone_ids_sql = (
            f"if({_ZONES_UNCHANGED_SQL}, zone_ids, array_union(zone_ids, zones_before))"
        )
        exploded_df = self._pings.selectExpr("*", f"explode({zone_ids_sql}) AS zone_id")
        return exploded_df.selectExpr("*", move_sql).drop("zone_ids", "zones_before")

    def crossings(self) -> DataFrame:
        """Return only the ENTER and EXIT moves."""
        return self.moves().where(col("move") != STAY)


def find_visits(
    pings: DataFrame,
    zones: ZoneIndex,
    max_gap_seconds: int | None = None,
    counted: Mapping[str, str] | None = None,
    greatest: Mapping[str, str] | None = None,
    from_entry: Sequence[str] = ("route_id",),
    overlapping: bool = False,
) -> DataFrame:
    """Return one row per run of a vehicle's consecutive pings in a zone. The exit is the next ping, if there is one.

    If `max_gap_seconds` is set, a run that starts within that many seconds of the previous exit from the zone is
    merged into the same visit, and `entries` counts the merged runs. `counted` and `greatest` map output column names
    to SQL expressions aggregated over the visit's moves, including the exit: `counted` counts the rows that match a
    condition, and `greatest` takes the maximum. `from_entry` lists the columns copied from the visit's first ping.

    `overlapping` is a performance hint and does not affect the result. Set it when pings typically fall in several
    zones, so that shuffling their coordinates is cheaper than shuffling their zone ids.
    """
    counted = {
        "pings": _IS_INSIDE_SQL,
        "entries": _IS_ENTER_SQL,
        "exits": _IS_EXIT_SQL,
        **(counted or {}),
    }
    greatest = {
        "last_inside_time": f"if({_IS_INSIDE_SQL}, event_time, NULL)",
        "exit_time": f"if({_IS_EXIT_SQL}, event_time, NULL)",
        **(greatest or {}),
    }
    entry_cols = ("entry_seq", "entry_time", *from_entry)
    agg_exprs = [expr(f"sum({name}) AS {name}") for name in counted]
    agg_exprs += [expr(f"max({name}) AS {name}") for name in greatest]

    def sessionize_slices(df: DataFrame, slice_timeline: Timeline) -> DataFrame:
        passages = Passages.of(df, zones, timeline=slice_timeline)
        spans = passages.moves().selectExpr(
            "*",
            f"if({_IS_ENTER_SQL}, seq, NULL) AS entry_seq",
            f"if({_IS_ENTER_SQL}, event_time, NULL) AS entry_time",
            *[
                f"if({condition}, 1, 0) AS {name}"
                for name, condition in counted.items()
            ],
            *[f"{value} AS {name}" for name, value in greatest.items()],
        )
        return _merge_spans(
            spans, SLICE_COLUMN, TIME_ORDER, entry_cols, agg_exprs, max_gap_seconds
        )

    timeline = Timeline.plan_in_one_pass(pings, ["vehicle_id"], TIME_ORDER)
    unsliced_pings = timeline.whole(pings) if timeline.is_cut else pings
    if overlapping and zones.is_broadcast:
        visits = sessionize_slices(
            timeline.deal(unsliced_pings), Timeline(timeline.keys, TIME_ORDER)
        )
    else:
        visits = sessionize_slices(
            unsliced_pings, Timeline(timeline.keys, TIME_ORDER, tasks=timeline.tasks)
        )
    if timeline.is_cut:
        # Visits of unsliced vehicles are complete, so only sliced vehicles need a second shuffle to merge across slices.
        partial_visits = sessionize_slices(timeline.oversized(pings), timeline)
        # Only a slice's first and last spans can cross a slice boundary; every other span gets its own group key.
        keyed_df = partial_visits.selectExpr(
            "*", "if(at_edge, NULL, entry_seq) AS _apart"
        )
        repartitioned_df = timeline.deal(keyed_df, "_apart", "zone_id")
        merged_visits = _merge_spans(
            repartitioned_df,
            "_apart",
            (SLICE_COLUMN, "entry_time", "entry_seq"),
            entry_cols,
            agg_exprs,
            max_gap_seconds,
        )
        visits = visits.drop(SLICE_COLUMN).unionByName(merged_visits.drop("_apart"))
    return (
        visits.withColumn("exit_time", expr("if(exits = entries, exit_time, NULL)"))
        .withColumn("dwell_seconds", floor_seconds_between("entry_time", "exit_time"))
        .drop(SLICE_COLUMN, "at_edge", "exits")
    )


def _merge_spans(
    spans: DataFrame,
    partition_col: str,
    order: Sequence[str],
    entry_cols: Sequence[str],
    agg_exprs: Sequence[Column],
    max_gap_seconds: int | None,
) -> DataFrame:
    """Merge each span that does not start a visit into the preceding span, per vehicle, zone and `partition_col`."""
    group_cols = ("vehicle_id", partition_col, "zone_id")
    window = Window.partitionBy(*group_cols).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_visit_start = col("entry_seq").isNotNull()
    if max_gap_seconds is not None:
        spans = spans.withColumn("exit_before", lag("exit_time").over(window))
        is_visit_start &= col("exit_before").isNull() | (
            seconds_between("exit_before", "entry_time") > max_gap_seconds
        )
    labelled_spans = spans.withColumns(
        {
            **{
                name: last(when(is_visit_start, col(name)), ignorenulls=True).over(
                    running_window
                )
                for name in entry_cols
            },
            "at_edge": lag("pings").over(window).isNull()
            | lead("pings").over(window).isNull(),
        }
    )
    return labelled_spans.groupBy(*group_cols, *entry_cols).agg(
        *agg_exprs, expr("any(at_edge) AS at_edge")
    )
