"""Geofencing rules shared by the backfill and the streaming job.

A visit emits an ENTER at its first ping and an EXIT at the first ping after it. It emits one ALERT, at the first
ping after the entry (including the exit) that reaches the alert threshold, and a DWELL at each in-zone ping that is
long enough after both the entry and the previous DWELL. A vehicle's last exit stays pending until its next entry
consumes it, which emits a transition if the zone differs. A ping's entries are processed before its exits, so
consecutive pings in A, B and C produce only the transition from A to C.

The rules can resume from stored state and return the state after the last ping. Processing a stream in micro-batches
and passing the state along therefore gives the same results as a single batch run over all the data.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    map_keys,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetzones import schemas
from fleetzones.functions.times import (
    MICROS_PER_SECOND,
    processing_time,
    floor_seconds_between,
)
from fleetzones.operators.anchors import AnchorRule, with_anchors
from fleetzones.operators.pings import TIME_ORDER
from fleetzones.operators.timeline import (
    SLICE_COLUMN,
    RunningAggregate,
    Timeline,
    last_non_null,
    last_non_null_before,
    running_sum,
)
from fleetzones.operators.visits import ENTER, EXIT, STAY, Passages
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.session import cached
from fleetzones.sources.storage import materialize

DWELL = "DWELL"
ALERT = "ALERT"
EVENT_TYPES = (ENTER, DWELL, ALERT, EXIT)

OPEN_VISIT = "open_visit"
PENDING_EXIT = "pending_exit"

_VISIT_KEYS = ("vehicle_id", "zone_id", "visit_no")
_PING_COLUMNS = ("seq", "event_time", "route_id", "latitude", "longitude")
_NULL_VISIT_STATE_SQL = "CAST(NULL AS MAP<STRING, STRUCT<since TIMESTAMP, last_dwell_time TIMESTAMP, alerted BOOLEAN>>)"


@dataclass(frozen=True)
class DwellThresholds:
    """Seconds in a zone before the first DWELL, between DWELLs, and before the ALERT. All are inclusive."""

    dwell_seconds: int = 120
    dwell_repeat_seconds: int = 60
    alert_seconds: int = 180

    def __post_init__(self) -> None:
        if (
            self.dwell_seconds < 0
            or self.alert_seconds < 0
            or self.dwell_repeat_seconds < 1
        ):
            raise ValueError(
                f"thresholds must not be negative, and the repeat must be at least 1 s: {self}"
            )


class Geofence(ExitStack):
    """Apply the geofencing rules to `pings` in the given `order`, optionally resuming from `state`.

    Use as a context manager: shared intermediate results are cached until the block exits. Each is computed only once
    if the transitions, events and end state are written sequentially, in that order. Pass an approximate `ping_count`
    to avoid counting the pings.

    State rows go through the same pipeline as the pings, flagged as `restored`. Their ordering columns are null, so
    they sort first, and they are excluded from the events and transitions.
    """

    def __init__(
        self,
        pings: DataFrame,
        zones: ZoneIndex,
        thresholds: DwellThresholds = DwellThresholds(),
        order: Sequence[str] = TIME_ORDER,
        state: DataFrame | None = None,
        ping_count: int | None = None,
    ):
        super().__init__()
        self._zones = zones
        self._thresholds = thresholds
        self._state = state
        self._ping_columns = tuple(dict.fromkeys((*order, *_PING_COLUMNS)))
        self._pings = pings.select("vehicle_id", *self._ping_columns)
        self._timeline = Timeline.plan(self._pings, ["vehicle_id"], order, ping_count)
        self._zone_timeline = self._timeline.per("zone_id", zones.zone_count)
        self._cut_stays = 0

    def events(self) -> DataFrame:
        """Return rows for the event table, stamped with the processing time."""
        events = self._signals.where("NOT restored").withColumns(
            {
                "event_type": col("move"),
                "dwell_seconds": when(col("move") != ENTER, _seconds_since_entry()),
                "processing_time": processing_time(),
            }
        )
        return self._zones.with_names(events).select("seq", *schemas.ZONE_EVENTS.names)

    def transitions(self) -> DataFrame:
        """Return rows for the transition table."""
        return _derive_transitions(self._crossings, self._timeline, self._zones)

    def end_state(self) -> DataFrame:
        """Return each vehicle's open visits and pending exit after its last ping. The state has no TTL."""
        open_visits = (
            self._signals.groupBy(*_VISIT_KEYS, "entry_time")
            .agg(
                expr(f"any(move = '{EXIT}') AS ended"),
                expr(
                    f"max(event_time) FILTER (WHERE move = '{DWELL}') AS last_dwell_time"
                ),
                expr(f"any(move = '{ALERT}') AS alerted"),
            )
            .where("NOT ended")
            .selectExpr("*", f"'{OPEN_VISIT}' AS kind", "entry_time AS since")
        )
        pending_exits = (
            self._crossings.groupBy("vehicle_id")
            .agg(
                F.max(
                    struct(*self._timeline.order, "move", "zone_id", "crossed_at")
                ).alias("final")
            )
            .where(f"final.move = '{EXIT}'")
            .selectExpr(
                "vehicle_id",
                f"'{PENDING_EXIT}' AS kind",
                "final.zone_id",
                "final.crossed_at AS since",
            )
        )
        return open_visits.unionByName(pending_exits, allowMissingColumns=True).select(
            *schemas.GEOFENCE_STATE.names
        )

    @cached_property
    def _slice_marks(self) -> DataFrame:
        """Candidate event rows, with `visit_no` and `entry_time` computed independently within each slice."""
        moves = (
            Passages(self._tagged_pings(), self._timeline)
            .moves()
            .withColumn("held", expr("held[zone_id]"))
        )
        min_threshold = min(
            self._thresholds.dwell_seconds, self._thresholds.alert_seconds
        )
        # A STAY row whose entry is in an earlier slice still has a null entry time, so keep it until that is resolved.
        is_early_stay = (col("move") == STAY) & (_seconds_since_entry() < min_threshold)
        candidates = self._zone_timeline.scan_slices(
            moves, **_build_visit_aggregates()
        ).where(~is_early_stay.eqNullSafe(True))
        candidates = self._cache(
            candidates.select(
                *_VISIT_KEYS,
                *self._ping_columns,
                SLICE_COLUMN,
                "move",
                "entry_time",
                "held",
            )
        )
        if self._timeline.is_cut:
            # The count also populates the cache, which both sides of a cross-slice join would otherwise compute concurrently.
            self._cut_stays = candidates.where(
                f"{SLICE_COLUMN} > 0 AND move = '{STAY}'"
            ).count()
        return candidates.selectExpr("*", "held IS NOT NULL AS restored")

    @cached_property
    def _marks(self) -> DataFrame:
        """Candidate event rows, with `visit_no` and `entry_time` resolved across slices."""
        candidates = self._slice_marks
        timeline = self._zone_timeline
        aggregates = _build_visit_aggregates()
        if not timeline.is_cut:
            return candidates
        carries = self._cache(timeline.carries(candidates, **aggregates))
        # Populate the cache eagerly, because the alert and dwell branches read it concurrently.
        carries.count()
        return timeline.carry_over(candidates, carries, **aggregates)

    @cached_property
    def _signals(self) -> DataFrame:
        """One row per ENTER, EXIT, ALERT and DWELL of each visit, with the event type in `move`."""
        columns = (*_VISIT_KEYS, *self._ping_columns, "entry_time", "restored", "move")
        crossings = self._marks.where(col("move") != STAY).select(*columns)
        return crossings.union(
            self._cache(self._alerts().unionByName(self._dwells()).select(*columns))
        )

    @cached_property
    def _crossings(self) -> DataFrame:
        """New entries and exits, plus the pending exits from the state, which sort first."""
        candidates = self._slice_marks.selectExpr("*", "event_time AS crossed_at")
        new_crossings = candidates.where(f"move <> '{STAY}' AND NOT restored").drop(
            "visit_no", "entry_time"
        )
        if self._state is None:
            return new_crossings
        pending_exits = self._state.where(col("kind") == PENDING_EXIT).select(
            "vehicle_id",
            "zone_id",
            lit(EXIT).alias("move"),
            col("since").alias("crossed_at"),
            *[
                lit(None).cast(new_crossings.schema[name].dataType).alias(name)
                for name in self._timeline.order
            ],
        )
        return new_crossings.unionByName(
            self._timeline.slice(pending_exits), allowMissingColumns=True
        )

    def _tagged_pings(self) -> DataFrame:
        """Tag pings with their zones, and prepend one synthetic ping per vehicle in the zones of its open visits."""
        tagged = self._zones.tag(self._pings).selectExpr(
            "*", f"{_NULL_VISIT_STATE_SQL} AS held"
        )
        if self._state is None:
            return tagged
        visit = struct("zone_id", struct("since", "last_dwell_time", "alerted"))
        restored = (
            self._state.where(col("kind") == OPEN_VISIT)
            .groupBy("vehicle_id")
            .agg(map_from_entries(collect_list(visit)).alias("held"))
            .withColumn("zone_ids", map_keys("held"))
        )
        return tagged.unionByName(restored, allowMissingColumns=True)

    def _alerts(self) -> DataFrame:
        is_alert_due = (col("move") != ENTER) & (
            _seconds_since_entry() >= self._thresholds.alert_seconds
        )
        return self._first_ping(
            self._marks.where(is_alert_due | col("held.alerted"))
        ).withColumn("move", lit(ALERT))

    def _dwells(self) -> DataFrame:
        is_dwelling = (col("move") == STAY) & (
            _seconds_since_entry() >= self._thresholds.dwell_seconds
        )
        dwell_at = unix_micros(
            when(is_dwelling, col("event_time")).otherwise(col("held.last_dwell_time"))
        )
        candidates = self._marks.withColumn("dwell_at", dwell_at).where(
            "dwell_at IS NOT NULL"
        )
        # Only a visit's first ping at each timestamp can be a DWELL, so deduplicate before the anchor scan.
        deduplicated = self._first_ping(candidates, "dwell_at")

        visit_timeline = Timeline(_VISIT_KEYS, self._timeline.order)
        if self._timeline.is_cut:
            # Only an oversized vehicle can have an oversized visit, and its STAY count approximates its row count here.
            visit_timeline = Timeline.plan(
                self._timeline.oversized(deduplicated),
                visit_timeline.keys,
                visit_timeline.order,
                self._cut_stays,
            )
        interval_us = self._thresholds.dwell_repeat_seconds * MICROS_PER_SECOND
        throttle_rule = AnchorRule(
            "dwell_at",
            ("dwell_at",),
            lambda anchor, ping: ping["dwell_at"] - anchor["dwell_at"] < interval_us,
        )
        return (
            with_anchors(deduplicated, visit_timeline, throttle_rule)
            .where("anchor = dwell_at")
            .withColumns(
                {"move": lit(DWELL), "event_time": timestamp_micros("dwell_at")}
            )
            .drop("anchor", "dwell_at")
        )

    def _first_ping(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        keys = (*_VISIT_KEYS, "entry_time", *extra_keys)
        earliest = F.min(struct(*self._ping_columns, "restored"))
        return (
            df.groupBy(*keys)
            .agg(earliest.alias("earliest"))
            .select(*keys, "earliest.*")
        )

    def _cache(self, df: DataFrame) -> DataFrame:
        return self.enter_context(cached(df))


def find_transitions(
    pings: DataFrame,
    zones: ZoneIndex,
    order: Sequence[str] = TIME_ORDER,
    ping_count: int | None = None,
) -> DataFrame:
    """Return the same transitions as `Geofence`, without computing visits."""
    timeline = Timeline.plan(pings, ["vehicle_id"], order, ping_count)
    crossings = (
        Passages(zones.tag(pings), timeline)
        .crossings()
        .withColumn("crossed_at", col("event_time"))
    )
    if timeline.is_cut:
        # Materialize the crossings: the cross-slice scan reads them twice, and there are far fewer of them than pings.
        columns = dict.fromkeys(
            (
                "vehicle_id",
                SLICE_COLUMN,
                *order,
                "seq",
                "route_id",
                "move",
                "zone_id",
                "crossed_at",
            )
        )
        crossings = materialize(crossings.select(*columns))
    return _derive_transitions(crossings, timeline, zones)


def _derive_transitions(
    crossings: DataFrame, timeline: Timeline, zones: ZoneIndex
) -> DataFrame:
    """Return a transition for each entry that directly follows an exit from a different zone."""
    crossing = struct("move", "zone_id", "crossed_at")
    transitions = (
        timeline.then_by("move", "zone_id")
        .scan(crossings, before=last_non_null_before(crossing))
        .where(
            f"move = '{ENTER}' AND before.move = '{EXIT}' AND before.zone_id <> zone_id"
        )
        .selectExpr(
            "*",
            "crossed_at AS transition_time",
            "before.zone_id AS from_zone_id",
            "zone_id AS to_zone_id",
        )
        .withColumn(
            "travel_time_seconds",
            floor_seconds_between("before.crossed_at", "crossed_at"),
        )
    )
    return zones.with_names(transitions, "from_zone", "to_zone").select(
        "seq", *schemas.ZONE_TRANSITIONS.names
    )


def _build_visit_aggregates() -> dict[str, RunningAggregate]:
    is_entry = col("move") == ENTER
    return {
        "visit_no": running_sum(is_entry),
        "entry_time": last_non_null(
            when(is_entry, coalesce("held.since", "event_time"))
        ),
    }


def _seconds_since_entry() -> Column:
    """Return the seconds from the visit's entry to the ping, rounded down."""
    return floor_seconds_between("entry_time", "event_time")
