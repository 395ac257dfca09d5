"""Rebuild the geofencing results from the position archive."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetzones import schemas
from fleetzones.functions.times import day_key
from fleetzones.operators.geofence import Geofence, DwellThresholds, find_transitions
from fleetzones.operators.pings import TIME_ORDER, is_before, to_pings
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.sources.day_table import DayTable
from fleetzones.sources.storage import Location
from fleetzones.sources.versioned_table import VersionedTable

ALL_DAYS = (0, 99_991_231)

_STATE_TABLE_NAME = "geofence_state"


@dataclass(frozen=True)
class DayEndState:
    """Snapshot of each vehicle's geofence state after its last ping on or before `day`."""

    day: int
    rows: DataFrame


@dataclass(frozen=True)
class Backfill:
    """Batch job that applies the geofencing rules to archived positions.

    Only day partitions covered by the archive's pings are overwritten. A bad device clock can put a ping on any
    day, so `days` can restrict the overwrite to an inclusive range of yyyymmdd keys.

    In event-time order, pings after that range and pings already covered by the `start` state are skipped.
    In any other order, a ping from any day can affect the range, so all pings are read.
    """

    positions: DataFrame
    zones: ZoneIndex
    thresholds: DwellThresholds = DwellThresholds()
    order: Sequence[str] = TIME_ORDER
    days: tuple[int, int] = ALL_DAYS
    start: DayEndState | None = None

    def __post_init__(self) -> None:
        if self.start and (
            tuple(self.order) != TIME_ORDER or self.start.day >= self.days[0]
        ):
            raise ValueError(
                "a stored state can only start a backfill in time order of the days after it"
            )

    @property
    def last_day_read(self) -> int | None:
        """The last day to read (inclusive), or None if the job reads to the end of the archive."""
        return (
            self.days[1]
            if tuple(self.order) == TIME_ORDER and self.days[1] < ALL_DAYS[1]
            else None
        )

    def pings(self) -> DataFrame:
        positions_df = self.positions
        if self.start:
            positions_df = positions_df.where(~is_before(_end_of_day(self.start.day)))
        if self.last_day_read:
            positions_df = positions_df.where(
                is_before(_end_of_day(self.last_day_read))
            )
        return to_pings(positions_df)

    def run(
        self,
        events: DayTable | None = None,
        transitions: DayTable | None = None,
        state: VersionedTable | None = None,
    ) -> None:
        """Write each result that has a target table. `state` receives the geofence state after the last ping read."""
        pings_df = self.pings()
        # Counting the unfiltered archive only reads Parquet footers, which avoids a full scan.
        row_count = (
            pings_df if self.start or self.last_day_read else self.positions
        ).count()
        if transitions and not (events or state or self.start):
            self._replace(
                transitions,
                find_transitions(pings_df, self.zones, self.order, row_count),
                pings_df,
            )
            return
        initial_state_df = self.start.rows if self.start else None
        with Geofence(
            pings_df,
            self.zones,
            self.thresholds,
            self.order,
            initial_state_df,
            row_count,
        ) as geofence:
            if events:
                self._replace(events, geofence.events(), pings_df)
            if transitions:
                self._replace(transitions, geofence.transitions(), pings_df)
            if state:
                state.write(geofence.end_state())

    def _replace(
        self, table: DayTable, results_df: DataFrame, pings_df: DataFrame
    ) -> None:
        time_column = table.layout.time_column
        in_day_range = day_key(time_column).between(*self.days)
        existing_days = set(table.create().days())
        untouched_days = existing_days - set(
            table.replace_days(results_df.where(in_day_range))
        )
        if untouched_days:
            # A day with pings but no results is still part of the backfill, so its stale rows must be deleted.
            covered_days = table.days_of(
                pings_df.withColumnRenamed("event_time", time_column).where(
                    in_day_range
                )
            )
            table.empty_days(untouched_days.intersection(covered_days))


def get_state_table(
    spark: SparkSession, output_path: str, day: int | None = None
) -> VersionedTable:
    """Return the backfill state table for the end of `day`, or by default the end of the archive (for the live job)."""
    return VersionedTable(
        spark,
        f"{output_path}/{_STATE_TABLE_NAME}" + (f"/after-{day}" if day else ""),
        schemas.GEOFENCE_STATE,
    )


def load_state_before(
    spark: SparkSession, output_path: str, first_day: int
) -> DayEndState | None:
    """Load the latest end-of-day state that a previous backfill saved for a day before `first_day`, if any."""
    state_days = [
        int(name.removeprefix("after-"))
        for name in Location(spark, f"{output_path}/{_STATE_TABLE_NAME}").find(
            "after-*"
        )
    ]
    candidate_days = [
        day
        for day in state_days
        if day < first_day and get_state_table(spark, output_path, day).exists()
    ]
    return (
        DayEndState(
            max(candidate_days),
            get_state_table(spark, output_path, max(candidate_days)).read(),
        )
        if candidate_days
        else None
    )


def _end_of_day(day: int) -> datetime:
    return datetime.strptime(str(day), "%Y%m%d").replace(tzinfo=UTC) + timedelta(days=1)
