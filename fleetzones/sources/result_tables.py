"""The three result tables: zone events, zone transitions and vehicle density."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fleetzones import schemas
from fleetzones.sources.day_table import DayTable, TableLayout

# Durations and counts must fit in the unsigned 32-bit columns used by the dashboard databases.
MAX_MEASURE = 4_294_967_295


@dataclass(frozen=True, kw_only=True)
class ResultLayout(TableLayout):
    """A result table's layout, with column metadata that lets loads, exports and summaries handle all three uniformly."""

    record: StructType
    zone_prefix: str
    measure: str


# `seq` identifies the archived ping that produced a backfilled row. `copies` counts the rows merged by deduplication.
EVENTS = ResultLayout(
    name="zone_events",
    schema=schemas.extend_schema(
        schemas.ZONE_EVENTS, seq=schemas.LONG, copies=schemas.LONG
    ),
    time_column="event_time",
    sort_columns=("zone_id", "vehicle_id", "event_time"),
    optional_columns=("seq", "copies"),
    record=schemas.ZONE_EVENTS,
    zone_prefix="zone",
    measure="dwell_seconds",
)

TRANSITIONS = ResultLayout(
    name="zone_transitions",
    schema=schemas.extend_schema(schemas.ZONE_TRANSITIONS, seq=schemas.LONG),
    time_column="transition_time",
    sort_columns=("from_zone_id", "to_zone_id", "transition_time"),
    optional_columns=("seq",),
    record=schemas.ZONE_TRANSITIONS,
    zone_prefix="from_zone",
    measure="travel_time_seconds",
)

DENSITY = ResultLayout(
    name="zone_density",
    schema=schemas.ZONE_DENSITY,
    time_column="window_end",
    sort_columns=("zone_id", "window_end"),
    record=schemas.ZONE_DENSITY,
    zone_prefix="zone",
    measure="vehicle_count",
)

RESULT_LAYOUTS = (EVENTS, TRANSITIONS, DENSITY)


class ResultTables:
    """The result tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.events = DayTable(spark, root, EVENTS)
        self.transitions = DayTable(spark, root, TRANSITIONS)
        self.density = DayTable(spark, root, DENSITY)

    def __iter__(self) -> Iterator[DayTable]:
        return iter((self.events, self.transitions, self.density))

    def create(self) -> "ResultTables":
        for table in self:
            table.create()
        return self
