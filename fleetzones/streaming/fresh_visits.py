"""Streaming visit detection that ignores stale pings, so a late report causes no false exit or negative duration.

As in the geofencing job, each micro-batch runs sliced DataFrame transformations on the previous batch's state:
each vehicle's latest ping and its open visits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    map_from_entries,
    max_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import MapType

from fleetzones.functions.times import floor_seconds_between
from fleetzones.operators.geofence import DwellThresholds
from fleetzones.operators.messages import filter_accepted
from fleetzones.operators.pings import to_pings
from fleetzones.operators.timeline import max_before, running_sum, scan
from fleetzones.operators.visits import EXIT, find_visits
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.schemas import DOUBLE, BOOLEAN, INT, LONG, STRING, TIMESTAMP, schema
from fleetzones.session import cached, run_concurrently
from fleetzones.sources.day_table import DayTable, TableLayout
from fleetzones.sources.topic import Topic
from fleetzones.streaming.consumer import ConsumerGroup
from fleetzones.streaming.geofence import split_by_activity
from fleetzones.streaming.runner import MicroBatch, StreamSettings

VISITS_LAYOUT = TableLayout(
    name="finished_visits",
    schema=schema(
        partition_no=INT,
        msg_offset=LONG,
        zone_id=STRING,
        vehicle_id=STRING,
        route_id=STRING,
        entry_time=TIMESTAMP,
        exit_time=TIMESTAMP,
        dwell_seconds=LONG,
        alerted=BOOLEAN,
        stale_pings=LONG,
    ),
    time_column="exit_time",
    sort_columns=("zone_id", "vehicle_id", "exit_time"),
)

_POSITION_COLUMNS = ("event_time", "latitude", "longitude")
_STATE = schema(
    vehicle_id=STRING,
    event_time=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE,
    open_visits=MapType(STRING, schema(entry_time=TIMESTAMP, stale_pings=LONG)),
)


def start_fresh_visits(
    spark: SparkSession,
    topic: Topic,
    zones: ZoneIndex,
    settings: StreamSettings,
    thresholds: DwellThresholds = DwellThresholds(),
) -> list[StreamingQuery]:
    """Write each visit when it ends. A ping is stale if its vehicle has already reported a later event time."""
    table = DayTable(spark, settings.output, VISITS_LAYOUT).create()
    state_table = settings.state_table(spark, VISITS_LAYOUT.name, _STATE)
    zones = zones.stored()

    def process_batch(batch: MicroBatch) -> None:
        new_pings = to_pings(filter_accepted(batch.rows)).select(
            "vehicle_id", "route_id", *_POSITION_COLUMNS, *topic.arrival_order
        )
        with (
            split_by_activity(batch.state_in(state_table), new_pings) as (
                active_state,
                idle_state,
            ),
            cached(
                _clamp_stale_pings(new_pings, active_state, topic.arrival_order)
            ) as pings,
            cached(_merge_open_visits(pings, zones)) as visits,
        ):
            completed_visits = _get_completed_visits(visits, thresholds)
            next_state = (
                _build_next_state(pings, visits)
                .unionByName(idle_state)
                .hint("rebalance")
            )
            run_concurrently(
                spark,
                [
                    lambda: batch.store(table, completed_visits),
                    lambda: state_table.write(next_state, batch.number),
                ],
            )

    return [
        ConsumerGroup(spark, topic, settings, VISITS_LAYOUT.name).start(process_batch)
    ]


def _clamp_stale_pings(
    new_pings: DataFrame, state: DataFrame, order_columns: Sequence[str]
) -> DataFrame:
    """Give each stale ping the time and position of the latest preceding ping, so it is counted but causes no movement.

    Event times are then non-decreasing, so sorting by time and the new `seq` column gives arrival order.
    """
    position = struct("event_time", *order_columns, "latitude", "longitude")
    pings = new_pings.unionByName(state, allowMissingColumns=True)
    with_latest = scan(
        pings,
        ["vehicle_id"],
        order_columns,
        newest=max_before(position),
        seq=running_sum(lit(1)),
    )
    flagged = with_latest.selectExpr(
        "*", "coalesce(event_time < newest.event_time, false) AS stale"
    )
    return flagged.withColumns(
        {name: expr(f"if(stale, newest.{name}, {name})") for name in _POSITION_COLUMNS}
    ).drop("newest")


def _merge_open_visits(pings: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Find the batch's visits, carrying over the entry time and stale ping count of those opened in earlier batches."""
    visits = find_visits(
        pings,
        zones,
        counted={"stale_pings": "stale"},
        greatest={
            "exit_ping": f"if(move = '{EXIT}', struct(partition_no, msg_offset, route_id), NULL)",
            "earlier": "open_visits[zone_id]",
        },
    )
    return visits.selectExpr(
        "vehicle_id",
        "zone_id",
        "coalesce(earlier.entry_time, entry_time) AS entry_time",
        "coalesce(earlier.stale_pings, 0) + stale_pings AS stale_pings",
        "exit_time",
        "exit_ping.*",
    )


def _get_completed_visits(visits: DataFrame, thresholds: DwellThresholds) -> DataFrame:
    dwell_seconds = floor_seconds_between("entry_time", "exit_time")
    with_dwell = visits.withColumns(
        {
            "dwell_seconds": dwell_seconds,
            "alerted": dwell_seconds >= thresholds.alert_seconds,
        }
    )
    return with_dwell.where("exit_time IS NOT NULL").select(*VISITS_LAYOUT.schema.names)


def _build_next_state(pings: DataFrame, visits: DataFrame) -> DataFrame:
    latest_pings = pings.groupBy("vehicle_id").agg(
        *[max_by(name, "seq").alias(name) for name in _POSITION_COLUMNS]
    )
    visits_by_zone = map_from_entries(
        collect_list(struct("zone_id", struct("entry_time", "stale_pings")))
    )
    open_visits = (
        visits.where("exit_time IS NULL")
        .groupBy("vehicle_id")
        .agg(visits_by_zone.alias("open_visits"))
    )
    return latest_pings.join(open_visits, "vehicle_id", "left")
