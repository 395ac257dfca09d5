"""The streaming geofencing job: derives zone events and transitions from the position topic.

Spark's per-key stateful operators send all of a vehicle's new pings to one Python task, so a shared id would cause
severe skew. Instead, each micro-batch runs the same sliced DataFrame rules as the backfill, starting from the state
table written by the previous batch. Only vehicles with new pings are processed; other state is carried over unchanged.
Replays are idempotent: a replayed batch reads the same state and overwrites its own loads.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetzones import schemas
from fleetzones.operators.geofence import Geofence, DwellThresholds
from fleetzones.operators.messages import filter_accepted, filter_rejected
from fleetzones.operators.pings import to_pings
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.session import run_concurrently
from fleetzones.sources.quarantine import create_rejected_messages_table
from fleetzones.sources.result_tables import ResultTables
from fleetzones.sources.storage import materialized
from fleetzones.sources.topic import Topic
from fleetzones.streaming.consumer import ConsumerGroup
from fleetzones.streaming.runner import MicroBatch, StreamSettings

JOB = "geofencing"


def start_geofence(
    spark: SparkSession,
    topic: Topic,
    zones: ZoneIndex,
    settings: StreamSettings,
    thresholds: DwellThresholds = DwellThresholds(),
    initial_state: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Process each vehicle's pings in arrival order. A new job starts from `initial_state`, a backfill's final state."""
    tables = ResultTables(spark, settings.output).create()
    quarantine_table = create_rejected_messages_table(spark, settings.output, JOB)
    state_table = settings.state_table(spark, JOB, schemas.GEOFENCE_STATE)
    zones = zones.stored()

    def write_results(
        batch: MicroBatch, geofence: Geofence, idle_state: DataFrame
    ) -> None:
        # Write sequentially, since concurrent writes on a cold cache would each compute the shared stages.
        batch.store(tables.transitions, geofence.transitions())
        batch.store(tables.events, geofence.events())
        state_table.write(
            geofence.end_state().unionByName(idle_state).hint("rebalance"), batch.number
        )

    def process_batch(batch: MicroBatch) -> None:
        pings = to_pings(filter_accepted(batch.rows)).selectExpr(
            "*", "bigint(NULL) AS seq"
        )
        state = (
            batch.state_in(state_table)
            if batch.number or initial_state is None
            else initial_state
        )
        with (
            split_by_activity(state, pings) as (active_state, idle_state),
            Geofence(
                pings, zones, thresholds, topic.arrival_order, active_state, batch.size
            ) as geofence,
        ):
            run_concurrently(
                spark,
                [
                    lambda: write_results(batch, geofence, idle_state),
                    lambda: quarantine_table.append(
                        filter_rejected(batch.rows), batch.load_id
                    ),
                ],
            )

    return [ConsumerGroup(spark, topic, settings, JOB).start(process_batch)]


@contextmanager
def split_by_activity(
    state: DataFrame, pings: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split `state` into vehicles with and without `pings`. The first part is materialized because the rules reuse it."""
    if state.isEmpty():
        yield state, state
        return
    with materialized(
        state.join(pings.select("vehicle_id").distinct(), "vehicle_id", "left_semi")
    ) as active_state:
        yield active_state, state.join(active_state, "vehicle_id", "left_anti")
