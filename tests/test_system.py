"""Integration tests for bounded batches, consumer groups and table maintenance alongside running streams."""

import time
from dataclasses import replace
from pathlib import Path
from threading import Thread

import pytest
from pyspark.errors import StreamingQueryException

from fleetzones import schemas
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.plans import streams as plans
from fleetzones.plans.common import snapshots, stored, open_topic_dump, load_zone_index
from fleetzones.sources.result_tables import ResultTables
from fleetzones.sources.topic import PUBLISH_ORDER, FolderTopic, KafkaTopic
from fleetzones.streaming import fresh_visits, silence
from fleetzones.streaming.consumer import ConsumerGroup
from fleetzones.streaming.runner import StreamSettings, await_all
from fleetzones.streaming.system import MaintenanceSettings, broker_clock, run_system
from tests.builders import (
    ZONES,
    collect,
    make_event,
    encode_feed,
    frame,
    message,
    make_snapshot,
    make_track,
    write,
)
from tests.comparing import assert_matches_sql, assert_same_rows

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def zones(spark):
    return ZoneIndex(frame(spark, ZONES, schemas.ZONES))


def test_backlog_in_bounded_batches_matches_unbounded_run(spark, data_dir, tmp_path):
    def run_pipeline(output_name: str, batch_seconds: int | None) -> ResultTables:
        settings = StreamSettings(
            str(tmp_path / output_name), batch_seconds=batch_seconds
        )
        topic = FolderTopic(f"{settings.output}/topic", arrival_order=PUBLISH_ORDER)
        return run_system(
            spark,
            snapshots(data_dir),
            topic,
            load_zone_index(spark, data_dir),
            settings,
        )

    for unbounded_table, bounded_table in zip(
        run_pipeline("whole", None), run_pipeline("cut", 600)
    ):
        columns = [
            name
            for name in unbounded_table.layout.record.names
            if name != "processing_time"
        ]
        assert_same_rows(
            collect(bounded_table.read(), *columns),
            collect(unbounded_table.read(), *columns),
        )
    assert (
        len(
            {path.name for path in tmp_path.glob("cut/zone_events/day_key=*/load_id=*")}
        )
        >= 3
    )


def test_visits_and_sessions_are_independent_of_batch_duration(
    spark, data_dir, tmp_path
):
    settings = StreamSettings(str(tmp_path), batch_seconds=3_600)
    topic = open_topic_dump(data_dir)
    await_all(
        fresh_visits.start_fresh_visits(
            spark, topic, load_zone_index(spark, data_dir), settings
        )
        + silence.start_sessions(spark, topic, settings)
    )
    visits_df, sessions_df = (
        stored(spark, settings.output, layout)
        for layout in (fresh_visits.VISITS_LAYOUT, silence.SESSIONS)
    )
    assert_matches_sql(
        visits_df.toArrow(), plans.STREAM_GEOFENCE_SKIP_STALE_SQL, data_dir
    )
    assert_matches_sql(
        sessions_df.toArrow(), plans.STREAM_VEHICLE_SESSIONS_SQL, data_dir
    )


def test_interrupted_backlog_resumes_from_failed_batch(spark, tmp_path):
    write(
        tmp_path / "topic" / "1.parquet",
        map(message, make_track("bus", "A@0 " * 40)[::-1]),
        schemas.MESSAGES,
    )
    settings = StreamSettings(str(tmp_path / "out"), batch_seconds=10)
    attempted_batches = []

    def handle_batch(batch) -> None:
        attempted_batches.append(
            (
                batch.number,
                min(collect(batch.rows, "msg_offset"))[0],
                batch.rows.count(),
            )
        )
        if len(attempted_batches) == 3:
            raise OSError("stopped on purpose")

    def run_consumer(run_settings: StreamSettings) -> None:
        await_all(
            [
                ConsumerGroup(
                    spark, FolderTopic(str(tmp_path / "topic")), run_settings, "job"
                ).start(handle_batch)
            ]
        )

    with pytest.raises(StreamingQueryException):
        run_consumer(settings)
    run_consumer(replace(settings, batch_seconds=None))
    assert attempted_batches == [
        (0, 0, 10),
        (1, 10, 10),
        (2, 20, 10),
        (2, 20, 10),
        (3, 30, 10),
    ]


def test_kafka_consumer_group_pins_starting_offsets_on_first_join(spark, tmp_path):
    class FakeKafkaTopic(KafkaTopic):
        def stream(self, spark, group_id=None):
            return FolderTopic(str(tmp_path / "topic")).stream(spark)

    def publish(offset: int) -> None:
        write(
            tmp_path / "topic" / f"{offset}.parquet",
            map(message, make_track("bus", "A@0", offset)),
            schemas.MESSAGES,
        )

    group = ConsumerGroup(
        spark, FakeKafkaTopic("nowhere"), StreamSettings(str(tmp_path / "out")), "job"
    )
    consumed_batches = []
    publish(1)
    group.join()
    publish(2)
    await_all(
        [
            group.join().start(
                lambda batch: consumed_batches.append(
                    (batch.number, collect(batch.rows, "msg_offset"))
                )
            )
        ]
    )
    assert consumed_batches == [(0, [(2,)])]


def test_kafka_options_include_group_id_and_client_options():
    topic = KafkaTopic(
        "broker:9092", client_options={"security.protocol": "SSL", "acks": "all"}
    )
    options = topic.source_options("counting")
    assert (options["kafka.group.id"], options["kafka.security.protocol"]) == (
        "counting",
        "SSL",
    )
    assert topic.sink_options()["kafka.acks"] == "all"
    with pytest.raises(ValueError):
        StreamSettings("out", groups={"density": "same", "geofencing": "same"})


def test_maintenance_expires_and_compacts_periodically_while_jobs_run(
    spark, zones, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    settings = StreamSettings(str(tmp_path / "out"), follow=True, trigger_seconds=0)
    events_table = ResultTables(spark, settings.output).create().events
    events_table.append(
        frame(
            spark,
            [make_event(-3 * SECONDS_PER_DAY), make_event(-SECONDS_PER_DAY)],
            schemas.ZONE_EVENTS,
        ),
        "history",
    )

    def publish(track_spec: str, broker_second: int) -> None:
        records = map(message, make_track("bus", track_spec, broker_second))
        topic.publish(frame(spark, records, schemas.MESSAGES), str(broker_second))

    def wait_for_partitions(
        expected_days: list[int], compacted_day: int | None
    ) -> None:
        deadline = time.monotonic() + 90
        while True:
            load_dirs = [
                path.name
                for path in Path(events_table.path).glob(f"day_key={compacted_day}/*")
            ]
            if events_table.days() == expected_days and (
                not compacted_day or ["merged" in name for name in load_dirs] == [True]
            ):
                return
            assert time.monotonic() < deadline and system_thread.is_alive()
            time.sleep(0.2)

    publish("A@0", 0)
    maintenance = MaintenanceSettings(
        retention_days=2, interval_seconds=0, clock=broker_clock
    )
    system_thread = Thread(
        target=run_system,
        args=(spark, None, topic, zones, settings),
        kwargs={"upkeep": maintenance},
    )
    system_thread.start()
    try:
        wait_for_partitions([20250309, 20250310], None)
        publish(f"O@30 B@{SECONDS_PER_DAY + 9}", SECONDS_PER_DAY + 10)
        wait_for_partitions([20250310, 20250311], 20250310)
        for query in spark.streams.active:
            query.processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()
        system_thread.join()
    assert sorted(collect(events_table.read(), "event_time", "dwell_seconds")) == [
        (0, None),
        (30, 30),
        (SECONDS_PER_DAY + 9, None),
    ]
