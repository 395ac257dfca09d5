"""Tests for the streaming jobs, restarted from their checkpoints after each input batch."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetzones import schemas
from fleetzones.jobs.backfill import Backfill, get_state_table
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.plans import streams as plans
from fleetzones.sources.database import Database
from fleetzones.sources.day_table import DayTable, TableLayout
from fleetzones.sources.inputs import read_input, stream_parquet
from fleetzones.sources.quarantine import create_rejected_messages_table
from fleetzones.sources.result_tables import DENSITY, EVENTS, TRANSITIONS
from fleetzones.sources.topic import FolderTopic
from fleetzones.streaming import (
    density,
    fresh_visits,
    positions,
    results,
    runner,
    silence,
)
from fleetzones.streaming.geofence import start_geofence
from fleetzones.streaming.runner import ROCKSDB_STATE, StreamSettings, await_all
from tests.builders import (
    ZONES,
    collect,
    make_event,
    encode_feed,
    frame,
    message,
    make_raw_message,
    make_snapshot,
    make_track,
    make_transition,
    write,
)
from tests.comparing import assert_matches_sql, run_sql


class StreamHarness:
    """Append files to a streaming input directory and read the output of the jobs that consume it."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.input = folder / "input"
        self.topic = FolderTopic(str(self.input))
        self.settings = StreamSettings(str(folder / "output"))
        self._sent = 0

    def deliver(self, rows, schema=schemas.MESSAGES) -> None:
        self._sent += 1
        write(self.input / f"{self._sent}.parquet", rows, schema)

    def send(
        self, *extra_messages: dict, route_id: str = "R1", **track_specs: str
    ) -> list[dict]:
        """Publish the pings in each vehicle's track spec plus any extra messages, and return the ping messages."""
        messages = []
        for vehicle_id, track_spec in track_specs.items():
            self._sent += 100
            messages += map(
                message,
                make_track(vehicle_id, track_spec, self._sent, route_id=route_id),
            )
        self.deliver([*messages, *extra_messages])
        return messages

    def stream(self, schema):
        return stream_parquet(self.spark, str(self.input), schema)

    def forget_last_commit(self, job_name: str) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(self.settings.checkpoint_of(job_name)) / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)

    def table(self, layout: TableLayout):
        return DayTable(self.spark, self.settings.output, layout).read()

    def stored(self, layout: TableLayout, *columns: str) -> list[tuple]:
        return sorted(collect(self.table(layout), *columns))


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def zones(spark):
    return ZoneIndex(frame(spark, ZONES, schemas.ZONES))


def test_vehicle_state_survives_restarts_and_replayed_batches(spark, site, odd_dir):
    messages = run_sql(
        "FROM position_messages ORDER BY broker_time, partition_no, msg_offset", odd_dir
    ).to_pylist()
    zone_index = ZoneIndex(read_input(spark, odd_dir, "zones"))
    for start, end in ((0, 300), (290, 650), (640, None)):
        site.deliver(messages[start:end])
        await_all(
            start_geofence(spark, site.topic, zone_index, site.settings)
            + fresh_visits.start_fresh_visits(
                spark, site.topic, zone_index, site.settings
            )
        )
        if end == 650:
            site.forget_last_commit("geofencing")
            site.forget_last_commit(fresh_visits.VISITS_LAYOUT.name)

    sql_prefix = f"FROM ({plans.GEOFENCE_STREAM_JOB_SQL}) SELECT vehicle_id, route_id,"
    events_sql = f"{sql_prefix} event_type, event_time, zone_id, latitude, seconds AS dwell_seconds WHERE from_zone_id ISNULL"
    transitions_sql = f"{sql_prefix} from_zone_id, zone_id AS to_zone_id, seconds AS travel_time_seconds WHERE from_zone_id NOTNULL"
    assert_matches_sql(site.table(EVENTS).toArrow(), events_sql, odd_dir)
    assert_matches_sql(site.table(TRANSITIONS).toArrow(), transitions_sql, odd_dir)
    assert_matches_sql(
        site.table(fresh_visits.VISITS_LAYOUT).toArrow(),
        plans.STREAM_GEOFENCE_SKIP_STALE_SQL,
        odd_dir,
    )
    assert (
        create_rejected_messages_table(spark, site.settings.output, "geofencing")
        .read()
        .count()
        == 8
    )


def test_geofencing_resumes_from_backfill_state_and_writes_to_console_and_database(
    spark, site, zones, capsys
):
    state_table = get_state_table(spark, site.settings.output)
    archive_records = make_track("a", "A@0 A@130") + make_track(
        "b", "B@0 O@10", first_seq=5
    )
    Backfill(frame(spark, archive_records, schemas.VEHICLE_POSITIONS), zones).run(
        state=state_table
    )
    site.send(a="A@185 A@190", b="C@50")
    settings = replace(site.settings, console=True, database=Database.embedded(spark))
    await_all(
        start_geofence(
            spark, site.topic, zones, settings, initial_state=state_table.read()
        )
    )

    expected = [("ALERT", 185, 185), ("DWELL", 190, 190), ("ENTER", 50, None)]
    columns = ("event_type", "event_time", "dwell_seconds")
    assert (
        site.stored(EVENTS, *columns)
        == sorted(collect(settings.database.read(spark, EVENTS), *columns))
        == expected
    )
    transitions = site.stored(
        TRANSITIONS, "from_zone_name", "to_zone_name", "travel_time_seconds"
    )
    assert transitions == [("Birch, North", "Čedar", 40)]
    console_rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert sorted(row.get("event_type", "move") for row in console_rows) == [
        "ALERT",
        "DWELL",
        "ENTER",
        "move",
    ]


def test_density_windows_are_emitted_once_and_never_updated(spark, site, zones):
    def run_and_collect():
        await_all(density.start_density(spark, site.topic, zones, site.settings))
        return site.stored(DENSITY, "window_end", "vehicle_count", "route_ids")

    site.send(
        make_raw_message(b"junk", 1), a="A@0 A@15", b="A@299", z="O@309", route_id="M7"
    )
    assert run_and_collect() == []
    # An out-of-order ping counts while its window is open. A ping outside all zones still advances the watermark.
    site.send(make_raw_message(b"junk", 1), c="A@100", z="O@310", route_id="M104")
    assert run_and_collect() == [(300, 3, ["M104", "M7"])]
    site.forget_last_commit("density")
    site.send(d="A@200", e="A@300", z="O@610", route_id="")
    assert run_and_collect() == [(300, 3, ["M104", "M7"]), (600, 1, [])]
    assert collect(
        create_rejected_messages_table(spark, site.settings.output, "density").read(),
        "msg_value",
    ) == [(b"junk",)]


def test_rolling_density_and_ping_counts_resume_with_open_windows(spark, site, zones):
    def run_jobs():
        job_args = (spark, site.topic, zones, site.settings)
        await_all(
            density.start_rolling_density(*job_args)
            + density.start_counted_pings(*job_args)
        )

    first_batch = site.send(a="A@0 A@400")
    run_jobs()
    site.send(*first_batch, b="A@100 A@350", z="O@910")
    run_jobs()
    assert site.stored(
        density.ROLLING_DENSITY_LAYOUT, "window_end", "vehicle_count"
    ) == [(300, 1), (600, 2), (900, 2)]
    assert site.stored(
        density.COUNTED_PINGS_LAYOUT, "window_end", "vehicle_count", "pings"
    ) == [(300, 1, 1), (600, 2, 2)]


def test_archive_reports_and_live_map_deduplicate_across_restart(spark, site, zones):
    archive_df = frame(
        spark,
        make_track("a", "C@15") + make_track("old", "O@-5 B@-9", first_seq=1),
        schemas.VEHICLE_POSITIONS,
    )

    def run_jobs():
        await_all(
            positions.start_archive(spark, site.topic, site.settings)
            + positions.start_report_dedup(spark, site.topic, site.settings)
            + positions.start_live_map(
                spark, site.topic, zones, site.settings, archive_df
            )
        )

    first_batch = site.send(a="A@0 A@0 B@15")
    run_jobs()
    for job_name in (positions.ARCHIVE.name, positions.REPORTS.name, "live_map"):
        site.forget_last_commit(job_name)
    site.send(*first_batch, a="A@0 C@0")
    run_jobs()

    archived_positions_df = positions.read_archived_positions(
        spark, site.settings.output
    )
    assert sorted(collect(archived_positions_df, "seq")) == [
        (seq,) for seq in range(1, 6)
    ]
    assert site.stored(positions.REPORTS, "event_time", "latitude") == [
        (0, 44.30),
        (0, 44.34),
        (15, 44.32),
    ]
    live_map_df = positions.get_live_map_table(spark, site.settings.output).read()
    latest_positions = sorted(
        collect(live_map_df, "vehicle_id", "event_time", "zone_ids", "origin")
    )
    assert latest_positions == [("a", 15, ["B"], "topic"), ("old", -5, [], "archive")]


def test_archive_stores_late_messages_exactly_once(spark, site, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_MERGE", 2)
    recent_messages, late_messages = (
        list(map(message, make_track("bus", "A@0 A@1 A@2", first_seq)))
        for first_seq in (0, -8 * 86_400)
    )
    for batch in (
        recent_messages[:1],
        recent_messages[1:],
        late_messages + recent_messages[:1],
        late_messages,
    ):
        site.deliver(batch)
        await_all(positions.start_archive(spark, site.topic, site.settings))
    assert [
        offset for _, offset in site.stored(positions.ARCHIVE, "seq", "msg_offset")
    ] == [msg["msg_offset"] for msg in recent_messages + late_messages]


def test_session_state_holds_only_open_sessions(spark, site):
    for start in (0, 200, 400):
        site.send(a=" ".join(f"A@{second}" for second in range(start, start + 90)))
        await_all(silence.start_sessions(spark, site.topic, site.settings))
    state_df = site.settings.state_table(
        spark, silence.SESSIONS.name, silence.SESSIONS.schema
    ).read()
    assert collect(state_df, "session_start", "session_end", "pings") == [(0, 489, 270)]


def test_inactivity_closes_sessions_and_emits_one_warning(spark, site, zones):
    def run_and_collect():
        await_all(
            silence.start_sessions(spark, site.topic, site.settings)
            + silence.start_silence_detection(spark, site.topic, zones, site.settings)
        )
        sessions = site.stored(
            silence.SESSIONS, "vehicle_id", "session_start", "session_end", "pings"
        )
        return sessions, site.stored(
            silence.SILENCES, "vehicle_id", "zone_id", "last_seen"
        )

    first_batch = site.send(a="A@0 A@300", b="B@305", z="O@610")
    assert run_and_collect() == ([("a", 0, 300, 2)], [])
    site.send(*first_batch, b="B@606", z="O@611")
    assert run_and_collect() == ([("a", 0, 300, 2)], [("a", "A", 300), ("b", "B", 305)])
    site.forget_last_commit(silence.SILENCES.name)
    site.send(a="A@-900 A@300 O@700")
    assert run_and_collect() == (
        [("a", 0, 300, 2), ("b", 305, 305, 1)],
        [("a", "A", 300), ("b", "B", 305)],
    )


def test_alerts_join_exits_once_regardless_of_arrival_order(spark, site):
    def process_batch(*rows):
        events = [
            make_event(
                event_time,
                event_type,
                dwell_seconds=int(event_time),
                vehicle_id=vehicle_id,
            )
            for vehicle_id, event_type, event_time in rows
        ]
        site.deliver(events, schemas.ZONE_EVENTS)
        await_all(
            results.start_alert_resolution(
                site.stream(schemas.ZONE_EVENTS), site.settings
            )
        )

    process_batch(
        ("a", "ALERT", 180.5),
        ("b", "EXIT", 14_580),
        ("c", "EXIT", 14_580.5),
        ("d", "ALERT", 200),
        ("d", "EXIT", 200),
    )
    process_batch(
        ("a", "EXIT", 200),
        ("b", "ALERT", 180),
        ("c", "ALERT", 180),
        ("d", "ALERT", 200),
        ("d", "EXIT", 200),
    )
    assert site.stored(results.RESOLVED_ALERTS, "vehicle_id", "open_seconds") == [
        ("a", 19),
        ("b", 14_400),
        ("d", 0),
    ]


def test_alert_resolution_matches_sql_when_ten_days_arrive_in_three_batches(
    spark, site, data_dir, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_MERGE", 2)
    for bucket in range(3):
        rows = run_sql(
            f"FROM event_history WHERE hash(vehicle_id, event_type, processing_time) % 3 = {bucket}",
            data_dir,
        )
        site.deliver(rows.to_pylist(), schemas.ZONE_EVENTS)
        await_all(
            results.start_alert_resolution(
                site.stream(schemas.ZONE_EVENTS), site.settings
            )
        )
        site.forget_last_commit(results.RESOLVED_ALERTS.name)
    assert_matches_sql(
        site.table(results.RESOLVED_ALERTS).toArrow(),
        plans.STREAM_ALERT_RESOLUTION_SQL,
        data_dir,
    )


@pytest.mark.parametrize(
    "state_store", [{}, ROCKSDB_STATE], ids=["in memory", "RocksDB"]
)
def test_daily_moves_include_late_rows_and_do_not_double_count_replays(
    spark, site, state_store
):
    settings = replace(site.settings, spark_settings=state_store)

    def process_batch(*rows):
        site.deliver(rows, schemas.ZONE_TRANSITIONS)
        await_all(
            results.start_daily_moves(site.stream(schemas.ZONE_TRANSITIONS), settings)
        )

    process_batch(
        make_transition(10),
        make_transition(10),
        make_transition(20, "B", "A"),
        make_transition(900_000),
    )
    site.forget_last_commit(results.DAILY_MOVES.name)
    process_batch(make_transition(5, travel=30))
    summary = site.stored(
        results.DAILY_MOVES, "last_time", "cnt", "total_seconds", "avg_time"
    )
    assert summary == [(10, 3, 150, 50.0), (20, 1, 60, 60.0), (900_000, 1, 60, 60.0)]


def test_sink_failure_fails_job_and_restart_loses_no_data(spark, site, zones):
    site.send(a="A@0", z="O@400")
    failing_settings = replace(
        site.settings,
        follow=True,
        trigger_seconds=1,
        database=Database("jdbc:derby:memory:absent"),
    )
    with pytest.raises(StreamingQueryException):
        await_all(density.start_density(spark, site.topic, zones, failing_settings))
    assert not spark.streams.active

    valid_settings = replace(site.settings, database=Database.embedded(spark))
    await_all(density.start_density(spark, site.topic, zones, valid_settings))
    assert site.stored(DENSITY, "window_end") == [(300,)]
    assert collect(valid_settings.database.read(spark, DENSITY), "window_end") == [
        (300,)
    ]
