"""Tests for the stored tables and the jobs that modify them, including crash recovery."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetzones import schemas
from fleetzones.jobs import upkeep
from fleetzones.jobs.backfill import Backfill, get_state_table, load_state_before
from fleetzones.jobs.catalog import (
    get_circle_quarantine_table,
    get_catalog_path,
    merge_catalog,
)
from fleetzones.operators.result_messages import encode_results
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.session import configured
from fleetzones.sources import day_table, storage
from fleetzones.sources.day_table import DayTable, make_batch_load_id
from fleetzones.sources.result_tables import EVENTS, ResultTables
from fleetzones.sources.versioned_table import VersionedTable
from fleetzones.sources.zones import load_zones
from tests.builders import (
    ZONES,
    timestamp_at,
    collect,
    density,
    make_event,
    frame,
    make_track,
    make_transition,
    write,
)
from tests.comparing import assert_same_rows
from tests.measuring import measured

SECONDS_PER_DAY = 86_400


@pytest.fixture
def tables(spark, tmp_path):
    return ResultTables(spark, str(tmp_path)).create()


def events(spark, *rows):
    return frame(
        spark,
        [make_event(row) if isinstance(row, int | float) else row for row in rows],
        schemas.ZONE_EVENTS,
    )


def read_sorted_times(table: DayTable) -> list:
    return sorted(time for (time,) in collect(table.read(), table.layout.time_column))


def list_partition_files(table: DayTable, day: str = "*") -> set[Path]:
    return set(Path(table.path).glob(f"day_key={day}/*/*.parquet"))


def crash_during_publish(monkeypatch, table: DayTable, day: int, job) -> None:
    """Interrupt `job` at the worst point: after a partition's old files are deleted, before the new ones are published."""

    def simulate_crash(*_):
        shutil.rmtree(f"{table.path}/day_key={day}", ignore_errors=True)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage.Location, "merge_into", simulate_crash)
        job()


def test_backfill_overwrites_only_partitions_in_date_range(spark, tables):
    tables.events.append(
        events(spark, -5, 7, SECONDS_PER_DAY + 7, 2 * SECONDS_PER_DAY + 7), "live"
    )
    out_of_range_files = list_partition_files(
        tables.events, "20250309"
    ) | list_partition_files(tables.events, "20250312")
    records = make_track("bus", f"A@10 O@20 O@{SECONDS_PER_DAY}") + make_track(
        "wrong clock", f"A@{2 * SECONDS_PER_DAY}", first_seq=9
    )
    positions_df = frame(spark, records, schemas.VEHICLE_POSITIONS)
    zone_index = ZoneIndex(frame(spark, ZONES, schemas.ZONES))
    for _ in range(2):
        Backfill(positions_df, zone_index, days=(20250301, 20250311)).run(
            events=tables.events
        )
    assert read_sorted_times(tables.events) == [-5, 10, 20, 2 * SECONDS_PER_DAY + 7]
    assert out_of_range_files < list_partition_files(tables.events)


def test_incremental_backfill_reads_only_target_day_and_matches_full_run(
    spark, tables, tmp_path
):
    records = make_track(
        "bus",
        f"A@{SECONDS_PER_DAY - 130} A@{SECONDS_PER_DAY - 1} A@{SECONDS_PER_DAY} A@{SECONDS_PER_DAY + 70} O@{SECONDS_PER_DAY + 90} B@{2 * SECONDS_PER_DAY}",
    )
    records += make_track("no clock", "C@0", SECONDS_PER_DAY + 5, timestamp_s=None)
    archive_path = write(
        tmp_path / "archive.parquet", records, schemas.VEHICLE_POSITIONS
    )
    positions_df = spark.read.parquet(archive_path)
    zone_index = ZoneIndex(frame(spark, ZONES, schemas.ZONES))
    for day, expected_ping_count in ((20250310, 2), (20250311, 4), (20250312, 1)):
        job = Backfill(
            positions_df,
            zone_index,
            days=(day, day),
            start=load_state_before(spark, tables.root, day),
        )
        assert job.pings().count() == expected_ping_count
        job.run(
            tables.events, tables.transitions, get_state_table(spark, tables.root, day)
        )
    scan = job.pings()._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert "LessThan(timestamp_s" in scan.metadata().apply("PushedFilters")

    full_run_tables = ResultTables(spark, str(tmp_path / "whole")).create()
    Backfill(positions_df, zone_index).run(
        full_run_tables.events, full_run_tables.transitions
    )
    for actual, expected in zip(tables, full_run_tables):
        assert_same_rows(
            *(
                collect(table.read().drop("processing_time"))
                for table in (actual, expected)
            )
        )


def test_expiry_drops_old_partitions_and_rewrites_only_cutoff_partition(spark, tables):
    tables.events.append(
        events(spark, -SECONDS_PER_DAY, 99, 100, 100.001, SECONDS_PER_DAY), "first"
    )
    tables.events.append(events(spark, 50), "second")
    tables.density.append(frame(spark, [density(0)], schemas.ZONE_DENSITY), "first")
    newer_files = list_partition_files(tables.events, "20250311")

    upkeep.expire_results(tables, as_of=timestamp_at(7 * SECONDS_PER_DAY + 100))
    assert read_sorted_times(tables.events) == [100.001, SECONDS_PER_DAY]
    assert tables.events.days() == [20250310, 20250311] and tables.density.days() == []
    assert list_partition_files(tables.events, "20250311") == newer_files

    files_before_rerun = list_partition_files(tables.events)
    upkeep.expire_results(tables, as_of=timestamp_at(7 * SECONDS_PER_DAY + 100))
    assert list_partition_files(tables.events) == files_before_rerun


def test_non_table_directory_is_not_modified(spark, tmp_path):
    unrelated_file = tmp_path / "zone_events" / "day_key=20200101" / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(FileNotFoundError):
        upkeep.expire_results(ResultTables(spark, str(tmp_path)), as_of=timestamp_at(0))
    with pytest.raises(FileExistsError):
        ResultTables(spark, str(tmp_path)).create()
    assert unrelated_file.exists()


@pytest.mark.parametrize("load_id", ["base", "", "../elsewhere", "it's"])
def test_append_rejects_reserved_or_unsafe_load_id(spark, tables, load_id):
    with pytest.raises(ValueError):
        tables.events.append(events(spark, 1), load_id)


def test_interrupted_expiry_preserves_unexpired_rows(spark, tables, monkeypatch):
    tables.events.append(
        events(spark, -SECONDS_PER_DAY, 50, 200, SECONDS_PER_DAY), "live"
    )
    crash_during_publish(
        monkeypatch,
        tables.events,
        20250310,
        lambda: upkeep.expire_rows(tables.events, timestamp_at(100)),
    )
    upkeep.expire_rows(tables.events, timestamp_at(100))
    assert read_sorted_times(tables.events) == [200, SECONDS_PER_DAY]


def test_recovery_preserves_rows_appended_after_interrupted_rewrite(
    spark, tables, monkeypatch
):
    tables.events.append(events(spark, 50, 200), "first")
    crash_during_publish(
        monkeypatch,
        tables.events,
        20250310,
        lambda: upkeep.expire_rows(tables.events, timestamp_at(100)),
    )
    tables.events.append(events(spark, 300), "second")
    upkeep.expire_rows(tables.events, timestamp_at(100))
    assert read_sorted_times(tables.events) == [200, 300]


def test_deduplication_recovers_from_crash_and_is_idempotent(
    spark, tables, monkeypatch
):
    tables.events.append(events(spark, 1, 2, SECONDS_PER_DAY), "first")
    tables.events.append(
        events(spark, 1, make_event(1, processing_time=timestamp_at(0))), "retry"
    )
    unaffected_files = list_partition_files(tables.events, "20250311")
    crash_during_publish(
        monkeypatch,
        tables.events,
        20250310,
        lambda: upkeep.deduplicate_stored_events(tables.events),
    )

    upkeep.deduplicate_stored_events(tables.events)
    files_after_dedup = list_partition_files(tables.events)
    upkeep.deduplicate_stored_events(tables.events)
    stored_rows = collect(
        tables.events.read(), "event_time", "processing_time", "copies"
    )
    assert sorted(stored_rows) == [
        (1, 0, 3),
        (2, 3, 1),
        (SECONDS_PER_DAY, SECONDS_PER_DAY + 1, None),
    ]
    assert unaffected_files < files_after_dedup == list_partition_files(tables.events)


def test_density_repair_recovers_from_crash_and_preserves_other_partitions(
    spark, tables, monkeypatch
):
    tables.density.append(
        frame(
            spark,
            [density(window_end, 9) for window_end in (-300, 300, 900)],
            schemas.ZONE_DENSITY,
        ),
        "live",
    )
    unaffected_files = list_partition_files(tables.density, "20250309")
    positions_df = frame(
        spark, make_track("bus", "A@0 A@300"), schemas.VEHICLE_POSITIONS
    )

    def run_repair():
        return upkeep.repair_density(
            tables.density, positions_df, ZoneIndex(frame(spark, ZONES, schemas.ZONES))
        )

    crash_during_publish(monkeypatch, tables.density, 20250310, run_repair)
    assert collect(run_repair(), "origin") == [("replaced",)] * 2
    counts = collect(tables.density.read(), "window_end", "vehicle_count")
    assert sorted(counts) == [(-300, 9), (300, 1), (600, 1), (900, 9)]
    assert list_partition_files(tables.density, "20250309") == unaffected_files


def test_compaction_merges_loads_of_completed_days(spark, tables):
    for batch_id in range(3):
        tables.events.append(
            events(spark, batch_id, SECONDS_PER_DAY + batch_id), f"batch-{batch_id}"
        )
    upkeep.compact(tables.events, before_day=20250311)
    assert read_sorted_times(tables.events) == [
        0,
        1,
        2,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 1,
        SECONDS_PER_DAY + 2,
    ]
    assert [
        len(list_partition_files(tables.events, day))
        for day in ("20250310", "20250311")
    ] == [1, 3]


def test_compaction_reads_each_row_once(spark, tables):
    for load_index in range(2):
        tables.events.append(events(spark, *range(-100, 100)), f"load-{load_index}")
    with measured(spark) as metrics:
        upkeep.compact(tables.events, before_day=20250311)
    assert (
        400 <= metrics.rows_read < 440 and len(list_partition_files(tables.events)) == 2
    )
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


def test_rewrite_preserves_nulls_and_duplicates_and_accepts_empty_partitions(
    spark, tables
):
    edge_case_rows = [
        make_event(1, zone_id=None, vehicle_id=None),
        make_event(2, zone_id="", event_type=None),
        make_event(3),
        make_event(3),
    ]
    for load_index, rows in enumerate((edge_case_rows, [], edge_case_rows)):
        tables.events.append(events(spark, *rows), f"load-{load_index}")
    original_rows = collect(tables.events.read())
    for days in ([20250301], [20250301, 20250310]):
        tables.events.rewrite_days(days)
        assert_same_rows(collect(tables.events.read()), original_rows)
    assert len(original_rows) == 8 and len(list_partition_files(tables.events)) == 1


@pytest.mark.parametrize(
    "load_ids",
    [
        ("b", "a", "c"),
        [make_batch_load_id("job", batch_id) for batch_id in (9, 10, 11)],
    ],
)
def test_load_retry_is_idempotent_after_compaction_or_expiry(spark, tables, load_ids):
    first_load_id, retried_load_id, new_load_id = load_ids
    tables.events.append(events(spark, 1), first_load_id)
    for _ in range(2):
        tables.events.append(
            events(spark, -SECONDS_PER_DAY, 2, SECONDS_PER_DAY), retried_load_id
        )
        upkeep.compact(tables.events, before_day=20250311)
    compacted_files = list_partition_files(tables.events, "20250310")
    upkeep.expire_rows(tables.events, timestamp_at(0))
    tables.events.append(
        events(spark, -SECONDS_PER_DAY, 2, SECONDS_PER_DAY), retried_load_id
    )
    upkeep.compact(tables.events, before_day=20250311)
    assert (
        read_sorted_times(tables.events) == [1, 2, SECONDS_PER_DAY]
        and list_partition_files(tables.events, "20250310") == compacted_files
    )
    tables.events.append(events(spark, 3), new_load_id)
    assert read_sorted_times(tables.events) == [1, 2, 3, SECONDS_PER_DAY]


def test_rows_appended_during_rewrite_are_not_lost_or_duplicated(spark, tables):
    def append_during_rewrite(df):
        tables.events.append(events(spark, 1), "first")
        tables.events.append(events(spark, 2), "second")
        return df

    tables.events.append(events(spark, 1), "first")
    tables.events.rewrite_days([20250310], append_during_rewrite)
    assert read_sorted_times(tables.events) == [1, 2]


def test_retrying_load_staged_by_interrupted_rewrite_adds_no_duplicates(
    spark, tables, monkeypatch
):
    def append_during_rewrite(df):
        tables.events.append(events(spark, 2), "second")
        return df

    tables.events.append(events(spark, 1), "first")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(DayTable, "_empty", None)
        tables.events.rewrite_days([20250310], append_during_rewrite)
    append_during_rewrite(None)
    tables.events.finish_interrupted()
    assert read_sorted_times(tables.events) == [1, 2]


def test_rewrite_fails_on_concurrent_job_conflict_and_leaves_table_unchanged(
    spark, tables, monkeypatch
):
    tables.events.append(events(spark, 1, 2), "first")
    original_write = tables.events._write

    def write_with_conflict(*args) -> None:
        original_write(*args)
        ResultTables(spark, tables.root).events.finish_interrupted()

    monkeypatch.setattr(tables.events, "_write", write_with_conflict)
    with pytest.raises(RuntimeError, match="another job"):
        tables.events.rewrite_days([20250310])
    assert read_sorted_times(tables.events) == [1, 2]


def test_expiry_removes_files_staged_by_interrupted_rewrite(spark, tables, monkeypatch):
    tables.events.append(events(spark, 1, 2), "first")
    with monkeypatch.context() as patch:
        patch.setattr(DayTable, "_commit", lambda *_: None)
        tables.events.rewrite_days([20250310])
    assert len(list(Path(tables.events.path).rglob("*.parquet"))) == 2
    upkeep.expire_rows(tables.events, timestamp_at(SECONDS_PER_DAY))
    assert not list(Path(tables.events.path).rglob("*.parquet"))


def test_compaction_range_partitions_large_day_by_sort_key(spark, tables, monkeypatch):
    monkeypatch.setattr(day_table, "ROWS_PER_FILE", 100)
    for load_index in range(5):
        tables.events.append(
            events(spark, *range(load_index, 290, 5), -SECONDS_PER_DAY),
            f"load-{load_index}",
        )
    upkeep.compact(tables.events, before_day=20250311)
    times_per_file = sorted(
        pq.ParquetFile(path).read()["event_time"].to_pylist()
        for path in list_partition_files(tables.events, "20250310")
    )
    assert len(times_per_file) == 3 and sum(times_per_file, []) == [
        timestamp_at(second) for second in range(290)
    ]
    assert len(list_partition_files(tables.events, "20250309")) == 1


def test_versioned_table_ignores_uncommitted_versions_and_retains_three_across_restarts(
    spark, tmp_path
):
    for row_count in range(1, 7):
        VersionedTable(spark, str(tmp_path)).write(spark.range(row_count))
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        table.write(spark.range(9).where("assert_true(id < 0, 'stopped') IS NULL"))
    assert (
        table.read().count() == 6
        and table.read(4).count() == 5
        and len(list(tmp_path.iterdir())) == 3
    )
    with pytest.raises(FileNotFoundError):
        table.read(1)


def test_json_state_file_returns_previous_value_after_truncated_write(spark, tmp_path):
    state_file = storage.JsonStateFile(storage.Location(spark, str(tmp_path)), "note")
    for number in range(4):
        state_file.write({"number": number})
    (tmp_path / "note.1.json").write_text('[3, {"num')
    assert state_file.read() == {"number": 2}


def test_merged_catalog_can_be_loaded_by_jobs(spark, tmp_path):
    custom_zones_path = tmp_path / "own.csv"
    custom_zones_path.write_text(
        'zone_id,zone_name,lat,lon,radius_m\nA,"The ""A"", new",1,2,30\nD,,1,2,30\nB,x,91,2,30\n'
    )
    merge_catalog(
        frame(spark, ZONES, schemas.ZONES),
        load_zones(spark, str(custom_zones_path)),
        str(tmp_path),
    )
    zone_names_by_id = dict(
        collect(
            load_zones(spark, get_catalog_path(str(tmp_path))), "zone_id", "zone_name"
        )
    )
    assert zone_names_by_id == {
        "A": 'The "A", new',
        "B": "Birch, North",
        "C": "Čedar",
        "D": "D",
    }
    assert collect(
        get_circle_quarantine_table(spark, str(tmp_path)).read(), "zone_id", "status"
    ) == [("B", "bad_centre")]
    assert load_zones(spark).count() == 6


def test_catalog_is_read_by_column_name_and_rejects_duplicate_ids(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        "lon,lat,radius_m,zone_name,zone_id\n2,1,30,x,A\n"
    )
    assert collect(load_zones(spark, str(tmp_path / "swapped.csv"))) == [
        ("A", "x", 1, 2, 30, None)
    ]
    (tmp_path / "twice.json").write_text('{"zone_id": "A"}\n{"zone_id": "A"}\n')
    with pytest.raises(ValueError, match="'A'"):
        load_zones(spark, str(tmp_path / "twice.json"))


def test_intermediate_tables_are_materialized_in_shared_directory(spark, tmp_path):
    session = spark.newSession()
    with configured(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        session.conf.set(storage.SHARED_FOLDER_SETTING, str(tmp_path))
    materialized_df, row_count = storage.materialize_with_count(session.range(5))
    assert row_count == 5 and all(
        str(tmp_path) in path for path in materialized_df.inputFiles()
    )
