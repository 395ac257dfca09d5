import json

import pytest

from fleetzones import schemas
from fleetzones.cli.commands import main
from tests.builders import ZONES, encode_feed, make_snapshot, make_track, write


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, expanding `~` to `tmp_path`, and returns the printed rows."""
    write(tmp_path / "zones.parquet", ZONES, schemas.ZONES)

    def run_command(command: str) -> list[dict]:
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return [json.loads(row) for row in capsys.readouterr().out.splitlines()]

    return run_command


def test_end_to_end_ingest_report_backfill_and_expire(run, tmp_path):
    snapshots = [
        make_snapshot(n, encode_feed([record]))
        for n, record in enumerate(make_track("bus", "A@0 A@40 O@50 B@200"))
    ]
    write(tmp_path / "polls" / "1.parquet", snapshots, schemas.FEED_SNAPSHOTS)

    def get_event_types() -> list[str]:
        return [
            row["event_type"]
            for row in run("report vehicle-history --output ~/out --vehicle bus")
        ]

    common_args = "--zones ~/zones.parquet --output ~/out"
    run(
        f"system --snapshots ~/polls --topic-folder ~/topic {common_args} --alert-seconds 30 --window-seconds 60"
    )
    assert get_event_types() == ["ENTER", "ALERT", "EXIT", "ENTER"]
    assert [
        row["window_end"] for row in run("report latest-density --output ~/out")
    ] == ["2025-03-10T00:01:00.000Z"]

    run("archive --topic-folder ~/topic --output ~/out")
    run(f"backfill --positions ~/out --from-archive {common_args}")
    assert get_event_types() == ["ENTER", "EXIT", "ENTER"]
    assert [
        (row["cnt"], row["avg_time"])
        for row in run("report transition-stats --output ~/out")
    ] == [(1, 150.0)]

    run("expire --output ~/out --as-of 2025-03-11T00:01:00 --days 1")
    assert get_event_types() == ["ENTER"]


def test_query_command_prints_rows(run, odd_dir):
    assert len(run(f"query latest_alerts --data {odd_dir}")) == 10


def test_streaming_command_requires_exactly_one_topic(run):
    with pytest.raises(SystemExit, match="either"):
        run("density --output ~/out")
