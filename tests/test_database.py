from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from fleetzones import schemas
from fleetzones.session import configured
from fleetzones.sources.database import Database
from fleetzones.sources.result_tables import DENSITY, EVENTS
from tests.builders import collect, density, make_event, frame
from tests.comparing import assert_same_rows

# Synthetic edge-case strings.
EDGE_CASE_NAMES = [
    "O'Hare\"); DROP TABLE zone_events; --",
    "Žluť, 東京 🚌",
    "",
    "blank ",
    "long" * 2_000,
]


def test_rows_round_trip_in_full_and_partial_batches(spark):
    database = Database.embedded(spark, batch_rows=2)
    events = [
        make_event(n + 0.123, zone_name=name, route_id="", dwell_seconds=n or None)
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    density_records = [
        density(300, route_ids=routes)
        for routes in (
            [],
            EDGE_CASE_NAMES,
            ["a,b", None],
            [f"R{n}" for n in range(9_000)],
        )
    ]
    for layout, records in ((EVENTS, events), (DENSITY, density_records)):
        df = frame(spark, records, layout.record).coalesce(1)
        for _ in range(2):
            database.insert(df, layout)
        assert_same_rows(collect(database.read(spark, layout)), collect(df) * 2)


def test_insert_raises_on_schema_mismatch(spark):
    database = Database.embedded(spark)
    database.insert(
        frame(spark, [density(0)], schemas.ZONE_DENSITY),
        replace(DENSITY, name=EVENTS.name),
    )
    with pytest.raises(AnalysisException):
        database.insert(frame(spark, [make_event(0)], schemas.ZONE_EVENTS), EVENTS)


def test_connection_loads_from_settings_and_omits_password_from_repr(
    spark, monkeypatch
):
    # These are dummy credentials.
    monkeypatch.delenv("FLEETZONES_JDBC_URL", raising=False)
    monkeypatch.setenv("FLEETZONES_JDBC_PASSWORD", "made-up")
    assert Database.from_settings(spark) is None
    with configured(
        spark,
        {
            "spark.fleetzones.jdbc.url": "jdbc:example:db",
            "spark.fleetzones.jdbc.user": "writer",
        },
    ):
        database = Database.from_settings(spark)
    assert database == Database("jdbc:example:db", "writer", "made-up", batch_rows=50)
    assert "made-up" not in repr(database)
