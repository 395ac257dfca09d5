import math

import pytest
from pyspark.sql.functions import lit

from fleetzones.functions import geo, ids, times
from fleetzones.schemas import DOUBLE, STRING, TIMESTAMP, schema
from fleetzones.session import configured
from fleetzones.sources.zones import DEFAULT_ZONES
from tests.builders import START_EPOCH_SECONDS, timestamp_at, collect, frame


def compute_distances(spark, *pairs):
    rows = [dict(zip("abcd", pair)) for pair in pairs]
    df = frame(spark, rows, schema(a=DOUBLE, b=DOUBLE, c=DOUBLE, d=DOUBLE))
    return [
        value for (value,) in collect(df.select(geo.distance_m("a", "b", "c", "d")))
    ]


def test_distance_between_known_coordinates(spark):
    centres = [zone[2:4] for zone in DEFAULT_ZONES]
    pairs = [centres[0] + centres[2], centres[3] + centres[5], centres[0] + centres[1]]
    assert compute_distances(spark, *pairs) == pytest.approx(
        [914.371, 3_275.277, 21_773.376], abs=0.001
    )


def test_distance_is_defined_for_antipodal_points(spark):
    # For antipodal points, arcsine amplifies a 1 ULP rounding error to 19 cm, or returns NaN if its input is not clamped.
    pairs = [(lat / 7, 20, -lat / 7, -160) for lat in range(600)]
    assert compute_distances(spark, *pairs) == pytest.approx(
        [math.pi * 6_371_000] * 600, abs=0.3
    )


def test_distance_propagates_null_and_nan(spark):
    null_result, nan_result, inf_result = compute_distances(
        spark, (None, 0, 0, 0), (0, math.nan, 0, 0), (0, 0, math.inf, 0)
    )
    assert null_result is None and math.isnan(nan_result) and math.isnan(inf_result)


@pytest.mark.parametrize("time_zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_use_utc_regardless_of_session_time_zone(spark, time_zone):
    # The first timestamp falls in the North American DST gap, and the last is before the Unix epoch.
    offsets_s = [-77_399.999001, 0, -START_EPOCH_SECONDS - 0.5]
    with configured(spark, {"spark.sql.session.timeZone": time_zone}):
        df = frame(
            spark,
            [{"t": timestamp_at(seconds)} for seconds in offsets_s],
            schema(t=TIMESTAMP),
        )
        time_functions = (
            times.utc_text,
            times.iso_text,
            times.day_key,
            times.utc_hour,
            times.window_end,
        )
        assert collect(df.select(*[func("t") for func in time_functions])) == [
            (
                "2025-03-09 02:30:00.000",
                "2025-03-09T02:30:00.000999+00:00",
                20250309,
                2,
                -77_100,
            ),
            (
                "2025-03-10 00:00:00.000",
                "2025-03-10T00:00:00.000000+00:00",
                20250310,
                0,
                300,
            ),
            (
                "1969-12-31 23:59:59.500",
                "1969-12-31T23:59:59.500000+00:00",
                19691231,
                23,
                -START_EPOCH_SECONDS,
            ),
        ]


def test_positive_and_negative_durations_are_floored(spark):
    df = frame(
        spark,
        [{"t": timestamp_at(seconds)} for seconds in (1.999, -0.001, -60)],
        schema(t=TIMESTAMP),
    )
    assert collect(
        df.select(times.floor_seconds_between(lit(timestamp_at(0)), "t"))
    ) == [(1,), (-1,), (-60,)]


def test_id_defaults_treat_only_null_and_empty_as_missing(spark):
    rows = [("bus", "t1"), ("", "t1"), (None, ""), (" ", None)]
    df = frame(
        spark,
        [{"vehicle_id": v, "trip_id": t} for v, t in rows],
        schema(vehicle_id=STRING, trip_id=STRING),
    )
    actual = collect(df.select(ids.vehicle_or_unknown(), ids.message_key()))
    assert actual == [
        ("bus", "bus"),
        ("unknown", "t1"),
        ("unknown", "unknown"),
        (" ", " "),
    ]
