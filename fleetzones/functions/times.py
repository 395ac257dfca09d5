"""UTC time arithmetic. All functions use epoch offsets, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    lpad,
    month,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_millis,
    unix_seconds,
    weekday,
    year,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY
WINDOW_SECONDS = 5 * MINUTE


def period_start(time: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned period of length `seconds` that contains `time`."""
    return timestamp_seconds(period_index(time, seconds) * seconds)


def period_index(time: Column | str, seconds: int) -> Column:
    """Return the number of complete periods of length `seconds` between the epoch and `time`."""
    return floor(unix_seconds(time) / seconds)


def window_end(time: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """Return the exclusive end of the tumbling window that contains `time`."""
    return timestamp_seconds((period_index(time, seconds) + 1) * seconds)


def utc_day(time: Column | str) -> Column:
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_index(time, HOUR), lit(24)).cast("int")


def is_weekend(time: Column | str) -> Column:
    return weekday(utc_day(time)) >= 5


def day_key(time: Column | str) -> Column:
    """Return the UTC date as a yyyymmdd integer, the partition key of the stored tables."""
    day = utc_day(time)
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def floor_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, rounded toward negative infinity."""
    return floor(seconds_between(start, end))


def subtract_seconds(time: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(unix_micros(time) - seconds * MICROS_PER_SECOND)


def micros_of_second(time: Column | str) -> Column:
    return pmod(unix_micros(time), lit(MICROS_PER_SECOND))


def processing_time() -> Column:
    """Return the current timestamp, truncated to the millisecond precision of stored timestamps."""
    return timestamp_millis(unix_millis(current_timestamp()))


def utc_text(time: Column | str) -> Column:
    """Format `time` as a UTC string truncated to milliseconds, e.g. `2025-03-10 07:05:09.000`."""
    return concat(
        _format_utc_datetime(time), lit("."), substring(_format_micros(time), 1, 3)
    )


def iso_text(time: Column | str) -> Column:
    """Format `time` as an ISO-8601 string, e.g. `2025-03-10T07:05:09.000000+00:00`."""
    return concat(
        translate(_format_utc_datetime(time), " ", "T"),
        lit("."),
        _format_micros(time),
        lit("+00:00"),
    )


def _format_utc_datetime(time: Column | str) -> Column:
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")


def _format_micros(time: Column | str) -> Column:
    return lpad(micros_of_second(time).cast("string"), 6, "0")
