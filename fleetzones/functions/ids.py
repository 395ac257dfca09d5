"""Defaults for missing IDs. Strings are never trimmed or case-normalized."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

UNKNOWN = "unknown"


def null_if_empty(column: str) -> Column:
    """Replace empty strings with null."""
    return expr(f"if({column} = '', NULL, {column})")


def vehicle_or_unknown() -> Column:
    return coalesce(null_if_empty("vehicle_id"), lit(UNKNOWN))


def empty_if_null(column: str) -> Column:
    return expr(f"coalesce({column}, '')")


def message_key() -> Column:
    """Return a position's message key: `vehicle_id`, falling back to `trip_id` and then `unknown`."""
    return coalesce(null_if_empty("vehicle_id"), null_if_empty("trip_id"), lit(UNKNOWN))


def decode_utf8(column: str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences."""
    return expr(f"make_valid_utf8(string({column}))")
