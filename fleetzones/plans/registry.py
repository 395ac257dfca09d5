"""Registry of the predefined queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetzones.plans import (
    density,
    geofencing,
    messages,
    models,
    reports,
    streams,
    tracks,
    travel,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    messages,
    zones,
    geofencing,
    density,
    streams,
    reports,
    travel,
    tracks,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none. The SQL omits columns with unspecified values."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
