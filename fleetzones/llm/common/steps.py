"""Materialization of intermediate results for operators that run several Spark jobs."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from fleetzones.sources.storage import materialized

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def stored_steps() -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame to shared storage, safe from executor loss, until exit."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))
