"""Helpers for comparing Spark results with DuckDB query results and expected rows built in Python."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa

from fleetzones.sources.inputs import INPUT_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables present in `data_dir`."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_tuples(table: pa.Table, columns: Sequence[str] | None = None) -> list[tuple]:
    """Convert an Arrow table to tuples, with timestamps as epoch microseconds."""
    selected = [table[name] for name in columns or table.column_names]
    converted = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in selected
    ]
    return list(zip(*(column.to_pylist() for column in converted)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point differences between maths libraries."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for index, (actual_row, expected_row) in enumerate(zip(actual, expected)):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"row {index} of {len(actual)} is {actual_row}, but of the expected {len(expected)} it is {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"


def assert_matches_sql(result: pa.Table, statement: str, data_dir: str) -> None:
    """Assert that `result` matches the DuckDB result, comparing only the columns the statement returns."""
    expected = run_sql(statement, data_dir)
    assert_same_rows(to_tuples(result, expected.column_names), to_tuples(expected))


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), [
        f"{value:.6f}" for value in floats
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
