"""Console sink for monitoring a job or viewing a report."""

from pyspark.sql import DataFrame


def print_rows(df: DataFrame) -> None:
    """Print every row as a line of JSON, fetching one partition at a time."""
    json_df = df.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"
    )
    for (line,) in json_df.toLocalIterator():
        print(f"{line}\n", end="")
