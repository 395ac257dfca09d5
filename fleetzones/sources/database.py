"""JDBC reader and writer for the SQL database that backs the dashboards."""

import os
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, StructField

from fleetzones.session import is_local, get_java_class
from fleetzones.sources.result_tables import ResultLayout
from fleetzones.sources.storage import create_work_folder

DEFAULT_BATCH_ROWS = 50
DEFAULT_CONNECTIONS = 8

# Each connection setting is read from the Spark configuration, falling back to an environment variable.
URL_SETTING = ("spark.fleetzones.jdbc.url", "FLEETZONES_JDBC_URL")
USER_SETTING = ("spark.fleetzones.jdbc.user", "FLEETZONES_JDBC_USER")
PASSWORD_SETTING = ("spark.fleetzones.jdbc.password", "FLEETZONES_JDBC_PASSWORD")
CONNECTIONS_SETTING = (
    "spark.fleetzones.jdbc.connections",
    "FLEETZONES_JDBC_CONNECTIONS",
)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the insert batch size and a job's maximum connections per table."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    batch_rows: int = DEFAULT_BATCH_ROWS
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def from_settings(
        cls, spark: SparkSession, batch_rows: int = DEFAULT_BATCH_ROWS
    ) -> "Database | None":
        """Return the configured database, or None if no URL is set."""
        url, user, password, connections = (
            spark.conf.get(conf_key, None) or os.environ.get(env_var)
            for conf_key, env_var in (
                URL_SETTING,
                USER_SETTING,
                PASSWORD_SETTING,
                CONNECTIONS_SETTING,
            )
        )
        return (
            cls(
                url, user, password, batch_rows, int(connections or DEFAULT_CONNECTIONS)
            )
            if url
            else None
        )

    @classmethod
    def embedded(
        cls, spark: SparkSession, batch_rows: int = DEFAULT_BATCH_ROWS
    ) -> "Database":
        """Create an embedded Derby database for development. It runs in the driver JVM, so it requires local mode."""
        folder_url = urlsplit(create_work_folder(spark, "database").path)
        if not is_local(spark) or folder_url.scheme not in ("", "file"):
            raise ValueError(
                f"set {URL_SETTING[0]} to a database that all executors can reach"
            )
        # Without this, Derby writes a log file into the working directory.
        get_java_class(spark, "java.lang.System").setProperty(
            "derby.stream.error.field", "java.lang.System.err"
        )
        return cls(f"jdbc:derby:{folder_url.path};create=true", batch_rows=batch_rows)

    def insert(self, df: DataFrame, layout: ResultLayout) -> None:
        """Append `df` to the layout's table, creating the table if needed. Array columns are stored as JSON strings.

        Each task flushes its final partial batch before it commits, and any failure fails the job.
        """
        json_columns = {
            column.name: to_json(column.name) for column in _get_array_columns(layout)
        }
        writer = (
            df.select(*layout.record.names)
            .withColumns(json_columns)
            .write.format("jdbc")
            .mode("append")
        )
        writer.options(
            **self._options(layout),
            batchsize=self.batch_rows,
            numPartitions=self.connections,
        ).save()

    def read(self, spark: SparkSession, layout: ResultLayout) -> DataFrame:
        """Read the layout's table in parallel, range-partitioned on its time column."""
        reader = spark.read.format("jdbc").options(
            **self._options(layout), fetchsize=10_000
        )
        bounds_df = reader.load().selectExpr(
            *[f"string({agg}({layout.time_column}))" for agg in ("min", "max")]
        )
        min_time, max_time = bounds_df.first()
        if min_time is not None:
            reader = reader.options(
                partitionColumn=layout.time_column,
                lowerBound=min_time,
                upperBound=max_time,
                numPartitions=self.connections,
            )
        array_columns = {
            column.name: from_json(column.name, column.dataType)
            for column in _get_array_columns(layout)
        }
        return reader.load().withColumns(array_columns)

    def _options(self, layout: ResultLayout) -> dict[str, str]:
        options = {
            "url": self.url,
            "dbtable": layout.name,
            "user": self.user,
            "password": self.password,
        }
        return {name: value for name, value in options.items() if value is not None}


def _get_array_columns(layout: ResultLayout) -> list[StructField]:
    return [
        column for column in layout.record if isinstance(column.dataType, ArrayType)
    ]
