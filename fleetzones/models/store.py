"""Model persistence. Models are stored as tables, so they scale with the fleet and are applied with joins."""

from pyspark.sql import DataFrame, SparkSession

from fleetzones.sources.versioned_table import VersionedTable


def save_model(model: DataFrame, path: str) -> DataFrame:
    """Write `model` as the latest version at `path` and return the stored copy, which should be used for scoring."""
    return VersionedTable(model.sparkSession, path, model.schema).write(model)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest model version from `path`."""
    return VersionedTable(spark, path).read()
