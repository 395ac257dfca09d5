"""Readers for the input tables in a data folder. Each is stored as `<name>.parquet`, either a file or a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetzones import schemas
from fleetzones.sources.storage import Location

INPUT_SCHEMAS = {
    "zones": schemas.ZONES,
    "stop_zones": schemas.CIRCLES,
    "vehicle_positions": schemas.VEHICLE_POSITIONS,
    "position_messages": schemas.MESSAGES,
    "feed_snapshots": schemas.FEED_SNAPSHOTS,
    "event_history": schemas.ZONE_EVENTS,
    "transition_history": schemas.ZONE_TRANSITIONS,
    "density_history": schemas.ZONE_DENSITY,
    "result_messages": schemas.RESULT_MESSAGES,
}


def get_input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_input_path(data_dir, name)
    )


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, or a folder that receives new files, as a stream.

    All pending files go into one micro-batch, so file order within a backlog cannot cause out-of-order or late rows.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if Location(spark, path).is_file():
        # The file source accepts only folders and globs, so wrap a single file name in a glob that matches just it.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path)
