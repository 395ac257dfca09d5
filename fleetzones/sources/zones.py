"""Load the built-in zone catalog or a user-supplied one."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetzones import schemas
from fleetzones.sources.versioned_table import VersionedTable

# Circular zones used when no catalog is given: id, name, latitude, longitude and radius in metres.
DEFAULT_ZONES = (
    ("times_square", "Times Square", 40.7580, -73.9855, 400.0),
    ("jfk_airport", "JFK Airport", 40.6413, -73.7781, 1500.0),
    ("grand_central", "Grand Central", 40.7527, -73.9772, 400.0),
    ("downtown_brooklyn", "Downtown Brooklyn", 40.6928, -73.9903, 600.0),
    ("laguardia_airport", "LaGuardia Airport", 40.7769, -73.8740, 1200.0),
    ("williamsburg", "Williamsburg", 40.7081, -73.9571, 500.0),
)


def load_zones(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load zones from Parquet, CSV with a header, JSON Lines or the catalog job's table.

    Returns the built-in catalog if `path` is None. Raises ValueError if a zone id is null or duplicated.
    """
    if path is None:
        rows = [
            dict(zip(schemas.ZONES.names, (*zone, index)))
            for index, zone in enumerate(DEFAULT_ZONES)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows), schemas.ZONES)
    zones = _read_catalog(spark, path)
    invalid_row = (
        zones.groupBy("zone_id").count().where("zone_id IS NULL OR count > 1").first()
    )
    if invalid_row:
        raise ValueError(
            f"every zone in {path} needs an id of its own, unlike {invalid_row.zone_id!r}"
        )
    return zones


def _read_catalog(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        # Read as strings and cast: with an explicit schema, Spark matches CSV columns by position instead of by name.
        raw_df = spark.read.csv(path, header=True, escape='"')
        if "catalog_index" not in raw_df.columns:
            raw_df = raw_df.withColumn("catalog_index", lit(None))
        return raw_df.select(
            *[
                col(field.name).try_cast(field.dataType).alias(field.name)
                for field in schemas.ZONES
            ]
        )
    reader = spark.read.schema(schemas.ZONES)
    if path.endswith((".json", ".jsonl")):
        return reader.json(path)
    catalog_table = VersionedTable(spark, path, schemas.ZONES)
    return catalog_table.read() if catalog_table.exists() else reader.parquet(path)
