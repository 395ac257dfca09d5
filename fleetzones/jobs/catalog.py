"""Merge user-defined circles into the zone catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from fleetzones import schemas
from fleetzones.functions.geo import has_valid_radius, has_valid_coordinates
from fleetzones.session import run_concurrently
from fleetzones.sources.quarantine import get_quarantine_path
from fleetzones.sources.versioned_table import VersionedTable

STATUS_OK = "ok"
STATUS_REPLACED = "replaced"


def get_catalog_path(output_path: str) -> str:
    """Return the path of the merged catalog, which can be passed to `load_zones` and therefore to any job."""
    return f"{output_path}/zone_catalog"


def get_circle_quarantine_table(
    spark: SparkSession, output_path: str
) -> VersionedTable:
    schema = schemas.extend_schema(
        schemas.CIRCLES, is_own=schemas.BOOLEAN, status=schemas.STRING
    )
    return VersionedTable(spark, f"{get_quarantine_path(output_path)}/circles", schema)


def merge_catalog(
    catalog_df: DataFrame, custom_circles_df: DataFrame, output_path: str
) -> DataFrame:
    """Write the merged catalog and quarantine invalid circles. Return all circles with `is_own` and `status` columns.

    `status` is `bad_centre`, `bad_radius`, `ok`, or `replaced` when a valid custom circle overrides a valid
    catalog zone with the same `zone_id`.
    """
    spark = catalog_df.sparkSession
    custom_df = _validate_circles(custom_circles_df).withColumn("is_own", lit(True))
    override_ids_df = custom_df.where(col("status") == STATUS_OK).select(
        "zone_id", lit(True).alias("taken")
    )
    existing_df = (
        _validate_circles(catalog_df)
        .join(override_ids_df, "zone_id", "left")
        .withColumns(
            {
                "status": expr(
                    f"if(status = '{STATUS_OK}' AND taken, '{STATUS_REPLACED}', status)"
                ),
                "is_own": lit(False),
            }
        )
        .drop("taken")
    )
    circles_df = existing_df.unionByName(custom_df, allowMissingColumns=True)
    catalog_table = VersionedTable(spark, get_catalog_path(output_path), schemas.ZONES)
    run_concurrently(
        spark,
        [
            lambda: catalog_table.write(circles_df.where(col("status") == STATUS_OK)),
            lambda: get_circle_quarantine_table(spark, output_path).write(
                circles_df.where(~col("status").isin(STATUS_OK, STATUS_REPLACED))
            ),
        ],
    )
    return circles_df


def _validate_circles(circles_df: DataFrame) -> DataFrame:
    status = (
        when(~has_valid_coordinates("lat", "lon"), "bad_centre")
        .when(~has_valid_radius(), "bad_radius")
        .otherwise(STATUS_OK)
    )
    return circles_df.withColumns(
        {"zone_name": coalesce("zone_name", "zone_id"), "status": status}
    )
