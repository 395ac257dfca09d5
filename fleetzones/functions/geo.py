"""Great-circle distances, coordinate validation, and spatial grids that turn proximity searches into equi-joins.

Coordinates are given as column names or SQL expressions, in degrees.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195
MAP_CELLS_PER_DEGREE = 1_000

_AXES = ("_x", "_y", "_z")


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the haversine distance in metres."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    # `least` keeps the `asin` input in range for antipodal points but drops null and NaN; the zero term propagates them.
    clamped = f"least(abs({haversine}), 1) + 0 * ({lat1} + {lon1} + {lat2} + {lon2})"
    return f"({2 * EARTH_RADIUS_M} * asin(sqrt({clamped})))"


def to_centre_sql(circle: str) -> str:
    """Return SQL for the distance from a row's `latitude` and `longitude` to a struct with `lat` and `lon`."""
    return haversine_sql("latitude", "longitude", f"{circle}.lat", f"{circle}.lon")


def distance_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the haversine distance in metres, propagating null and NaN."""
    return expr(haversine_sql(lat1, lon1, lat2, lon2))


def is_finite(*columns: str) -> Column:
    return expr(" AND ".join(f"abs({column}) < double('inf')" for column in columns))


def has_valid_coordinates(lat: str, lon: str) -> Column:
    """Check that both coordinates are in range. Evaluates to false for null and NaN."""
    return expr(
        f"{lat} IS NOT NULL AND {lon} IS NOT NULL AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"
    )


def is_valid_fix() -> Column:
    """Check that a GPS fix is in range and is not (0, 0), which receivers report when they have no signal."""
    return has_valid_coordinates("latitude", "longitude") & expr(
        "latitude <> 0 OR longitude <> 0"
    )


def has_valid_radius() -> Column:
    return expr("radius_m IS NOT NULL AND radius_m > 0") & is_finite("radius_m")


def is_valid_circle() -> Column:
    return has_valid_coordinates("lat", "lon") & has_valid_radius()


def map_cell(degrees: str, cells_per_degree: int = MAP_CELLS_PER_DEGREE) -> Column:
    """Return the row or column index in the latitude-longitude grid used for maps."""
    return expr(f"int(floor({degrees} * {cells_per_degree}))")


def cube_key(lat: str, lon: str, side_m: str | float) -> Column:
    """Return the join key of the 3D grid cube that contains a point."""
    grid_indices = ", ".join(
        f"floor({coord})" for coord in _to_ecef_sql(lat, lon, side_m)
    )
    return expr(f"xxhash64({grid_indices})")


def explode_nearby_cubes(
    df: DataFrame,
    lat: str,
    lon: str,
    radius_m: str | float,
    side_m: str | float,
    slack_m: float = 0.25,
) -> DataFrame:
    """Explode each row into one row per `cube` with any point within `radius_m` of it. The keys match `cube_key`.

    `slack_m` pads the radius so that floating-point error cannot drop a match on a cube boundary.
    """
    coord_exprs = [
        f"{coord} AS {axis}"
        for axis, coord in zip(_AXES, _to_ecef_sql(lat, lon, side_m))
    ]
    exploded_df = df.selectExpr(
        "*", f"double({radius_m} + {slack_m}) / ({side_m}) AS _reach", *coord_exprs
    )
    index_cols = [f"{axis}_step" for axis in _AXES]
    for axis, index_col in zip(_AXES, index_cols):
        exploded_df = exploded_df.selectExpr(
            "*",
            f"explode(sequence(floor({axis} - _reach), floor({axis} + _reach))) AS {index_col}",
        )
    squared_distance = " + ".join(
        f"pow(greatest({index_col} - {axis}, {axis} - {index_col} - 1, 0), 2)"
        for axis, index_col in zip(_AXES, index_cols)
    )
    nearby_df = exploded_df.where(f"{squared_distance} <= _reach * _reach")
    return nearby_df.selectExpr("*", f"xxhash64({', '.join(index_cols)}) AS cube").drop(
        "_reach", *_AXES, *index_cols
    )


def _to_ecef_sql(lat: str, lon: str, unit_m: str | float) -> list[str]:
    """Return SQL for Earth-centred (ECEF) x, y and z. A 3D search needs no special cases for the poles or date line."""
    scale = f"(double({EARTH_RADIUS_M}) / ({unit_m}))"
    return [
        f"cos(radians({lat})) * cos(radians({lon})) * {scale}",
        f"cos(radians({lat})) * sin(radians({lon})) * {scale}",
        f"sin(radians({lat})) * {scale}",
    ]
