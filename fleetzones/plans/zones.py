"""Queries for spatial joins of positions to zones, and for loading and analysing the zone catalogs."""

from pyspark.sql import DataFrame, SparkSession

from fleetzones import schemas
from fleetzones.analytics import places, visitors
from fleetzones.functions.times import window_end
from fleetzones.jobs.catalog import merge_catalog
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.plans import sql_parts as sql
from fleetzones.plans.common import (
    read_fixes,
    create_output_dir,
    pings,
    load_zone_index,
)
from fleetzones.sources.day_table import DayTable
from fleetzones.sources.inputs import read_input


def zone_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stop circles, merge them into the zone catalog and return every circle with its status."""
    catalog = read_input(spark, data_dir, "zones")
    stops = read_input(spark, data_dir, "stop_zones")
    return merge_catalog(
        catalog, stops, create_output_dir(spark, "catalog")
    ).selectExpr(
        "if(is_own, 'stop_zones', 'zones') AS source_table",
        *schemas.CIRCLES.names,
        "status",
    )


ZONE_CATALOG_LOAD_SQL = f"""
WITH {sql.STOPS_CTE}
SELECT source_table, zone_id, coalesce(zone_name, zone_id) AS zone_name, lat, lon, radius_m,
    CASE WHEN (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) IS NOT TRUE THEN 'bad_centre'
         WHEN (radius_m > 0 AND isfinite(radius_m)) IS NOT TRUE THEN 'bad_radius'
         WHEN source_table = 'zones' AND zone_id IN (SELECT zone_id FROM stops) THEN 'replaced'
         ELSE 'ok' END AS status
FROM (SELECT 'zones' AS source_table, * FROM zones
      UNION ALL BY NAME SELECT 'stop_zones' AS source_table, * FROM stop_zones)
"""


def zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ping to every zone that contains it, adding the distance to the zone centre and the window end."""
    zones = load_zone_index(spark, data_dir)
    matched_pings = zones.with_names(zones.join(pings(spark, data_dir))).withColumn(
        "window_end", window_end("event_time")
    )
    return matched_pings.select(
        "seq",
        "zone_id",
        "zone_name",
        "vehicle_id",
        "route_id",
        "event_time",
        "window_end",
        "distance_m",
    )


ZONE_JOIN_SQL = f"""
WITH {sql.PINGS_CTE}, {sql.zone_hits_cte("pings")}
SELECT seq, zone_id, zone_name, vehicle_id, route_id, make_timestamp(t) AS event_time,
    make_timestamp({sql.window_end("t")}) AS window_end, distance_m
FROM hits
"""


def tag_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each ping with the zones that contain it, in catalog order. Unmatched pings get an empty array."""
    zones = ZoneIndex(read_input(spark, data_dir, "zones"), order_by="catalog_index")
    return zones.tag(pings(spark, data_dir)).select(
        "seq", "vehicle_id", "event_time", "zone_ids"
    )


TAG_ZONES_SQL = f"""
WITH {sql.PINGS_CTE}, {sql.zone_hits_cte("pings")},
tags AS (SELECT seq, list(zone_id ORDER BY catalog_index) AS zone_ids FROM hits JOIN zones USING (zone_id) GROUP BY seq)
SELECT seq, vehicle_id, make_timestamp(t) AS event_time, coalesce(zone_ids, []) AS zone_ids
FROM pings LEFT JOIN tags USING (seq)
"""


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest monitored zone for each GPS fix, to identify approaches and near misses."""
    return places.find_nearest_zone(
        read_fixes(spark, data_dir), read_input(spark, data_dir, "zones")
    )


NEAREST_ZONE_SQL = f"""
WITH {sql.FIXES_CTE}
SELECT seq, zone_id, {sql.DISTANCE_TO_CENTRE} AS distance_m, distance_m <= radius_m AS is_inside
FROM fixes JOIN zones ON {sql.IS_VALID_CIRCLE}
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY distance_m - radius_m, zone_id) = 1
"""


def position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixes, distinct vehicles and fixes inside a zone per grid cell and hour."""
    return places.build_heatmap(
        read_fixes(spark, data_dir), load_zone_index(spark, data_dir)
    )


POSITION_HEATMAP_SQL = f"""
WITH {sql.FIXES_CTE}, {sql.tagged_points_cte("fixes")}
SELECT make_timestamp({sql.period_start_sql("t", 3600)}) AS hour_start,
    floor(latitude * 1000)::INT AS cell_lat, floor(longitude * 1000)::INT AS cell_lon,
    count(*) AS fixes, count(DISTINCT vehicle_id) AS vehicles, count(*) FILTER (len(zone_ids) > 0) AS covered
FROM tagged GROUP BY ALL
"""


def route_zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones each route serves, with the share of the route's pings in each zone."""
    return places.compute_route_coverage(
        pings(spark, data_dir), load_zone_index(spark, data_dir)
    )


ROUTE_ZONE_COVERAGE_SQL = f"""
WITH {sql.PINGS_CTE}, {sql.zone_hits_cte("pings")}
SELECT route_id, zone_id, count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles,
    count(DISTINCT nullif(trip_id, '')) AS trips, count(*) / min(total) AS route_share
FROM hits JOIN (SELECT route_id, count(*) AS total FROM pings GROUP BY ALL) USING (route_id)
WHERE route_id <> '' GROUP BY ALL
"""


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping stop circles, where a bus would be double-counted."""
    return places.find_overlapping_circles(read_input(spark, data_dir, "stop_zones"))


ZONE_OVERLAPS_SQL = f"""
WITH {sql.STOPS_CTE}
SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, {sql.haversine_sql("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_m,
    distance_m + least(a.radius_m, b.radius_m) <= greatest(a.radius_m, b.radius_m) AS nested
FROM stops a JOIN stops b
  ON a.lat - a.radius_m / 111000 <= b.lat + b.radius_m / 111000
 AND a.lat + a.radius_m / 111000 >= b.lat - b.radius_m / 111000
WHERE (a.zone_id < b.zone_id AND distance_m <= a.radius_m + b.radius_m) IS TRUE
"""


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of overlapping stop circles (e.g. interchanges, corridors) and their bus traffic."""
    return places.cluster_circles(
        read_input(spark, data_dir, "stop_zones"), pings(spark, data_dir)
    )


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect candidates for new zones: contiguous areas of high position density outside the existing zones."""
    return places.detect_hotspots(
        read_fixes(spark, data_dir), load_zone_index(spark, data_dir)
    )


HOTSPOT_ZONES_SQL = f"""
WITH RECURSIVE {sql.FIXES_CTE}, {sql.tagged_points_cte("fixes")},
outside AS (
    SELECT *, floor(latitude * 1000)::INT AS y, floor(longitude * 1000)::INT AS x FROM tagged WHERE len(zone_ids) = 0),
dense AS MATERIALIZED (
    SELECT y, x FROM (SELECT y, x, count(*) AS n FROM outside GROUP BY ALL)
    QUALIFY n * count(*) OVER () >= 3 * sum(n) OVER ()),
reached(y, x, to_y, to_x) AS (
    SELECT y, x, y, x FROM dense
    UNION SELECT r.y, r.x, d.y, d.x FROM reached r JOIN dense d ON abs(d.y - to_y) <= 1 AND abs(d.x - to_x) <= 1),
areas AS (SELECT * FROM reached QUALIFY row_number() OVER (PARTITION BY y, x ORDER BY to_y, to_x) = 1)
SELECT to_y AS cell_lat, to_x AS cell_lon, count(DISTINCT (y, x)) AS cells, count(*) AS fixes,
    count(DISTINCT vehicle_id) AS vehicles, avg(latitude) AS lat, avg(longitude) AS lon
FROM outside JOIN areas USING (y, x) GROUP BY ALL
"""


def approx_zone_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches per zone, then estimate distinct vehicles and trips at four grains from the sketches."""
    table = DayTable(
        spark, create_output_dir(spark, "visitors"), visitors.VISITOR_SKETCHES
    ).create()
    table.replace_days(
        visitors.build_hourly_sketches(
            pings(spark, data_dir), load_zone_index(spark, data_dir)
        )
    )
    return visitors.estimate_visitors(table.read())
