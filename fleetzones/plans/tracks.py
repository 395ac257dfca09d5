"""Queries over vehicle and trip GPS tracks in the position archive."""

from pyspark.sql import DataFrame, SparkSession

from fleetzones.analytics import tracks
from fleetzones.plans import sql_parts as sql
from fleetzones.plans.common import read_fixes, read_trip_fixes, load_zone_index


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip with its start and end times, distance travelled and zones visited."""
    return tracks.summarize_trips(
        read_trip_fixes(spark, data_dir), load_zone_index(spark, data_dir)
    )


TRIP_SUMMARIES_SQL = f"""
WITH {sql.track_steps_cte("trip_id")},
reached AS (SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY trip_id, zone_id ORDER BY t, seq) = 1),
passed AS (SELECT trip_id, list(zone_id ORDER BY t, seq, zone_id) AS zone_ids FROM reached GROUP BY trip_id),
trips AS (
    SELECT trip_id, first(vehicle_id ORDER BY t, seq) AS vehicle_id, first(route_id ORDER BY t, seq) AS route_id,
        make_timestamp(min(t)) AS start_time, make_timestamp(max(t)) AS end_time, count(*) AS fixes,
        coalesce(sum(metres) FILTER (duration > 0 AND metres <= 40 * duration), 0) AS distance_m
    FROM steps GROUP BY trip_id)
SELECT trips.*, coalesce(zone_ids, []) AS zone_ids FROM trips LEFT JOIN passed USING (trip_id)
"""


def zone_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average bus speed by zone and hour of day, as a measure of congestion."""
    return tracks.compute_speed_profile(
        read_trip_fixes(spark, data_dir), load_zone_index(spark, data_dir)
    )


ZONE_SPEED_PROFILE_SQL = f"""
WITH {sql.track_steps_cte("trip_id")}
SELECT zone_id, hour(make_timestamp(t))::INT AS hour_of_day, count(*) AS step_count, sum(metres) AS distance_m,
    sum(duration) AS seconds, 3.6 * sum(metres) / sum(duration) AS speed_kmh
FROM (SELECT *, unnest(zone_ids) AS zone_id FROM steps)
WHERE zone_id IN zones_before AND duration > 0 AND duration <= 300 AND metres <= 40 * duration GROUP BY 1, 2
"""


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect implausible jumps between a vehicle's consecutive positions, caused by GPS errors or shared IDs."""
    return tracks.gps_jumps(
        read_fixes(spark, data_dir), load_zone_index(spark, data_dir)
    )


GPS_JUMPS_SQL = f"""
WITH {sql.track_steps_cte("vehicle_id")}
SELECT seq, previous_seq, vehicle_id, make_timestamp(t) AS event_time, metres AS distance_m, duration AS seconds,
    zone_ids <> zones_before AS changes_zones
FROM steps WHERE metres > 200 AND metres > 40 * duration
"""


def vehicle_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect buses that remain stationary for an extended period, inside or outside monitored zones."""
    return tracks.detect_stalls(
        read_fixes(spark, data_dir), load_zone_index(spark, data_dir)
    )


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect buses within 200 metres of another bus on the same route in the same minute."""
    return tracks.detect_bunching(read_fixes(spark, data_dir))


BUS_BUNCHING_SQL = f"""
WITH {sql.FIXES_CTE},
buses AS (
    SELECT *, make_timestamp({sql.period_start_sql("t", 60)}) AS minute_start FROM fixes
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, minute_start ORDER BY t DESC, seq DESC) = 1)
SELECT minute_start, a.vehicle_id, route_id, b.vehicle_id AS nearest_vehicle_id,
    {sql.haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS nearest_m
FROM buses a JOIN buses b USING (minute_start, route_id)
WHERE route_id <> '' AND a.vehicle_id <> b.vehicle_id AND nearest_m <= 200
QUALIFY row_number() OVER (PARTITION BY minute_start, a.vehicle_id ORDER BY nearest_m, b.vehicle_id) = 1
"""


def simplify_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip's track with a 25-metre tolerance, for map rendering and long-term storage."""
    return tracks.simplified_trips(read_trip_fixes(spark, data_dir))
