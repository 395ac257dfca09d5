"""Vehicle density queries: aggregations over the position archive, and analyses of the stored density table."""

from pyspark.sql import DataFrame, SparkSession

from fleetzones.analytics import crowding, health
from fleetzones.operators import density
from fleetzones.plans import sql_parts as sql
from fleetzones.plans.common import pings, load_stop_index, load_zone_index
from fleetzones.sources.inputs import read_input

_ARRIVED = f"""arrived AS (
    SELECT *, {sql.window_end("t")} AS closes,
        max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM pings)"""


def zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vehicles and list their routes per zone and five-minute window."""
    return density.zone_density(
        pings(spark, data_dir), load_zone_index(spark, data_dir)
    )


ZONE_DENSITY_SQL = f"WITH {sql.PINGS_CTE}, {sql.zone_hits_cte('pings')}, {sql.RECOUNT_CTE} SELECT * FROM recount"


def stop_zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle density for the stop catalog, which has thousands of small, overlapping zones."""
    return density.zone_density(
        pings(spark, data_dir), load_stop_index(spark, data_dir)
    )


STOP_ZONE_DENSITY_SQL = f"""
WITH {sql.PINGS_CTE}, {sql.STOPS_CTE}, {sql.zone_hits_cte("pings", "stops")}, {sql.RECOUNT_CTE} SELECT * FROM recount
"""


def density_late_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-zone pings that a 10-second watermark delay would drop, for tuning that delay."""
    return health.late_pings(pings(spark, data_dir), load_zone_index(spark, data_dir))


DENSITY_LATE_PINGS_SQL = f"""
WITH {sql.PINGS_CTE}, {_ARRIVED}, {sql.zone_hits_cte("arrived")}
SELECT seq, zone_id, vehicle_id, make_timestamp(t) AS event_time, make_timestamp(closes) AS window_end,
    make_timestamp(newest) AS newest_before, {sql.seconds("closes", "newest")} AS late_seconds
FROM hits WHERE newest - closes >= 10000000
"""


def density_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pings and (vehicle, window) pairs each zone would lose at watermark delays from 0 to 15 minutes."""
    return health.delay_sweep(pings(spark, data_dir), load_zone_index(spark, data_dir))


DENSITY_DELAY_SWEEP_SQL = f"""
WITH {sql.PINGS_CTE}, {_ARRIVED}, {sql.zone_hits_cte("arrived")},
judged AS (
    SELECT *, coalesce(newest - closes >= delay_seconds * 1e6, false) AS is_dropped
    FROM (SELECT *, unnest([0, 10, 30, 60, 300, 900]) AS delay_seconds FROM hits))
SELECT zone_id, delay_seconds, count(*) AS pings, count(*) FILTER (is_dropped) AS dropped_pings,
    count(DISTINCT (closes, vehicle_id)) AS vehicle_windows,
    vehicle_windows - count(DISTINCT (closes, vehicle_id)) FILTER (NOT is_dropped) AS lost_vehicle_windows
FROM judged GROUP BY 1, 2
"""


def density_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled time series per zone for charts, with a trailing hourly mean and the previous day's value."""
    return crowding.build_density_series(read_input(spark, data_dir, "density_history"))


DENSITY_SERIES_SQL = f"""
WITH {sql.COUNTS_CTE},
aligned AS (SELECT * FROM counts WHERE epoch_us(window_end) % 300000000 = 0),
spine AS (
    SELECT zone_id, unnest(generate_series(min(window_end), max(window_end), INTERVAL 5 MINUTE)) AS window_end
    FROM aligned GROUP BY zone_id),
filled AS (
    SELECT zone_id, window_end, coalesce(vehicle_count, 0) AS vehicle_count,
        aligned.vehicle_count IS NOT NULL AS was_stored
    FROM spine LEFT JOIN aligned USING (zone_id, window_end))
SELECT *, avg(vehicle_count) OVER (series ROWS 11 PRECEDING) AS hour_mean,
    lag(vehicle_count, 288) OVER series AS day_before
FROM filled WINDOW series AS (PARTITION BY zone_id ORDER BY window_end)
"""


def density_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a zone's vehicle count was far above its median for that hour of day."""
    return crowding.detect_density_spikes(
        read_input(spark, data_dir, "density_history")
    )


DENSITY_SPIKES_SQL = f"""
WITH {sql.COUNTS_CTE},
spikes AS (
    SELECT * FROM counts
    QUALIFY vehicle_count >= greatest(5, 2 * quantile_disc(vehicle_count, 0.5)
        OVER (PARTITION BY zone_id, hour(window_end)))),
gaps AS (SELECT *, window_end - lag(window_end) OVER (PARTITION BY zone_id ORDER BY window_end) AS gap FROM spikes),
episodes AS (
    SELECT *, sum(if(gap <= INTERVAL 5 MINUTE, 0, 1)) OVER (PARTITION BY zone_id ORDER BY window_end) AS episode
    FROM gaps)
SELECT zone_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end, count(*) AS windows,
    max(vehicle_count) AS peak_count
FROM episodes GROUP BY zone_id, episode
"""


def busiest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest zones per day, with each zone's peak window and distinct route count."""
    return crowding.rank_busiest_zones(read_input(spark, data_dir, "density_history"))


BUSIEST_ZONES_SQL = f"""
WITH {sql.COUNTS_CTE},
totals AS (
    SELECT window_end::DATE AS service_day, zone_id, sum(vehicle_count)::BIGINT AS vehicle_windows,
        max(vehicle_count) AS peak_count, first(window_end ORDER BY vehicle_count DESC, window_end) AS peak_window_end
    FROM counts GROUP BY 1, 2),
routes AS (
    SELECT window_end::DATE AS service_day, zone_id, count(DISTINCT nullif(route_id, '')) AS routes
    FROM (SELECT *, unnest(route_ids) AS route_id FROM stored_density) GROUP BY 1, 2)
SELECT service_day, row_number() OVER (PARTITION BY service_day ORDER BY vehicle_windows DESC, zone_id)::INT AS place,
    zone_id, vehicle_windows, peak_count, peak_window_end, coalesce(routes, 0) AS route_count
FROM totals LEFT JOIN routes USING (service_day, zone_id) QUALIFY place <= 10
"""
