"""Travel time and graph queries over the stored zone transitions."""

from pyspark.sql import DataFrame, SparkSession

from fleetzones.analytics import travel
from fleetzones.plans import sql_parts as sql
from fleetzones.sources.inputs import read_input


def travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an origin-destination matrix by departure hour, with minimum, median and p90 travel times."""
    return travel.build_travel_time_matrix(
        read_input(spark, data_dir, "transition_history")
    )


TRAVEL_TIME_MATRIX_SQL = f"""
WITH {sql.MOVES_CTE}
SELECT from_zone_id, to_zone_id, hour(transition_time - to_seconds(travel_time_seconds))::INT AS hour_of_day,
    count(*) AS moves, count(DISTINCT vehicle_id) AS vehicles, min(travel_time_seconds) AS min_seconds,
    quantile_disc(travel_time_seconds, 0.5) AS median_seconds, quantile_disc(travel_time_seconds, 0.9) AS p90_seconds
FROM moves GROUP BY 1, 2, 3
"""


def slow_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unusually slow transitions for each zone pair, using the median absolute deviation (MAD)."""
    return travel.detect_slow_transitions(
        read_input(spark, data_dir, "transition_history")
    )


SLOW_TRANSITIONS_SQL = f"""
WITH {sql.MOVES_CTE},
centred AS (
    SELECT *, quantile_disc(travel_time_seconds, 0.5) OVER pair AS median_seconds
    FROM moves WINDOW pair AS (PARTITION BY from_zone_id, to_zone_id) QUALIFY count(*) OVER pair >= 5)
SELECT transition_time, vehicle_id, route_id, from_zone_id, to_zone_id, travel_time_seconds, median_seconds,
    quantile_disc(abs(travel_time_seconds - median_seconds), 0.5)
        OVER (PARTITION BY from_zone_id, to_zone_id) AS mad_seconds
FROM centred QUALIFY travel_time_seconds > median_seconds + 5 * mad_seconds
"""


def frequent_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently travelled sequences of three and four zones."""
    return travel.find_frequent_paths(read_input(spark, data_dir, "transition_history"))


FREQUENT_ZONE_PATHS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY t, from_zone_id, to_zone_id) AS n
    FROM (SELECT DISTINCT vehicle_id, epoch_us(transition_time) AS t, from_zone_id, to_zone_id
          FROM transition_history)),
links AS (
    SELECT a.vehicle_id, a.n, a.from_zone_id AS zone_1, b.from_zone_id AS zone_2, b.to_zone_id AS zone_3
    FROM numbered a JOIN numbered b ON a.vehicle_id = b.vehicle_id AND b.n = a.n + 1
    WHERE a.to_zone_id = b.from_zone_id AND b.t - a.t <= 3600000000),
paths AS (
    SELECT *, NULL AS zone_4 FROM links
    UNION ALL SELECT a.*, b.zone_3 FROM links a JOIN links b ON a.vehicle_id = b.vehicle_id AND b.n = a.n + 1)
SELECT zone_1, zone_2, zone_3, zone_4, count(*) AS occurrences, count(DISTINCT vehicle_id) AS vehicles
FROM paths GROUP BY ALL HAVING vehicles >= 2
"""


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighted by typical travel time."""
    return travel.find_fastest_paths(read_input(spark, data_dir, "transition_history"))


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank centrality in the transition graph."""
    return travel.compute_zone_pagerank(
        read_input(spark, data_dir, "transition_history")
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas using community detection on the transition graph."""
    return travel.detect_zone_communities(
        read_input(spark, data_dir, "transition_history")
    )
