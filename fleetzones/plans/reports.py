"""Reporting and data quality queries over the stored result tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetzones.analytics import alerts, audits, health, reports
from fleetzones.plans import sql_parts as sql
from fleetzones.plans.common import history, load_zone_index
from fleetzones.sources.inputs import read_input


def vehicle_history(
    spark: SparkSession, data_dir: str, vehicle_id: str = "BUS_1002"
) -> DataFrame:
    """Return a vehicle's stored zone events, ordered by event time."""
    return reports.vehicle_history(
        read_input(spark, data_dir, "event_history"), vehicle_id
    )


VEHICLE_HISTORY_SQL = f"""
WITH {sql.EVENTS_CTE}
SELECT event_time, vehicle_id, zone_name, event_type, dwell_seconds
FROM stored_events WHERE vehicle_id = 'BUS_1002' ORDER BY event_time
"""


def last_exit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full event history of the vehicle with the most recent EXIT event."""
    return reports.get_last_exit_history(read_input(spark, data_dir, "event_history"))


LAST_EXIT_HISTORY_SQL = f"""
WITH {sql.EVENTS_CTE},
leaver AS (
    SELECT first(vehicle_id ORDER BY event_time DESC, vehicle_id) AS vehicle_id
    FROM stored_events WHERE event_type = 'EXIT')
SELECT event_time, vehicle_id, zone_name, event_type, dwell_seconds
FROM stored_events JOIN leaver USING (vehicle_id) ORDER BY event_time
"""


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most recent overstay alerts."""
    return reports.latest_alerts(read_input(spark, data_dir, "event_history"))


LATEST_ALERTS_SQL = f"""
WITH {sql.EVENTS_CTE}
SELECT * FROM stored_events WHERE event_type = 'ALERT'
ORDER BY event_time DESC, vehicle_id, zone_id, processing_time, route_id, zone_name, latitude, longitude,
    dwell_seconds NULLS FIRST
LIMIT 10
"""


def latest_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent density rows across all zones."""
    return reports.get_latest_density(read_input(spark, data_dir, "density_history"))


LATEST_DENSITY_SQL = f"""
WITH {sql.DENSITY_CTE}
SELECT * FROM stored_density
ORDER BY window_end DESC, zone_id, vehicle_count DESC, coalesce(array_to_string(route_ids, ','), ''), zone_name
LIMIT 20
"""


def latest_density_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest density row for each zone, with its age relative to the latest window overall."""
    return reports.get_latest_density_per_zone(
        read_input(spark, data_dir, "density_history")
    )


LATEST_DENSITY_PER_ZONE_SQL = f"""
WITH {sql.DENSITY_CTE}
SELECT *, {sql.seconds("epoch_us(window_end)", "max(epoch_us(window_end)) OVER ()")} AS age_seconds
FROM stored_density
QUALIFY 1 = row_number() OVER (PARTITION BY zone_id
    ORDER BY window_end DESC, vehicle_count DESC, coalesce(array_to_string(route_ids, ','), ''), zone_name)
"""


def transition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition count and mean travel time per zone pair, most frequent first."""
    return reports.compute_transition_stats(
        read_input(spark, data_dir, "transition_history")
    )


TRANSITION_STATS_SQL = """
SELECT from_zone_name, to_zone_name, count(*) AS cnt, avg(travel_time_seconds) AS avg_time
FROM transition_history GROUP BY ALL ORDER BY cnt DESC
"""


def zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored transitions with zone names from the current catalog, falling back to the zone ID."""
    return audits.refresh_zone_names(
        read_input(spark, data_dir, "transition_history"),
        load_zone_index(spark, data_dir),
    )


ZONE_NAMES_SQL = f"""
WITH {sql.TRANSITIONS_CTE},
named AS (
    SELECT m.*, coalesce(a.zone_name, from_zone_id) AS origin, coalesce(b.zone_name, to_zone_id) AS destination
    FROM stored_moves m LEFT JOIN zones a ON a.zone_id = from_zone_id LEFT JOIN zones b ON b.zone_id = to_zone_id)
SELECT * EXCLUDE (origin, destination) REPLACE (origin AS from_zone_name, destination AS to_zone_name),
    origin <> named.from_zone_name OR destination <> named.to_zone_name AS renamed
FROM named
"""


def event_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event sequence errors: a missing ENTER, or a repeated ENTER or ALERT within a visit."""
    return audits.find_event_sequence_errors(
        read_input(spark, data_dir, "event_history")
    )


EVENT_HISTORY_AUDIT_SQL = f"""
WITH {sql.EVENTS_CTE},
numbered AS (
    SELECT *, row_number() OVER (
        ORDER BY event_time, list_position(['ENTER', 'DWELL', 'ALERT', 'EXIT'], event_type)) AS n
    FROM (SELECT DISTINCT vehicle_id, zone_id, event_time, event_type FROM stored_events)
    WHERE event_type IN ('ENTER', 'DWELL', 'ALERT', 'EXIT')),
compared AS (
    SELECT *, coalesce(max(n) FILTER (event_type = 'ENTER') OVER earlier, 0) AS entered,
        coalesce(max(n) FILTER (event_type = 'EXIT') OVER earlier, 0) AS exited,
        coalesce(max(n) FILTER (event_type = 'ALERT') OVER earlier, 0) AS alerted
    FROM numbered
    WINDOW earlier AS (PARTITION BY vehicle_id, zone_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT vehicle_id, zone_id, event_time, event_type,
    CASE WHEN event_type = 'ENTER' AND entered > exited THEN 'double_enter'
         WHEN event_type <> 'ENTER' AND entered <= exited THEN 'no_enter'
         WHEN event_type = 'ALERT' AND alerted > entered THEN 'double_alert' END AS problem
FROM compared WHERE problem IS NOT NULL
"""


def orphan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transitions whose EXIT or ENTER event is missing from the event history."""
    transitions = read_input(spark, data_dir, "transition_history")
    return audits.find_orphan_transitions(
        transitions, read_input(spark, data_dir, "event_history")
    )


ORPHAN_TRANSITIONS_SQL = f"""
WITH {sql.EVENTS_CTE}, {sql.TRANSITIONS_CTE},
checked AS (
    SELECT DISTINCT vehicle_id, transition_time, from_zone_id, to_zone_id, travel_time_seconds,
        EXISTS (FROM stored_events e WHERE event_type = 'EXIT' AND e.vehicle_id = m.vehicle_id
            AND zone_id = from_zone_id
            AND {sql.seconds("epoch_us(event_time)", "epoch_us(transition_time)")} = travel_time_seconds) AS has_exit,
        EXISTS (FROM stored_events e WHERE event_type = 'ENTER' AND e.vehicle_id = m.vehicle_id AND zone_id = to_zone_id
            AND event_time = transition_time) AS has_enter
    FROM stored_moves m)
SELECT * FROM checked WHERE NOT (has_exit AND has_enter)
"""


def dwell_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics and overstay counts by zone and hour of day."""
    return alerts.compute_dwell_time_stats(read_input(spark, data_dir, "event_history"))


DWELL_TIME_STATS_SQL = f"""
WITH {sql.EVENTS_CTE}
SELECT zone_id, hour(event_time)::INT AS hour_of_day, count(*) AS visits, avg(dwell_seconds) AS mean_seconds,
    quantile_disc(dwell_seconds, 0.5) AS median_seconds, quantile_disc(dwell_seconds, 0.95) AS p95_seconds,
    max(dwell_seconds) AS max_seconds, count(*) FILTER (dwell_seconds >= 180) AS overstays
FROM (SELECT DISTINCT * EXCLUDE (processing_time) FROM stored_events)
WHERE event_type = 'EXIT' AND dwell_seconds IS NOT NULL GROUP BY 1, 2
"""


def alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up entry and overstay alert counts by zone, route and day."""
    return alerts.compute_alert_rollup(read_input(spark, data_dir, "event_history"))


ALERT_ROLLUP_SQL = f"""
WITH {sql.EVENTS_CTE}
SELECT (3 - bit_count(grouping(zone_id, route_id, event_day)))::INT AS depth, zone_id, route_id, event_day,
    count(*) FILTER (event_type = 'ENTER') AS entries, count(*) FILTER (event_type = 'ALERT') AS alerts,
    count(DISTINCT vehicle_id) FILTER (event_type = 'ALERT') AS alerted_vehicles,
    alerts / nullif(entries, 0) AS alert_rate
FROM (SELECT DISTINCT * EXCLUDE (processing_time), event_time::DATE AS event_day FROM stored_events)
WHERE event_type IN ('ENTER', 'ALERT') GROUP BY ROLLUP (zone_id, route_id, event_day) HAVING count(*) > 0
"""


def alerts_with_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich overstay alerts with the zone's vehicle count, to distinguish congestion from a single stalled bus."""
    events = read_input(spark, data_dir, "event_history")
    return alerts.enrich_alerts_with_density(
        events, read_input(spark, data_dir, "density_history")
    )


ALERTS_WITH_DENSITY_SQL = f"""
WITH {sql.EVENTS_CTE}, {sql.COUNTS_CTE},
alerts AS (
    SELECT DISTINCT vehicle_id, zone_id, event_time,
        make_timestamp({sql.window_end("epoch_us(event_time)")}) AS window_end
    FROM stored_events WHERE event_type = 'ALERT')
SELECT a.*, c.vehicle_count, p.vehicle_count AS previous_count,
    count(*) OVER (PARTITION BY a.zone_id, a.window_end) AS window_alerts
FROM alerts a
LEFT JOIN counts c ON c.zone_id = a.zone_id AND c.window_end = a.window_end
LEFT JOIN counts p ON p.zone_id = a.zone_id AND p.window_end = a.window_end - INTERVAL 5 MINUTE
"""


def approx_storage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the latency from a position report to its stored event."""
    return health.storage_latency(read_input(spark, data_dir, "event_history"))


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect time ranges to backfill, where one streaming job wrote no output while the other kept writing."""
    return audits.detect_job_outages(*history(spark, data_dir).values())


JOB_OUTAGES_SQL = """
WITH stored AS (
    SELECT 'geofencing' AS job, floor(epoch_us(event_time) / 3e8)::BIGINT AS w FROM event_history
    UNION SELECT 'geofencing', floor(epoch_us(transition_time) / 3e8)::BIGINT FROM transition_history
    UNION SELECT 'density', ceil(epoch_us(window_end) / 3e8)::BIGINT - 1 FROM density_history),
outside AS (SELECT unnest([min(w) - 1, max(w) + 1]) AS w FROM stored),
gaps AS (
    SELECT job, w + 1 AS first_w, lead(w) OVER (PARTITION BY job ORDER BY w) AS next_w
    FROM (FROM stored UNION ALL SELECT unnest(['geofencing', 'density']), w FROM outside))
SELECT g.job, make_timestamp(first_w * 300000000) AS gap_start, make_timestamp(next_w * 300000000) AS gap_end,
    count(*) AS other_windows, next_w > (SELECT max(w) FROM stored) AS ongoing
FROM gaps g JOIN stored s ON s.w >= first_w AND s.w < next_w GROUP BY g.job, first_w, next_w HAVING count(*) >= 3
"""
