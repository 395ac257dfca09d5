"""Geofencing queries over the position archive: result table backfills and visit analyses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetzones import schemas
from fleetzones.analytics import visits
from fleetzones.jobs.backfill import Backfill, get_state_table
from fleetzones.operators.pings import ARRIVAL_ORDER
from fleetzones.plans import sql_parts as sql
from fleetzones.plans.common import (
    create_output_dir,
    pings,
    load_stop_index,
    load_zone_index,
)
from fleetzones.sources.inputs import read_input
from fleetzones.sources.result_tables import ResultTables


def zone_events_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the event table with ENTER, EXIT, DWELL and ALERT events from the archive, in event-time order."""
    table = ResultTables(spark, create_output_dir(spark, "backfill")).events
    _create_backfill(spark, data_dir).run(events=table)
    return table.read().select("seq", *schemas.ZONE_EVENTS.names)


ZONE_EVENTS_BACKFILL_SQL = f"""
WITH RECURSIVE {sql.PINGS_CTE}, {sql.visits_cte()}, {sql.SIGNALS_CTE}
SELECT seq, make_timestamp(t) AS event_time, vehicle_id, route_id, zone_id, zone_name, event_type,
    latitude, longitude, dwell_seconds
FROM signals
"""


def zone_events_as_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill events in arrival order to match the streaming job exactly, including false exits from late pings."""
    table = ResultTables(spark, create_output_dir(spark, "backfill")).events
    replace(_create_backfill(spark, data_dir), order=ARRIVAL_ORDER).run(events=table)
    return (
        table.read().select("seq", *schemas.ZONE_EVENTS.names).drop("processing_time")
    )


ZONE_EVENTS_AS_ARRIVED_SQL = f"""
WITH RECURSIVE {sql.PINGS_CTE}, {sql.visits_cte(order="seq")}, {sql.SIGNALS_CTE}
SELECT seq, make_timestamp(t) AS event_time, vehicle_id, route_id, zone_id, zone_name, event_type,
    latitude, longitude, dwell_seconds
FROM signals
"""


def zone_transitions_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the transition table, pairing each vehicle's last exited zone with the next zone it enters."""
    table = ResultTables(spark, create_output_dir(spark, "backfill")).transitions
    _create_backfill(spark, data_dir).run(transitions=table)
    return table.read().select("seq", *schemas.ZONE_TRANSITIONS.names)


ZONE_TRANSITIONS_BACKFILL_SQL = f"""
WITH RECURSIVE {sql.PINGS_CTE}, {sql.visits_cte()}, {sql.SIGNALS_CTE}
SELECT seq, make_timestamp(t) AS transition_time, vehicle_id, route_id, from_zone_id, from_zone_name,
    zone_id AS to_zone_id, zone_name AS to_zone_name, travel_time_seconds
FROM transitions
"""


def geofence_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each vehicle's open visits and pending exit at the end of the archive, as initial streaming state."""
    table = get_state_table(spark, create_output_dir(spark, "backfill"))
    _create_backfill(spark, data_dir).run(state=table)
    return table.read()


GEOFENCE_STATE_SQL = f"""
WITH RECURSIVE {sql.PINGS_CTE}, {sql.visits_cte()}, {sql.SIGNALS_CTE}
SELECT vehicle_id, 'open_visit' AS kind, zone_id, make_timestamp(entry_t) AS since,
    make_timestamp(max(t) FILTER (event_type = 'DWELL')) AS last_dwell_time, bool_or(event_type = 'ALERT') AS alerted
FROM signals GROUP BY vehicle_id, zone_id, entry_seq, entry_t HAVING NOT bool_or(event_type = 'EXIT')
UNION ALL
SELECT vehicle_id, 'pending_exit', zone_id, make_timestamp(t), NULL, NULL
FROM crossings WHERE is_last AND event_type = 'EXIT'
"""


def zone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ping, list the zones its vehicle entered, exited and stayed in since the previous ping."""
    return visits.detect_zone_changes(
        pings(spark, data_dir), load_zone_index(spark, data_dir)
    )


ZONE_CHANGES_SQL = f"""
WITH {sql.PINGS_CTE}, {sql.tagged_points_cte("pings")}
SELECT seq, vehicle_id, make_timestamp(t) AS event_time,
    [z FOR z IN zone_ids IF z NOT IN earlier] AS entered,
    [z FOR z IN earlier IF z NOT IN zone_ids] AS exited,
    [z FOR z IN zone_ids IF z IN earlier] AS stayed
FROM (SELECT *, coalesce(lag(zone_ids) OVER (PARTITION BY vehicle_id ORDER BY t, seq), []) AS earlier FROM tagged)
"""


def direct_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moves that exit one zone and enter another on the same ping, which are never reported as transitions."""
    return visits.find_direct_hops(
        pings(spark, data_dir), load_zone_index(spark, data_dir)
    )


DIRECT_HOPS_SQL = f"""
WITH {sql.PINGS_CTE}, {sql.visits_cte()}
SELECT b.entry_seq AS seq, a.zone_id AS from_zone_id, b.zone_id AS to_zone_id, b.vehicle_id, b.route_id,
    make_timestamp(b.entry_t) AS hop_time, {sql.seconds("a.last_t", "b.entry_t")} AS gap_seconds
FROM visits a JOIN visits b ON a.vehicle_id = b.vehicle_id AND b.first_n = a.last_n + 1
"""


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle visit to a zone."""
    return visits.build_zone_visits(
        pings(spark, data_dir), load_zone_index(spark, data_dir)
    )


ZONE_VISITS_SQL = f"""
WITH {sql.PINGS_CTE}, {sql.visits_cte()}
SELECT entry_seq, zone_id, vehicle_id, route_id, make_timestamp(entry_t) AS entry_time,
    make_timestamp(last_t) AS last_inside_time, make_timestamp(exit_t) AS exit_time, dwell_seconds, pings
FROM visits
"""


def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival and dwell time of each vehicle visit to any of the thousands of stop zones."""
    return visits.stop_visits(pings(spark, data_dir), load_stop_index(spark, data_dir))


STOP_VISITS_SQL = f"""
WITH {sql.PINGS_CTE}, {sql.STOPS_CTE}, {sql.visits_cte(zones="stops")}
SELECT entry_seq, zone_id, vehicle_id, make_timestamp(entry_t) AS entry_time, dwell_seconds, pings, announced
FROM visits
"""


def debounced_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone visits, merging those that were split by GPS jitter."""
    return visits.build_debounced_visits(
        pings(spark, data_dir), load_zone_index(spark, data_dir)
    )


DEBOUNCED_VISITS_SQL = f"""
WITH {sql.PINGS_CTE}, {sql.visits_cte()},
gaps AS (SELECT *, entry_t - lag(exit_t) OVER (PARTITION BY vehicle_id, zone_id ORDER BY first_n) AS gap FROM visits),
chains AS (
    SELECT *, sum(if(gap <= 30000000, 0, 1)) OVER (PARTITION BY vehicle_id, zone_id ORDER BY first_n) AS chain
    FROM gaps)
SELECT arg_min(entry_seq, first_n) AS entry_seq, zone_id, vehicle_id, make_timestamp(min(entry_t)) AS entry_time,
    make_timestamp(arg_max_null(exit_t, first_n)) AS exit_time,
    {sql.seconds("min(entry_t)", "arg_max_null(exit_t, first_n)")} AS dwell_seconds, count(*) AS pieces
FROM chains GROUP BY vehicle_id, zone_id, chain
"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overstay alerts each zone would raise at thresholds from 3 to 30 minutes."""
    return visits.sweep_alert_thresholds(
        pings(spark, data_dir), load_zone_index(spark, data_dir)
    )


ALERT_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.PINGS_CTE}, {sql.visits_cte()}
SELECT zone_id, threshold_seconds, count(entry_seq) AS visits,
    count(*) FILTER (coalesce(exit_t, last_t) - entry_t >= threshold_seconds * 1e6) AS alerts,
    count(*) FILTER (exit_t - entry_t >= threshold_seconds * 1e6 AND last_t - entry_t < threshold_seconds * 1e6)
        AS alerts_on_exit
FROM (SELECT zone_id, unnest([180, 300, 600, 900, 1800]) AS threshold_seconds FROM zones)
LEFT JOIN visits USING (zone_id) GROUP BY ALL
"""


def zone_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent vehicles per zone and hour."""
    return visits.compute_peak_occupancy(
        pings(spark, data_dir), load_zone_index(spark, data_dir)
    )


ZONE_PEAK_OCCUPANCY_SQL = f"""
WITH {sql.PINGS_CTE}, {sql.visits_cte()},
occupancy AS (
    SELECT a.zone_id, a.entry_seq, a.entry_t, count(DISTINCT b.vehicle_id) AS present
    FROM visits a JOIN visits b ON a.zone_id = b.zone_id AND a.entry_t BETWEEN b.entry_t AND b.last_t GROUP BY ALL)
SELECT zone_id, make_timestamp({sql.period_start_sql("entry_t", 3600)}) AS hour_start, count(*) AS entries,
    max(present) AS peak_vehicles, make_timestamp(first(entry_t ORDER BY present DESC, entry_t)) AS peak_time
FROM occupancy GROUP BY 1, 2
"""


def route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways (time between consecutive arrivals) and bus bunching counts per route, zone and day."""
    return visits.compute_route_headways(
        pings(spark, data_dir), load_zone_index(spark, data_dir)
    )


ROUTE_HEADWAYS_SQL = f"""
WITH {sql.PINGS_CTE}, {sql.visits_cte()},
gaps AS (
    SELECT *, {sql.seconds("lag(entry_t) OVER line", "entry_t")} AS headway, lag(vehicle_id) OVER line AS ahead
    FROM (SELECT *, make_timestamp(entry_t)::DATE AS service_day FROM visits WHERE route_id <> '')
    WINDOW line AS (PARTITION BY route_id, zone_id, service_day ORDER BY entry_t, entry_seq))
SELECT route_id, zone_id, service_day, count(*) AS headways, avg(headway) AS mean_seconds, max(headway) AS max_seconds,
    count(*) FILTER (headway <= 120 AND ahead <> vehicle_id) AS bunched
FROM gaps WHERE headway IS NOT NULL GROUP BY ALL
"""


def _create_backfill(spark: SparkSession, data_dir: str) -> Backfill:
    return Backfill(
        read_input(spark, data_dir, "vehicle_positions"),
        load_zone_index(spark, data_dir),
    )
