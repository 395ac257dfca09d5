"""Queries that run a streaming job with a stored table as its backlog and return the job's output."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetzones import schemas
from fleetzones.functions.times import MINUTE
from fleetzones.plans import sql_parts as sql
from fleetzones.plans.common import (
    create_output_dir,
    stored,
    open_topic_dump,
    load_zone_index,
)
from fleetzones.sources.inputs import get_input_path, read_input, stream_parquet
from fleetzones.sources.result_tables import DENSITY, EVENTS, TRANSITIONS
from fleetzones.sources.topic import FolderTopic
from fleetzones.streaming import density, fresh_visits, positions, results, silence
from fleetzones.streaming.consumer import ConsumerGroup
from fleetzones.streaming.geofence import start_geofence
from fleetzones.streaming.replay import replay_in_micro_batches
from fleetzones.streaming.runner import StreamSettings, await_all
from fleetzones.streaming.system import LIVE_JOBS

_NEWEST = "(SELECT max(t) FROM pings)"


def geofence_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the geofencing job and return the union of its events and its transitions (event type TRANSITION)."""
    settings = StreamSettings(create_output_dir(spark, "geofence"))
    await_all(
        start_geofence(
            spark, open_topic_dump(data_dir), load_zone_index(spark, data_dir), settings
        )
    )
    events = stored(spark, settings.output, EVENTS).withColumnRenamed(
        "dwell_seconds", "seconds"
    )
    transitions = stored(spark, settings.output, TRANSITIONS).selectExpr(
        "*",
        "'TRANSITION' AS event_type",
        "transition_time AS event_time",
        "to_zone_id AS zone_id",
        "to_zone_name AS zone_name",
        "travel_time_seconds AS seconds",
    )
    zone_columns = ("zone_id", "zone_name", "from_zone_id", "from_zone_name")
    return events.unionByName(transitions, allowMissingColumns=True).select(
        "event_type",
        "event_time",
        "vehicle_id",
        "route_id",
        *zone_columns,
        "latitude",
        "longitude",
        "seconds",
    )


GEOFENCE_STREAM_JOB_SQL = f"""
WITH RECURSIVE {sql.TOPIC_PINGS_CTE}, {sql.visits_cte(order="seq")}, {sql.SIGNALS_CTE}
SELECT event_type, make_timestamp(t) AS event_time, vehicle_id, route_id, zone_id, zone_name,
    NULL AS from_zone_id, NULL AS from_zone_name, latitude, longitude, dwell_seconds AS seconds
FROM signals
UNION ALL
SELECT 'TRANSITION', make_timestamp(t), vehicle_id, route_id, zone_id, zone_name,
    from_zone_id, from_zone_name, NULL, NULL, travel_time_seconds
FROM transitions
"""


def density_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the density job and return its finalized five-minute windows."""
    settings = StreamSettings(create_output_dir(spark, "density"))
    await_all(
        density.start_density(
            spark, open_topic_dump(data_dir), load_zone_index(spark, data_dir), settings
        )
    )
    return stored(spark, settings.output, DENSITY)


DENSITY_STREAM_JOB_SQL = f"""
WITH {sql.TOPIC_PINGS_CTE}, {sql.zone_hits_cte("pings")}, {sql.RECOUNT_CTE}
SELECT * FROM recount WHERE epoch_us(window_end) + 10000000 <= {_NEWEST}
"""


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density over the topic replayed in 30-minute micro-batches, dropping late pings for closed windows."""
    settings = StreamSettings(create_output_dir(spark, "late-data"))
    zones = load_zone_index(spark, data_dir)
    replay_in_micro_batches(
        open_topic_dump(data_dir).read(spark),
        30 * MINUTE,
        settings,
        lambda topic, replay_settings: density.start_counted_pings(
            spark, topic, zones, replay_settings
        ),
    )
    return stored(spark, settings.output, density.COUNTED_PINGS_LAYOUT)


STREAM_LATE_DATA_SQL = f"""
WITH {sql.TOPIC_PINGS_CTE},
delivered AS (
    SELECT *, {sql.window_end("t")} AS closes,
        max(t) OVER (ORDER BY {sql.period_start_sql("epoch_us(broker_time)", 1800)}
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM pings),
{sql.zone_hits_cte("delivered")}
SELECT make_timestamp(closes) AS window_end, zone_id, count(DISTINCT vehicle_id) AS vehicle_count, count(*) AS pings
FROM hits WHERE (closes + 10000000 <= newest_before) IS NOT TRUE AND closes + 10000000 <= {_NEWEST} GROUP BY 1, 2
"""


def stream_sliding_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vehicles per zone over a 15-minute window that slides every 5 minutes."""
    settings = StreamSettings(create_output_dir(spark, "rolling-density"))
    await_all(
        density.start_rolling_density(
            spark, open_topic_dump(data_dir), load_zone_index(spark, data_dir), settings
        )
    )
    return stored(spark, settings.output, density.ROLLING_DENSITY_LAYOUT)


STREAM_SLIDING_DENSITY_SQL = f"""
WITH {sql.TOPIC_PINGS_CTE}, {sql.zone_hits_cte("pings")}
SELECT make_timestamp(closes) AS window_end, zone_id, count(DISTINCT vehicle_id) AS vehicle_count,
    count(DISTINCT nullif(route_id, '')) AS route_count
FROM (SELECT *, {sql.window_end("t")} + unnest([0, 300000000, 600000000]) AS closes FROM hits)
WHERE closes + 10000000 <= {_NEWEST} GROUP BY 1, 2
"""


def stream_geofence_skip_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone visits in the stream, skipping out-of-order pings so that they do not cause false exits."""
    settings = StreamSettings(create_output_dir(spark, "fresh-visits"))
    await_all(
        fresh_visits.start_fresh_visits(
            spark, open_topic_dump(data_dir), load_zone_index(spark, data_dir), settings
        )
    )
    return stored(spark, settings.output, fresh_visits.VISITS_LAYOUT)


STREAM_GEOFENCE_SKIP_STALE_SQL = f"""
WITH {sql.TOPIC_PINGS_CTE},
fresh AS (
    SELECT *, row_number() OVER arrival AS heard FROM pings
    WINDOW arrival AS (PARTITION BY vehicle_id ORDER BY seq) QUALIFY t = max(t) OVER arrival),
{sql.visits_cte("fresh", order="seq")}
SELECT x.partition_no, x.msg_offset, zone_id, v.vehicle_id, x.route_id, make_timestamp(entry_t) AS entry_time,
    make_timestamp(exit_t) AS exit_time, dwell_seconds, dwell_seconds >= 180 AS alerted,
    x.heard - e.heard - v.pings AS stale_pings
FROM visits v
JOIN numbered e ON e.vehicle_id = v.vehicle_id AND e.n = first_n
JOIN numbered x ON x.vehicle_id = v.vehicle_id AND x.n = last_n + 1
"""


def stream_dedup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate position reports that were repeated on the topic by polling or redelivery."""
    settings = StreamSettings(create_output_dir(spark, "reports"))
    await_all(positions.start_report_dedup(spark, open_topic_dump(data_dir), settings))
    return stored(spark, settings.output, positions.REPORTS)


STREAM_DEDUP_POSITIONS_SQL = f"""
WITH {sql.TOPIC_PINGS_CTE} SELECT DISTINCT vehicle_id, make_timestamp(t) AS event_time, latitude, longitude FROM pings
"""


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest position and zones, bootstrapped from the archive and updated from the topic."""
    settings = StreamSettings(create_output_dir(spark, "live-map"))
    archive = read_input(spark, data_dir, "vehicle_positions")
    await_all(
        positions.start_live_map(
            spark,
            open_topic_dump(data_dir),
            load_zone_index(spark, data_dir),
            settings,
            archive,
        )
    )
    live_map = positions.get_live_map_table(spark, settings.output).read()
    return live_map.select(
        "vehicle_id",
        "event_time",
        "route_id",
        "latitude",
        "longitude",
        "zone_ids",
        "origin",
    )


STREAM_LATEST_POSITIONS_SQL = f"""
WITH everything AS (
    (WITH {sql.PINGS_CTE} SELECT *, 'archive' AS origin FROM pings)
    UNION ALL BY NAME (WITH {sql.TOPIC_PINGS_CTE} SELECT *, 'topic' AS origin FROM pings)),
winners AS (
    SELECT * FROM everything QUALIFY 1 = row_number() OVER (
        PARTITION BY vehicle_id ORDER BY t DESC, origin DESC, partition_no DESC, msg_offset DESC, seq DESC)),
newest AS (SELECT * REPLACE (vehicle_id AS seq) FROM winners),
{sql.tagged_points_cte("newest")}
SELECT vehicle_id, make_timestamp(t) AS event_time, route_id, latitude, longitude, zone_ids, origin FROM tagged
"""


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's pings, starting a new session after an inactivity gap."""
    settings = StreamSettings(create_output_dir(spark, "sessions"))
    await_all(silence.start_sessions(spark, open_topic_dump(data_dir), settings))
    return stored(spark, settings.output, silence.SESSIONS)


STREAM_VEHICLE_SESSIONS_SQL = f"""
WITH {sql.TOPIC_PINGS_CTE},
gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY vehicle_id ORDER BY t, seq) AS gap FROM pings),
spells AS (SELECT *, sum(if(gap <= 300000000, 0, 1)) OVER (PARTITION BY vehicle_id ORDER BY t, seq) AS spell FROM gaps)
SELECT vehicle_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t)) AS session_end, count(*) AS pings,
    {sql.ROUTE_IDS_AGG}
FROM spells GROUP BY vehicle_id, spell HAVING max(t) + 310000000 <= {_NEWEST}
"""


def stream_silent_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect buses that stop reporting inside a zone, for which geofencing would never emit an EXIT event."""
    settings = StreamSettings(create_output_dir(spark, "silences"))
    await_all(
        silence.start_silence_detection(
            spark, open_topic_dump(data_dir), load_zone_index(spark, data_dir), settings
        )
    )
    return stored(spark, settings.output, silence.SILENCES)


STREAM_SILENT_IN_ZONE_SQL = f"""
WITH {sql.TOPIC_PINGS_CTE},
followed AS (
    SELECT *, lead(t) OVER (PARTITION BY vehicle_id ORDER BY t, partition_no, msg_offset) AS next_t FROM pings),
{sql.zone_hits_cte("followed")}
SELECT vehicle_id, zone_id, make_timestamp(t) AS last_seen, route_id, latitude, longitude
FROM hits WHERE next_t - t > 300000000 OR (next_t IS NULL AND {_NEWEST} - t > 310000000)
"""


def stream_alert_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming overstay alerts to the EXIT events that resolve them."""
    settings = StreamSettings(create_output_dir(spark, "resolved-alerts"))
    events = stream_parquet(
        spark, get_input_path(data_dir, "event_history"), schemas.ZONE_EVENTS
    )
    await_all(results.start_alert_resolution(events, settings))
    return stored(spark, settings.output, results.RESOLVED_ALERTS)


STREAM_ALERT_RESOLUTION_SQL = f"""
WITH timed AS (
    SELECT *, epoch_us(event_time) AS t, {sql.period_start_sql("t", 1)} - dwell_seconds * 1000000 AS entry_t
    FROM event_history)
SELECT DISTINCT vehicle_id, zone_id, make_timestamp(entry_t) AS entry_time, make_timestamp(a.t) AS alert_time,
    make_timestamp(x.t) AS exit_time, {sql.seconds("a.t", "x.t")} AS open_seconds
FROM timed a JOIN timed x USING (vehicle_id, zone_id, entry_t)
WHERE a.event_type = 'ALERT' AND x.event_type = 'EXIT' AND x.t - a.t BETWEEN 0 AND 14400000000
"""


def stream_transition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate transitions into a daily origin-destination summary."""
    settings = StreamSettings(create_output_dir(spark, "daily-moves"))
    transitions = stream_parquet(
        spark, get_input_path(data_dir, "transition_history"), schemas.ZONE_TRANSITIONS
    )
    await_all(results.start_daily_moves(transitions, settings))
    return stored(spark, settings.output, results.DAILY_MOVES)


STREAM_TRANSITION_STATS_SQL = f"""
WITH {sql.TRANSITIONS_CTE}
SELECT transition_time::DATE AS service_day, from_zone_id, to_zone_id, count(*) AS cnt,
    sum(travel_time_seconds)::BIGINT AS total_seconds, avg(travel_time_seconds) AS avg_time,
    max(transition_time) AS last_time
FROM stored_moves GROUP BY 1, 2, 3
"""


def consumer_group_lag(
    spark: SparkSession,
    data_dir: str,
    density_starts: datetime = datetime(2025, 3, 13, 23, 30, tzinfo=UTC),
) -> DataFrame:
    """Replay the topic and count skipped, consumed and unread messages per consumer group and partition.

    Geofencing reads from the earliest offset, restarts when density first starts, and stops permanently an hour later.
    """
    settings = StreamSettings(create_output_dir(spark, "consumer-groups"))
    messages = open_topic_dump(data_dir).read(spark)
    topic = FolderTopic(f"{settings.output}/topic", live=True)
    topic.create(spark)
    geofence_group, density_group = (
        ConsumerGroup(spark, topic, settings, job) for job in LIVE_JOBS
    )
    cutoffs = (density_starts, density_starts + timedelta(hours=1))
    phase_col = sum((col("broker_time") >= cutoff).cast("int") for cutoff in cutoffs)
    for phase, active_groups in enumerate(
        ([geofence_group], [geofence_group, density_group], [density_group])
    ):
        for group in active_groups:
            group.join()
        messages.where(phase_col == phase).write.parquet(
            f"{topic.path}/delivery-{phase}"
        )
        await_all([group.start(lambda batch: None) for group in active_groups])
    return geofence_group.lag().union(density_group.lag())


CONSUMER_GROUP_LAG_SQL = """
WITH messages AS (
    SELECT DISTINCT partition_no, msg_offset, make_timestamp(epoch_us(broker_time)) AS t FROM position_messages),
fates AS (
    SELECT *, t + INTERVAL 600 SECOND < max(t) OVER () AS is_old,
        CASE WHEN job = 'density' AND t < TIMESTAMP '2025-03-13 23:30:00' THEN 'skipped'
             WHEN job = 'geofencing' AND t >= TIMESTAMP '2025-03-14 00:30:00' THEN 'unread' ELSE 'consumed' END AS fate
    FROM (SELECT *, unnest(['geofencing', 'density']) AS job FROM messages))
SELECT job, partition_no, count(*) FILTER (fate = 'skipped') AS skipped,
    count(*) FILTER (fate = 'consumed') AS consumed, count(*) FILTER (fate = 'unread') AS unread,
    max(msg_offset) FILTER (fate = 'consumed') AS last_offset, count(*) FILTER (fate = 'unread' AND is_old) AS overdue
FROM fates GROUP BY ALL
"""
