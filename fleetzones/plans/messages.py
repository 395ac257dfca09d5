"""Queries that clean, publish and parse position records and messages, and report on topic health."""

from pyspark.sql import DataFrame, SparkSession

from fleetzones import schemas
from fleetzones.analytics import health
from fleetzones.functions.times import day_key, utc_text
from fleetzones.jobs.archives import quarantine_rejects, republish_positions
from fleetzones.operators import result_messages
from fleetzones.operators.pings import vehicle_clock_seconds
from fleetzones.plans import sql_parts as sql
from fleetzones.plans.common import (
    history,
    create_output_dir,
    pings,
    stored,
    open_topic_dump,
)
from fleetzones.sources.inputs import read_input
from fleetzones.sources.topic import FolderTopic
from fleetzones.streaming.positions import ARCHIVE, start_archive
from fleetzones.streaming.runner import StreamSettings, await_all


def normalize_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw position records into pings with default ids, an event time and a day key."""
    return pings(spark, data_dir).select(
        "seq",
        "vehicle_id",
        "route_id",
        "latitude",
        "longitude",
        "event_time",
        vehicle_clock_seconds().isNull().alias("used_fallback"),
        utc_text("event_time").alias("time_text"),
        day_key("event_time").alias("day_key"),
    )


NORMALIZE_POSITIONS_SQL = f"""
WITH {sql.PINGS_CTE}
SELECT seq, vehicle_id, route_id, latitude, longitude, make_timestamp(t) AS event_time,
    (timestamp_s BETWEEN 1 AND 4294967295) IS NOT TRUE AS used_fallback,
    strftime(event_time, '%Y-%m-%d %H:%M:%S.%g') AS time_text, strftime(event_time, '%Y%m%d')::INT AS day_key
FROM pings
"""


def position_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a topic as keyed JSON messages, and read them back."""
    topic = FolderTopic(create_output_dir(spark, "topic"))
    republish_positions(
        read_input(spark, data_dir, "vehicle_positions"), topic, load_id="archive"
    )
    return topic.read(spark).selectExpr(
        "msg_offset AS seq",
        "topic",
        "partition_no",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
    )


def parse_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic by streaming its JSON messages into a typed, day-partitioned table."""
    settings = StreamSettings(create_output_dir(spark, "archive"))
    await_all(start_archive(spark, open_topic_dump(data_dir), settings))
    metadata_cols = ("partition_no", "msg_offset", "msg_key", "broker_time")
    return stored(spark, settings.output, ARCHIVE).select(
        *metadata_cols, *schemas.POSITION_FIELDS.names
    )


PARSE_POSITIONS_SQL = f"""
WITH {sql.PARSED_MESSAGES_CTE}
SELECT * EXCLUDE (n_bytes, reason)
    REPLACE (decode(msg_key) AS msg_key, make_timestamp(epoch_us(broker_time)) AS broker_time)
FROM parsed WHERE reason IS NULL
"""


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be parsed, and return them with the rejection reason."""
    table = quarantine_rejects(
        open_topic_dump(data_dir).read(spark),
        create_output_dir(spark, "rejects"),
        load_id="dump",
    )
    return table.read().selectExpr(
        "partition_no",
        "msg_offset",
        "broker_time",
        "reason",
        "bigint(length(msg_value)) AS n_bytes",
    )


MESSAGE_REJECTS_SQL = f"""
WITH {sql.PARSED_MESSAGES_CTE}
SELECT partition_no, msg_offset, make_timestamp(epoch_us(broker_time)) AS broker_time, reason, n_bytes
FROM parsed WHERE reason IS NOT NULL
"""


def encode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize stored events, transitions and density rows as JSON messages for downstream consumers."""
    return result_messages.encode_results(history(spark, data_dir))


def position_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics per vehicle."""
    return health.position_quality(read_input(spark, data_dir, "vehicle_positions"))


POSITION_QUALITY_SQL = f"""
WITH records AS (
    SELECT * REPLACE (coalesce(nullif(vehicle_id, ''), 'unknown') AS vehicle_id),
        (timestamp_s BETWEEN 1 AND 4294967295) IS TRUE AS has_clock
    FROM vehicle_positions),
compared AS (
    SELECT *, lag(timestamp_s) OVER clocks AS last_clock, max(timestamp_s) OVER clocks AS newest_clock
    FROM records WINDOW clocks AS (PARTITION BY vehicle_id, has_clock ORDER BY seq))
SELECT vehicle_id, make_timestamp(epoch_us(broker_time))::DATE AS arrival_day, count(*) AS records,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS no_coordinates,
    count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL AND NOT ({sql.IS_VALID_FIX})) AS bad_coordinates,
    count(*) FILTER (coalesce(route_id, '') = '') AS no_route, count(*) FILTER (NOT has_clock) AS bad_time,
    count(*) FILTER (has_clock AND timestamp_s = last_clock) AS repeats,
    count(*) FILTER (has_clock AND timestamp_s < newest_clock) AS out_of_order
FROM compared GROUP BY 1, 2
"""


def vehicle_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vehicle's clock skew from the broker; a fast clock advances the global watermark too early."""
    return health.clock_offsets(read_input(spark, data_dir, "vehicle_positions"))


VEHICLE_CLOCK_OFFSETS_SQL = f"""
WITH offsets AS (
    SELECT coalesce(nullif(vehicle_id, ''), 'unknown') AS vehicle_id,
        {sql.seconds("epoch_us(broker_time)", "timestamp_s * 1000000")} AS ahead
    FROM vehicle_positions WHERE timestamp_s BETWEEN 1 AND 4294967295)
SELECT vehicle_id, count(*) AS records, quantile_disc(ahead, 0.05) AS p5_ahead_seconds,
    quantile_disc(ahead, 0.5) AS median_ahead_seconds, max(ahead) AS max_ahead_seconds,
    count(*) FILTER (ahead > 0) AS from_the_future
FROM offsets GROUP BY ALL
"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and key skew per topic partition over time, for choosing partition counts."""
    return health.partition_load(open_topic_dump(data_dir).read(spark))


TOPIC_PARTITION_LOAD_SQL = f"""
WITH sent AS (
    SELECT partition_no, make_timestamp({sql.window_end("epoch_us(broker_time)")}) AS window_end, msg_offset, msg_key,
        coalesce(octet_length(msg_value), 0) AS size, count(*) AS deliveries
    FROM position_messages GROUP BY ALL),
keyed AS (SELECT *, count(msg_key) OVER (PARTITION BY partition_no, window_end, msg_key) AS of_key FROM sent)
SELECT partition_no, window_end, count(*) AS messages, sum(deliveries - 1)::BIGINT AS redeliveries,
    sum(size)::BIGINT AS value_bytes, count(DISTINCT msg_key) AS distinct_keys,
    decode(first(msg_key ORDER BY of_key DESC, msg_key)) AS top_key, max(of_key) AS top_key_messages
FROM keyed GROUP BY 1, 2
"""


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: vehicle, route, trip and stop ids frequent enough to overload per-key state."""
    return health.hot_keys(read_input(spark, data_dir, "vehicle_positions"))
