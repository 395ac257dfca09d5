"""Shared common table expressions (CTEs) for the DuckDB reference queries.

They favour readability over scalability. Timestamps are epoch microseconds, in a column named `t`.
"""

IS_VALID_FIX = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)"
IS_VALID_CIRCLE = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND radius_m > 0 AND isfinite(radius_m)"

STOPS_CTE = f"stops AS (SELECT * FROM stop_zones WHERE {IS_VALID_CIRCLE})"

EVENTS_CTE = """stored_events AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time,
                      make_timestamp(epoch_us(processing_time)) AS processing_time)
    FROM event_history)"""

TRANSITIONS_CTE = """stored_moves AS (
    SELECT * REPLACE (make_timestamp(epoch_us(transition_time)) AS transition_time) FROM transition_history)"""

MOVES_CTE = f"{TRANSITIONS_CTE}, moves AS (SELECT DISTINCT * FROM stored_moves)"

DENSITY_CTE = """stored_density AS (
    SELECT * REPLACE (make_timestamp(epoch_us(window_end)) AS window_end) FROM density_history)"""

COUNTS_CTE = f"""{DENSITY_CTE},
counts AS (SELECT zone_id, window_end, max(vehicle_count) AS vehicle_count FROM stored_density GROUP BY ALL)"""

_NUMERIC_JSON_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

PARSED_MESSAGES_CTE = f"""texts AS (
    SELECT DISTINCT partition_no, msg_offset, msg_key, msg_value, broker_time, try(decode(msg_value)) AS body
    FROM position_messages),
objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc FROM texts),
parsed AS (
    SELECT partition_no, msg_offset, msg_key, broker_time, octet_length(msg_value) AS n_bytes,
        CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
             WHEN doc IS NULL THEN 'malformed'
             WHEN nullif(json_type(doc, '$.latitude'), 'NULL') NOT IN {_NUMERIC_JSON_TYPES}
               OR nullif(json_type(doc, '$.longitude'), 'NULL') NOT IN {_NUMERIC_JSON_TYPES} THEN 'bad_coordinate' END AS reason,
        doc ->> 'entity_id' AS entity_id, doc ->> 'trip_id' AS trip_id,
        doc ->> 'route_id' AS route_id, doc ->> 'vehicle_id' AS vehicle_id,
        try_cast(doc ->> 'latitude' AS DOUBLE) AS latitude, try_cast(doc ->> 'longitude' AS DOUBLE) AS longitude,
        try_cast(doc ->> 'bearing' AS DOUBLE) AS bearing, try_cast(doc ->> 'current_status' AS INT) AS current_status,
        CASE WHEN json_type(doc, '$.timestamp') = 'DOUBLE'
             THEN try_cast(trunc((doc ->> 'timestamp')::DOUBLE) AS BIGINT)
             WHEN json_type(doc, '$.timestamp') IN {_NUMERIC_JSON_TYPES} OR regexp_full_match(doc ->> 'timestamp', '[0-9]+')
             THEN try_cast(doc ->> 'timestamp' AS BIGINT) END AS timestamp_s,
        doc ->> 'stop_id' AS stop_id, doc ->> 'ingested_at' AS ingested_at
    FROM objects)"""


def _pings(source_table: str) -> str:
    return f"""pings AS (
    SELECT * REPLACE (coalesce(nullif(vehicle_id, ''), 'unknown') AS vehicle_id, coalesce(route_id, '') AS route_id),
        CASE WHEN timestamp_s BETWEEN 1 AND 4294967295 THEN timestamp_s * 1000000 ELSE epoch_us(broker_time) END AS t
    FROM {source_table} WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""


PINGS_CTE = _pings("vehicle_positions")

FIXES_CTE = f"{PINGS_CTE}, fixes AS (SELECT * FROM pings WHERE {IS_VALID_FIX})"

# Pings parsed from the topic, numbered in arrival order by `seq`.
TOPIC_PINGS_CTE = f"""{PARSED_MESSAGES_CTE},
arrivals AS (
    SELECT *, row_number() OVER (ORDER BY broker_time, partition_no, msg_offset) AS seq
    FROM parsed WHERE reason IS NULL),
{_pings("arrivals")}"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(2 * 6371000 * asin(sqrt(least(1, abs(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))))"""


DISTANCE_TO_CENTRE = haversine_sql("latitude", "longitude", "lat", "lon")


def seconds(start: str, end: str) -> str:
    return f"floor(({end} - {start}) / 1e6)::BIGINT"


def period_start_sql(time_expr: str, length_seconds: int) -> str:
    return f"(floor({time_expr} / {length_seconds}e6)::BIGINT * {length_seconds}000000)"


def window_end(time_expr: str) -> str:
    return f"({period_start_sql(time_expr, 300)} + 300000000)"


def zone_hits_cte(points_table: str, zones: str = "zones") -> str:
    """Build the `hits` CTE, with one row per point and containing zone.

    The latitude range predicate is only a performance prefilter and does not affect the result.
    """
    return f"""hits AS (
    SELECT p.* EXCLUDE (parallel), z.zone_id, coalesce(z.zone_name, z.zone_id) AS zone_name, {DISTANCE_TO_CENTRE} AS distance_m
    FROM (SELECT *, degrees(asin(sin(radians(latitude)))) AS parallel FROM {points_table}) p JOIN {zones} z
      ON parallel BETWEEN lat - (radius_m + 1) / 111000 AND lat + (radius_m + 1) / 111000
     AND {DISTANCE_TO_CENTRE} <= radius_m)"""


def tagged_points_cte(points_table: str) -> str:
    """Build the `tagged` CTE, which adds a sorted `zone_ids` array to each row of `points_table`."""
    return f"""{zone_hits_cte(points_table)},
tagged AS (
    SELECT p.*, coalesce(zone_ids, []) AS zone_ids
    FROM {points_table} p
    LEFT JOIN (SELECT seq, list(zone_id ORDER BY zone_id) AS zone_ids FROM hits GROUP BY seq) USING (seq))"""


def track_steps_cte(partition_key: str) -> str:
    """Build the `steps` CTE, which pairs each tagged fix with the previous fix for the same `partition_key`."""
    step_distance = haversine_sql(
        "lag(latitude) OVER track", "lag(longitude) OVER track", "latitude", "longitude"
    )
    return f"""{FIXES_CTE}, {tagged_points_cte("fixes")},
steps AS (
    SELECT *, lag(seq) OVER track AS previous_seq, lag(zone_ids) OVER track AS zones_before,
        (t - lag(t) OVER track) / 1e6 AS duration, if(lag(t) OVER track IS NULL, NULL, {step_distance}) AS metres
    FROM tagged WHERE {partition_key} <> '' WINDOW track AS (PARTITION BY {partition_key} ORDER BY t, seq))"""


def visits_cte(
    points_table: str = "pings", order: str = "t, seq", zones: str = "zones"
) -> str:
    """Build the `numbered` and `visits` CTEs.

    `numbered` gives each ping a per-vehicle row number `n`. Each visit spans the rows `first_n` to `last_n`.
    """
    return f"""numbered AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY {order}) AS n FROM {points_table}),
{zone_hits_cte("numbered", zones)},
runs AS (
    SELECT vehicle_id, zone_id, zone_name, min(n) AS first_n, max(n) AS last_n, count(*) AS pings,
        arg_min(seq, n) AS entry_seq, arg_min(t, n) AS entry_t, arg_min(route_id, n) AS route_id,
        arg_max(t, n) AS last_t, bool_or(stop_id IS NOT DISTINCT FROM zone_id) AS announced
    FROM (SELECT *, n - row_number() OVER (PARTITION BY vehicle_id, zone_id ORDER BY n) AS run FROM hits)
    GROUP BY vehicle_id, zone_id, zone_name, run),
visits AS (
    SELECT r.*, x.t AS exit_t, {seconds("entry_t", "x.t")} AS dwell_seconds
    FROM runs r LEFT JOIN numbered x ON x.vehicle_id = r.vehicle_id AND x.n = last_n + 1)"""


# Derives `signals` (one row per event), `crossings` (each ENTER or EXIT paired with the previous one)
# and `transitions` from `visits`. Requires WITH RECURSIVE.
SIGNALS_CTE = f"""members AS MATERIALIZED (
    SELECT p.*, zone_id, zone_name, entry_seq, entry_t, first_n, last_n
    FROM (SELECT *, unnest(generate_series(first_n, last_n + 1)) AS n FROM visits)
    JOIN numbered p USING (vehicle_id, n)),
dwells(entry_seq, zone_id, n, t) AS (
    SELECT entry_seq, zone_id, min(n), arg_min(t, n) FROM members
    WHERE n <= last_n AND t - entry_t >= 120000000 GROUP BY entry_seq, zone_id
    UNION ALL
    SELECT m.entry_seq, m.zone_id, min(m.n), arg_min(m.t, m.n) FROM dwells d JOIN members m USING (entry_seq, zone_id)
    WHERE m.n > d.n AND m.n <= last_n AND m.t - d.t >= 60000000 GROUP BY m.entry_seq, m.zone_id),
signals AS (
    SELECT *, if(event_type = 'ENTER', NULL, {seconds("entry_t", "t")}) AS dwell_seconds FROM (
        SELECT *, 'ENTER' AS event_type FROM members WHERE n = first_n
        UNION ALL SELECT *, 'EXIT' FROM members WHERE n > last_n
        UNION ALL SELECT *, 'DWELL' FROM members SEMI JOIN dwells USING (entry_seq, zone_id, n)
        UNION ALL SELECT *, 'ALERT' FROM members WHERE t - entry_t >= 180000000
            QUALIFY n = min(n) OVER (PARTITION BY entry_seq, zone_id))),
crossings AS (
    SELECT *, lag(event_type) OVER path AS type_before, lag(zone_id) OVER path AS from_zone_id,
        lag(zone_name) OVER path AS from_zone_name, {seconds("lag(t) OVER path", "t")} AS travel_time_seconds,
        lead(n) OVER path IS NULL AS is_last
    FROM signals WHERE event_type IN ('ENTER', 'EXIT')
    WINDOW path AS (PARTITION BY vehicle_id ORDER BY n, event_type, zone_id)),
transitions AS (
    SELECT * FROM crossings WHERE event_type = 'ENTER' AND type_before = 'EXIT' AND from_zone_id <> zone_id)"""

ROUTE_IDS_AGG = "coalesce(list_sort(list(DISTINCT route_id) FILTER (route_id <> '')), []) AS route_ids"

# Recomputes the rows of the density table from `hits`.
RECOUNT_CTE = f"""recount AS (
    SELECT make_timestamp({window_end("t")}) AS window_end, zone_id, zone_name,
        count(DISTINCT vehicle_id) AS vehicle_count, {ROUTE_IDS_AGG}
    FROM hits GROUP BY 1, 2, 3)"""

# Union of all result tables, projected to a common schema.
RESULTS_CTE = f"""{EVENTS_CTE}, {TRANSITIONS_CTE}, {DENSITY_CTE},
results AS (
    SELECT *, strftime(moment, '%Y%m%d')::INT AS day_key FROM (
        SELECT 'zone_events' AS table_name, event_time AS moment, zone_id, zone_name, dwell_seconds AS measure,
            (route_id <> '')::INT AS routes, event_type IN ('ENTER', 'EXIT', 'DWELL', 'ALERT') AS is_known
        FROM stored_events
        UNION ALL SELECT 'zone_transitions', transition_time, from_zone_id, from_zone_name, travel_time_seconds,
            (route_id <> '')::INT, true FROM stored_moves
        UNION ALL SELECT 'zone_density', window_end, zone_id, zone_name, vehicle_count, len(route_ids), true
        FROM stored_density))"""
