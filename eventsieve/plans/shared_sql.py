"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

# Defines log (all rows, with naive UTC timestamps), complete (non-null keys) and events (deduplicated).
WITH_EVENTS = """
WITH RECURSIVE log AS (
    SELECT event_index, user_id, make_timestamp(epoch_us(event_time)) AS event_time, event_type,
           make_timestamp(epoch_us(received_at)) AS received_at
    FROM event_log
), complete AS (
    SELECT * FROM log WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL
), events AS (
    SELECT user_id, event_time, event_type, min(event_index) AS event_index, min(received_at) AS arrival,
           event_time::DATE AS event_date, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket_start
    FROM complete GROUP BY user_id, event_time, event_type
)"""

# Adds own (the most active user's events).
WITH_BUSIEST_USER = f"""{WITH_EVENTS}, own AS (
    SELECT * FROM events
    WHERE user_id = (SELECT user_id FROM events GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
)"""

# Adds counts (per bucket and type) and filled (zero-filled within each type's span).
WITH_TREND = f"""{WITH_EVENTS}, counts AS (
    SELECT bucket_start, event_type, count(*) AS event_count FROM events GROUP BY ALL
), grid AS (
    SELECT event_type, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 5 MINUTE)) AS bucket_start
    FROM counts GROUP BY event_type
), filled AS (
    SELECT bucket_start, event_type, coalesce(event_count, 0) AS event_count
    FROM grid LEFT JOIN counts USING (bucket_start, event_type)
)"""

# Adds visit_events (events with their session_no) and visits.
WITH_VISITS = f"""{WITH_EVENTS}, marked AS (
    SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER history) > 1800000000, true) AS opens
    FROM events WINDOW history AS (PARTITION BY user_id ORDER BY event_time, event_index)
), visit_events AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time, event_index)::BIGINT AS session_no
    FROM marked
), visits AS (
    SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
           count(*) AS event_count, first(event_type ORDER BY event_time, event_index) AS entry_type,
           last(event_type ORDER BY event_time, event_index) AS exit_type
    FROM visit_events GROUP BY user_id, session_no
)"""
