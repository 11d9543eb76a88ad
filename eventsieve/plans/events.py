"""Queries for deduplicating, summarizing and browsing the typed event log."""

from pyspark.sql import DataFrame, SparkSession

from eventsieve.operators.dedup import (
    audit_duplicates,
    collapse_bursts,
    deduplicate_events,
)
from eventsieve.operators.sessions import summarize_users
from eventsieve.operators.timeline import (
    find_most_active_user,
    build_timeline,
    list_users,
)
from eventsieve.plans.inputs import read_distinct_events
from eventsieve.plans.shared_sql import WITH_BUSIEST_USER, WITH_EVENTS
from eventsieve.reports.arrivals import daily_lag_profile, find_out_of_order_events
from eventsieve.sources.tables import event_log


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events with non-null keys, keeping the first occurrence in input order."""
    return deduplicate_events(event_log(spark, data_dir), "received_at")


DEDUP_EVENTS_SQL = f"""{WITH_EVENTS}
SELECT user_id, event_time, event_type, event_index, received_at FROM complete
QUALIFY row_number() OVER (PARTITION BY user_id, event_time, event_type ORDER BY event_index) = 1"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last event time and distinct event count, ordered by ``user_id``."""
    return summarize_users(read_distinct_events(spark, data_dir)).orderBy("user_id")


SESSION_SUMMARY_SQL = f"""{WITH_EVENTS}
SELECT user_id, strftime(min(event_time), '%Y-%m-%dT%H:%M:%SZ') AS session_start,
       strftime(max(event_time), '%Y-%m-%dT%H:%M:%SZ') AS session_end, count(*) AS event_count
FROM events GROUP BY user_id ORDER BY user_id"""


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users that have events, numbered in ascending ``user_id`` order for pagination."""
    return list_users(event_log(spark, data_dir))


DISTINCT_USERS_SQL = f"""{WITH_EVENTS}
SELECT user_id, row_number() OVER (ORDER BY user_id) AS position FROM events GROUP BY user_id"""


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct events, numbered in chronological order for pagination."""
    return build_timeline(event_log(spark, data_dir))


EVENT_TIMELINE_SQL = f"""{WITH_EVENTS}
SELECT row_number() OVER (ORDER BY event_time, event_index) AS position, user_id, event_time, event_type, event_index
FROM events"""


def user_timeline(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return the timeline for ``user_id``, defaulting to the user with the most events."""
    events = event_log(spark, data_dir)
    return build_timeline(
        events, find_most_active_user(events) if user_id is None else user_id
    )


USER_TIMELINE_SQL = f"""{WITH_BUSIEST_USER}
SELECT row_number() OVER (ORDER BY event_time, event_index) AS position, user_id, event_time, event_type, event_index
FROM own"""


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate counts and the first and last arrival time for each duplicated event."""
    return audit_duplicates(event_log(spark, data_dir))


DUPLICATE_AUDIT_SQL = f"""{WITH_EVENTS}
SELECT user_id, event_time, event_type, min(event_index) AS kept_index, count(DISTINCT event_index) - 1 AS resent,
       count(*) - count(DISTINCT event_index) AS stored_again,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM complete GROUP BY user_id, event_time, event_type HAVING count(*) > 1"""


def collapse_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive events with the same user and type that are at most one second apart."""
    return collapse_bursts(read_distinct_events(spark, data_dir))


COLLAPSE_NEAR_DUPLICATES_SQL = f"""{WITH_EVENTS}, marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER series + INTERVAL 1 SECOND, true) AS opens
    FROM events WINDOW series AS (PARTITION BY user_id, event_type ORDER BY event_time)
), runs AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id, event_type ORDER BY event_time) AS run FROM marked
)
SELECT user_id, event_type, min(event_time) AS event_time, max(event_time) AS last_time, count(*) AS fired
FROM runs GROUP BY user_id, event_type, run"""


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily arrival lag percentiles, to help decide how long reports should wait for late data."""
    return daily_lag_profile(event_log(spark, data_dir))


ARRIVAL_LAG_PROFILE_SQL = f"""{WITH_EVENTS}, lags AS (
    SELECT arrival::DATE AS received_date, epoch_us(arrival) - epoch_us(event_time) AS micros FROM events
), days AS (
    SELECT received_date, count(*) AS n, list(micros ORDER BY micros) AS sorted,
           count(*) FILTER (micros > 3600000000) AS late_events, count(*) FILTER (micros < 0) AS future_events
    FROM lags GROUP BY received_date
)
SELECT received_date, n AS event_count, sorted[ceil(50 * n / 100)::BIGINT] AS p50_micros,
       sorted[ceil(95 * n / 100)::BIGINT] AS p95_micros, sorted[ceil(99 * n / 100)::BIGINT] AS p99_micros,
       sorted[n] AS max_micros, late_events, future_events
FROM days"""


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were ingested after a newer event from the same user."""
    return find_out_of_order_events(event_log(spark, data_dir))


OUT_OF_ORDER_EVENTS_SQL = f"""{WITH_EVENTS}, seen AS (
    SELECT event_index, user_id, event_time, event_type, max(event_time) OVER earlier AS newest_before FROM events
    WINDOW earlier AS (PARTITION BY user_id ORDER BY event_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, epoch_us(newest_before) - epoch_us(event_time) AS behind_micros FROM seen WHERE event_time < newest_before"""
