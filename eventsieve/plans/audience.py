"""Audience queries: user activity, retention, profiles, and duplicate data across users and uploads."""

from pyspark.sql import DataFrame, SparkSession

from eventsieve.operators.records import extract_upload_records
from eventsieve.operators.validation import validate_records, valid_events
from eventsieve.plans.inputs import read_distinct_events
from eventsieve.plans.shared_sql import WITH_EVENTS
from eventsieve.reports import audience, overlaps
from eventsieve.sources.tables import event_log, read_uploads


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 28-day active user counts, plus new users."""
    return audience.rolling_active_users(event_log(spark, data_dir))


ACTIVE_USERS_SQL = f"""{WITH_EVENTS}, calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date FROM events
), days AS (
    SELECT user_id, event_date AS active_on, min(event_date) OVER (PARTITION BY user_id) AS first_on
    FROM events GROUP BY user_id, event_date
)
SELECT event_date, count(DISTINCT user_id) FILTER (active_on = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on > event_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_on = event_date) AS new_users
FROM calendar LEFT JOIN days ON active_on BETWEEN event_date - 27 AND event_date GROUP BY event_date"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of users first seen in the same week."""
    return audience.weekly_retention(event_log(spark, data_dir))


RETENTION_COHORTS_SQL = f"""{WITH_EVENTS}, weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS monday FROM events
), members AS (
    SELECT user_id, min(monday) AS cohort_week FROM weeks GROUP BY user_id
), grid AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(monday) FROM weeks) - cohort_week) // 7)) AS week_offset
    FROM members
)
SELECT cohort_week, week_offset, count(*) AS cohort_size, count(monday) AS active_users,
       count(monday) / count(*) AS retention
FROM grid LEFT JOIN weeks ON weeks.user_id = grid.user_id AND monday = cohort_week + 7 * week_offset::INT
GROUP BY cohort_week, week_offset"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's event count, active days, longest streak, top event type and median event gap."""
    return audience.profile_users(read_distinct_events(spark, data_dir))


USER_PROFILES_SQL = f"""{WITH_EVENTS}, placed AS (
    SELECT *, (epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time))) AS gap,
           event_date - dense_rank() OVER (PARTITION BY user_id ORDER BY event_date)::INT AS streak,
           count(*) OVER (PARTITION BY user_id, event_type) AS type_count
    FROM events
), measured AS (
    SELECT *, count(DISTINCT event_date) OVER (PARTITION BY user_id, streak) AS streak_days FROM placed
)
SELECT user_id, count(*) AS event_count, count(DISTINCT event_date) AS active_days, max(streak_days) AS longest_streak,
       count(DISTINCT event_type) AS distinct_types, first(event_type ORDER BY type_count DESC, event_type) AS top_type,
       median(gap / 1e6) AS median_gap_seconds
FROM measured GROUP BY user_id"""


def mirrored_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users who have identical events for a whole day, which per-user deduplication cannot detect."""
    return overlaps.group_mirrored_users(read_distinct_events(spark, data_dir))


MIRRORED_USER_GROUPS_SQL = f"""{WITH_EVENTS}, days AS (
    SELECT user_id, event_date, list((event_time, event_type) ORDER BY event_time, event_type) AS content
    FROM events GROUP BY user_id, event_date HAVING count(*) >= 5
), links AS (
    SELECT a.user_id, b.user_id AS other, a.event_date
    FROM days a JOIN days b USING (content) WHERE a.user_id != b.user_id
), reachable (user_id, other) AS (
    SELECT user_id, other FROM links
    UNION
    SELECT reachable.user_id, links.other FROM reachable JOIN links ON links.user_id = reachable.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(DISTINCT event_date) FROM links WHERE links.user_id = reachable.user_id) AS mirrored_days
FROM reachable GROUP BY user_id"""


def overlapping_upload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploads that share events, such as rolling exports, and must be deduplicated together."""
    uploads = read_uploads(spark, data_dir)
    return overlaps.group_overlapping_uploads(
        uploads,
        valid_events(validate_records(extract_upload_records(uploads)), "upload_id"),
    )
