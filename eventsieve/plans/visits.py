"""Visit and user journey queries over the event log, sessionized on inactivity gaps of over 30 minutes."""

from pyspark.sql import DataFrame, SparkSession

from eventsieve.operators.dedup import deduplicate_events
from eventsieve.operators.visits import sessionize, sessionize_with_entry_and_exit
from eventsieve.plans.inputs import read_distinct_events
from eventsieve.plans.shared_sql import WITH_EVENTS, WITH_VISITS
from eventsieve.reports import journeys, visit_metrics
from eventsieve.reports.reach import compute_reach_probabilities
from eventsieve.reports.sequences import frequent_sequences
from eventsieve.sources.tables import event_log


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's start and end time, event count, and entry and exit event type."""
    return sessionize_with_entry_and_exit(
        deduplicate_events(event_log(spark, data_dir))
    )


INACTIVITY_SESSIONS_SQL = f"{WITH_VISITS} SELECT * FROM visits"


def daily_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily visit counts, distinct users, visit duration and bounce rate."""
    return visit_metrics.daily_metrics(
        sessionize(read_distinct_events(spark, data_dir))
    )


DAILY_SESSION_METRICS_SQL = f"""{WITH_VISITS}
SELECT session_start::DATE AS session_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
       sum(event_count)::BIGINT AS event_count, avg((event_count = 1)::INT) AS bounce_rate,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS mean_seconds,
       median((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS median_seconds
FROM visits GROUP BY 1"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active visits and peak concurrency for each five-minute bucket."""
    return visit_metrics.compute_concurrency(
        sessionize(read_distinct_events(spark, data_dir))
    )


CONCURRENT_SESSIONS_SQL = f"""{WITH_VISITS}, buckets AS (
    SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 5 MINUTE)) AS bucket_start FROM events
), moments AS (
    SELECT bucket_start AS moment FROM buckets UNION SELECT session_start FROM visits
), levels AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, moment) AS bucket_start, count(*) AS level
    FROM moments JOIN visits ON moment BETWEEN session_start AND session_end GROUP BY moment
), touching AS (
    SELECT bucket_start, count(*) FILTER (session_start >= bucket_start) AS started, count(*) AS open_sessions
    FROM buckets JOIN visits ON session_start < bucket_start + INTERVAL 5 MINUTE AND session_end >= bucket_start
    GROUP BY bucket_start
)
SELECT bucket_start, coalesce(max(started), 0) AS started, coalesce(max(open_sessions), 0) AS open_sessions,
       coalesce(max(level), 0) AS peak_sessions
FROM buckets LEFT JOIN touching USING (bucket_start) LEFT JOIN levels USING (bucket_start) GROUP BY bucket_start"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visits reaching each step of the ordered view, click, purchase funnel."""
    return journeys.daily_funnel(event_log(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""{WITH_VISITS}, views AS (
    SELECT *, min(event_time) FILTER (event_type = 'view') OVER (PARTITION BY user_id, session_no) AS viewed_at
    FROM visit_events
), clicks AS (
    SELECT *, min(event_time) FILTER (event_type = 'click' AND event_time > viewed_at)
              OVER (PARTITION BY user_id, session_no) AS clicked_at
    FROM views
), steps AS (
    SELECT min(event_date) AS session_date, min(viewed_at) AS viewed_at, min(clicked_at) AS clicked_at,
           min(event_time) FILTER (event_type = 'purchase' AND event_time > clicked_at) AS purchased_at
    FROM clicks GROUP BY user_id, session_no
)
SELECT session_date, count(*) AS sessions, count(viewed_at) AS viewed, count(clicked_at) AS clicked,
       count(purchased_at) AS purchased, count(purchased_at) / nullif(count(viewed_at), 0) AS conversion
FROM steps GROUP BY session_date"""


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean time gap of event type transitions within visits."""
    return journeys.count_transitions(deduplicate_events(event_log(spark, data_dir)))


EVENT_TRANSITIONS_SQL = f"""{WITH_VISITS}, steps AS (
    SELECT event_type AS from_type, lead(event_type) OVER visit AS to_type,
           (epoch_us(lead(event_time) OVER visit) - epoch_us(event_time)) / 1e6 AS gap
    FROM visit_events WINDOW visit AS (PARTITION BY user_id, session_no ORDER BY event_time, event_index)
)
SELECT from_type, to_type, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share,
       avg(gap) AS mean_gap_seconds
FROM steps GROUP BY from_type, to_type"""


def purchase_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visit reaches a purchase from each event type."""
    return compute_reach_probabilities(event_transitions(spark, data_dir))


def purchase_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the same user's latest click in the 24 hours before it."""
    return journeys.last_click_attribution(read_distinct_events(spark, data_dir))


PURCHASE_LAST_CLICK_SQL = f"""{WITH_EVENTS}, purchases AS (
    SELECT user_id, event_time AS purchase_time FROM events WHERE event_type = 'purchase'
), clicks AS (
    SELECT user_id AS clicker, event_time FROM events WHERE event_type = 'click'
)
SELECT user_id, purchase_time, max(event_time) AS click_time,
       epoch_us(purchase_time) - epoch_us(max(event_time)) AS delay_micros, count(event_time) AS clicks_before
FROM purchases LEFT JOIN clicks
  ON clicker = user_id AND event_time < purchase_time AND event_time >= purchase_time - INTERVAL 24 HOUR
GROUP BY user_id, purchase_time"""


def frequent_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequential patterns of two to four event types that occur in at least 2% of visits."""
    return frequent_sequences(event_log(spark, data_dir))


FREQUENT_EVENT_SEQUENCES_SQL = f"""{WITH_VISITS}, found (user_id, session_no, steps, done_at) AS (
    SELECT user_id, session_no, [event_type], min(event_time) FROM visit_events GROUP BY user_id, session_no, event_type
    UNION ALL
    SELECT user_id, session_no, list_append(steps, event_type), min(event_time)
    FROM found JOIN visit_events USING (user_id, session_no) WHERE event_time > done_at AND len(steps) < 4
    GROUP BY user_id, session_no, steps, event_type
)
SELECT steps[1] AS step_1, steps[2] AS step_2, steps[3] AS step_3, steps[4] AS step_4, count(*) AS sessions,
       count(*) / (SELECT count(*) FROM visits) AS support
FROM found WHERE len(steps) >= 2 GROUP BY steps HAVING count(*) * 50 >= (SELECT count(*) FROM visits)"""
