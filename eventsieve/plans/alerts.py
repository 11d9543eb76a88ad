"""Queries that detect anomalous event types, users and time buckets in the event log."""

from pyspark.sql import DataFrame, SparkSession

from eventsieve.plans.inputs import read_distinct_events
from eventsieve.plans.shared_sql import WITH_EVENTS, WITH_TREND
from eventsieve.plans.trends import trend_counts
from eventsieve.reports import alerts
from eventsieve.sources.tables import allowed_event_types


def unknown_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event types that are not on the allowlist, with their counts."""
    return alerts.find_unknown_types(
        read_distinct_events(spark, data_dir), allowed_event_types(spark, data_dir)
    )


UNKNOWN_EVENT_TYPES_SQL = f"""{WITH_EVENTS}
SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS users, min(event_time) AS first_seen,
       max(event_time) AS last_seen, count(*) / (SELECT count(*) FROM events) AS share
FROM events ANTI JOIN allowed_event_types USING (event_type) GROUP BY event_type"""


def event_type_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unknown event types that are likely misspellings of allowed types."""
    events = read_distinct_events(spark, data_dir)
    return alerts.suggest_type_corrections(events, allowed_event_types(spark, data_dir))


EVENT_TYPE_CORRECTIONS_SQL = rf"""{WITH_EVENTS}, types AS (
    SELECT event_type, count(*) AS event_count FROM events ANTI JOIN allowed_event_types USING (event_type) GROUP BY 1
    UNION ALL
    SELECT event_type, NULL FROM allowed_event_types
), spelled AS (
    SELECT *, lower(regexp_replace(event_type, '[^\pL\pN]', '', 'g')) AS word FROM types WHERE word != ''
)
SELECT seen.event_type, allowed.event_type AS meant, seen.word != allowed.word AS is_typo, seen.event_count
FROM spelled seen JOIN spelled allowed ON damerau_levenshtein(
    -- The distance counts bytes, so each letter is first replaced by a one-byte number.
    array_to_string([chr(instr(allowed.word, letter)::INT + 1) FOR letter IN string_split(seen.word, '')], ''),
    array_to_string([chr(instr(allowed.word, letter)::INT + 1) FOR letter IN string_split(allowed.word, '')], '')
) <= 1
WHERE seen.event_count IS NOT NULL AND allowed.event_count IS NULL
QUALIFY row_number() OVER (PARTITION BY seen.event_type ORDER BY is_typo, meant) = 1"""


def user_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a user's event count is far above their daily median."""
    return alerts.detect_daily_spikes(read_distinct_events(spark, data_dir))


USER_ACTIVITY_SPIKES_SQL = f"""{WITH_EVENTS}, days AS (
    SELECT user_id, event_date, count(*) AS event_count, median(count(*)) OVER (PARTITION BY user_id) AS median_count
    FROM events GROUP BY user_id, event_date
)
SELECT *, median(abs(event_count - median_count)) OVER (PARTITION BY user_id) AS mad FROM days
QUALIFY event_count >= 20 AND event_count > median_count + 5 * greatest(mad, 1)"""


def user_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's peak 60-second window and flag event rates too high for a human."""
    return alerts.compute_peak_rates(read_distinct_events(spark, data_dir))


USER_PEAK_RATES_SQL = f"""{WITH_EVENTS}, windows AS (
    SELECT user_id, count(*) OVER ahead AS peak_events, event_time AS peak_start FROM events
    WINDOW ahead AS (
        PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    )
)
SELECT *, peak_events > 30 AS too_fast FROM windows
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY peak_events DESC, peak_start) = 1"""


def trend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute buckets in which an event type spikes above its trailing 24-hour baseline."""
    return alerts.detect_trend_spikes(trend_counts(spark, data_dir))


TREND_ANOMALIES_SQL = f"""{WITH_TREND}
SELECT *, avg(event_count) OVER baseline AS baseline_mean, stddev_pop(event_count) OVER baseline AS baseline_stddev
FROM filled
WINDOW baseline AS (PARTITION BY event_type ORDER BY bucket_start ROWS BETWEEN 288 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 288 AND event_count >= 5 AND event_count > baseline_mean + 4 * baseline_stddev"""


def extreme_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with outlier event counts, removing them iteratively so the largest do not mask others."""
    return alerts.detect_outlier_users(read_distinct_events(spark, data_dir))


EXTREME_USERS_SQL = f"""{WITH_EVENTS}, users AS (
    SELECT user_id, count(*) AS event_count FROM events GROUP BY user_id
), limits (round_no, ceiling, threshold) AS (
    SELECT 1::BIGINT, 'infinity'::DOUBLE, avg(event_count) + 4 * stddev_pop(event_count) FROM users
    UNION ALL
    SELECT round_no + 1, threshold,
           (SELECT avg(event_count) + 4 * stddev_pop(event_count) FROM users WHERE event_count <= threshold)
    FROM limits WHERE EXISTS (FROM users WHERE event_count > threshold AND event_count <= ceiling)
)
SELECT user_id, event_count, round_no, threshold
FROM users JOIN limits ON event_count > threshold AND event_count <= ceiling"""
