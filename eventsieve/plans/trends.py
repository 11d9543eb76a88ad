"""Five-minute trend queries over the event log: sparse, gap-filled, pivoted and chart formats."""

from pyspark.sql import DataFrame, SparkSession

from eventsieve.operators.dedup import distinct_events
from eventsieve.operators.timeline import find_most_active_user
from eventsieve.operators.trend import (
    build_chart_matrix,
    count_trend,
    fill_gaps,
    pivot_trend,
    build_user_chart,
)
from eventsieve.plans.inputs import read_distinct_events
from eventsieve.plans.shared_sql import WITH_BUSIEST_USER, WITH_TREND
from eventsieve.schema import MAIN_TYPES
from eventsieve.sources.tables import event_log


def trend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events per event type and non-empty five-minute bucket."""
    return count_trend(read_distinct_events(spark, data_dir))


TREND_COUNTS_SQL = f"{WITH_TREND} SELECT * FROM counts"


def trend_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend with gaps zero-filled between each event type's first and last bucket."""
    return fill_gaps(trend_counts(spark, data_dir))


TREND_GAP_FILLED_SQL = f"{WITH_TREND} SELECT * FROM filled"


def trend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the trend to one zero-filled column per main event type."""
    return pivot_trend(read_distinct_events(spark, data_dir), MAIN_TYPES)


TREND_PIVOT_SQL = f"""{WITH_TREND}
SELECT bucket_start,
       max(if(event_type = 'click', event_count, 0)) AS click,
       max(if(event_type = 'login', event_count, 0)) AS login,
       max(if(event_type = 'purchase', event_count, 0)) AS purchase,
       max(if(event_type = 'view', event_count, 0)) AS "view"
FROM filled WHERE event_type IN ('click', 'login', 'purchase', 'view') GROUP BY bucket_start"""


def user_trend(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return dense, long-format chart data for ``user_id``, defaulting to the user with the most events."""
    log = event_log(spark, data_dir)
    return build_user_chart(
        distinct_events(log), find_most_active_user(log) if user_id is None else user_id
    )


USER_TREND_SQL = f"""{WITH_BUSIEST_USER}, spans AS (
    SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 5 MINUTE)) AS bucket_start
    FROM own GROUP BY event_type
), grid AS (
    SELECT user_id, event_type, unnest((SELECT list(DISTINCT bucket_start) FROM spans)) AS bucket_start
    FROM (SELECT DISTINCT user_id, event_type FROM own)
)
SELECT user_id, bucket_start, event_type, count(event_time) AS event_count
FROM grid LEFT JOIN own USING (user_id, bucket_start, event_type) GROUP BY ALL"""


def trend_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense, long-format chart data for all users and event types (the unfiltered dashboard view)."""
    return build_chart_matrix(read_distinct_events(spark, data_dir))


TREND_CHART_SQL = f"""{WITH_TREND}, chart AS (
    SELECT event_type, unnest((SELECT list(DISTINCT bucket_start) FROM filled)) AS bucket_start
    FROM (SELECT DISTINCT event_type FROM counts)
)
SELECT bucket_start, event_type, coalesce(event_count, 0) AS event_count
FROM chart LEFT JOIN counts USING (bucket_start, event_type)"""
