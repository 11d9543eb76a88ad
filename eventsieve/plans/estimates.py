"""Approximate queries over the event log, using bounded-size sketches."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from eventsieve.functions.clock import timestamp_literal
from eventsieve.jobs import summaries
from eventsieve.operators.visits import sessionize
from eventsieve.plans.inputs import read_distinct_events
from eventsieve.reports.sketches import estimate_heavy_users, estimate_users
from eventsieve.reports.visit_metrics import approximate_lengths
from eventsieve.sources.scratch import new_workspace
from eventsieve.sources.store import Store
from eventsieve.sources.tables import event_log

NEW_LOAD_FROM = datetime(2025, 3, 31, tzinfo=UTC)


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day and event type, with totals."""
    return estimate_users(event_log(spark, data_dir))


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each day's users, and estimate 7-day and 28-day users from the sketches alone."""
    store = Store(spark, new_workspace(spark, "daily-users"))
    summaries.add_daily_users(store, event_log(spark, data_dir))
    return summaries.rolling_users(store)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of visit duration in seconds and of events per visit."""
    return approximate_lengths(sessionize(read_distinct_events(spark, data_dir)))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heavy hitters (users with at least 1% of a day's traffic) without a per-user count."""
    return estimate_heavy_users(event_log(spark, data_dir))


def approx_duplicate_screen(
    spark: SparkSession, data_dir: str, load_from: datetime = NEW_LOAD_FROM
) -> DataFrame:
    """Flag possible duplicates received at or after ``load_from``, using a stored Bloom filter of earlier events."""
    events = event_log(spark, data_dir)
    store = Store(spark, new_workspace(spark, "seen-events"))
    summaries.rebuild_bloom_filter(
        store, events.filter(f"received_at < {timestamp_literal(load_from)}")
    )
    return summaries.flag_possible_duplicates(
        store, events.filter(f"received_at >= {timestamp_literal(load_from)}")
    )
