"""Data quality monitoring queries for the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from eventsieve.operators.records import line_records, extract_upload_records
from eventsieve.operators.validation import validate_records, valid_events
from eventsieve.plans.inputs import read_validated_lines
from eventsieve.reports import feed_quality
from eventsieve.sources import tables


def skip_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly rate of skipped records and flag hours above 10%."""
    return feed_quality.hourly_skip_rates(read_validated_lines(spark, data_dir))


def top_timestamp_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent raw values for each timestamp failure reason."""
    return feed_quality.top_time_failures(read_validated_lines(spark, data_dir))


def time_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each producer's timestamp formats, with first-seen times and parse failure counts."""
    return feed_quality.profile_time_formats(read_validated_lines(spark, data_dir))


def producer_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods longer than two hours in which a producer sent no records or only invalid ones."""
    return feed_quality.find_outages(
        read_validated_lines(spark, data_dir), tables.event_lines(spark, data_dir)
    )


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the five run counters by producer and arrival date, with subtotals and a grand total."""
    return feed_quality.counters_rollup(read_validated_lines(spark, data_dir))


def record_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each producer's top-level keys and JSON types, with first-seen times, to detect schema drift."""
    return feed_quality.profile_keys(
        line_records(tables.ensure_min_parallelism(tables.event_lines(spark, data_dir)))
    )


def skipped_user_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose sessions are incomplete or missing because their records were skipped."""
    return feed_quality.summarize_skips_per_user(read_validated_lines(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per day that appear only in the line feed, only in the uploads, or in both."""
    validated_uploads = validate_records(
        extract_upload_records(tables.read_uploads(spark, data_dir))
    )
    return feed_quality.reconcile_feeds(
        valid_events(read_validated_lines(spark, data_dir)),
        valid_events(validated_uploads),
    )
