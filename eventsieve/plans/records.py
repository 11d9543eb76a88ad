"""Queries that parse raw lines and uploads into indexed, validated and typed records."""

from pyspark.sql import DataFrame, SparkSession

from eventsieve.jobs.run import process_lines
from eventsieve.operators.counters import count_skip_reasons, compute_run_counters
from eventsieve.operators.numbering import with_position
from eventsieve.operators.records import line_records, extract_indexed_upload_records
from eventsieve.plans.inputs import read_validated_lines
from eventsieve.reports.feed_quality import diagnose_with_counts, time_parse_results
from eventsieve.reports.recovery import salvage_feeds
from eventsieve.sources import tables


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split uploads of any layout into records, each with a per-upload and a global index."""
    return extract_indexed_upload_records(tables.read_uploads(spark, data_dir))


def number_line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the line feed into records, each with a per-line and a global index."""
    lines = tables.event_lines(spark, data_dir).select("line_id", "line_text")
    indexed_records = with_position(
        lines, ["line_id"], "event_index", refine=line_records
    )
    return indexed_records.selectExpr("line_id", "record_no", "event_index", "raw")


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failed validation check, if any, for each record in the line feed."""
    return read_validated_lines(spark, data_dir).selectExpr(
        "line_id", "record_no", "reason"
    )


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event time string into a UTC timestamp, or report why parsing failed."""
    return time_parse_results(
        read_validated_lines(spark, data_dir), "line_id", "record_no"
    )


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line feed's valid records as typed, indexed events, including duplicates."""
    return process_lines(tables.event_lines(spark, data_dir)).valid


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the line feed's total, valid and skipped records, removed duplicates and distinct users."""
    return compute_run_counters(read_validated_lines(spark, data_dir))


def skip_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the line feed's skipped records by reason, most frequent first."""
    return count_skip_reasons(read_validated_lines(spark, data_dir))


def skip_reason_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each skipped record's error location, expected input and number of records with the same error."""
    return diagnose_with_counts(
        read_validated_lines(spark, data_dir), "line_id", "record_no"
    )


def salvage_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events from malformed JSON in the line feed and uploads where possible."""
    return salvage_feeds(
        tables.ensure_min_parallelism(tables.event_lines(spark, data_dir)),
        tables.read_uploads(spark, data_dir),
    )
