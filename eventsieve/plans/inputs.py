"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from eventsieve.operators.dedup import distinct_events
from eventsieve.operators.records import line_records
from eventsieve.operators.validation import validate_records
from eventsieve.sources import tables


def read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the line feed and return every record with its validation result."""
    return validate_records(
        line_records(tables.ensure_min_parallelism(tables.event_lines(spark, data_dir)))
    )


def read_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log and return the distinct events with non-null keys."""
    return distinct_events(tables.event_log(spark, data_dir))
