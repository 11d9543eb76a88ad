"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from eventsieve import schema


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed events as received by a collector, including nulls and duplicates."""
    return _read_table(spark, data_dir, "event_log", schema.EVENT_LOG)


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed lines of a JSON Lines feed."""
    return _read_table(spark, data_dir, "event_lines", schema.EVENT_LINES)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded event files, one binary payload per row."""
    return _read_table(spark, data_dir, "uploads", schema.UPLOADS)


def stored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-user summary of historical events."""
    return _read_table(spark, data_dir, "stored_sessions", schema.SESSIONS)


def user_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read analysts' verdicts on whether accounts are bots."""
    return _read_table(spark, data_dir, "user_reviews", schema.USER_REVIEWS)


def allowed_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained allowlist of event types."""
    return _read_table(
        spark, data_dir, "allowed_event_types", schema.ALLOWED_EVENT_TYPES
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to use the available cores. Larger scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def _read_table(
    spark: SparkSession, data_dir: str, name: str, table_schema: str
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(f"{data_dir}/{name}.parquet")
