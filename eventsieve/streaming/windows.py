"""Deduplication and windowed counts using Spark's built-in state with watermark-based eviction.

Streams must arrive in ``received_at`` order. Counts run in update mode and are upserted by window, so
their tables include the windows that are still open.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventsieve import schema
from eventsieve.functions.clock import DAY, HOUR
from eventsieve.functions.sql import exprs
from eventsieve.operators.records import line_records
from eventsieve.operators.trend import BUCKET_SECONDS
from eventsieve.operators.validation import validate_records
from eventsieve.reports.feed_quality import SKIP_RATE, SKIP_RATE_LIMIT
from eventsieve.schema import EVENT_KEY
from eventsieve.sources.store import Store, Table
from eventsieve.streaming.base import (
    AVAILABLE_NOW,
    StreamJob,
    Trigger,
    from_watermark_time,
    on_time_events,
    start_append_sink,
    start_commit_sink,
    start_side_output,
    to_watermark_time,
)

TREND = Table("trend", schema.TREND, key=("bucket_start", "event_type"))
USER_SPIKES = Table(
    "user_spikes",
    "user_id BIGINT, bucket_start TIMESTAMP, event_count BIGINT, first_time TIMESTAMP, last_time TIMESTAMP",
    key=("user_id", "bucket_start"),
)
SKIP_RATES = Table(
    "skip_rates",
    "producer STRING, window_start TIMESTAMP,"
    " total_events BIGINT, skipped_events BIGINT, skip_rate DOUBLE, alert BOOLEAN",
    key=("producer", "window_start"),
)


def start_dedup(
    log: DataFrame,
    root: str,
    trigger: Trigger = AVAILABLE_NOW,
    tolerance_seconds: int = DAY,
) -> StreamJob:
    """Append deduplicated on-time events to ``<root>/events``, and all rows not on time to ``<root>/set_aside``."""
    events_df = on_time_events(log, tolerance_seconds).select(*EVENT_KEY)
    return StreamJob(
        start_append_sink(events_df, root, "events", trigger),
        start_side_output(log, tolerance_seconds, root, trigger),
    )


def read_deduplicated_events(spark: SparkSession, root: str) -> DataFrame:
    """Read the events that ``start_dedup`` has written so far."""
    return spark.read.schema(schema.EVENT).parquet(f"{root}/events")


def start_trend(
    log: DataFrame,
    root: str,
    trigger: Trigger = AVAILABLE_NOW,
    tolerance_seconds: int = HOUR,
) -> StreamJob:
    """Upsert counts of distinct on-time events into ``TREND``. Rows not on time go to ``<root>/set_aside``."""
    counts_df = _aggregate_by_bucket(
        on_time_events(log, tolerance_seconds), "event_type"
    )
    return StreamJob(
        _start_upsert_sink(counts_df, TREND, root, trigger),
        start_side_output(log, tolerance_seconds, root, trigger),
    )


def start_user_spikes(
    log: DataFrame,
    root: str,
    trigger: Trigger = AVAILABLE_NOW,
    tolerance_seconds: int = HOUR,
    limit: int = 20,
) -> StreamJob:
    """Upsert one row into ``USER_SPIKES`` for each bucket in which a user has more than ``limit`` distinct events."""
    events_df = on_time_events(log, tolerance_seconds)
    counts_df = _aggregate_by_bucket(
        events_df,
        "user_id",
        "min(event_time) AS first_time",
        "max(event_time) AS last_time",
    )
    return StreamJob(
        _start_upsert_sink(
            counts_df.filter(f"event_count > {limit}"), USER_SPIKES, root, trigger
        )
    )


def start_skip_rate_alerts(
    lines: DataFrame,
    root: str,
    trigger: Trigger = AVAILABLE_NOW,
    limit: float = SKIP_RATE_LIMIT,
    min_records: int = 5,
) -> StreamJob:
    """Monitor each producer's skip rate over a one-hour window that slides every 15 minutes.

    An alert is raised as soon as a window's rate exceeds ``limit``, and cleared if it recovers before the window ends.
    """
    validated_df = validate_records(line_records(lines)).selectExpr(
        "*", f"{to_watermark_time('received_at')} AS clock"
    )
    windows = validated_df.withWatermark("clock", "1 second").groupBy(
        "producer", F.window("clock", "1 hour", "15 minutes")
    )
    rates_df = windows.agg(*exprs(*SKIP_RATE))
    flagged_df = rates_df.filter(
        f"total_events >= {min_records} AND skipped_events > 0"
    ).selectExpr(
        "*",
        f"{from_watermark_time('window.start')} AS window_start",
        f"skip_rate > {limit}D AS alert",
    )
    return StreamJob(_start_upsert_sink(flagged_df, SKIP_RATES, root, trigger))


def skip_rate_alerts(store: Store) -> DataFrame:
    """Return the active skip rate alerts."""
    return store.read(SKIP_RATES).filter("alert").drop("alert")


def _aggregate_by_bucket(
    events_df: DataFrame, group_key: str, *aggregates: str
) -> DataFrame:
    buckets = events_df.groupBy(
        group_key, F.window("clock", f"{BUCKET_SECONDS} seconds")
    )
    counts_df = buckets.agg(*exprs("count(*) AS event_count", *aggregates))
    return counts_df.selectExpr(
        "*", f"{from_watermark_time('window.start')} AS bucket_start"
    )


def _start_upsert_sink(
    df: DataFrame, table: Table, root: str, trigger: Trigger
) -> StreamingQuery:
    return start_commit_sink(
        df,
        root,
        lambda batch_df, store: store.commit(add={table: batch_df}),
        trigger,
        "update",
    )
