"""Aggregate event counts by type and time bucket for charts and alerts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.clock import MINUTE, bucket_start
from eventsieve.functions.sql import exprs
from eventsieve.operators.ordered import over, with_run_number
from eventsieve.operators.timeline import filter_by_user
from eventsieve.sources.scratch import checkpoint

BUCKET_SECONDS = 5 * MINUTE

_BUCKETS_PER_CHUNK = 4096


def count_trend(events: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Compute ``event_count`` per type and non-empty bucket. Buckets are start-inclusive and end-exclusive."""
    bucket = F.expr(f"{bucket_start('event_time', bucket_seconds)} AS bucket_start")
    return events.groupBy(bucket, "event_type").agg(*exprs("count(*) AS event_count"))


def expand_spans(spans: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Explode each span into one row per ``bucket_start`` from ``first_bucket`` through ``last_bucket``.

    A single timestamp with the wrong year can make a span millions of buckets long. To avoid skew,
    spans are split into chunks and repartitioned before they are exploded into buckets.
    """
    chunk_seconds = bucket_seconds * _BUCKETS_PER_CHUNK
    span_end_expr = "unix_seconds(last_bucket)"
    chunks = spans.selectExpr(
        "*",
        f"explode(sequence(unix_seconds(first_bucket), {span_end_expr}, {chunk_seconds}L)) AS stretch",
    )
    repartitioned = chunks.repartition(
        spans.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    bucket_starts_expr = f"sequence(stretch, least(stretch + {chunk_seconds - 1}, {span_end_expr}), {bucket_seconds}L)"
    return repartitioned.selectExpr(
        "* EXCEPT (stretch)", f"explode({bucket_starts_expr}) AS second"
    ).selectExpr("* EXCEPT (second)", "timestamp_seconds(second) AS bucket_start")


def fill_gaps(counts: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Zero-fill missing buckets in ``count_trend`` output between each type's first and last bucket."""
    next_bucket_expr = (
        f"lead(unix_seconds(bucket_start)) {over(('event_type',), 'bucket_start')}"
    )
    spans = counts.selectExpr(
        "event_type",
        "event_count",
        "bucket_start AS first_bucket",
        f"coalesce(timestamp_seconds({next_bucket_expr} - {bucket_seconds}), bucket_start) AS last_bucket",
    )
    return expand_spans(spans, bucket_seconds).selectExpr(
        "bucket_start",
        "event_type",
        "IF(bucket_start = first_bucket, event_count, 0) AS event_count",
    )


def pivot_trend(
    events: DataFrame,
    event_types: Iterable[str] | None = None,
    bucket_seconds: int = BUCKET_SECONDS,
    max_types: int = 1000,
) -> DataFrame:
    """Pivot event counts into one zero-filled column per type, with columns sorted by name.

    Returns one row per bucket within any selected type's span. Types not in ``event_types`` are ignored.
    If it is ``None``, all types in ``events`` are used, and more than ``max_types`` raises ``ValueError``.
    """
    event_types = sorted(
        set(
            _collect_event_types(events, max_types)
            if event_types is None
            else event_types
        )
    )
    selected_events = events.filter(F.col("event_type").isin(event_types))
    filled = fill_gaps(count_trend(selected_events, bucket_seconds), bucket_seconds)
    if not event_types:
        return filled.select("bucket_start")
    # Event types are unvalidated strings that may differ only in case, so never resolve their columns by name.
    event_type, count = exprs("event_type", "event_count")
    pivot_columns = (
        F.sum(F.when(event_type == name, count).otherwise(0)).alias(name)
        for name in event_types
    )
    return filled.groupBy("bucket_start").agg(*pivot_columns)


def build_chart_matrix(
    events: DataFrame, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Build the long-format equivalent of ``pivot_trend`` for all types, with no limit on type cardinality.

    Every type gets a row for every bucket within any type's span.
    """
    counts = checkpoint(count_trend(events, bucket_seconds))
    spans = counts.groupBy("event_type").agg(
        *exprs("min(bucket_start) AS first_bucket", "max(bucket_start) AS last_bucket")
    )
    periods = spans.select(
        "event_type", _covered_periods(spans, bucket_seconds).scalar().alias("periods")
    )
    grid = expand_spans(
        periods.selectExpr("event_type", "inline(periods)"), bucket_seconds
    )
    return grid.join(counts, ["bucket_start", "event_type"], "left").selectExpr(
        "bucket_start", "event_type", "coalesce(event_count, 0) AS event_count"
    )


def build_user_chart(
    events: DataFrame, user_id: int | None, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Run ``build_chart_matrix`` for one user (all users if ``None``) and add ``user_id`` as a column."""
    return build_chart_matrix(filter_by_user(events, user_id), bucket_seconds).select(
        F.lit(user_id).cast("long").alias("user_id"), "*"
    )


def _covered_periods(spans: DataFrame, bucket_seconds: int) -> DataFrame:
    """Merge ``spans`` into disjoint periods (at most one per bucket) and collect them into a single row."""
    last_bucket_agg = "max(last_bucket) AS last_bucket"
    longest_spans = spans.groupBy("first_bucket").agg(*exprs(last_bucket_agg))
    numbered_spans = with_run_number(
        longest_spans, (), "first_bucket", "last_bucket", bucket_seconds, "period"
    )
    periods = numbered_spans.groupBy("period").agg(
        *exprs("min(first_bucket) AS first_bucket", last_bucket_agg)
    )
    return periods.selectExpr("collect_list(struct(first_bucket, last_bucket))")


def _collect_event_types(events: DataFrame, max_types: int) -> list[str]:
    type_rows = events.select("event_type").distinct().take(max_types + 1)
    if len(type_rows) > max_types:
        raise ValueError(
            f"More than {max_types} event types: list the wanted ones, or use chart_matrix."
        )
    return [row.event_type for row in type_rows]
