"""Metrics for the sessions built by ``operators.visits``. Each session is attributed to its start date."""

from pyspark.sql import DataFrame

from eventsieve.functions.clock import (
    MICROS_PER_SECOND,
    bucket_start,
    micros_between,
    utc_date,
)
from eventsieve.functions.sql import exprs
from eventsieve.operators.ordered import PRECEDING_ROWS_FRAME, over
from eventsieve.operators.ranks import exact_median
from eventsieve.operators.trend import BUCKET_SECONDS, expand_spans
from eventsieve.sources.scratch import checkpoint

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

SESSION_DATE = f"{utc_date('session_start')} AS session_date"
_DURATION = f"{micros_between('session_start', 'session_end')} AS duration"


def daily_metrics(sessions: DataFrame) -> DataFrame:
    """Compute daily session, user and event counts, bounce rate, and mean and exact median session duration."""
    durations = checkpoint(
        sessions.selectExpr(SESSION_DATE, _DURATION, "user_id", "event_count")
    )
    totals = durations.groupBy("session_date").agg(
        *exprs(
            "count(*) AS sessions",
            "count(DISTINCT user_id) AS users",
            "sum(event_count) AS event_count",
            "count_if(event_count = 1) / count(*) AS bounce_rate",
            f"avg(duration) / {MICROS_PER_SECOND} AS mean_seconds",
        )
    )
    medians = exact_median(durations, ["session_date"], "duration", "median")
    return totals.join(medians, "session_date").selectExpr(
        *totals.columns, f"median / {MICROS_PER_SECOND} AS median_seconds"
    )


def approximate_lengths(
    sessions: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily percentiles of session length, in seconds and in events, using mergeable sketches."""
    percentiles_expr = (
        f"array({', '.join(f'{percentile}L' for percentile in percentiles)})"
    )
    quantiles_expr = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    daily_stats = (
        sessions.selectExpr(SESSION_DATE, _DURATION, "event_count")
        .groupBy("session_date")
        .agg(
            *exprs(
                "count(*) AS sessions",
                f"percentile_approx(duration / {MICROS_PER_SECOND}, {quantiles_expr}, {_QUANTILE_ACCURACY}) AS durations",
                f"percentile_approx(event_count, {quantiles_expr}, {_QUANTILE_ACCURACY}) AS counts",
            )
        )
    )
    exploded = daily_stats.selectExpr(
        "*",
        f"inline(arrays_zip({percentiles_expr}, durations, counts)) AS (percentile, duration_seconds, event_count)",
    )
    return exploded.selectExpr(
        "session_date", "percentile", "sessions", "duration_seconds", "event_count"
    )


def compute_concurrency(
    sessions: DataFrame, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Count sessions started, sessions open at any point, and peak concurrent sessions in each time bucket.

    Starts and ends are aggregated by timestamp, then by second, then by bucket. Only the last
    level, with one row per time bucket, needs a globally ordered running sum.
    """
    changes = sessions.selectExpr("""inline(array(
            struct(session_start AS start, 1 AS started, 0 AS ended),
            struct(session_end AS start, 0 AS started, 1 AS ended)))""")
    change_counts = changes.groupBy("start").agg(
        *exprs("sum(started) AS started", "sum(ended) AS ended", "sum(started) AS rise")
    )
    next_start = f"lead(unix_seconds(start)) {over((), 'start')}"
    buckets = _roll_up_periods(
        _roll_up_periods(change_counts, 1), bucket_seconds
    ).selectExpr(
        "* EXCEPT (start)",
        "start AS first_bucket",
        f"coalesce(timestamp_seconds({next_start} - {bucket_seconds}), start) AS last_bucket",
        f"coalesce(sum(started - ended) {over((), 'start', PRECEDING_ROWS_FRAME)}, 0) AS open_before",
    )
    has_changes = "bucket_start = first_bucket"
    return expand_spans(buckets, bucket_seconds).selectExpr(
        "bucket_start",
        f"IF({has_changes}, started, 0) AS started",
        f"open_before + IF({has_changes}, started, started - ended) AS open_sessions",
        f"open_before + IF({has_changes}, rise, started - ended) AS peak_sessions",
    )


def _roll_up_periods(periods: DataFrame, bucket_seconds: int) -> DataFrame:
    """Roll periods up into coarser buckets. ``rise`` is the peak increase in open sessions since the period began."""
    bucketed = periods.selectExpr(
        "*", f"{bucket_start('start', bucket_seconds)} AS wider"
    )
    prior_net_change = f"coalesce(sum(started - ended) {over(('wider',), 'start', PRECEDING_ROWS_FRAME)}, 0)"
    peaks = bucketed.selectExpr(
        "wider AS start", "started", "ended", f"{prior_net_change} + rise AS rise"
    )
    return peaks.groupBy("start").agg(
        *exprs("sum(started) AS started", "sum(ended) AS ended", "max(rise) AS rise")
    )
