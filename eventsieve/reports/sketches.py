"""Approximate metrics from small mergeable sketches, for cases where exact aggregation is too expensive."""

from math import ceil

from pyspark.sql import DataFrame

from eventsieve.functions.clock import utc_date
from eventsieve.functions.sql import exprs
from eventsieve.operators.dedup import IS_COMPLETE
from eventsieve.reports.audience import EVENT_DATE, build_date_spine

# A HyperLogLog sketch of 2^14 registers takes at most 17 kB and has a standard error below 1%.
_USER_SKETCH = "hll_sketch_agg(user_id, 14) AS sketch"


def estimate_users(df: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct users, cubed by date and event type; null marks a total.

    Rows are sketched once, and totals are computed by merging those sketches.
    """
    base_sketches = (
        df.filter(IS_COMPLETE)
        .groupBy(*exprs(EVENT_DATE), "event_type")
        .agg(*exprs("count(*) AS row_count", _USER_SKETCH))
    )
    return base_sketches.cube("event_date", "event_type").agg(
        *exprs(
            "sum(row_count) AS row_count",
            "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_users",
        )
    )


def sketch_daily_users(df: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of user IDs per ``event_date``."""
    return df.filter(IS_COMPLETE).groupBy(*exprs(EVENT_DATE)).agg(*exprs(_USER_SKETCH))


def estimate_rolling_users(
    sketches: DataFrame, windows: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Estimate distinct users over each trailing window, per day. The input may have several sketches per day."""
    exploded = sketches.selectExpr(
        "*", f"explode(sequence(0, {max(windows) - 1})) AS age"
    )
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg(IF(age < {days}, sketch, NULL))) AS approx_users_{days}d"
        for days in windows
    )
    estimates = exploded.groupBy(*exprs("event_date + age AS event_date")).agg(
        *exprs(*estimate_exprs)
    )
    return build_date_spine(sketches).join(estimates, "event_date", "left").fillna(0)


def estimate_heavy_users(event_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all users with at least ``min_share`` of a day's incoming rows, and none below half that.

    Uses a fixed-size frequent-items sketch instead of per-user counts. With m counters, the error is at most
    3.5/m of the rows. Here that is under a quarter of ``min_share``, so the cutoff is three quarters of ``min_share``.
    """
    top_k = ceil(2 / min_share)
    num_counters = ceil(16 / min_share)
    daily_top_users = (
        event_log.filter("user_id IS NOT NULL")
        .groupBy(*exprs(f"{utc_date('received_at')} AS received_date"))
        .agg(
            *exprs(
                "count(*) AS day_rows",
                f"approx_top_k(user_id, {top_k}, {num_counters}) AS heaviest",
            )
        )
    )
    candidates = daily_top_users.selectExpr(
        "received_date", "inline(heaviest) AS (user_id, approx_rows)", "day_rows"
    )
    return candidates.filter(f"approx_rows >= day_rows * {0.75 * min_share}D")
