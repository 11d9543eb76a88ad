"""Audience reports: active users, cohort retention and per-user profiles."""

from pyspark.sql import DataFrame

from eventsieve.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    utc_week_start,
)
from eventsieve.functions.sql import exprs
from eventsieve.operators.dedup import IS_COMPLETE
from eventsieve.operators.ordered import over, with_next_value
from eventsieve.operators.ranks import exact_median
from eventsieve.sources.scratch import checkpoint, materialize

EVENT_DATE = f"{utc_date('event_time')} AS event_date"


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per date from the earliest to the latest ``event_date`` in ``df``."""
    epoch_days = df.selectExpr(
        "explode(sequence(unix_date(min(event_date)), unix_date(max(event_date)))) AS day"
    )
    return epoch_days.selectExpr("date_from_unix_date(day) AS event_date")


def rolling_active_users(
    df: DataFrame, windows: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Compute daily new users and exact active user counts over the trailing ``windows``, given in days.

    For each date, a user is counted only through their most recent active day. Each active day therefore
    needs only the gap to the next one, and the windows are exploded after users have been aggregated.
    """
    user_days = df.filter(IS_COMPLETE).selectExpr("user_id", EVENT_DATE).distinct()
    user_window = over(("user_id",), "event_date")
    intervals = user_days.selectExpr(
        "event_date",
        f"least(datediff(lead(event_date) {user_window}, event_date), {max(windows)}) AS stands_for",
        f"lag(event_date) {user_window} IS NULL AS is_new",
    )
    interval_counts = checkpoint(
        intervals.groupBy("event_date", "stands_for").agg(
            *exprs("count(*) AS users", "count_if(is_new) AS new")
        )
    )
    sums = {f"users_{days}d": f"IF(age < {days}, users, 0)" for days in windows} | {
        "new_users": "IF(age = 0, new, 0)"
    }
    daily_counts = (
        interval_counts.selectExpr("*", "explode(sequence(0, stands_for - 1)) AS age")
        .groupBy(*exprs("event_date + age AS event_date"))
        .agg(*exprs(*(f"sum({value}) AS {name}" for name, value in sums.items())))
    )
    return (
        build_date_spine(interval_counts)
        .join(daily_counts, "event_date", "left")
        .fillna(0)
    )


def weekly_retention(df: DataFrame) -> DataFrame:
    """Compute weekly active users and retention for cohorts defined by the week each user was first seen."""
    user_weeks = (
        df.filter(IS_COMPLETE)
        .selectExpr("user_id", f"{utc_week_start('event_time')} AS week")
        .distinct()
    )
    with_cohort = user_weeks.selectExpr(
        "week", "min(week) OVER (PARTITION BY user_id) AS cohort_week"
    )
    activity = checkpoint(with_cohort.groupBy("cohort_week", "week").count())
    cohorts = activity.filter("week = cohort_week").withColumn(
        "last_week", activity.selectExpr("max(week)").scalar()
    )
    grid = cohorts.selectExpr(
        "cohort_week",
        "explode(sequence(0L, datediff(last_week, cohort_week) div 7)) AS week_offset",
        "count AS cohort_size",
    )
    counts = activity.selectExpr(
        "cohort_week", "datediff(week, cohort_week) div 7 AS week_offset", "count"
    )
    return grid.join(counts, ["cohort_week", "week_offset"], "left").selectExpr(
        *grid.columns,
        "coalesce(count, 0) AS active_users",
        "active_users / cohort_size AS retention",
    )


def profile_users(events: DataFrame) -> DataFrame:
    """Profile each user's deduplicated events: count, active days, longest streak, event types and median gap."""
    with_next = with_next_value(
        events, "event_time", "next_time", order="event_time, event_type"
    )
    gap_expr = f"{micros_between('event_time', 'next_time')} AS pause"
    event_gaps = materialize(
        with_next.selectExpr("user_id", "event_type", EVENT_DATE, gap_expr)
    )

    daily_counts = event_gaps.groupBy("user_id", "event_date").count()
    streaks = (
        daily_counts.selectExpr(
            "*",
            f"event_date - row_number() {over(('user_id',), 'event_date')} AS streak",
        )
        .groupBy("user_id", "streak")
        .agg(*exprs("count(*) AS days", "sum(count) AS events"))
    )
    activity = streaks.groupBy("user_id").agg(
        *exprs(
            "sum(events) AS event_count",
            "sum(days) AS active_days",
            "max(days) AS longest_streak",
        )
    )
    by_user = event_gaps.groupBy("user_id", "event_type").count().groupBy("user_id")
    type_stats = by_user.agg(
        *exprs(
            "count(*) AS distinct_types",
            "min(struct(-count, event_type)).event_type AS top_type",
        )
    )
    median_gaps = exact_median(
        event_gaps.filter("pause IS NOT NULL"), ["user_id"], "pause", "median"
    )
    profiles = activity.join(type_stats, "user_id").join(median_gaps, "user_id", "left")
    return profiles.selectExpr(
        "* EXCEPT (median)", f"median / {MICROS_PER_SECOND} AS median_gap_seconds"
    )
