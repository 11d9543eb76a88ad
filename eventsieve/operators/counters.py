"""Compute the five run counters in a single pass over the validated records.

Records are aggregated by event, then by user, then into totals. Each step partially aggregates
before its shuffle, and skipped records are carried through as one row with a null event key.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from eventsieve.functions.sql import exprs
from eventsieve.operators.sessions import SESSION_TOTALS
from eventsieve.schema import EVENT_KEY


def compute_run_counters(validated: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the counters per group. Without ``group_cols``, always return one row, all zeros for empty input."""
    return aggregate_counters(
        count_records_per_user(
            count_records_per_event(validated, *group_cols), *group_cols
        ),
        *group_cols,
    )


def count_records_per_event(
    validated: DataFrame, *group_cols: str, also: Sequence[str] = ()
) -> DataFrame:
    """Count ``records`` and compute the ``also`` aggregates per valid event. Skipped records share a null key."""
    key_exprs = (f"IF(reason IS NULL, {key}, NULL) AS {key}" for key in EVENT_KEY)
    return validated.groupBy(*group_cols, *exprs(*key_exprs)).agg(
        *exprs("count(*) AS records", *also)
    )


def count_records_per_user(event_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Return the session and ``records`` count per user. Skipped records are counted under a null user."""
    return event_counts.groupBy(*group_cols, "user_id").agg(
        *exprs(*SESSION_TOTALS, "sum(records) AS records")
    )


def aggregate_counters(user_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``count_records_per_user`` output into counters. Valid events are counted before deduplication."""
    valid_count = "coalesce(sum(records) FILTER (WHERE user_id IS NOT NULL), 0)"
    return user_counts.groupBy(*group_cols).agg(
        *exprs(
            "coalesce(sum(records), 0) AS total_events",
            f"{valid_count} AS valid_events",
            f"coalesce(sum(records), 0) - {valid_count} AS skipped_events",
            f"{valid_count} - coalesce(sum(event_count), 0) AS duplicates_removed",
            "count(user_id) AS unique_users",
        )
    )


def sum_columns(columns: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum each of ``columns`` across all ``dfs`` into one row. An input may lack some of the columns."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.selectExpr(
        *(f"coalesce(sum({column}), 0) AS {column}" for column in columns)
    )


def count_skip_reasons(validated: DataFrame, *group_cols: str) -> DataFrame:
    """Count skipped records per reason, with ``position`` ranking the reasons by descending count."""
    counts = (
        validated.filter("reason IS NOT NULL").groupBy(*group_cols, "reason").count()
    )
    # There are only eight reasons, so each group's collect_list stays small.
    ranking = counts.groupBy(*group_cols).agg(
        *exprs(
            "sort_array(collect_list(struct(-count AS rank, reason, count))) AS ranking"
        )
    )
    return ranking.selectExpr(
        *group_cols, "posexplode(ranking) AS (place, entry)"
    ).selectExpr(*group_cols, "entry.reason", "entry.count", "place + 1L AS position")
