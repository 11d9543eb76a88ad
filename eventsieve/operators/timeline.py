"""Queries for browsing events: the user list, the user filter and the numbered timeline."""

from pyspark.sql import DataFrame

from eventsieve.operators.dedup import IS_COMPLETE, distinct_events, deduplicate_events
from eventsieve.operators.numbering import with_position
from eventsieve.schema import EVENT_KEY
from eventsieve.sources.scratch import checkpoint, materialize


def filter_by_user(df: DataFrame, user_id: int | None) -> DataFrame:
    """Return the rows for ``user_id``, or all rows if it is ``None``."""
    return df if user_id is None else df.filter(f"user_id = {int(user_id)}")


def find_most_active_user(df: DataFrame) -> int | None:
    """Return the user with the most distinct events, breaking ties by lowest id, or ``None`` if there are no events.

    Row counts are a cheap upper bound on distinct event counts. The user with the most rows is
    deduplicated first, and others only if their row count is at least that user's distinct count.
    """
    row_counts = checkpoint(df.filter(IS_COMPLETE).groupBy("user_id").count())
    top_candidate = _top_user_id(row_counts)
    if top_candidate is None:
        return None
    candidates = row_counts.filter(
        f"count >= {distinct_events(filter_by_user(df, top_candidate)).count()}"
    )
    if candidates.count() == 1:
        return top_candidate
    candidate_rows = df.join(
        materialize(candidates.select("user_id")), "user_id", "left_semi"
    )
    return _top_user_id(distinct_events(candidate_rows).groupBy("user_id").count())


def list_users(df: DataFrame) -> DataFrame:
    """Return the users with at least one complete event, in ascending order and numbered for pagination."""
    return with_position(
        df.filter(IS_COMPLETE).select("user_id").distinct(), ["user_id"]
    )


def build_timeline(df: DataFrame, user_id: int | None = None) -> DataFrame:
    """Return the deduplicated events of one user or all users, oldest first and numbered for pagination."""
    numbered = with_position(
        deduplicate_events(filter_by_user(df, user_id)), ["event_time", "event_index"]
    )
    return numbered.selectExpr("position", *EVENT_KEY, "event_index")


def _top_user_id(counts: DataFrame) -> int | None:
    top_row = counts.orderBy(["count", "user_id"], ascending=[False, True]).first()
    return top_row.user_id if top_row else None
