"""Per-user session summaries. A session covers a user's entire history; see ``visits`` for shorter intervals."""

from pyspark.sql import DataFrame

from eventsieve.functions.clock import format_utc
from eventsieve.functions.sql import exprs, quote

SESSION_COLUMNS = ("user_id", "session_start", "session_end", "event_count")

# Aggregate expressions that summarize a user's deduplicated events as a session.
SESSION_TOTALS = (
    f"{format_utc('min(event_time)')} AS session_start",
    f"{format_utc('max(event_time)')} AS session_end",
    "count(event_time) AS event_count",
)

_SESSION_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def summarize_users(events: DataFrame, as_text: bool = True) -> DataFrame:
    """Return each user's first and last event time and event count. The events must be deduplicated.

    Times are UTC strings with second precision, or exact timestamps if ``as_text`` is false.
    """
    timestamp_aggs = (
        "min(event_time) AS session_start",
        "max(event_time) AS session_end",
        "count(*) AS event_count",
    )
    return events.groupBy("user_id").agg(
        *exprs(*(SESSION_TOTALS if as_text else timestamp_aggs))
    )


def validate_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``reason``: why a stored session is invalid, or null if it is valid."""

    def is_valid_timestamp(column: str) -> str:
        return f"({column} RLIKE {quote(_SESSION_TIME_PATTERN)} AND try_cast({column} AS TIMESTAMP_LTZ) IS NOT NULL)"

    reason = f"""CASE
        WHEN NOT {is_valid_timestamp("session_start")} THEN 'invalid session_start'
        WHEN NOT {is_valid_timestamp("session_end")} THEN 'invalid session_end'
        WHEN session_start > session_end THEN 'session_start after session_end'
        WHEN coalesce(event_count, 0) <= 0 THEN 'event_count not positive' END"""
    return sessions.selectExpr("*", f"{reason} AS reason")


def extend_sessions(sessions: DataFrame, new_events: DataFrame) -> DataFrame:
    """Merge ``new_events`` into their users' sessions and return only the rows to upsert.

    ``change`` marks each row as ``inserted`` or ``updated``.
    """
    existing = sessions.selectExpr(
        "user_id", "struct(session_start, session_end, event_count) AS stored"
    )
    return (
        summarize_users(new_events)
        .join(existing, "user_id", "left")
        .selectExpr(
            "user_id",
            "least(session_start, stored.session_start) AS session_start",
            "greatest(session_end, stored.session_end) AS session_end",
            "event_count + coalesce(stored.event_count, 0) AS event_count",
            "IF(stored IS NULL, 'inserted', 'updated') AS change",
        )
    )
