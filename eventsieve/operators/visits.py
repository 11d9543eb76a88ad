"""Sessionization: split each user's events into visits wherever inactivity exceeds a gap threshold.

Time is bucketed into cells as wide as the gap, so all of a user's events in one cell belong to one visit.
Events are pre-aggregated per cell, and only the cells are sorted. With the default gap, the window
function processes at most 48 rows per user per day, regardless of event volume.
"""

from pyspark.sql import DataFrame

from eventsieve.functions.clock import MINUTE, slot
from eventsieve.functions.sql import exprs
from eventsieve.operators.ordered import with_run_number

VISIT_GAP_SECONDS = 30 * MINUTE
VISIT_KEY = ("user_id", "session_no")


def with_time_cell(
    events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Add ``cell``, the time bucket used to join events to the output of ``assign_cells_to_visits``."""
    return events.selectExpr("*", f"{slot('event_time', gap_seconds)} AS cell")


def aggregate_partial_visits(
    events: DataFrame, *aggregates: str, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Compute the start time, end time, event count and any extra ``aggregates`` per user and cell."""
    base_aggs = (
        "min(event_time) AS session_start",
        "max(event_time) AS session_end",
        "count(*) AS event_count",
    )
    return (
        with_time_cell(events, gap_seconds)
        .groupBy("user_id", "cell")
        .agg(*exprs(*base_aggs, *aggregates))
    )


def assign_cells_to_visits(
    events: DataFrame, *aggregates: str, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Run ``aggregate_partial_visits`` and label each cell with ``session_no``, its per-user visit number."""
    return _with_session_number(
        aggregate_partial_visits(events, *aggregates, gap_seconds=gap_seconds),
        gap_seconds,
    )


def merge_partial_visits(
    partial_visits: DataFrame, *aggregates: str, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Merge partial visits into complete visits. Inputs may overlap in time but must not share events."""
    base_aggs = (
        "min(session_start) AS session_start",
        "max(session_end) AS session_end",
        "sum(event_count) AS event_count",
    )
    return (
        _with_session_number(partial_visits, gap_seconds)
        .groupBy(*VISIT_KEY)
        .agg(*exprs(*base_aggs, *aggregates))
    )


def sessionize(events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Group deduplicated events into visits. A gap of exactly ``gap_seconds`` does not start a new visit."""
    return merge_partial_visits(
        aggregate_partial_visits(events, gap_seconds=gap_seconds),
        gap_seconds=gap_seconds,
    )


def sessionize_with_entry_and_exit(
    events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionize events and add each visit's first and last event type, breaking ties by ``event_index``."""
    event_struct = "struct(event_time, event_index, event_type)"
    partial_visits = aggregate_partial_visits(
        events,
        f"min({event_struct}) AS entry",
        f"max({event_struct}) AS exit",
        gap_seconds=gap_seconds,
    )
    entry_exit_aggs = (
        "min(entry).event_type AS entry_type",
        "max(exit).event_type AS exit_type",
    )
    return merge_partial_visits(
        partial_visits, *entry_exit_aggs, gap_seconds=gap_seconds
    )


def _with_session_number(partial_visits: DataFrame, gap_seconds: int) -> DataFrame:
    return with_run_number(
        partial_visits,
        ("user_id",),
        "session_start",
        "session_end",
        gap_seconds,
        "session_no",
    )
