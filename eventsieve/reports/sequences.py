"""Mine frequent sequential patterns of event types across sessions (visits) with PrefixSpan.

PrefixSpan requires each session as a single array, but session size is unbounded. Long sessions are
therefore first pruned to the events needed to preserve their patterns, leaving support counts unchanged.
"""

from math import floor

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame

from eventsieve.functions.sql import exprs, let
from eventsieve.operators.dedup import IS_COMPLETE, distinct_events
from eventsieve.operators.ordered import TIME_SLICE, with_running_aggregates
from eventsieve.operators.visits import (
    VISIT_KEY,
    assign_cells_to_visits,
    with_time_cell,
)
from eventsieve.sources.scratch import checkpoint, materialize

# Sessions with more rows than this are pruned before being collected into an array.
LONG_VISIT_THRESHOLD = 10_000

_VISIT_EVENT = (*VISIT_KEY, "event_time", "event_type")


def frequent_sequences(
    df: DataFrame,
    min_support: float = 0.02,
    max_length: int = 4,
    long_visit: int = LONG_VISIT_THRESHOLD,
) -> DataFrame:
    """Return patterns of two or more event types that occur in at least ``min_support`` of all sessions.

    A session contains a pattern if it has events of those types at strictly increasing timestamps.
    Duplicates do not affect the result, so ``df`` does not need to be deduplicated first.
    """
    cells = assign_cells_to_visits(df.filter(IS_COMPLETE)).selectExpr(
        "cell",
        *VISIT_KEY,
        "sum(event_count) OVER (PARTITION BY user_id, session_no) AS size",
    )
    cells = materialize(cells)
    session_count, max_size = cells.selectExpr(
        "count(DISTINCT user_id, session_no)", "coalesce(max(size), 0)"
    ).first()
    events = with_time_cell(distinct_events(df)).join(cells, ["user_id", "cell"])
    # Round down so floating-point error cannot drop a pattern that is exactly at the threshold.
    min_sessions = max(floor(session_count * min_support), 1)
    if max_size > long_visit:
        events = _prune_long_visits(
            materialize(events), long_visit, min_sessions, max_length
        )

    prefix_span = PrefixSpan(
        minSupport=(min_sessions - 0.5) / max(session_count, 1),
        maxPatternLength=max_length,
    )
    candidates = prefix_span.findFrequentSequentialPatterns(
        checkpoint(_as_sequences(events))
    )
    patterns = candidates.filter(
        "size(sequence) >= 2 AND size(flatten(sequence)) = size(sequence)"
    ).selectExpr(
        *(
            f"get(flatten(sequence), {step}) AS step_{step + 1}"
            for step in range(max_length)
        ),
        "freq AS sessions",
        f"freq / {max(session_count, 1)} AS support",
    )
    return patterns.filter(f"support >= {min_support}D")


def _as_sequences(events: DataFrame) -> DataFrame:
    """Convert each session to a sequence of itemsets, each containing the event types at one timestamp."""
    sessions = events.groupBy(*VISIT_KEY).agg(
        *exprs("sort_array(collect_set(struct(event_time, event_type))) AS events")
    )
    boundaries_expr = """filter(
        sequence(0, size(events)), place -> NOT get(events, place).event_time <=> get(events, place - 1).event_time)"""
    itemsets_expr = """transform(
        slice(cuts, 2, size(cuts)),
        (stop, step) -> transform(sequence(cuts[step], stop - 1), place -> events[place].event_type))"""
    return sessions.selectExpr(
        f"{let(itemsets_expr, cuts=boundaries_expr)} AS sequence"
    )


def _prune_long_visits(
    events: DataFrame, long_visit: int, min_sessions: int, max_length: int
) -> DataFrame:
    """Prune long sessions to the events that form the earliest match of each pattern of frequent types.

    Keeps the first event of each type, then the first of each type after any retained event, and so on.
    """
    type_counts = events.groupBy("event_type").agg(
        *exprs("count(DISTINCT user_id, session_no) AS visits")
    )
    candidates = events.filter(f"size > {long_visit}").join(
        type_counts.filter(f"visits >= {min_sessions}"), "event_type", "left_semi"
    )
    candidates = materialize(candidates.select(*_VISIT_EVENT))

    min_time = exprs("min(event_time) AS event_time")
    retained = candidates.groupBy(*VISIT_KEY, "event_type").agg(*min_time)
    for _ in range(max_length - 1):
        markers = materialize(retained).selectExpr(
            *VISIT_KEY, "event_time", "string(NULL) AS event_type"
        )
        annotated = with_running_aggregates(
            candidates.unionByName(markers),
            VISIT_KEY,
            TIME_SLICE,
            "event_time, event_type IS NULL",
            after=("max", "IF(event_type IS NULL, event_time, NULL)"),
        )
        retained = (
            annotated.filter("event_type IS NOT NULL")
            .groupBy(*VISIT_KEY, "after", "event_type")
            .agg(*min_time)
        )
    return (
        events.filter(f"size <= {long_visit}")
        .select(*_VISIT_EVENT)
        .unionByName(retained.select(*_VISIT_EVENT))
    )
