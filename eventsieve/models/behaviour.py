"""Per-user behavioural features: event volume, timing and event type distribution."""

from pyspark.sql import DataFrame

from eventsieve.functions.clock import DAY, HOUR
from eventsieve.functions.sql import exprs, is_in
from eventsieve.operators.ordered import with_gap_seconds
from eventsieve.operators.visits import VISIT_GAP_SECONDS
from eventsieve.schema import MAIN_TYPES

# Aggregate expressions for each event type's share of a user's deduplicated events. The shares sum to 1.
TYPE_SHARES = {
    f"{name}_share": f"count_if(event_type = '{name}') / count(*)"
    for name in MAIN_TYPES
} | {"other_share": f"count_if(NOT {is_in('event_type', MAIN_TYPES)}) / count(*)"}

_LOG_GAP = f"IF(gap_seconds <= {VISIT_GAP_SECONDS}, ln(gap_seconds + 0.1), NULL)"
_VISIT_COUNT = f"(count_if(gap_seconds > {VISIT_GAP_SECONDS}) + 1)"

# Aggregate expressions over a user's deduplicated events and the gap after each. Gap statistics are
# smoothed with one 30-second pseudo-observation, so users with few events do not look like outliers.
USER_FEATURES = {
    "log_events": "ln(count(*))",
    "log_events_per_visit": f"ln(count(*) / {_VISIT_COUNT})",
    "rapid_share": "count_if(gap_seconds < 2) / (count(*) + 1)",
    "log_pause": f"(coalesce(sum({_LOG_GAP}), 0) + ln(30)) / (count({_LOG_GAP}) + 1)",
    "pause_spread": f"(coalesce(stddev_pop({_LOG_GAP}), 0) * count({_LOG_GAP}) + 1) / (count({_LOG_GAP}) + 1)",
    "night_share": f"count_if(pmod(unix_seconds(event_time), {DAY}) < {6 * HOUR}) / count(*)",
    **TYPE_SHARES,
}


def compute_user_features(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events into ``user_id``, ``event_count`` and the ``USER_FEATURES``, all non-null."""
    feature_exprs = (
        f"{expression} AS {name}" for name, expression in USER_FEATURES.items()
    )
    return (
        with_gap_seconds(events)
        .groupBy("user_id")
        .agg(*exprs("count(*) AS event_count", *feature_exprs))
    )
