"""Window operations that stay parallel on skewed keys.

A window partitioned by user sends all of a user's rows to one task. Here each window covers one slice of
a key, usually ten minutes, and a second window connects the slices using one or two rows from each.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventsieve.functions.clock import MICROS_PER_SECOND, MINUTE, micros_between, slot
from eventsieve.functions.sql import exprs

SLICE_SECONDS = 10 * MINUTE
TIME_SLICE = slot("event_time", SLICE_SECONDS)

# SQL templates that merge a slice's running aggregate with the aggregate of the preceding slices.
_MERGE_TEMPLATES = {
    "sum": "{} + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}
_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(keys: Sequence[str], order: str, frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition} ORDER BY {order} {frame})"


def with_next_value(
    events: DataFrame, value: str, name: str, order: str = "event_time"
) -> DataFrame:
    """Add ``name``: the ``value`` of the same user's next event, or null for the user's last event.

    ``value`` must never be null, and ``order`` must begin with ``event_time``.
    """
    slice_window = over(("user_id", "_slice"), order)
    sliced = events.selectExpr("*", f"{TIME_SLICE} AS _slice").selectExpr(
        "* EXCEPT (_slice)",
        f"lead({value}) {slice_window} AS _next",
        f"lag(false, 1, true) {slice_window} AS _first",
    )
    interior_rows = sliced.filter("_next IS NOT NULL").selectExpr(
        "*", f"_next AS {name}"
    )
    boundary_rows = sliced.filter("_first OR _next IS NULL").selectExpr(
        "*", f"lead({value}) {over(('user_id',), order)} AS {name}"
    )
    return interior_rows.unionByName(boundary_rows.filter("_next IS NULL")).drop(
        "_next", "_first"
    )


def with_gap_seconds(events: DataFrame) -> DataFrame:
    """Add ``gap_seconds``: the time until the same user's next event. The events must be deduplicated."""
    with_next_time = with_next_value(
        events, "event_time", "next_time", order="event_time, event_type"
    )
    gap = f"{micros_between('event_time', 'next_time')} / {MICROS_PER_SECOND}"
    return with_next_time.selectExpr("* EXCEPT (next_time)", f"{gap} AS gap_seconds")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    slice_expr: str,
    order: str,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates per key, each up to and including the current row.

    Each is given as ``name=(function, value)`` with ``sum``, ``min`` or ``max``. ``slice_expr`` must be
    non-decreasing when sorted by ``order``. Neither it nor any key may be null.
    """
    slice_keys = [*keys, "_slice"]
    slice_aggs = []
    preceding_aggs = []
    local_aggs = []
    merged_aggs = []
    for name, (function, value) in aggregates.items():
        slice_aggs.append(f"{function}({value}) AS {name}")
        preceding_aggs.append(
            f"{function}({name}) {over(keys, '_slice', PRECEDING_ROWS_FRAME)} AS _carried_{name}"
        )
        local_aggs.append(
            f"{function}({value}) {over(slice_keys, order, _RUNNING_FRAME)} AS _local_{name}"
        )
        merged_aggs.append(
            f"{_MERGE_TEMPLATES[function].format(f'_local_{name}', f'_carried_{name}')} AS {name}"
        )
    sliced = df.selectExpr("*", f"{slice_expr} AS _slice")
    preceding_totals = (
        sliced.groupBy(*slice_keys)
        .agg(*exprs(*slice_aggs))
        .selectExpr(*slice_keys, *preceding_aggs)
    )
    return (
        sliced.selectExpr("*", *local_aggs)
        .join(preceding_totals, slice_keys, "left")
        .selectExpr(*df.columns, *merged_aggs)
    )


def with_run_number(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_seconds: float,
    name: str,
) -> DataFrame:
    """Add a 1-based run number per key (gaps and islands). A gap over ``gap_seconds`` starts a new run.

    Intervals may overlap. One task processes all intervals of a key, so they must be per-period
    aggregates, whose count is bounded by the time range, rather than individual events.
    """
    max_previous_end = f"max({end}) {over(keys, start, PRECEDING_ROWS_FRAME)}"
    is_run_start = f"coalesce({micros_between(max_previous_end, start)} > {round(gap_seconds * MICROS_PER_SECOND)}, true)"
    return intervals.selectExpr("*", f"{is_run_start} AS _opens").selectExpr(
        "* EXCEPT (_opens)", f"sum(int(_opens)) {over(keys, start)} AS {name}"
    )
