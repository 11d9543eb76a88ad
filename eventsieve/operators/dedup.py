"""Event deduplication. The event key is the user, the timestamp and the exact event type.

Deduplication starts with an aggregation, so duplicates are combined map-side before the shuffle.
"""

from pyspark.sql import DataFrame

from eventsieve.functions.clock import MICROS_PER_SECOND, micros_between
from eventsieve.functions.sql import exprs
from eventsieve.operators.ordered import (
    PRECEDING_ROWS_FRAME,
    SLICE_SECONDS,
    TIME_SLICE,
    over,
)
from eventsieve.operators.partitioning import repartition_by_input_size
from eventsieve.schema import EVENT_KEY
from eventsieve.sources.scratch import materialize

IS_COMPLETE = "(" + " AND ".join(f"{key} IS NOT NULL" for key in EVENT_KEY) + ")"


def distinct_events(df: DataFrame) -> DataFrame:
    """Return the distinct event keys, dropping rows with a null key column."""
    return df.filter(IS_COMPLETE).selectExpr(*EVENT_KEY).distinct()


def deduplicate_events(
    df: DataFrame, *passthrough_cols: str, within: tuple[str, ...] = ()
) -> DataFrame:
    """Deduplicate complete events, keeping the lowest ``event_index`` and that row's ``passthrough_cols``.

    The ``within`` columns are added to the deduplication key.
    """
    passthrough_aggs = (
        f"min_by({name}, event_index) AS {name}" for name in passthrough_cols
    )
    return (
        df.filter(IS_COMPLETE)
        .groupBy(*within, *EVENT_KEY)
        .agg(*exprs("min(event_index) AS event_index", *passthrough_aggs))
    )


def get_first_arrivals(event_log: DataFrame) -> DataFrame:
    """Return one row per complete event, with its earliest ``received_at`` as ``arrival``."""
    return (
        event_log.filter(IS_COMPLETE)
        .groupBy(*EVENT_KEY)
        .agg(*exprs("min(received_at) AS arrival"))
    )


def audit_duplicates(event_log: DataFrame) -> DataFrame:
    """Report how often each duplicated event was resent (new index) or stored again (same index), and when."""
    event_stats = (
        event_log.filter(IS_COMPLETE)
        .groupBy(*EVENT_KEY)
        .agg(
            *exprs(
                "min(event_index) AS kept_index",
                "count(DISTINCT event_index) - 1 AS resent",
                "count(*) - count(DISTINCT event_index) AS stored_again",
                "min(received_at) AS first_received",
                "max(received_at) AS last_received",
            )
        )
    )
    return event_stats.filter("resent + stored_again > 0")


def collapse_bursts(events: DataFrame, gap_seconds: float = 1) -> DataFrame:
    """Return one row per run of distinct events with the same user and type and no gap over ``gap_seconds``.

    Runs are detected within time slices. Only those near a slice boundary are then merged across slices.
    """
    series_keys = ("user_id", "event_type")
    slice_micros = SLICE_SECONDS * MICROS_PER_SECOND
    gap_micros = round(gap_seconds * MICROS_PER_SECOND)

    def merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
        """Merge intervals into runs. They never overlap, so a run's first and last suffice, avoiding a group-by."""
        window = over(keys, "event_time")
        flagged = intervals.selectExpr(
            "*",
            f"coalesce({micros_between(f'lag(last_time) {window}', 'event_time')} > {gap_micros}, true) AS opens",
            f"coalesce({micros_between('last_time', f'lead(event_time) {window}')} > {gap_micros}, true) AS closes",
            f"coalesce(sum(fired) {over(keys, 'event_time', PRECEDING_ROWS_FRAME)}, 0) AS fired_before",
        )
        run_bounds = flagged.filter("opens OR closes").selectExpr(
            "*",
            f"IF(opens, event_time, lag(event_time) {window}) AS run_start",
            f"IF(opens, fired_before, lag(fired_before) {window}) AS before_run",
        )
        return run_bounds.filter("closes").selectExpr(
            *keys,
            "run_start AS event_time",
            "last_time",
            "fired_before + fired - before_run AS fired",
        )

    sliced = repartition_by_input_size(
        events.selectExpr(*EVENT_KEY, f"{TIME_SLICE} AS slice"), *series_keys, "slice"
    )
    runs = materialize(
        merge_intervals(
            sliced.selectExpr("*", "event_time AS last_time", "1 AS fired"),
            *series_keys,
            "slice",
        )
    )
    near_boundary = f"""(unix_micros(event_time) - {gap_micros} < slice * {slice_micros}
        OR unix_micros(last_time) + {gap_micros} >= (slice + 1) * {slice_micros})"""
    return (
        runs.filter(f"NOT {near_boundary}")
        .drop("slice")
        .unionByName(merge_intervals(runs.filter(near_boundary), *series_keys))
    )
