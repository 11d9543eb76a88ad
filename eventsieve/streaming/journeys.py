"""Visit sessionization and click attribution for a stream that arrives in ``received_at`` order.

Per-user state would send all of a hot user's events to one task. Instead, rows that may still change are
kept in a small table, which each micro-batch merges with its own rows using the same skew-safe steps as the
batch reports. Results that no on-time row can change any more move to an append-only table.
"""

from pyspark.sql import DataFrame

from eventsieve import schema
from eventsieve.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
)
from eventsieve.operators.ordered import TIME_SLICE, with_running_aggregates
from eventsieve.operators.visits import (
    VISIT_GAP_SECONDS,
    merge_partial_visits,
    aggregate_partial_visits,
)
from eventsieve.schema import EVENT_KEY
from eventsieve.sources.scratch import cached
from eventsieve.sources.store import Store, Table
from eventsieve.streaming.base import (
    AVAILABLE_NOW,
    StreamJob,
    Trigger,
    is_on_time,
    on_time_events,
    start_commit_sink,
    start_side_output,
)

_VISIT_SCHEMA = (
    "user_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, event_count BIGINT"
)
_CLICK_OUTCOME_SCHEMA = "user_id BIGINT, click_time TIMESTAMP, purchase_time TIMESTAMP"

CLOSED_VISITS = Table("closed_visits", _VISIT_SCHEMA)
OPEN_VISITS = Table("open_visits", _VISIT_SCHEMA)
SETTLED_CLICKS = Table("settled_clicks", _CLICK_OUTCOME_SCHEMA)
WAITING_CLICKS = Table("waiting_clicks", _CLICK_OUTCOME_SCHEMA)
RECENT_EVENTS = Table("recent_events", schema.EVENT)


def start_visits(
    log: DataFrame,
    root: str,
    trigger: Trigger = AVAILABLE_NOW,
    tolerance_seconds: int = DAY,
    gap_seconds: int = VISIT_GAP_SECONDS,
) -> StreamJob:
    """Sessionize distinct on-time events into visits. An out-of-order event may extend a visit or merge two.

    Rows that are not on time go to ``<root>/set_aside``.
    """

    def apply_batch(batch_df: DataFrame, store: Store) -> None:
        with cached(
            aggregate_partial_visits(
                batch_df, "max(received_at) AS received_at", gap_seconds=gap_seconds
            )
        ) as partial_visits_df:
            is_closed = _older_than(
                "session_end", partial_visits_df, tolerance_seconds + gap_seconds
            )
            unmerged_df = store.read(OPEN_VISITS).unionByName(
                partial_visits_df.select(*OPEN_VISITS.columns)
            )
            with cached(
                merge_partial_visits(unmerged_df, gap_seconds=gap_seconds)
            ) as visits_df:
                store.commit(
                    add={CLOSED_VISITS: visits_df.filter(is_closed)},
                    replace={OPEN_VISITS: visits_df.filter(f"NOT {is_closed}")},
                )

    visits_query = start_commit_sink(
        on_time_events(log, tolerance_seconds), root, apply_batch, trigger
    )
    return StreamJob(
        visits_query, start_side_output(log, tolerance_seconds, root, trigger)
    )


def current_visits(store: Store) -> DataFrame:
    """Return all current visits, both closed and open."""
    return store.read(CLOSED_VISITS).unionByName(store.read(OPEN_VISITS))


def start_click_outcomes(
    log: DataFrame,
    root: str,
    trigger: Trigger = AVAILABLE_NOW,
    tolerance_seconds: int = HOUR,
    wait_seconds: int = 30 * MINUTE,
) -> StreamJob:
    """Match each on-time click to the user's next purchase within ``wait_seconds``, if any."""

    def apply_batch(batch_df: DataFrame, store: Store) -> None:
        is_final = _older_than("event_time", batch_df, tolerance_seconds + wait_seconds)
        events_df = (
            store.read(RECENT_EVENTS)
            .unionByName(batch_df.select(*EVENT_KEY))
            .distinct()
        )
        with cached(_with_next_purchase(events_df, wait_seconds)) as attributed_df:
            clicks_df = attributed_df.filter("event_type = 'click'").selectExpr(
                "*", "event_time AS click_time"
            )
            store.commit(
                add={SETTLED_CLICKS: clicks_df.filter(is_final)},
                replace={
                    WAITING_CLICKS: clicks_df.filter(f"NOT {is_final}"),
                    RECENT_EVENTS: attributed_df.filter(f"NOT {is_final}"),
                },
            )

    clicks_and_purchases_df = log.filter(
        f"event_type IN ('click', 'purchase') AND {is_on_time(tolerance_seconds)}"
    )
    return StreamJob(
        start_commit_sink(clicks_and_purchases_df, root, apply_batch, trigger)
    )


def current_click_outcomes(store: Store) -> DataFrame:
    """Return every click with its purchase, if any. Pending clicks reflect the rows processed so far."""
    return store.read(SETTLED_CLICKS).unionByName(store.read(WAITING_CLICKS))


def _older_than(time_column: str, batch_df: DataFrame, seconds: int) -> str:
    """Build a SQL predicate for ``time_column`` being over ``seconds`` before the batch's latest ``received_at``.

    The predicate is false for an empty batch.
    """
    (latest_micros,) = batch_df.selectExpr("unix_micros(max(received_at))").first()
    return (
        "false"
        if latest_micros is None
        else f"(unix_micros({time_column}) < {latest_micros - seconds * MICROS_PER_SECOND})"
    )


def _with_next_purchase(events_df: DataFrame, wait_seconds: int) -> DataFrame:
    """Add the user's next ``purchase_time`` within ``wait_seconds``. A reverse running minimum avoids a self-join."""
    next_purchase_df = with_running_aggregates(
        events_df,
        ["user_id"],
        f"-{TIME_SLICE}",
        "event_time DESC, event_type = 'purchase'",
        next_purchase=("min", "IF(event_type = 'purchase', event_time, NULL)"),
    )
    is_within_window = f"{micros_between('event_time', 'next_purchase')} <= {wait_seconds * MICROS_PER_SECOND}"
    return next_purchase_df.selectExpr(
        *EVENT_KEY, f"IF({is_within_window}, next_purchase, NULL) AS purchase_time"
    )
