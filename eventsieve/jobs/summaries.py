"""Compact stored summaries (sketches and a Bloom filter) that answer queries without scanning the event log."""

from pyspark.sql import DataFrame

from eventsieve.operators import bloom
from eventsieve.operators.dedup import IS_COMPLETE, distinct_events
from eventsieve.reports.sketches import estimate_rolling_users, sketch_daily_users
from eventsieve.sources.scratch import create_local_dataframe
from eventsieve.sources.store import Store, Table

DAILY_USERS = Table("daily_users", "event_date DATE, sketch BINARY")
SEEN_EVENTS = Table("seen_events", bloom.FILTER_SCHEMA)
SEEN_EVENTS_SIZE = Table("seen_events_size", "blocks BIGINT")


def add_daily_users(store: Store, events: DataFrame) -> None:
    """Store a sketch of each day's users. Sketches are mergeable, so late or duplicate loads are safe to append."""
    store.commit(add={DAILY_USERS: sketch_daily_users(events)})


def rolling_users(store: Store) -> DataFrame:
    """Estimate distinct users over the trailing 7 and 28 days, using only the stored sketches."""
    return estimate_rolling_users(store.read(DAILY_USERS))


def rebuild_bloom_filter(store: Store, history: DataFrame) -> None:
    """Replace the stored Bloom filter with one built from the complete events in ``history``."""
    events = history.filter(IS_COMPLETE)
    num_blocks = bloom.required_block_count(events)
    filter_size = create_local_dataframe(
        store.spark, [(num_blocks,)], SEEN_EVENTS_SIZE.schema
    )
    store.commit(
        replace={
            SEEN_EVENTS: bloom.build_filter(events, num_blocks),
            SEEN_EVENTS_SIZE: filter_size,
        }
    )


def flag_possible_duplicates(store: Store, events: DataFrame) -> DataFrame:
    """Deduplicate ``events`` and add a ``maybe_seen`` flag. Events where it is false need no exact lookup."""
    filter_size = store.read(SEEN_EVENTS_SIZE).first()
    if filter_size is None:
        raise ValueError(
            f"{store.root} holds no summary of earlier events; run summarize_history first"
        )
    return bloom.probe_filter(
        distinct_events(events), store.read(SEEN_EVENTS), filter_size.blocks
    )
