"""Maintain a per-user sessions table incrementally, without rereading historical events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve import schema
from eventsieve.operators.dedup import distinct_events
from eventsieve.operators.sessions import (
    SESSION_COLUMNS,
    validate_sessions,
    extend_sessions,
)
from eventsieve.sources.store import Store, Table

SESSIONS = Table(
    "sessions", f"{schema.SESSIONS}, change STRING, load_id STRING", key=("user_id",)
)
REJECTED = Table("rejected_sessions", f"{schema.SESSIONS}, reason STRING")


def import_sessions(store: Store, sessions: DataFrame) -> None:
    """Initialize the table from an existing summary, quarantining invalid rows. No-op if the table exists."""
    if store.has_table(SESSIONS):
        return
    validated = validate_sessions(sessions)
    accepted = validated.filter("reason IS NULL").selectExpr(
        "*", "string(NULL) AS change", "string(NULL) AS load_id"
    )
    store.commit(
        add={SESSIONS: accepted, REJECTED: validated.filter("reason IS NOT NULL")}
    )


def upsert_load(store: Store, events: DataFrame, load_id: str) -> None:
    """Merge a load of previously unseen events into the table, upserting only the affected users.

    Idempotent: each ``load_id`` is applied only once.
    """
    step = f"load {load_id}"
    if not store.has_applied(step):
        updates = extend_sessions(store.read(SESSIONS), distinct_events(events))
        store.commit(
            add={SESSIONS: updates.withColumn("load_id", F.lit(load_id))}, step=step
        )


def read_sessions_after_load(store: Store, load_id: str) -> DataFrame:
    """Return the sessions with the ``change`` made to each user by ``load_id``, which must be the latest load."""
    change = F.when(F.col("load_id") == load_id, F.col("change")).otherwise("unchanged")
    return store.read(SESSIONS).select(*SESSION_COLUMNS, change.alias("change"))
