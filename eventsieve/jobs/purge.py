"""Purge accounts, such as confirmed bots, from the events, sessions and trend tables."""

from pyspark.sql import DataFrame

from eventsieve import schema
from eventsieve.functions.sql import exprs
from eventsieve.operators.dedup import deduplicate_events
from eventsieve.operators.sessions import summarize_users
from eventsieve.operators.trend import count_trend
from eventsieve.sources.scratch import cached, materialize
from eventsieve.sources.store import Store, Table

EVENTS = Table("events", f"{schema.EVENT}, event_index BIGINT, received_at TIMESTAMP")
SESSIONS = Table("sessions", schema.SESSIONS)
TREND = Table("trend", schema.TREND)


def publish_log(store: Store, log: DataFrame) -> None:
    """Rebuild the events, sessions and trend tables from the event log."""
    with cached(deduplicate_events(log, "received_at")) as events:
        store.commit(
            replace={
                EVENTS: events,
                SESSIONS: summarize_users(events),
                TREND: count_trend(events),
            }
        )


def purge_accounts(store: Store, accounts: DataFrame) -> None:
    """Delete the users in ``accounts`` from the tables written by ``publish_log``, in a single commit.

    Only events that are still stored are subtracted from the trend, so a purge is safe to interrupt and rerun.
    Older table versions stay on disk until the folders listed by ``Store.superseded_folders`` are deleted.
    """
    users = materialize(accounts.select("user_id").distinct())
    events = store.read(EVENTS)
    purged_counts = count_trend(events.join(users, "user_id", "left_semi"))
    signed_counts = store.read(TREND).unionByName(
        purged_counts.withColumn("event_count", -purged_counts.event_count)
    )
    trend = signed_counts.groupBy("bucket_start", "event_type").agg(
        *exprs("sum(event_count) AS event_count")
    )
    store.commit(
        replace={
            EVENTS: events.join(users, "user_id", "left_anti"),
            SESSIONS: store.read(SESSIONS).join(users, "user_id", "left_anti"),
            TREND: trend.filter("event_count > 0"),
        }
    )


def get_confirmed_bots(reviews: DataFrame) -> DataFrame:
    """Return the users whose latest non-null review verdict is suspicious."""
    latest_verdict_expr = (
        "max_by(suspicious, struct(reviewed_at, review_id)) AS suspicious"
    )
    verdicts = (
        reviews.filter("suspicious IS NOT NULL")
        .groupBy("user_id")
        .agg(*exprs(latest_verdict_expr))
    )
    return verdicts.filter("suspicious").select("user_id")
