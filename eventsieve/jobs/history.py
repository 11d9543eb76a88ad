"""Event lookups against a stored event table partitioned by ``event_date``."""

from pyspark.sql import DataFrame

from eventsieve import schema
from eventsieve.functions.clock import DAY, slot, utc_date
from eventsieve.schema import EVENT_KEY
from eventsieve.sources.store import Store, Table

# Above this many distinct dates, skip partition pruning and scan the whole table.
MAX_LISTED_DATES = 5000


def event_table(*extra_fields: str) -> Table:
    """Return the table definition for deduplicated events, partitioned by ``event_date``."""
    return Table(
        "events",
        ", ".join((schema.EVENT, *extra_fields, "event_date DATE")),
        partition_by="event_date",
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column."""
    return events.selectExpr("*", f"{utc_date('event_time')} AS event_date")


def with_is_new(
    events: DataFrame,
    store: Store,
    table: Table,
    few: bool = False,
    users: DataFrame | None = None,
) -> DataFrame:
    """Add ``event_date`` and an ``is_new`` flag that is false for events already in ``table``.

    Only the partitions for dates present in ``events`` are read, regardless of how much history the table has.
    Collecting those dates takes an extra pass over ``events``, so it should be cheap to compute.
    With ``few``, the table is first semi-joined to ``events``. If Spark considers them small enough to
    broadcast, the table is scanned but never shuffled.
    ``users``, the ``user_id`` values of all the events, filters it the same way and can be broadcast far more often.
    """
    dated_events = with_event_date(events)
    if not store.has_table(table):
        return dated_events.selectExpr("*", "true AS is_new")
    distinct_days = (
        events.filter("event_time IS NOT NULL")
        .selectExpr(slot("event_time", DAY))
        .distinct()
    )
    day_literals = [str(day) for (day,) in distinct_days.take(MAX_LISTED_DATES + 1)]
    partition_filter = f"unix_date(event_date) IN ({', '.join(day_literals) or 'NULL'})"
    existing = store.read(table).filter(
        partition_filter if len(day_literals) <= MAX_LISTED_DATES else "true"
    )
    existing = existing.selectExpr(*EVENT_KEY, "true AS stored")
    if users is not None:
        existing = existing.join(users, "user_id", "left_semi")
    if few:
        existing = existing.join(events, list(EVENT_KEY), "left_semi")
    return dated_events.join(existing, list(EVENT_KEY), "left").selectExpr(
        *dated_events.columns, "stored IS NULL AS is_new"
    )
