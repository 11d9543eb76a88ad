"""Merge incremental loads of the event log into a single deduplicated table."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from eventsieve import schema
from eventsieve.functions.clock import timestamp_literal, utc_week_start
from eventsieve.functions.sql import exprs
from eventsieve.jobs.history import event_table, with_is_new
from eventsieve.operators.counters import sum_columns
from eventsieve.operators.dedup import IS_COMPLETE
from eventsieve.schema import EVENT_KEY
from eventsieve.sources.scratch import cached
from eventsieve.sources.store import Store, Table

EVENTS = event_table("event_index BIGINT")
REJECTED = Table("rejected", f"load_week DATE, {schema.EVENT_LOG}")
LEDGER = Table(
    "ledger",
    "load_week DATE, rows_in BIGINT, rejected BIGINT, repeats_in_load BIGINT,"
    " already_stored BIGINT, inserted BIGINT, stored_after BIGINT",
    key=("load_week",),
)


def merge_weekly_loads(store: Store, log: DataFrame) -> None:
    """Merge ``log`` as one load per UTC arrival week, oldest first; the latest merged week may include new rows.

    Each week in ``log`` must contain all its rows to date. Weeks whose row count matches the ledger are skipped.
    """
    weekly_counts = log.groupBy(*exprs(utc_week_start("received_at"))).count().collect()
    merged_counts = dict(store.read(LEDGER).select("load_week", "rows_in").collect())
    for load_week, rows_in in sorted(weekly_counts):
        if merged_counts.get(load_week) != rows_in:
            start = datetime.combine(load_week, time())
            week_filter = f"received_at >= {timestamp_literal(start)} AND received_at < {timestamp_literal(start + timedelta(weeks=1))}"
            merge_load(store, log.filter(week_filter), load_week)


def merge_load(store: Store, load_df: DataFrame, load_week: date) -> None:
    """Write a load's new events, incomplete rows and ledger entry in one commit.

    The latest week can be merged again with additional rows, provided the load also contains the previous ones. Any
    other change to a merged week would make the ledger inconsistent, and raises a ``ValueError``.
    """
    load_week_expr = f"DATE '{load_week}' AS load_week"
    ledger_rows = (
        store.read(LEDGER)
        .filter(f"load_week >= DATE '{load_week}'")
        .orderBy("load_week")
        .take(2)
    )
    prev_entry = (
        ledger_rows[0]
        if ledger_rows and ledger_rows[0].load_week == load_week
        else None
    )
    rejected_df = load_df.filter(f"NOT {IS_COMPLETE}").selectExpr(
        load_week_expr, *REJECTED.columns[1:]
    )
    events_df = (
        load_df.filter(IS_COMPLETE)
        .groupBy(*EVENT_KEY)
        .agg(*exprs("min(event_index) AS event_index", "count(*) AS copies"))
    )
    with cached(with_is_new(events_df, store, EVENTS)) as events_df:
        entry_df = _build_ledger_entry(
            events_df, rejected_df, store.read(LEDGER), load_week
        ).selectExpr(load_week_expr, "*")
        if prev_entry:
            rows_in = load_df.count()
            existing_count = events_df.filter("NOT is_new").count()
            if rows_in == prev_entry.rows_in and existing_count == events_df.count():
                return
            if (
                len(ledger_rows) > 1
                or rows_in < prev_entry.rows_in
                or existing_count < prev_entry.inserted + prev_entry.already_stored
            ):
                raise ValueError(
                    f"The week of {load_week} was merged with {prev_entry.rows_in} rows, and now has others."
                )
            rejected_df = rejected_df.exceptAll(
                store.read(REJECTED).filter(f"load_week = DATE '{load_week}'")
            )
        store.commit(
            add={
                EVENTS: events_df.filter("is_new"),
                REJECTED: rejected_df,
                LEDGER: entry_df,
            }
        )


def _build_ledger_entry(
    events_df: DataFrame, rejected_df: DataFrame, ledger_df: DataFrame, load_week: date
) -> DataFrame:
    event_metrics = (
        "copies AS rows_in",
        "copies - 1 AS repeats_in_load",
        "int(NOT is_new) AS already_stored",
        "int(is_new) AS inserted",
        "int(is_new) AS stored_after",
    )
    return sum_columns(
        LEDGER.columns[1:],
        events_df.selectExpr(*event_metrics),
        rejected_df.selectExpr("1 AS rows_in", "1 AS rejected"),
        ledger_df.selectExpr("inserted AS stored_after"),
        # Rows inserted by a previous load of the same week count as inserted rather than already stored.
        ledger_df.filter(f"load_week = DATE '{load_week}'").selectExpr(
            "inserted", "-inserted AS already_stored"
        ),
    )
