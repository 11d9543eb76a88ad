"""Continuous ingestion of raw files and lines.

These jobs accept arbitrarily late data, so events must be retained indefinitely. They are stored in a
date-partitioned table rather than in streaming state, and each batch reads only the partitions it touches.
"""

from pyspark.sql import DataFrame, SparkSession

from eventsieve import schema
from eventsieve.jobs.history import event_table, with_is_new
from eventsieve.operators.counters import sum_columns, count_records_per_event
from eventsieve.operators.records import line_records
from eventsieve.operators.sessions import extend_sessions
from eventsieve.operators.validation import (
    validate_records,
    skipped_records,
    valid_events,
    clear_valid_record_text,
)
from eventsieve.sources.scratch import cached
from eventsieve.sources.store import Store, Table
from eventsieve.sources.watched import (
    arrived_records,
    coalesce_file_batch,
    warn_of_hidden_files,
    read_file_stream,
)
from eventsieve.streaming.base import (
    AVAILABLE_NOW,
    StreamJob,
    Trigger,
    start_commit_sink,
)

_LINE_COLUMNS = ("line_id", "record_no", "producer", "received_at")
_LINE_FIELDS = (
    "line_id BIGINT, record_no BIGINT, producer STRING, received_at TIMESTAMP"
)

EVENTS = event_table()
SESSIONS = Table("sessions", schema.SESSIONS, key=("user_id",))
FILE_QUARANTINE = Table(
    "quarantine", f"file_path STRING, record_no BIGINT, {schema.EVIDENCE}"
)
VALID_RECORDS = Table("valid_records", f"{_LINE_FIELDS}, {schema.EVENT}")
LINE_QUARANTINE = Table("quarantine", f"{_LINE_FIELDS}, {schema.EVIDENCE}")
USERS = Table("users", "user_id BIGINT")
STATS = Table("stats", schema.STATS)


def start_file_sessions(
    spark: SparkSession,
    folder: str,
    root: str,
    trigger: Trigger = AVAILABLE_NOW,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Watch ``folder`` for event files and incrementally update ``SESSIONS``, ``EVENTS`` and ``FILE_QUARANTINE``."""
    is_new_listing = True

    def apply_batch(batch_df: DataFrame, store: Store) -> None:
        nonlocal is_new_listing
        if is_new_listing:
            warn_of_hidden_files(spark, folder)
        # With availableNow, all batches come from a single listing of the folder.
        is_new_listing = not trigger.get("availableNow")
        with (
            cached(coalesce_file_batch(batch_df)) as files_df,
            cached(
                clear_valid_record_text(validate_records(arrived_records(files_df)))
            ) as validated_df,
            cached(valid_events(validated_df).select("user_id").distinct()) as users_df,
        ):
            skipped_df = skipped_records(validated_df, "file_path", "record_no")
            events_df = with_is_new(
                valid_events(validated_df).distinct(), store, EVENTS, users=users_df
            )
            with cached(events_df.filter("is_new")) as new_events_df:
                sessions_df = extend_sessions(
                    store.read(SESSIONS).join(users_df, "user_id", "left_semi"),
                    new_events_df,
                )
                store.commit(
                    add={
                        EVENTS: new_events_df,
                        SESSIONS: sessions_df,
                        FILE_QUARANTINE: skipped_df,
                    }
                )

    return StreamJob(
        start_commit_sink(
            read_file_stream(spark, folder, files_per_batch), root, apply_batch, trigger
        )
    )


def start_quarantine(
    lines: DataFrame, root: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamJob:
    """Route each record of a stream of lines to either ``VALID_RECORDS`` or ``LINE_QUARANTINE``."""

    def apply_batch(batch_df: DataFrame, store: Store) -> None:
        with cached(
            clear_valid_record_text(validate_records(line_records(batch_df)))
        ) as validated_df:
            store.commit(
                add={
                    VALID_RECORDS: valid_events(validated_df, *_LINE_COLUMNS),
                    LINE_QUARANTINE: skipped_records(validated_df, *_LINE_COLUMNS),
                }
            )

    return StreamJob(start_commit_sink(lines, root, apply_batch, trigger))


def start_counters(
    lines: DataFrame, root: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamJob:
    """Incrementally update the five exact counters in ``STATS`` from a stream of lines."""

    def apply_batch(batch_df: DataFrame, store: Store) -> None:
        with (
            cached(
                count_records_per_event(validate_records(line_records(batch_df)))
            ) as record_counts_df,
            cached(
                with_is_new(
                    record_counts_df.filter("user_id IS NOT NULL"),
                    store,
                    EVENTS,
                    few=True,
                )
            ) as events_df,
        ):
            new_users_df = (
                events_df.select("user_id")
                .distinct()
                .join(store.read(USERS), "user_id", "left_anti")
            )
            valid_count_exprs = (
                "records AS total_events",
                "records AS valid_events",
                "records - int(is_new) AS duplicates_removed",
            )
            counters_df = sum_columns(
                schema.COUNTERS,
                store.read(STATS),
                events_df.selectExpr(*valid_count_exprs),
                record_counts_df.filter("user_id IS NULL").selectExpr(
                    "records AS total_events", "records AS skipped_events"
                ),
                new_users_df.selectExpr("1 AS unique_users"),
            )
            store.commit(
                add={EVENTS: events_df.filter("is_new"), USERS: new_users_df},
                replace={STATS: counters_df},
            )

    return StreamJob(start_commit_sink(lines, root, apply_batch, trigger))


def current_counters(store: Store) -> DataFrame:
    """Return the committed counters, or zeros before the first batch."""
    return sum_columns(schema.COUNTERS, store.read(STATS))
