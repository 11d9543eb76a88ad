"""Build the clean events and quarantine tables, and recover quarantined records."""

from pyspark.sql import DataFrame

from eventsieve import schema
from eventsieve.functions.sql import exprs, is_in, quote
from eventsieve.jobs.history import event_table, with_event_date, with_is_new
from eventsieve.jobs.run import process_lines
from eventsieve.operators.validation import validate_records
from eventsieve.schema import EVENT_KEY
from eventsieve.sources.scratch import materialize
from eventsieve.sources.store import Store, Table

EVENTS = event_table("event_index BIGINT")
QUARANTINE = Table(
    "quarantine",
    "event_index BIGINT, line_id BIGINT, record_no BIGINT, reason STRING, raw STRING",
)
RECOVERED = Table("recovered", f"{schema.EVENT}, records BIGINT, is_new BOOLEAN")

_EPOCH_SECONDS = r"\A\d{10}\z"
_EPOCH_MILLIS = r"\A\d{13}\z"
_DAY_FIRST = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d:\d\d:\d\d)\z"


def rebuild_clean_events(store: Store, lines: DataFrame) -> None:
    """Rebuild the events and quarantine tables from ``lines``. Quarantined records are not truncated."""
    run = process_lines(lines)
    store.commit(
        replace={
            EVENTS: with_event_date(run.events),
            QUARANTINE: run.numbered.filter("reason IS NOT NULL"),
        }
    )


def replay_quarantine(store: Store) -> None:
    """Move records quarantined only for a recoverable timestamp format into the events table.

    Supported formats are epoch seconds, epoch milliseconds and ``dd/MM/yyyy HH:mm:ss`` in UTC. Events
    already in the table are not inserted again. ``RECOVERED`` logs the events recovered by each replay.
    """
    parsed_time = f"""CASE
        WHEN NOT {is_in("reason", (schema.TIME_NOT_A_STRING, schema.TIME_NOT_ISO))} OR user_id IS NULL THEN NULL
        WHEN event_time_text RLIKE {quote(_EPOCH_SECONDS)} THEN timestamp_seconds(bigint(event_time_text))
        WHEN event_time_text RLIKE {quote(_EPOCH_MILLIS)} THEN timestamp_millis(bigint(event_time_text))
        WHEN event_time_text RLIKE {quote(_DAY_FIRST)}
            THEN try_cast(regexp_replace(event_time_text, {quote(_DAY_FIRST)}, '$3-$2-$1T$4Z') AS TIMESTAMP_LTZ) END"""
    records_df = materialize(
        validate_records(store.read(QUARANTINE).drop("reason")).selectExpr(
            *QUARANTINE.columns, "user_id", f"{parsed_time} AS event_time", "event_type"
        )
    )
    recoverable = records_df.filter("event_time IS NOT NULL").groupBy(*EVENT_KEY)
    recoverable = recoverable.agg(
        *exprs("count(*) AS records", "min(event_index) AS event_index")
    )
    recovered_df = materialize(with_is_new(recoverable, store, EVENTS))
    store.commit(
        add={EVENTS: recovered_df.filter("is_new"), RECOVERED: recovered_df},
        replace={QUARANTINE: records_df.filter("event_time IS NULL")},
    )
