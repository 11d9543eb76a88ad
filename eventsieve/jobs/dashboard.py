"""Build the dashboard tables, either across all uploads or per upload."""

from pyspark.sql import DataFrame

from eventsieve import schema
from eventsieve.functions.clock import bucket_start
from eventsieve.jobs.run import Run, process_each_upload
from eventsieve.operators.numbering import with_position
from eventsieve.operators.ordered import TIME_SLICE, with_running_aggregates
from eventsieve.operators.timeline import filter_by_user
from eventsieve.operators.trend import (
    BUCKET_SECONDS,
    count_trend,
    fill_gaps,
    build_user_chart,
)
from eventsieve.sources.store import Store, Table

STATS = Table("stats", schema.STATS)
SESSIONS = Table("sessions", schema.SESSIONS)
SKIPPED = Table("skipped", schema.SKIPPED)
REASON_COUNTS = Table("reason_counts", "reason STRING, count BIGINT, position BIGINT")
EVENTS = Table("events", f"{schema.EVENT}, event_index BIGINT")
USERS = Table("users", "user_id BIGINT, position BIGINT")
TREND = Table("trend", schema.TREND)


def per_upload_table(table: Table) -> Table:
    """Return the per-upload variant of ``table`` that ``report_each_upload`` writes."""
    return Table(f"upload_{table.name}", f"upload_id BIGINT, {table.schema}")


def refresh_dashboard(store: Store, run: Run) -> None:
    """Overwrite all seven tables in one commit, so that they always reflect the same run."""
    run.deduplicate_once()
    store.commit(
        replace={
            STATS: run.stats,
            SESSIONS: run.sessions.orderBy("user_id"),
            SKIPPED: run.skipped.orderBy("event"),
            REASON_COUNTS: run.reason_counts,
            EVENTS: run.events.orderBy("event_time", "event_index"),
            USERS: with_position(run.sessions.select("user_id"), ["user_id"]),
            TREND: fill_gaps(count_trend(run.events)),
        }
    )


def chosen_timeline(store: Store, user_id: int | None) -> DataFrame:
    """Return the dashboard events for one user, or all users if ``None``, numbered in chronological order."""
    numbered_df = with_position(
        filter_by_user(store.read(EVENTS), user_id), ["event_time", "event_index"]
    )
    return numbered_df.select("position", *EVENTS.columns)


def chosen_chart(store: Store, user_id: int | None) -> DataFrame:
    """Return the dashboard trend matrix for one user, or all users if ``None``, in long format."""
    return build_user_chart(store.read(EVENTS), user_id)


def get_all_timelines(store: Store) -> DataFrame:
    """Return every user's timeline, with each event's ``position``, time bucket and per-type count in that bucket."""
    events_df = store.read(EVENTS).selectExpr(
        "*", f"{bucket_start('event_time', BUCKET_SECONDS)} AS bucket_start"
    )
    numbered_df = with_running_aggregates(
        events_df,
        ["user_id"],
        TIME_SLICE,
        "event_time, event_index",
        position=("sum", "1"),
    )
    bucket_count = (
        "count(*) OVER (PARTITION BY user_id, bucket_start, event_type) AS bucket_count"
    )
    return numbered_df.selectExpr(
        "user_id", "position", *EVENTS.columns[1:], "bucket_start", bucket_count
    )


def report_each_upload(store: Store, uploads: DataFrame) -> None:
    """Overwrite the per-upload counters, sessions, skipped records, reason counts and events."""
    runs = process_each_upload(uploads)
    tables = {
        STATS: uploads.select("upload_id")
        .join(runs.stats, "upload_id", "left")
        .fillna(0),
        SESSIONS: runs.sessions,
        SKIPPED: runs.skipped,
        REASON_COUNTS: runs.reason_counts,
        EVENTS: runs.events,
    }
    # Sorting enables data skipping for queries that filter on upload_id.
    store.commit(
        replace={
            per_upload_table(table): df.sortWithinPartitions("upload_id")
            for table, df in tables.items()
        }
    )
