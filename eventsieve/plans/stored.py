"""Queries that run a job in a new workspace and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from eventsieve import schema
from eventsieve.jobs import (
    archive,
    clean_events,
    dashboard,
    event_merge,
    fault_report,
    purge,
    session_table,
    trend_restatement,
    upload_ingest,
)
from eventsieve.jobs.csv_export import write_skipped_csv
from eventsieve.jobs.run import process_uploads
from eventsieve.plans import events
from eventsieve.plans.shared_sql import WITH_EVENTS
from eventsieve.sources import tables
from eventsieve.sources.csv import read_csv, write_csv
from eventsieve.sources.scratch import new_workspace
from eventsieve.sources.store import Store


def sessions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-user sessions from the typed event log to CSV and read them back."""
    path = new_workspace(spark, "sessions")
    write_csv(events.session_summary(spark, data_dir), path, "user_id")
    return read_csv(spark, path, schema.SESSIONS)


SESSIONS_CSV_SQL = events.SESSION_SUMMARY_SQL


def skipped_audit_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export skipped upload records (number, reason and evidence) to the audit CSV and read them back."""
    path = new_workspace(spark, "skipped-audit")
    write_skipped_csv(process_uploads(tables.read_uploads(spark, data_dir)), path)
    return read_csv(spark, path, schema.SKIPPED)


def file_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of each skipped upload record's error, with its line and column."""
    store = Store(spark, new_workspace(spark, "fault-report"))
    fault_report.report_upload_faults(store, tables.read_uploads(spark, data_dir))
    return store.read(fault_report.UPLOAD_FAULTS).drop("expected", "found")


def upload_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for each upload as a separate run and return the per-upload counters."""
    store = Store(spark, new_workspace(spark, "upload-reports"))
    dashboard.report_each_upload(store, tables.read_uploads(spark, data_dir))
    return store.read(dashboard.per_upload_table(dashboard.STATS))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all dashboard tables from the uploads and return the gap-filled trend."""
    store = Store(spark, new_workspace(spark, "dashboard"))
    dashboard.refresh_dashboard(
        store, process_uploads(tables.read_uploads(spark, data_dir))
    )
    return store.read(dashboard.TREND)


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each upload's raw bytes and return its size, digest and decoded text."""
    store = Store(spark, new_workspace(spark, "archive"))
    archive.archive_uploads(store, tables.read_uploads(spark, data_dir))
    return store.read(archive.ARCHIVE).drop("uploaded_at", "payload")


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the uploads and rebuild the per-user sessions using only the verified archive."""
    store = Store(spark, new_workspace(spark, "archive"))
    archive.archive_uploads(store, tables.read_uploads(spark, data_dir))
    return process_uploads(archive.restore_uploads(store)).sessions


def clean_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the line feed into date-partitioned clean events and a quarantine table, and return the events."""
    store = Store(spark, new_workspace(spark, "clean-events"))
    clean_events.rebuild_clean_events(store, tables.event_lines(spark, data_dir))
    return store.read(clean_events.EVENTS)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge quarantined records with epoch or day-first timestamps into the clean events; return the recovered rows."""
    store = Store(spark, new_workspace(spark, "clean-events"))
    clean_events.rebuild_clean_events(store, tables.event_lines(spark, data_dir))
    clean_events.replay_quarantine(store)
    return store.read(clean_events.RECOVERED)


def resumable_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads, skipping duplicate files, and return the per-upload ingestion ledger."""
    store = Store(spark, new_workspace(spark, "upload-ingest"))
    upload_ingest.ingest_uploads(store, tables.read_uploads(spark, data_dir), commits=2)
    return store.read(upload_ingest.LEDGER).drop("sha256")


def incremental_event_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the event log into a deduplicated events table in weekly batches and return the ledger."""
    store = Store(spark, new_workspace(spark, "event-merge"))
    event_merge.merge_weekly_loads(store, tables.event_log(spark, data_dir))
    return store.read(event_merge.LEDGER)


INCREMENTAL_EVENT_MERGE_SQL = f"""{WITH_EVENTS}, loads AS (
    SELECT date_trunc('week', received_at)::DATE AS load_week, count(*) AS rows_in, count(arrival) AS complete_rows,
           count(DISTINCT events.event_index) AS distinct_events,
           count(DISTINCT events.event_index) FILTER (arrival >= date_trunc('week', received_at)) AS inserted
    FROM log LEFT JOIN events USING (user_id, event_time, event_type) GROUP BY 1
)
SELECT load_week, rows_in, rows_in - complete_rows AS rejected, complete_rows - distinct_events AS repeats_in_load,
       distinct_events - inserted AS already_stored, inserted,
       sum(inserted) OVER (ORDER BY load_week)::BIGINT AS stored_after
FROM loads"""


def session_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the event log into a copy of the session table and return the table with each user's change type."""
    store = Store(spark, new_workspace(spark, "session-table"))
    session_table.import_sessions(store, tables.stored_sessions(spark, data_dir))
    session_table.upsert_load(store, tables.event_log(spark, data_dir), "event_log")
    return session_table.read_sessions_after_load(store, "event_log")


SESSION_TABLE_UPSERT_SQL = f"""{WITH_EVENTS}, old AS (
    SELECT * FROM stored_sessions
    WHERE strftime(try_strptime(session_start, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = session_start
      AND strftime(try_strptime(session_end, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = session_end
      AND session_start BETWEEN '0001' AND session_end AND event_count > 0
), new AS (
    SELECT user_id, strftime(min(event_time), '%Y-%m-%dT%H:%M:%SZ') AS session_start,
           strftime(max(event_time), '%Y-%m-%dT%H:%M:%SZ') AS session_end, count(*) AS event_count
    FROM events GROUP BY user_id
)
SELECT user_id, least(old.session_start, new.session_start) AS session_start,
       greatest(old.session_end, new.session_end) AS session_end,
       coalesce(old.event_count, 0) + coalesce(new.event_count, 0) AS event_count,
       CASE WHEN old.event_count IS NULL THEN 'inserted' WHEN new.event_count IS NULL THEN 'unchanged'
            ELSE 'updated' END AS change
FROM old FULL JOIN new USING (user_id)"""


def late_trend_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trend with a one-hour delay, restate it for late-arriving events, and return the corrections."""
    store = Store(spark, new_workspace(spark, "published-trend"))
    counts = trend_restatement.count_by_deadline(tables.event_log(spark, data_dir))
    trend_restatement.publish_trend(store, counts)
    trend_restatement.correct_trend(store, counts)
    return store.read(trend_restatement.CORRECTIONS)


LATE_TREND_RESTATEMENT_SQL = f"""{WITH_EVENTS}
SELECT bucket_start, event_type, count(*) FILTER (arrival < bucket_start + INTERVAL 65 MINUTE) AS published_count,
       count(*) AS final_count, max(arrival) AS last_arrival
FROM events GROUP BY bucket_start, event_type HAVING final_count > published_count"""


def account_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log's events, sessions and trend, purge confirmed bot accounts, and return the trend changes."""
    store = Store(spark, new_workspace(spark, "purge"))
    purge.publish_log(store, tables.event_log(spark, data_dir))
    trend_before = store.read(purge.TREND).withColumnRenamed("event_count", "before")
    purge.purge_accounts(
        store, purge.get_confirmed_bots(tables.user_reviews(spark, data_dir))
    )
    joined = trend_before.join(
        store.read(purge.TREND), ["bucket_start", "event_type"], "left"
    ).fillna(0)
    return joined.selectExpr(
        "bucket_start",
        "event_type",
        "before - event_count AS removed_events",
        "event_count",
    )


ACCOUNT_PURGE_SQL = f"""{WITH_EVENTS}, verdicts AS (
    SELECT user_id, suspicious FROM user_reviews WHERE suspicious IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT bucket_start, event_type, count(*) FILTER (suspicious) AS removed_events,
       count(*) - removed_events AS event_count
FROM events LEFT JOIN verdicts USING (user_id) GROUP BY bucket_start, event_type"""
