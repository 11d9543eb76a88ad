"""Tests for jobs that persist tables: output, idempotency and recovery from interrupted commits."""

import hashlib
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from eventsieve import Store, process_uploads, schema
from eventsieve.jobs import (
    archive,
    clean_events,
    dashboard,
    event_merge,
    purge,
    session_table,
    trend_restatement,
    upload_ingest,
)
from eventsieve.plans import stored, trends
from eventsieve.sources import tables
from eventsieve.sources.scratch import create_local_dataframe
from tests import brute_force
from tests.brute_force import (
    compute_summary_counts,
    events,
    deduplicate_events,
    group_by,
    line_records,
    rank_by_count,
    skipped,
    upload_records,
)
from tests.support import assert_same_rows, time_at, read_table, rows, run_sql


def test_dashboard_tables_reflect_only_latest_run(spark, odd_dir, store):
    uploads_df = tables.read_uploads(spark, odd_dir)
    dashboard.refresh_dashboard(
        store, process_uploads(uploads_df.filter("upload_id > 40"))
    )
    dashboard.refresh_dashboard(store, process_uploads(uploads_df))
    records = upload_records(odd_dir)
    sessions = brute_force.sessions(records)
    assert_same_rows(store.read(dashboard.STATS), [compute_summary_counts(records)])
    assert_same_rows(store.read(dashboard.SESSIONS), sessions)
    assert_same_rows(
        store.read(dashboard.SKIPPED),
        [(r.index, *r.evidence) for r in skipped(records)],
    )
    assert_same_rows(
        store.read(dashboard.REASON_COUNTS),
        rank_by_count(r.reason for r in skipped(records)),
    )
    assert_same_rows(
        store.read(dashboard.USERS),
        [(session[0], rank) for rank, session in enumerate(sessions, start=1)],
    )
    sorted_events = sorted(deduplicate_events(records), key=lambda r: (r.time, r.index))
    assert rows(store.read(dashboard.EVENTS)) == [
        (*r.event, r.index) for r in sorted_events
    ]


def test_dashboard_trend(spark, data_dir):
    expected, step = [], timedelta(minutes=5)
    for event_type, group in group_by(
        events(upload_records(data_dir)), lambda event: event[2]
    ).items():
        counts = Counter(brute_force.floor_time(event[1], 5) for event in group)
        start, end = min(counts), max(counts)
        expected += [
            (start + n * step, event_type, counts[start + n * step])
            for n in range((end - start) // step + 1)
        ]
    assert_same_rows(stored.dashboard_refresh(spark, data_dir), expected)


def test_each_upload_is_reported_independently(spark, data_dir, store):
    dashboard.report_each_upload(store, tables.read_uploads(spark, data_dir))
    by_upload = group_by(upload_records(data_dir), lambda r: r.source)
    row_builders = {
        dashboard.STATS: lambda records: [compute_summary_counts(records)],
        dashboard.SESSIONS: brute_force.sessions,
        dashboard.SKIPPED: lambda records: [
            (r.record_no, *r.evidence) for r in skipped(records)
        ],
        dashboard.REASON_COUNTS: lambda records: rank_by_count(
            r.reason for r in skipped(records)
        ),
        dashboard.EVENTS: lambda records: [
            (*r.event, r.record_no) for r in deduplicate_events(records)
        ],
    }
    for table, build_rows in row_builders.items():
        expected = [
            (upload_id, *row)
            for upload_id, *_ in read_table(data_dir, "uploads")
            for row in build_rows(by_upload[upload_id])
        ]
        assert_same_rows(store.read(dashboard.per_upload_table(table)), expected)


def test_archive_stores_each_upload_once(spark, data_dir, store):
    def describe_payload(payload):
        if payload is None:
            return (None,) * 4
        text = payload.decode(errors="replace")
        return (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            text,
            text.encode() == payload,
        )

    uploads_df = tables.read_uploads(spark, data_dir)
    archive.archive_uploads(store, uploads_df.filter("file_name IS NULL"))
    archive.archive_uploads(store, uploads_df)
    assert_same_rows(
        store.read(archive.ARCHIVE),
        [(*row, *describe_payload(row[3])) for row in read_table(data_dir, "uploads")],
    )


def test_sessions_can_be_rebuilt_from_archive(spark, odd_dir):
    assert_same_rows(
        stored.archive_replay(spark, odd_dir),
        brute_force.sessions(upload_records(odd_dir)),
    )


def test_restore_fails_on_corrupt_archive(spark, odd_dir, store):
    archive.archive_uploads(store, tables.read_uploads(spark, odd_dir))
    corrupt_df = store.read(archive.ARCHIVE).selectExpr(
        "* EXCEPT (payload)", "substring(payload, 2) AS payload"
    )
    store.commit(replace={archive.ARCHIVE: corrupt_df})
    with pytest.raises(PySparkException, match="is damaged"):
        archive.restore_uploads(store).collect()


def parse_recovered_time(record):
    text = brute_force.as_text(record.sent_time)
    if (
        record.reason not in ("event_time not a string", "invalid ISO-8601")
        or record.user is None
    ):
        return None
    if re.fullmatch(r"[0-9]{10}|[0-9]{13}", text):
        return brute_force.from_epoch_millis(int(text.ljust(13, "0")))
    try:
        return datetime.strptime(text, "%d/%m/%Y %H:%M:%S") if len(text) == 19 else None
    except ValueError:
        return None


def test_clean_events_rebuild_and_idempotent_quarantine_replay(spark, data_dir, store):
    records = line_records(data_dir)
    clean_events.rebuild_clean_events(store, tables.event_lines(spark, data_dir))
    assert_same_rows(
        store.read(clean_events.EVENTS),
        [(*r.event, r.index, r.time.date()) for r in deduplicate_events(records)],
    )

    clean_events.replay_quarantine(store)
    clean_events.replay_quarantine(store)
    existing = events(records)
    recovered = Counter(
        (r.user, parse_recovered_time(r), r.event[2])
        for r in records
        if parse_recovered_time(r)
    )
    assert_same_rows(
        store.read(clean_events.RECOVERED),
        [(*event, n, event not in existing) for event, n in recovered.items()],
    )
    assert_same_rows(
        store.read(clean_events.EVENTS).drop("event_index", "event_date"),
        existing | set(recovered),
    )
    remaining = [
        (r.index, r.source, r.record_no, r.reason, r.raw)
        for r in skipped(records)
        if not parse_recovered_time(r)
    ]
    assert_same_rows(store.read(clean_events.QUARANTINE), remaining)


def test_upload_ingest_resumes_after_interruption(
    spark, data_dir, store, stop_before_commit
):
    uploads_df = tables.read_uploads(spark, data_dir)
    stop_before_commit(after=1)
    with pytest.raises(InterruptedError):
        upload_ingest.ingest_uploads(store, uploads_df, commits=2)
    store = Store(spark, store.root)
    upload_ingest.ingest_uploads(store, uploads_df)
    upload_ingest.ingest_uploads(store, uploads_df)

    by_upload = group_by(upload_records(data_dir), lambda r: r.source)
    ledger = []
    quarantine = []
    first_id_by_payload = {}
    seen = set()
    for upload_id, _, _, payload in sorted(read_table(data_dir, "uploads")):
        records = by_upload[upload_id]
        if not payload:
            ledger.append((upload_id, "empty", None, 0, 0, 0))
        elif first_id_by_payload.setdefault(payload, upload_id) != upload_id:
            ledger.append((upload_id, "repeat", first_id_by_payload[payload], 0, 0, 0))
        else:
            ledger.append(
                (
                    upload_id,
                    "loaded",
                    None,
                    len(records),
                    len(skipped(records)),
                    len(events(records) - seen),
                )
            )
            quarantine += [
                (upload_id, r.record_no, *r.evidence) for r in skipped(records)
            ]
            seen |= events(records)
    assert_same_rows(store.read(upload_ingest.LEDGER).drop("sha256"), ledger)
    assert_same_rows(store.read(upload_ingest.QUARANTINE), quarantine)
    assert_same_rows(
        store.read(upload_ingest.EVENTS).drop("upload_id", "event_date"), seen
    )


def test_event_merge_resumes_after_interruption(
    spark, odd_dir, store, stop_before_commit
):
    log_df = tables.event_log(spark, odd_dir)
    stop_before_commit(after=2)
    with pytest.raises(InterruptedError):
        event_merge.merge_weekly_loads(store, log_df)
    store = Store(spark, store.root)
    event_merge.merge_weekly_loads(store, log_df)
    event_merge.merge_weekly_loads(store, log_df)

    all_rows = read_table(odd_dir, "event_log")
    rows_by_key = group_by(
        [row for row in all_rows if None not in row], lambda row: row[1:4]
    )
    deduplicated = [
        min(group, key=lambda row: (row[4].isocalendar()[:2], row[0]))
        for group in rows_by_key.values()
    ]
    assert_same_rows(
        store.read(event_merge.EVENTS),
        [(*row[1:4], row[0], row[2].date()) for row in deduplicated],
    )
    assert_same_rows(
        store.read(event_merge.REJECTED).drop("load_week"),
        [row for row in all_rows if None in row],
    )
    assert_same_rows(
        store.read(event_merge.LEDGER),
        run_sql(odd_dir, stored.INCREMENTAL_EVENT_MERGE_SQL)[1],
    )


def test_partially_merged_week_is_completed_on_next_run(spark, store):
    week = [(day, 7, time_at(days=day), "view", time_at(days=day)) for day in range(6)]
    week += [
        (10 + day, None, time_at(), "view", time_at(days=day)) for day in (0, 0, 4)
    ] + [(20, 7, time_at(), "view", time_at(days=5))]
    log_df = create_local_dataframe(spark, week, schema.EVENT_LOG)
    event_merge.merge_weekly_loads(store, log_df.filter("event_index IN (0, 1, 10)"))
    event_merge.merge_weekly_loads(store, log_df)
    assert rows(store.read(event_merge.LEDGER)) == [
        (time_at().date(), 10, 3, 1, 0, 6, 6)
    ]
    assert (
        store.read(event_merge.EVENTS).count(),
        store.read(event_merge.REJECTED).count(),
    ) == (6, 3)

    event_merge.merge_weekly_loads(
        store,
        create_local_dataframe(
            spark, [(30, 8, time_at(), "view", time_at(days=7))], schema.EVENT_LOG
        ),
    )
    with pytest.raises(ValueError, match="was merged with 10 rows"):
        event_merge.merge_weekly_loads(store, log_df.union(log_df.limit(1)))


def test_purge_is_idempotent_after_interruption(
    spark, odd_dir, store, tmp_path, stop_before_commit
):
    log_df = tables.event_log(spark, odd_dir)
    accounts_df = create_local_dataframe(
        spark, [(1,), (1,), (2,), (-99,), (None,)], "user_id BIGINT"
    )
    purge.publish_log(store, log_df)
    stop_before_commit()
    with pytest.raises(InterruptedError):
        purge.purge_accounts(store, accounts_df)
    for _ in range(2):
        purge.purge_accounts(store, accounts_df)
    expected_store = Store(spark, str(tmp_path / "other"))
    purge.publish_log(expected_store, log_df.filter("user_id NOT IN (1, 2)"))
    for table in (purge.EVENTS, purge.SESSIONS, purge.TREND):
        assert_same_rows(store.read(table), rows(expected_store.read(table)))
    assert (
        len(store.superseded_folders()),
        len(store.superseded_folders(keep_commits=2)),
    ) == (9, 6)


def test_session_upsert_applies_each_load_exactly_once(
    spark, odd_dir, store, stop_before_commit
):
    log_df = tables.event_log(spark, odd_dir)
    existing_sessions_df = tables.stored_sessions(spark, odd_dir)
    session_table.import_sessions(store, existing_sessions_df)
    stop_before_commit()
    with pytest.raises(InterruptedError):
        session_table.upsert_load(store, log_df, "march")
    assert sorted(
        row[0] for row in rows(Store(spark, store.root).read(session_table.SESSIONS))
    ) == [1, 2, 500]
    for _ in range(2):
        session_table.import_sessions(store, existing_sessions_df)
        session_table.upsert_load(store, log_df, "march")
    assert_same_rows(
        session_table.read_sessions_after_load(store, "march"),
        run_sql(odd_dir, stored.SESSION_TABLE_UPSERT_SQL)[1],
    )
    assert (
        store.read(session_table.REJECTED).count() == existing_sessions_df.count() - 3
    )


def test_corrections_update_published_trend(spark, odd_dir, store):
    counts_df = trend_restatement.count_by_deadline(tables.event_log(spark, odd_dir))
    for step in (trend_restatement.publish_trend, trend_restatement.correct_trend) * 2:
        step(store, counts_df)
    assert_same_rows(
        store.read(trend_restatement.TREND),
        run_sql(odd_dir, trends.TREND_COUNTS_SQL)[1],
    )
    assert_same_rows(
        store.read(trend_restatement.CORRECTIONS),
        run_sql(odd_dir, stored.LATE_TREND_RESTATEMENT_SQL)[1],
    )
