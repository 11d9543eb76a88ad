"""Test that streaming results match batch results across micro-batches, restarts and batch replays."""

import gzip
import os
from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from eventsieve import Store, schema
from eventsieve.session import settings
from eventsieve.sources import filesystem, watched
from eventsieve.sources.scratch import get_checkpoint_dir
from eventsieve.sources.watched import read_table_stream
from eventsieve.streaming import base, ingest, journeys, windows
from eventsieve.streaming.base import deduplicate_within_batches
from tests import brute_force
from tests.brute_force import floor_time, group_by, line_records, skipped, valid
from tests.support import (
    SCHEMAS,
    assert_same_rows,
    time_at,
    read_table,
    make_json_record,
    rows,
    write_parquet,
)

HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


class FileStreamRunner:
    """Writes files to a watched directory and runs a streaming job with one file per micro-batch."""

    def __init__(self, spark, base_dir: Path, table: str, start):
        self.spark = spark
        self.folder = base_dir
        self.table = table
        self.start = start
        self.root = str(base_dir / "out")
        self.delivered = 0

    def run(self, *batches) -> Store:
        for batch in batches:
            self.delivered += 1
            path = self.folder / "in" / f"{self.delivered}.parquet"
            write_parquet(path, SCHEMAS[self.table], batch)
            os.utime(path, (self.delivered, self.delivered))
        self.start(
            read_table_stream(
                self.spark,
                str(self.folder / "in"),
                SCHEMAS[self.table],
                files_per_batch=1,
            ),
            self.root,
        ).wait()
        return Store(self.spark, self.root)

    def run_table(self, data_dir: str) -> Store:
        """Stream the whole table in three micro-batches, restarting the job before the last one."""
        received_at_index = 4 if self.table == "event_log" else 2
        sorted_rows = sorted(
            read_table(data_dir, self.table), key=lambda row: row[received_at_index]
        )
        first_split = len(sorted_rows) // 4
        second_split = len(sorted_rows) // 2
        self.run(sorted_rows[:first_split], sorted_rows[first_split:second_split])
        return self.run(sorted_rows[second_split:])


def is_on_time(row, tolerance) -> bool:
    return None not in row and abs(row[4] - row[2]) <= tolerance


def read_on_time_events(data_dir, tolerance) -> list[tuple]:
    return sorted(
        {
            row[1:4]
            for row in read_table(data_dir, "event_log")
            if is_on_time(row, tolerance)
        }
    )


def assert_quarantined_rows(spark, root, data_dir, tolerance):
    expected = [
        row
        for row in read_table(data_dir, "event_log")
        if not is_on_time(row, tolerance)
    ]
    assert_same_rows(
        spark.read.schema(schema.EVENT_LOG).parquet(f"{root}/set_aside"), expected
    )


def test_dedup(spark, odd_dir, tmp_path):
    root = (
        FileStreamRunner(spark, tmp_path, "event_log", windows.start_dedup)
        .run_table(odd_dir)
        .root
    )
    assert_same_rows(
        windows.read_deduplicated_events(spark, root), read_on_time_events(odd_dir, DAY)
    )
    assert_quarantined_rows(spark, root, odd_dir, DAY)


def test_every_row_is_emitted_or_quarantined_with_reason(spark, tmp_path):
    event_log = [
        (1, 7, time_at(), "view", time_at()),
        (2, 8, time_at(), "view", None),
        (3, None, time_at(), "view", time_at()),
        (4, 9, time_at(days=-2), "view", time_at()),
        (5, 9, time_at(days=2), "view", time_at()),
    ]
    root = (
        FileStreamRunner(spark, tmp_path, "event_log", windows.start_dedup)
        .run(event_log)
        .root
    )
    assert_same_rows(
        windows.read_deduplicated_events(spark, root), [(7, time_at(), "view")]
    )
    assert_same_rows(
        spark.read.parquet(f"{root}/set_aside").select("event_index", "reason"),
        [(2, "incomplete"), (3, "incomplete"), (4, "late"), (5, "early")],
    )


@pytest.mark.parametrize(
    "start, read",
    [
        (
            windows.start_dedup,
            lambda store: windows.read_deduplicated_events(
                store.spark, store.root
            ).select("event_time"),
        ),
        (
            windows.start_trend,
            lambda store: store.read(windows.TREND).select("bucket_start"),
        ),
        (
            partial(windows.start_user_spikes, limit=0),
            lambda store: store.read(windows.USER_SPIKES).select("first_time"),
        ),
        (
            journeys.start_visits,
            lambda store: journeys.current_visits(store).select("session_start"),
        ),
    ],
)
def test_on_time_pre_epoch_rows_are_processed(spark, tmp_path, start, read):
    timestamps = [
        datetime(1969, 7, 20, 20, 15),
        datetime(1970, 1, 1),
        datetime(1970, 1, 3),
    ]
    store = FileStreamRunner(spark, tmp_path, "event_log", start).run(
        *([(1, 7, ts, "view", ts)] for ts in timestamps)
    )
    assert sorted(rows(read(store))) == [(ts,) for ts in timestamps]


def test_pre_epoch_lines_trigger_alerts(spark, tmp_path):
    lines = [(index, "web", datetime(1969, 7, 20, 20, 17), "{}") for index in range(6)]
    store = FileStreamRunner(
        spark, tmp_path, "event_lines", windows.start_skip_rate_alerts
    ).run(lines[:3], lines[3:])
    records = [
        brute_force.Record(text, producer=producer, received_at=ts)
        for _, producer, ts, text in lines
    ]
    assert_same_rows(
        windows.skip_rate_alerts(store), brute_force.sliding_skip_rate_alerts(records)
    )


def test_stream_deletes_only_its_own_superseded_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(base, "KEPT_COMMITS", 1)
    runner = FileStreamRunner(spark, tmp_path, "event_log", journeys.start_visits)
    batches = [
        [(minute, 7, time_at(minutes=minute), "view", time_at(minutes=minute))]
        for minute in range(4)
    ]
    previous_run_folders = runner.run(batches[0]).listed_folders()
    store = runner.run(*batches[1:])
    assert store.superseded_folders() == [
        folder for folder in previous_run_folders if "open_visits" in folder
    ]
    assert_same_rows(
        journeys.current_visits(store), [(7, time_at(), time_at(minutes=3), 4)]
    )


def test_file_stream_reads_compressed_files_logs_hidden_files_and_cleans_up_scratch(
    spark, tmp_path, caplog
):
    (input_dir := tmp_path / "in").mkdir()
    (input_dir / "e.json.gz").write_bytes(gzip.compress(make_json_record().encode()))
    (input_dir / "_e.json").write_text(make_json_record("8"))
    initial_scratch_paths = filesystem.list_matching_paths(
        spark, get_checkpoint_dir(spark), "intermediate-*"
    )
    ingest.start_file_sessions(spark, str(input_dir), str(tmp_path / "out")).wait()
    assert [
        row[0]
        for row in rows(Store(spark, str(tmp_path / "out")).read(ingest.SESSIONS))
    ] == [7]
    assert "_e.json" in caplog.text
    assert (
        filesystem.list_matching_paths(
            spark, get_checkpoint_dir(spark), "intermediate-*"
        )
        == initial_scratch_paths
    )


def test_heavily_duplicated_events_are_deduplicated_before_shuffle(spark):
    columns = (
        "IF(id < 10, id, 0) AS user_id",
        "timestamp_seconds(0) AS event_time",
        "'view' AS event_type",
    )
    skewed_df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        *columns, "timestamp_seconds(id) AS received_at"
    )
    deduplicated_rows = rows(deduplicate_within_batches(skewed_df))
    assert len(deduplicated_rows) < 20 and {row[0] for row in deduplicated_rows} == set(
        range(10)
    )


def test_trend(spark, odd_dir, tmp_path):
    store = FileStreamRunner(
        spark, tmp_path, "event_log", windows.start_trend
    ).run_table(odd_dir)
    counts = Counter(
        (floor_time(ts, 5), event_type)
        for _, ts, event_type in read_on_time_events(odd_dir, HOUR)
    )
    assert_same_rows(
        store.read(windows.TREND),
        [(*bucket, count) for bucket, count in counts.items()],
    )
    assert_quarantined_rows(spark, store.root, odd_dir, HOUR)


def test_user_spikes(spark, odd_dir, tmp_path):
    store = FileStreamRunner(
        spark, tmp_path, "event_log", windows.start_user_spikes
    ).run_table(odd_dir)
    buckets = group_by(
        read_on_time_events(odd_dir, HOUR),
        lambda event: (event[0], floor_time(event[1], 5)),
    )
    expected = [
        (*key, len(events), events[0][1], events[-1][1])
        for key, events in buckets.items()
        if len(events) > 20
    ]
    assert expected
    assert_same_rows(store.read(windows.USER_SPIKES), expected)


def test_visits(spark, odd_dir, tmp_path):
    store = FileStreamRunner(
        spark, tmp_path, "event_log", journeys.start_visits
    ).run_table(odd_dir)
    expected = []
    for user_id, event_time, _ in read_on_time_events(odd_dir, DAY):
        if (
            expected
            and expected[-1][0] == user_id
            and event_time - expected[-1][2] <= HALF_HOUR
        ):
            expected[-1][2:] = [event_time, expected[-1][3] + 1]
        else:
            expected.append([user_id, event_time, event_time, 1])
    assert_same_rows(journeys.current_visits(store), expected)
    assert store.read(journeys.OPEN_VISITS).count() < len(expected) / 4
    assert_quarantined_rows(spark, store.root, odd_dir, DAY)


def test_event_at_max_lateness_merges_two_visits(spark, tmp_path, stop_before_commit):
    now, late_ts = time_at(days=2), time_at(days=1)
    runner = FileStreamRunner(spark, tmp_path, "event_log", journeys.start_visits)
    separate_visit_events = [
        (1, 7, late_ts - HALF_HOUR, "view", late_ts),
        (2, 7, late_ts + HALF_HOUR, "view", now),
    ]
    future_events = [
        (3, 8, now + DAY, "view", now),
        (4, 9, time_at(days=9999), "view", now),
    ]
    assert (
        journeys.current_visits(
            runner.run(separate_visit_events + future_events, future_events)
        ).count()
        == 3
    )
    stop_before_commit()
    with pytest.raises(StreamingQueryException):
        runner.run([(5, 7, late_ts, "view", now)])
    assert_same_rows(
        journeys.current_visits(runner.run()),
        [
            (7, late_ts - HALF_HOUR, late_ts + HALF_HOUR, 3),
            (8, now + DAY, now + DAY, 1),
        ],
    )


def test_batch_replay_after_commit_is_idempotent(spark, tmp_path, monkeypatch):
    original_commit = Store.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    runner = FileStreamRunner(spark, tmp_path, "event_log", journeys.start_visits)
    row = (1, 7, time_at(), "view", time_at())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", commit_then_fail)
        runner.run([row])
    assert_same_rows(
        journeys.current_visits(runner.run([row])), [(7, time_at(), time_at(), 1)]
    )


def test_click_outcomes(spark, odd_dir, tmp_path):
    store = FileStreamRunner(
        spark, tmp_path, "event_log", journeys.start_click_outcomes
    ).run_table(odd_dir)
    by_type = group_by(read_on_time_events(odd_dir, HOUR), lambda event: event[2])
    expected = [
        (
            user_id,
            click_ts,
            min(
                (
                    ts
                    for buyer_id, ts, _ in by_type["purchase"]
                    if buyer_id == user_id and click_ts < ts <= click_ts + HALF_HOUR
                ),
                default=None,
            ),
        )
        for user_id, click_ts, _ in by_type["click"]
    ]
    assert_same_rows(journeys.current_click_outcomes(store), expected)


def test_click_matches_purchase_at_max_lateness(spark, tmp_path):
    now = time_at() + HALF_HOUR + HOUR
    runner = FileStreamRunner(
        spark, tmp_path, "event_log", journeys.start_click_outcomes
    )
    runner.run(
        [
            (1, 7, time_at(), "click", time_at()),
            (2, 8, time_at(minutes=40), "purchase", now),
        ]
    )
    store = runner.run(
        [
            (3, 7, time_at() + HALF_HOUR, "purchase", now),
            (4, 8, time_at(minutes=35), "click", now),
        ]
    )
    assert_same_rows(
        journeys.current_click_outcomes(store),
        [
            (7, time_at(), time_at() + HALF_HOUR),
            (8, time_at(minutes=35), time_at(minutes=40)),
        ],
    )


def test_quarantine(spark, odd_dir, tmp_path):
    store = FileStreamRunner(
        spark, tmp_path, "event_lines", ingest.start_quarantine
    ).run_table(odd_dir)
    records = line_records(odd_dir)
    assert_same_rows(
        store.read(ingest.VALID_RECORDS),
        [
            (r.source, r.record_no, r.producer, r.received_at, *r.event)
            for r in valid(records)
        ],
    )
    assert_same_rows(
        store.read(ingest.LINE_QUARANTINE),
        [
            (r.source, r.record_no, r.producer, r.received_at, *r.evidence)
            for r in skipped(records)
        ],
    )


def test_counters(spark, odd_dir, tmp_path):
    store = FileStreamRunner(
        spark, tmp_path, "event_lines", ingest.start_counters
    ).run_table(odd_dir)
    assert_same_rows(
        ingest.current_counters(store),
        [brute_force.compute_summary_counts(line_records(odd_dir))],
    )


def test_skip_rate_alerts(spark, odd_dir, tmp_path):
    store = FileStreamRunner(
        spark, tmp_path, "event_lines", windows.start_skip_rate_alerts
    ).run_table(odd_dir)
    assert_same_rows(
        windows.skip_rate_alerts(store),
        brute_force.sliding_skip_rate_alerts(line_records(odd_dir)),
    )


@pytest.mark.parametrize("large_file_bytes", [watched.LARGE_FILE_BYTES, 1000])
def test_sessions_from_file_stream(
    spark, odd_dir, tmp_path, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(watched, "LARGE_FILE_BYTES", large_file_bytes)
    input_dir = tmp_path / "in"
    root = str(tmp_path / "out")
    input_dir.mkdir()
    uploads = read_table(odd_dir, "uploads")
    for batch in (uploads[::2], uploads[1::2]):
        for upload_id, _, _, payload in batch:
            (input_dir / f"upload [{upload_id}].json").write_bytes(payload or b"")
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
            ingest.start_file_sessions(spark, str(input_dir), root).wait()
    store = Store(spark, root)
    records = brute_force.upload_records(odd_dir)
    assert_same_rows(store.read(ingest.SESSIONS), brute_force.sessions(records))
    assert_same_rows(
        store.read(ingest.FILE_QUARANTINE).drop("file_path"),
        [(r.record_no, *r.evidence) for r in skipped(records)],
    )


def test_small_file_backlog_uses_one_partition_per_core_and_lists_hidden_files_once(
    spark, tmp_path, monkeypatch
):
    (input_dir := tmp_path / "in").mkdir()
    num_cores = spark.sparkContext.defaultParallelism
    root = str(tmp_path / "out")
    for index in range(80 * num_cores):
        (input_dir / f"{index}.json").write_text(
            make_json_record(str(index % 3 + 1))
            + make_json_record(kind=f'"type {index}"')
        )
    listed_paths, partition_counts = [], []

    def arrived_records_spy(files_df):
        partition_counts.append(files_df.rdd.getNumPartitions())
        return watched.arrived_records(files_df)

    monkeypatch.setattr(
        watched, "hidden_files", lambda _, path: listed_paths.append(path)
    )
    monkeypatch.setattr(ingest, "arrived_records", arrived_records_spy)
    ingest.start_file_sessions(
        spark, str(input_dir), root, files_per_batch=40 * num_cores
    ).wait()
    assert partition_counts == [num_cores, num_cores] and listed_paths == [
        str(input_dir)
    ]
    sessions_df = (
        Store(spark, root).read(ingest.SESSIONS).select("user_id", "event_count")
    )
    assert_same_rows(sessions_df, [(1, 1), (2, 1), (3, 1), (7, 80 * num_cores)])
