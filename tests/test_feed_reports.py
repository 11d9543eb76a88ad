"""Test the raw feed reports against brute-force reference implementations."""

import re
from datetime import timedelta
from itertools import pairwise

from eventsieve.plans import audience, feed_quality, records
from eventsieve.reports.feed_quality import profile_keys
from tests import brute_force
from tests.brute_force import (
    compute_summary_counts,
    events,
    group_by,
    line_records,
    rank_by_count,
    skipped,
    upload_records,
    valid,
)
from tests.support import assert_same_rows, time_at, read_table

JSON_TYPES = {
    str: "string",
    int: "number",
    brute_force.JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def test_run_stats(spark, data_dir):
    assert_same_rows(
        records.run_stats(spark, data_dir),
        [compute_summary_counts(line_records(data_dir))],
    )


def test_skip_reason_counts(spark, data_dir):
    assert_same_rows(
        records.skip_reason_counts(spark, data_dir),
        rank_by_count(r.reason for r in skipped(line_records(data_dir))),
    )


def test_skip_rate_alerts(spark, data_dir):
    records_by_hour = group_by(
        line_records(data_dir), lambda r: brute_force.floor_time(r.received_at, 60)
    )
    hourly_counts = [
        (hour, len(group), len(skipped(group)))
        for hour, group in records_by_hour.items()
    ]
    expected = [
        (hour, total, skipped_count, skipped_count / total, skipped_count * 10 > total)
        for hour, total, skipped_count in hourly_counts
    ]
    assert_same_rows(feed_quality.skip_rate_alerts(spark, data_dir), expected)


def test_top_timestamp_failures(spark, data_dir):
    failures = [r for r in skipped(line_records(data_dir)) if r.reason == r.time_fault]
    expected = [
        (reason, rank, value, count, len(group))
        for reason, group in group_by(failures, lambda r: r.reason).items()
        for value, count, rank in rank_by_count(
            brute_force.as_text(r.sent_time) for r in group
        )[:5]
    ]
    assert_same_rows(feed_quality.top_timestamp_failures(spark, data_dir), expected)


def test_time_format_profile(spark, data_dir):
    string_time_records = sorted(
        (r for r in line_records(data_dir) if isinstance(r.sent_time, str)),
        key=lambda r: r.received_at,
    )
    expected = [
        (
            *key,
            len(group),
            sum(r.time is None for r in group),
            group[0].received_at,
            group[-1].received_at,
        )
        for key, group in group_by(
            string_time_records,
            lambda r: (r.producer, re.sub("[0-9]", "9", r.sent_time)),
        ).items()
    ]
    assert_same_rows(feed_quality.time_format_profile(spark, data_dir), expected)


def test_producer_outages(spark, data_dir):
    feed_end = max(
        received_at for _, _, received_at, _ in read_table(data_dir, "event_lines")
    )
    expected = []
    for producer, group in group_by(
        line_records(data_dir), lambda r: r.producer
    ).items():
        for start, end in pairwise(
            [*sorted({r.received_at for r in valid(group)}), None]
        ):
            if producer is not None and (end or feed_end) - start > timedelta(hours=2):
                skipped_during_outage = [
                    r
                    for r in skipped(group)
                    if start < r.received_at and (end is None or r.received_at < end)
                ]
                expected.append((producer, start, end, len(skipped_during_outage)))
    assert expected
    assert_same_rows(feed_quality.producer_outages(spark, data_dir), expected)


def test_quality_rollup(spark, data_dir):
    levels = {
        "producer_day": lambda r: (r.producer, r.received_at.date()),
        "producer": lambda r: (r.producer, None),
        "day": lambda r: (None, r.received_at.date()),
        "all": lambda r: (None, None),
    }
    expected = [
        (level, *key, *compute_summary_counts(group))
        for level, key_func in levels.items()
        for key, group in group_by(line_records(data_dir), key_func).items()
    ]
    assert_same_rows(feed_quality.quality_rollup(spark, data_dir), expected)


def test_record_key_profile(spark, data_dir):
    fields = [
        (r.producer, key, JSON_TYPES[type(value)], r.received_at)
        for r in line_records(data_dir)
        for key, value in (r.values or {}).items()
    ]
    timestamps_by_key = {
        key: [field[3] for field in group]
        for key, group in group_by(fields, lambda field: field[:3]).items()
    }
    expected = [
        (*key, len(timestamps), min(timestamps), max(timestamps))
        for key, timestamps in timestamps_by_key.items()
    ]
    assert_same_rows(feed_quality.record_key_profile(spark, data_dir), expected)


def test_profile_keys_handles_long_keys_and_deep_nesting(spark):
    expected_types_by_record = {
        '{"deep":'
        + "[" * 1500
        + '{"inner":1}'
        + "]" * 1500
        + ',"after":null}': {"deep": "array", "after": "null"},
        '{"digits" : -' + "9" * 1500 + "}": {"digits": "number"},
        '{"' + "k" * 60_000 + '":false}': {"k" * 60_000: "boolean"},
        r'{"a":1,"\u0061":{"b":["c","d"]},"":"{\"e\":[","}":true}': {
            "a": "object",
            "": "string",
            "}": "boolean",
        },
        r'{"\ud800":0,"?":""}': {"\ufffd": "number", "?": "string"},
        "{ }": {},
        '{"trailing":1,}': {},
        '{"unclosed":' + "[" * 1500 + "]" * 1499 + "}": {},
    }
    input_rows = [
        (str(i), time_at(), raw) for i, raw in enumerate(expected_types_by_record)
    ]
    profile_df = profile_keys(
        spark.createDataFrame(
            input_rows, "producer STRING, received_at TIMESTAMP, raw STRING"
        )
    )
    expected = [
        (str(i), *field, 1)
        for i, field_types in enumerate(expected_types_by_record.values())
        for field in field_types.items()
    ]
    assert_same_rows(
        profile_df.select("producer", "json_key", "json_type", "records"), expected
    )


def test_skipped_user_impact(spark, data_dir):
    user_counts = [
        (user_id, len(skipped(group)), len(valid(group)))
        for user_id, group in group_by(line_records(data_dir), lambda r: r.user).items()
    ]
    expected = [
        (
            user_id,
            skipped_count,
            valid_count,
            skipped_count / (skipped_count + valid_count),
            valid_count > 0,
        )
        for user_id, skipped_count, valid_count in user_counts
        if user_id is not None and skipped_count
    ]
    assert_same_rows(feed_quality.skipped_user_impact(spark, data_dir), expected)


def test_feed_reconciliation(spark, data_dir):
    line_events = events(line_records(data_dir))
    upload_events = events(upload_records(data_dir))
    events_by_day = {
        day: set(group)
        for day, group in group_by(
            line_events | upload_events, lambda event: event[1].date()
        ).items()
    }
    expected = [
        (
            day,
            len(day_events - upload_events),
            len(day_events - line_events),
            len(day_events & line_events & upload_events),
        )
        for day, day_events in events_by_day.items()
    ]
    assert_same_rows(feed_quality.feed_reconciliation(spark, data_dir), expected)


def test_overlapping_upload_groups(spark, data_dir):
    event_groups = group_by(valid(upload_records(data_dir)), lambda r: r.event).values()
    edges = {(a.source, b.source) for group in event_groups for a, b in pairwise(group)}
    component_by_upload = brute_force.lowest_connected(
        [upload[0] for upload in read_table(data_dir, "uploads")], edges
    )
    uploads_by_component = group_by(component_by_upload, component_by_upload.get)
    events_by_component = group_by(
        event_groups, lambda group: component_by_upload[group[0].source]
    )
    expected = [
        (
            upload_id,
            component,
            len(uploads_by_component[component]),
            len(events_by_component[component]),
        )
        for upload_id, component in component_by_upload.items()
    ]
    assert_same_rows(audience.overlapping_upload_groups(spark, data_dir), expected)
