"""Tests for diagnosing and recovering malformed records. All corruption is synthetic."""

import gzip
import json
import random
from collections import Counter
from datetime import datetime

from eventsieve.jobs import fault_report
from eventsieve.operators.diagnosis import diagnose
from eventsieve.operators.validation import validate_records
from eventsieve.plans import records as plans
from eventsieve.plans import stored
from eventsieve.sources.scratch import create_local_dataframe
from tests import brute_force
from tests.brute_force import group_by
from tests.support import time_at, read_table, make_json_record, rows, write_tables

EVENT_TIME = datetime(2025, 3, 4, 5, 6, 7)
EVENT = (7, EVENT_TIME, "view")


def run_recovery(spark, base_dir, lines=(), payloads=()) -> dict:
    """Return the recovered rows for each line, or for each payload if no lines are given."""
    data_dir = write_tables(
        base_dir,
        event_lines=[
            (index, None, time_at(), text) for index, text in enumerate(lines)
        ],
        uploads=[
            (index, None, time_at(), text.encode())
            for index, text in enumerate(payloads)
        ],
    )
    rows_by_source = group_by(
        sorted(rows(plans.salvage_broken_records(spark, data_dir))), lambda row: row[1]
    )
    return {text: rows_by_source[index] for index, text in enumerate(lines or payloads)}


def test_diagnosis_reports_fault_type_and_location(spark):
    cases = {
        make_json_record(extra=","): ("trailing comma", ",}"),
        make_json_record(extra=",'a':1"): ("key is not double-quoted", "'a':1}"),
        make_json_record(extra=',"a" 1'): ("colon is missing", "1}"),
        make_json_record(extra=',"NaN":NaN'): ("value is missing or not JSON", "NaN}"),
        make_json_record(extra=',"a":"\\q"'): ("unknown escape in a string", '\\q"}'),
        make_json_record()[:-1]: ("record ends too early", ""),
        make_json_record()[:-3]: ("string never closes", '"vie'),
        '{"a":1,"userId":2}': ("user_id is misspelled", '"userId":2}'),
        '{"a":{"user_id":2}}': ("user_id is not at the top level", '"user_id":2}}'),
        '{"user_id":2}': ("event_time is absent", "}"),
        make_json_record(time="5"): (
            "event_time is a JSON number",
            '5,"event_type":"view"}',
        ),
        make_json_record(time='"2025-02-30"'): (
            "event_time names an impossible date",
            '2025-02-30","event_type":"view"}',
        ),
        make_json_record(time='"2025-03-04T05:06 UTC"'): (
            "event_time has a zone name",
            ' UTC","event_type":"view"}',
        ),
        make_json_record(time='"2025-03-04T25:00"'): (
            "event_time has a bad time or offset",
            'T25:00","event_type":"view"}',
        ),
        make_json_record(extra=',"user_id":[]'): ("user_id is a JSON array", "[]}"),
        make_json_record(extra=',"user_id":[],"m":{"user_id":1}'): (
            "user_id is a JSON array",
            '[],"m":{"user_id":1}}',
        ),
        make_json_record(extra=',"event_time":"","m":{"event_time":1}'): (
            "event_time is empty",
            '"","m":{"event_time":1}}',
        ),
        '{"field":"user_id"}': ("user_id is absent", "}"),
        '{"a":{"userId":2}}': ("user_id is absent", "}"),
        make_json_record(extra=',"a":",]","b":[1, ]'): ("trailing comma", ", ]}"),
    }
    validated_df = validate_records(
        create_local_dataframe(
            spark, [(text, text) for text in cases], "sent STRING, raw STRING"
        )
    )
    assert {
        row.sent: (row.diagnosis, row.found)
        for row in diagnose(validated_df, "sent").collect()
    } == cases


def test_every_skipped_record_has_diagnosis_and_count(spark, data_dir):
    details = plans.skip_reason_details(spark, data_dir).collect()
    expected = [
        (r.source, r.record_no, r.reason)
        for r in brute_force.skipped(brute_force.line_records(data_dir))
    ]
    assert sorted(row[:3] for row in details) == expected
    counts = Counter(row.diagnosis for row in details)
    assert all(
        None not in tuple(row) and row.diagnosis_records == counts[row.diagnosis]
        for row in details
    )


def test_fault_report_gives_line_and_column_in_decoded_upload(spark, data_dir):
    texts = {
        row[0]: (row[3] or b"").decode(errors="replace")
        for row in read_table(data_dir, "uploads")
    }
    faults_by_index = {
        row.event: row for row in stored.file_fault_report(spark, data_dir).collect()
    }
    end_offsets = Counter()
    for r in brute_force.upload_records(data_dir):
        start = texts[r.source].index("{", end_offsets[r.source])
        end_offsets[r.source] = start + len(r.raw)
        if r.reason:
            row = faults_by_index.pop(r.index)
            lines = texts[r.source][: start + row.position - 1].split("\n")
            assert row[:4] + row[6:] == (
                r.source,
                r.record_no,
                r.index,
                r.reason,
                len(lines),
                len(lines[-1]) + 1,
            )
    assert not faults_by_index


def test_rerun_overwrites_file_fault_report(store, tmp_path):
    (input_dir := tmp_path / "in").mkdir()
    (input_dir / "_a.json").write_text(
        f'\ufeff{make_json_record()}\r\n\té {{"a":\n  nope}}', newline=""
    )
    fault_report.report_file_faults(store, str(input_dir))
    (input_dir / "b.json.gz").write_bytes(gzip.compress(b' {} {"a":1\n'))
    fault_report.report_file_faults(store, str(input_dir))
    expected = [
        (2, "value is missing or not JSON", 3, 3),
        (3, "user_id is absent", 1, 3),
        (4, "record ends too early", 2, 1),
    ]
    faults_df = store.read(fault_report.FILE_FAULTS)
    assert (
        rows(faults_df.select("event", "diagnosis", "file_line", "file_column"))
        == expected
    )
    assert dict(rows(store.read(fault_report.DIAGNOSIS_COUNTS))) == {
        row[1]: 1 for row in expected
    }


def test_adjacent_malformed_records_are_not_merged(spark, tmp_path):
    cases = {
        '{"event_type":"purchase","user_id":7,"event_ti\n"user_id":8,"event_time":"2025-03-05T01:00:00Z"}': [],
        make_json_record()[:-1] + '\n:00Z","event_type":"purchase"}': [EVENT],
        f"{make_json_record()[1:-1]}\n{make_json_record('8')[1:-1]}": [
            EVENT,
            (8, EVENT_TIME, "view"),
        ],
        f"{{,{make_json_record()[1:-1]},{make_json_record('8')[1:-1]}".replace(
            ",", "\n  "
        ): [EVENT, (8, EVENT_TIME, "view")],
    }
    recovered = run_recovery(spark, tmp_path, payloads=cases)
    assert {
        text: [row[5:8] for row in group] for text, group in recovered.items()
    } == cases


def test_recovery_from_random_corruption_has_no_false_positives_and_high_recall(
    spark, tmp_path
):
    rng = random.Random(0)
    source_events = set()
    recoverable = set()
    payloads = []
    for upload in range(600):
        indent, texts = rng.choice([None, None, 2]), []
        for user in range(1000 + 3 * upload, 1003 + 3 * upload):
            event = user, time_at(seconds=user), f"type{user}"
            fields = [
                ("user_id", user),
                ("event_time", event[1].isoformat()),
                ("event_type", event[2]),
                ("p", "/a"),
            ]
            record = json.dumps(dict(rng.sample(fields, 4)), indent=indent)
            offset = rng.randrange(2, len(record) - 2)
            lossless_variants = [
                record[1:],
                record[:-1].rstrip() + ",",
                record.replace('"', "'"),
                record.replace(",", ",,"),
            ]
            texts.append(
                rng.choice(
                    [
                        *lossless_variants,
                        record[:offset],
                        record[:offset],
                        record[offset:],
                    ]
                )
            )
            source_events.add(event)
            recoverable |= {event} if texts[-1] in lossless_variants else set()
        payloads.append("\n".join(texts))
    recovered = {
        row[5:8]
        for group in run_recovery(spark, tmp_path, payloads=payloads).values()
        for row in group
    }
    assert not recovered - source_events
    assert len(recovered & recoverable) >= 0.95 * len(recoverable)


def test_recovers_events_from_malformed_lines(spark, tmp_path):
    extras = (
        ",",
        ",,",
        ',"a":NaN',
        ',"a":007',
        ',"a":"c:\\q"',
        ',"a":"}\t"',
        ',"d":{"user_id":5},',
        ',"a":"\\"user_id\\":5",',
    )
    cases = {make_json_record(extra=extra): [EVENT] for extra in extras}
    cases |= {
        text: [EVENT]
        for text in (
            make_json_record()[:-1],
            make_json_record()[1:],
            make_json_record().replace('"', "'"),
            make_json_record().replace('"', ""),
        )
    }
    cases |= {
        make_json_record().replace('":', '" '): [EVENT],
        make_json_record().replace(",", " "): [EVENT],
        make_json_record(kind="“view”"): [EVENT],
        make_json_record(kind="""'say "it\\'s"'"""): [(7, EVENT_TIME, 'say "it\'s"')],
        make_json_record(user="1", extra=',"user_id":7,'): [EVENT],
        f'{{"events":[{make_json_record()},{make_json_record("8")}]}}': [
            EVENT,
            (8, EVENT_TIME, "view"),
        ],
        make_json_record()[:-1]
        + make_json_record("8"): [EVENT, (8, EVENT_TIME, "view")],
        make_json_record()[:-4] + make_json_record("8"): [(8, EVENT_TIME, "view")],
        make_json_record(time='"never"', extra=","): [],
        '{"x":[{"user_id":7},{"event_time":"2025-03-04","event_type":"view"}]}': [],
        make_json_record()[:-1] + ',"event_type":"cli': [],
        make_json_record(): [],
    }
    assert {
        text: [row[5:8] for row in group]
        for text, group in run_recovery(spark, tmp_path, lines=cases).items()
    } == cases


def test_recovery_ignores_truncated_values(spark, tmp_path):
    record = '{"event_type":"view","event_time":"2025-03-04T05:06:07Z","user_id":7000,"page":"/a"}'
    recovered = run_recovery(
        spark, tmp_path, lines=[record[:end] for end in range(len(record))]
    )
    assert {text: [row[5:8] for row in group] for text, group in recovered.items()} == {
        text: [(7000, EVENT_TIME, "view")] * ("7000," in text) for text in recovered
    }


def test_recovers_rest_of_file_after_missing_closing_brace(spark, tmp_path):
    texts = [
        make_json_record(str(user), extra=',"note":"{ opens"')
        for user in range(1, 3000)
    ]
    payload = "\n".join([texts[0], texts[1][:-1], *texts[2:], texts[0]])
    (recovered,) = run_recovery(spark, tmp_path, payloads=[payload]).values()
    assert [(row[5], row[8]) for row in recovered] == [
        (user, True) for user in range(2, 3000)
    ] + [(1, False)]
