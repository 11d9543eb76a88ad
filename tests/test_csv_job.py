"""Test the main batch job and its CSV output. The malformed input is synthetic."""

import csv
import io
import random

import pytest

from eventsieve import clean_and_summarize, process_files, schema
from eventsieve.cli import main
from eventsieve.operators import numbering
from eventsieve.plans import stored
from eventsieve.session import settings
from eventsieve.sources.csv import read_csv, write_csv
from eventsieve.sources.scratch import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows, read_table, make_json_record


def read_part_files(output_dir) -> list[str]:
    return [part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))]


def read_csv_rows(output_dir) -> list[list[str]]:
    """Parse all part files in order with Python's CSV reader, skipping headers."""
    return [
        row
        for part in read_part_files(output_dir)
        for row in list(csv.reader(io.StringIO(part, newline="")))[1:]
    ]


def to_csv_fields(rows) -> list[list[str]]:
    return [["" if value is None else str(value) for value in row] for row in rows]


def test_batch_job_handles_any_file_layout(spark, data_dir, tmp_path):
    (tmp_path / "in").mkdir()
    for i, (*_, payload) in enumerate(sorted(read_table(data_dir, "uploads"))):
        (tmp_path / "in" / f"{i:05}.json").write_bytes(payload or b"")
    counters = clean_and_summarize(
        spark, *(str(tmp_path / name) for name in ("in", "sessions", "skipped"))
    )
    records = brute_force.upload_records(data_dir)
    assert counters == dict(
        zip(schema.COUNTERS, brute_force.compute_summary_counts(records), strict=True)
    )
    assert read_csv_rows(tmp_path / "sessions") == to_csv_fields(
        brute_force.sessions(records)
    )
    assert read_csv_rows(tmp_path / "skipped") == to_csv_fields(
        brute_force.audit_rows(records)
    )


def test_json_lines_preserve_order_across_splits_and_files(
    spark, odd_dir, tmp_path, monkeypatch
):
    lines = [text or "" for *_, text in sorted(read_table(odd_dir, "event_lines"))]
    for name, file_lines in (("a", lines[:50]), ("b", lines[50:])):
        (tmp_path / name).write_bytes("\n".join(file_lines).encode())
    monkeypatch.setattr(numbering, "MAX_BROADCAST_SOURCES", 0)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        result = process_files(spark, str(tmp_path), layout="lines")
    records = brute_force.line_records(odd_dir)
    assert_same_rows(
        result.events,
        [(*r.event, r.index) for r in brute_force.deduplicate_events(records)],
    )
    assert_same_rows(
        result.skipped, [(r.index, *r.evidence) for r in brute_force.skipped(records)]
    )


def test_sessions_command_and_rerun_with_empty_input(spark, tmp_path, capsys):
    input_path = tmp_path / "events.json"
    sessions_dir = tmp_path / "sessions"
    skipped_dir = tmp_path / "skipped"
    args = [
        "sessions",
        "--input",
        str(input_path),
        "--sessions",
        str(sessions_dir),
        "--skipped",
        str(skipped_dir),
        "--single-file",
    ]
    later_time = '"2025-03-06T01:00:00.9+01:00"'
    input_path.write_text(
        f"[{make_json_record('10')},\n{make_json_record()},{make_json_record(time='"a,b"')},{make_json_record('"7"')},{make_json_record(time=later_time)}]"
    )
    main(args)
    stdout = capsys.readouterr().out
    assert (
        stdout
        == "total_events: 5\nvalid_events: 4\nskipped_events: 1\nduplicates_removed: 1\nunique_users: 2\n"
    )
    assert read_part_files(sessions_dir) == [
        "user_id,session_start,session_end,event_count\n"
        "7,2025-03-04T05:06:07Z,2025-03-06T00:00:00Z,2\n"
        "10,2025-03-04T05:06:07Z,2025-03-04T05:06:07Z,1\n"
    ]
    assert read_part_files(skipped_dir) == [
        'event,reason,raw,user_id,event_time,event_type\n3,invalid ISO-8601,,7,"a,b",view\n'
    ]

    input_path.write_text("")
    main(args)
    assert capsys.readouterr().out.count(": 0\n") == 5
    assert read_part_files(sessions_dir) == [
        "user_id,session_start,session_end,event_count\n"
    ]
    assert read_part_files(skipped_dir) == [
        "event,reason,raw,user_id,event_time,event_type\n"
    ]


@pytest.mark.parametrize(
    "paths",
    [("in", "in", "b"), ("a/in", "a", "b"), ("in", "a", "in/b"), ("in", "a", "a")],
)
def test_rejects_overlapping_paths(spark, tmp_path, paths):
    with pytest.raises(ValueError, match="must lie apart"):
        clean_and_summarize(spark, *(str(tmp_path / path) for path in paths))


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path), "id")
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(0)

    def generate_text():
        return (
            "".join(
                rng.choices(
                    " \t\r\n\",\\#a'\0\ufeff\u2028é\U0001f44d", k=rng.randrange(6)
                )
            )
            or None
        )

    rows = [(i, generate_text(), generate_text()) for i in range(5000)]
    write_csv(
        create_local_dataframe(spark, rows[::-1], "n BIGINT, a STRING, b STRING"),
        str(tmp_path),
        "n",
    )
    assert read_csv_rows(tmp_path) == to_csv_fields(rows)
    assert_same_rows(
        read_csv(spark, str(tmp_path), "n BIGINT, a STRING, b STRING"), rows
    )


def test_skipped_audit_csv(spark, data_dir):
    assert_same_rows(
        stored.skipped_audit_csv(spark, data_dir),
        brute_force.audit_rows(brute_force.upload_records(data_dir)),
    )
