"""Test that the CLI dispatches to each job type."""

import shutil

import pytest

from eventsieve import Store
from eventsieve.cli import main
from eventsieve.jobs import archive, session_table
from eventsieve.plans import events, stored
from eventsieve.streaming import ingest
from tests import brute_force
from tests.support import assert_same_rows, read_table, make_json_record, run_sql


def test_archive_command(spark, odd_dir, tmp_path):
    main(["archive", "--input", f"{odd_dir}/uploads.parquet", "--store", str(tmp_path)])
    assert_same_rows(
        archive.restore_uploads(Store(spark, str(tmp_path))),
        read_table(odd_dir, "uploads"),
    )


def test_upsert_sessions_command(spark, odd_dir, tmp_path):
    input_args = [
        "--input",
        f"{odd_dir}/event_log.parquet",
        "--start-from",
        f"{odd_dir}/stored_sessions.parquet",
    ]
    main(
        [
            "upsert-sessions",
            *input_args,
            "--store",
            str(tmp_path),
            "--load-id",
            "it's march",
        ]
    )
    sessions_df = session_table.read_sessions_after_load(
        Store(spark, str(tmp_path)), "it's march"
    )
    assert_same_rows(sessions_df, run_sql(odd_dir, stored.SESSION_TABLE_UPSERT_SQL)[1])


def test_stream_command(spark, odd_dir, tmp_path):
    (tmp_path / "in").mkdir()
    shutil.copy(f"{odd_dir}/event_lines.parquet", tmp_path / "in")
    main(
        [
            "stream",
            "counters",
            "--input",
            f"{tmp_path}/in",
            "--store",
            f"{tmp_path}/out",
        ]
    )
    counters_df = ingest.current_counters(Store(spark, f"{tmp_path}/out"))
    assert_same_rows(
        counters_df,
        [brute_force.compute_summary_counts(brute_force.line_records(odd_dir))],
    )


def test_query_command(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "distinct_users",
            "--tables",
            odd_dir,
            "--output",
            f"{tmp_path}/users",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/users"),
        run_sql(odd_dir, events.DISTINCT_USERS_SQL)[1],
    )


def test_query_command_with_user_filter(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "user_timeline",
            "--tables",
            odd_dir,
            "--user",
            "2",
            "--output",
            f"{tmp_path}/timeline",
        ]
    )
    assert {
        row.user_id for row in spark.read.parquet(f"{tmp_path}/timeline").collect()
    } == {2}
    with pytest.raises(SystemExit, match="does not take --user"):
        main(["query", "run_stats", "--tables", odd_dir, "--user", "2"])


def test_file_dashboard_and_view_commands(spark, tmp_path):
    later_record = make_json_record(time='"2025-03-04T05:16:07Z"')
    (tmp_path / "events.json").write_text(
        f"[{later_record},{make_json_record()},{make_json_record('8')},{make_json_record()}]"
    )
    main(
        [
            "file-dashboard",
            "--input",
            f"{tmp_path}/events.json",
            "--store",
            f"{tmp_path}/store",
        ]
    )

    def run_view(name, *options):
        output_path = f"{tmp_path}/{name}{''.join(options)}"
        main(
            [
                "view",
                name,
                "--store",
                f"{tmp_path}/store",
                "--output",
                output_path,
                *options,
            ]
        )
        return spark.read.parquet(output_path)

    assert_same_rows(
        run_view("timeline", "--user", "7").select("position", "event_index"),
        [(1, 2), (2, 1)],
    )
    assert [
        row.event_count
        for row in run_view("trend", "--user", "7").orderBy("bucket_start").collect()
    ] == [1, 0, 1]
    assert (
        run_view("timeline").count(),
        run_view("timeline", "--user", "9").count(),
    ) == (3, 0)


def test_help_lists_the_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "replay-quarantine" in capsys.readouterr().out
