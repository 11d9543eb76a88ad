"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from eventsieve import process_uploads
from eventsieve.jobs import upload_ingest
from eventsieve.operators import components, numbering
from eventsieve.operators.dedup import deduplicate_events
from eventsieve.operators.timeline import filter_by_user
from eventsieve.plans import alerts, events, feed_quality, records, visits
from eventsieve.reports.overlaps import group_overlapping_uploads
from eventsieve.session import settings
from eventsieve.sources import tables
from eventsieve.sources.files import read_json_objects
from eventsieve.sources.scratch import materialize


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def get_shuffled_columns(df, capsys) -> list[str]:
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return re.findall(r"(\w+)#", " ".join(exchange_inputs))


@pytest.mark.parametrize(
    "query",
    [records.run_stats, records.skip_reason_counts, feed_quality.quality_rollup],
)
def test_records_are_parsed_once_without_python_udfs(spark, odd_dir, capsys, query):
    """The regex for simple records and the fallback regex each appear once in the plan."""
    plan = get_executed_plan(query(spark, odd_dir), capsys)
    assert plan.count("FileScan") == 1 and plan.count("regexp_replace(raw") == 2
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "query",
    [
        events.out_of_order_events,
        events.arrival_lag_profile,
        visits.purchase_last_click,
    ],
)
def test_log_is_scanned_once_without_cross_join_or_single_partition(
    spark, odd_dir, capsys, query
):
    plan = get_executed_plan(query(spark, odd_dir), capsys)
    assert plan.count("FileScan") == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_event_windows_are_partitioned_by_user_and_slice(spark, odd_dir, capsys):
    windows = re.findall(
        r"windowspecdefinition\((.*?) ASC",
        get_executed_plan(alerts.user_peak_rates(spark, odd_dir), capsys),
    )
    assert windows and all(
        "user_id" in window and "slice" in window for window in windows
    )


def test_user_filter_is_pushed_down_and_columns_are_pruned(spark, odd_dir, capsys):
    filter_by_user(deduplicate_events(tables.event_log(spark, odd_dir)), 7).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(user_id,7)" in plan and "received_at" not in plan


def test_extraction_shuffles_payloads_once_and_never_shuffles_records(
    spark, odd_dir, capsys, monkeypatch
):
    monkeypatch.setattr(numbering, "MAX_BROADCAST_SOURCES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_columns = get_shuffled_columns(
            records.extract_records(spark, odd_dir), capsys
        )
    assert shuffled_columns.count("text") == 1 and not {"raw", "payload"} & set(
        shuffled_columns
    )


def test_large_file_read_shuffles_only_chunk_boundaries(spark, tmp_path, capsys):
    (tmp_path / "events.json").write_text('{"a":{"b":1}}' * 100)
    shuffled_columns = get_shuffled_columns(
        read_json_objects(spark, str(tmp_path), large_file_bytes=1), capsys
    )
    assert shuffled_columns and "content" not in shuffled_columns


def test_sessions_and_counts_do_not_require_record_numbering(
    spark, odd_dir, monkeypatch
):
    monkeypatch.delattr(numbering, "totals_before")
    run = process_uploads(tables.read_uploads(spark, odd_dir))
    assert (
        run.sessions.count() == run.stats.first().unique_users
        and run.reason_counts.count()
    )


def hub_of_small_star(rows, store):
    return components._small_star(
        materialize(rows.selectExpr("hot + 100000 AS high", "id AS low"))
    )


def hub_of_large_star(rows, store):
    return components._large_star(
        materialize(rows.selectExpr("id + 1 AS high", "hot AS low"))
    )


def largest_group(rows, store):
    events_df = rows.selectExpr(
        "id AS upload_id",
        "hot AS user_id",
        "timestamp(0) AS event_time",
        "'view' AS event_type",
    )
    return group_overlapping_uploads(events_df, events_df)


def repeated_payload(rows, store):
    uploads_df = rows.selectExpr("id AS upload_id", "binary(string(hot)) AS payload")
    return upload_ingest._classify_uploads(uploads_df, store.read(upload_ingest.LEDGER))


@pytest.mark.parametrize(
    "join", [hub_of_small_star, hub_of_large_star, largest_group, repeated_payload]
)
def test_hot_key_triggers_skew_join_optimization(spark, store, capsys, join):
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "32k",
        "spark.sql.files.maxRecordsPerFile": "5000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_conf):
        skewed_df = spark.range(40_000).selectExpr("id", "id % 2 * id AS hot")
        assert "skew=true" in get_executed_plan(join(skewed_df, store), capsys)
