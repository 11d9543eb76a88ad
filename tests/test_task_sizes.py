"""Test that the amount of data per task does not grow with the input size."""

import re

from eventsieve.operators import dedup, partitioning
from eventsieve.plans import events, feed_quality
from eventsieve.sources.scratch import materialize
from tests.support import assert_same_rows, time_at, make_json_record, write_tables


def get_fixed_partition_counts(plan: str, last_key: str) -> list[int]:
    """Return the partition counts of shuffles that AQE cannot coalesce and whose last key is ``last_key``."""
    return [
        int(count)
        for count in re.findall(rf"{last_key}#\w+, (\d+)\), REPARTITION_BY_NUM", plan)
    ]


def force_many_tasks(spark, monkeypatch, table_path) -> int:
    """Lower the bytes per task so ``table_path`` needs more tasks than cores, and return the minimum task count."""
    min_tasks = spark.sparkContext.defaultParallelism + 9
    monkeypatch.setattr(
        partitioning, "INPUT_BYTES_PER_TASK", table_path.stat().st_size // min_tasks
    )
    return min_tasks


def test_rollup_scales_partitions_with_input_and_deduplicates_resent_events(
    spark, tmp_path, monkeypatch, capsys
):
    records = [
        ("web", 0, make_json_record()),
        ("web", 0, make_json_record()),
        ("web", 1, make_json_record()),
        (None, 1, make_json_record()),
        (None, 1, "{}"),
    ]
    lines = [
        (index, producer, time_at(days=day), text)
        for index, (producer, day, text) in enumerate(records)
    ]
    data_dir = write_tables(input_dir := tmp_path / "line feed", event_lines=lines)
    min_tasks = force_many_tasks(spark, monkeypatch, input_dir / "event_lines.parquet")
    rollup_df = feed_quality.quality_rollup(spark, data_dir)
    rollup_df.explain()
    plan = capsys.readouterr().out
    assert all(
        min(get_fixed_partition_counts(plan, key), default=0) >= min_tasks
        for key in ("event_type", "user_id")
    )
    monday = time_at().date()
    tuesday = time_at(days=1).date()
    expected = [
        ("producer_day", "web", monday, 2, 2, 0, 1, 1),
        ("producer_day", "web", tuesday, 1, 1, 0, 0, 1),
        ("producer_day", None, tuesday, 2, 1, 1, 0, 1),
        ("producer", "web", None, 3, 3, 0, 2, 1),
        ("producer", None, None, 2, 1, 1, 0, 1),
        ("day", None, monday, 2, 2, 0, 1, 1),
        ("day", None, tuesday, 3, 2, 1, 1, 1),
        ("all", None, None, 5, 4, 1, 3, 1),
    ]
    assert_same_rows(rollup_df, expected)


def test_burst_dedup_scales_partitions_with_input_and_avoids_aggregating_by_slice(
    spark, tmp_path, monkeypatch, capsys
):
    offsets = [5, 20, 20, 21, 21.5, 22.500001, 598, 599, 600, 600.5, 1199.5, 1200.6]
    event_log = [
        (index, 7, time_at(seconds=offset), "view", time_at())
        for index, offset in enumerate(offsets)
    ]
    data_dir = write_tables(tmp_path, event_log=event_log)
    min_tasks = force_many_tasks(spark, monkeypatch, tmp_path / "event_log.parquet")
    monkeypatch.setattr(
        dedup, "materialize", lambda df: df.explain() or materialize(df)
    )
    bursts_df = events.collapse_near_duplicates(spark, data_dir)
    plan = capsys.readouterr().out
    assert min(get_fixed_partition_counts(plan, "slice"), default=0) >= min_tasks
    assert not re.search(r"Aggregate\(keys=\[[^\]]*slice", plan)
    spans = [(5, 5, 1), (20, 21.5, 3), (22.500001, 22.500001, 1), (598, 600.5, 4)]
    spans += [(1199.5, 1199.5, 1), (1200.6, 1200.6, 1)]
    assert_same_rows(
        bursts_df,
        [
            (7, "view", time_at(seconds=start), time_at(seconds=end), count)
            for start, end, count in spans
        ],
    )
