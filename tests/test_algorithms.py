"""Test the skew-safe operators with inputs that exercise their less common code paths."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from eventsieve import schema
from eventsieve.models.classifier import report_metrics
from eventsieve.operators.components import connected_components
from eventsieve.operators.numbering import with_position
from eventsieve.operators.ranks import values_at_ranks
from eventsieve.operators.sessions import summarize_users
from eventsieve.operators.timeline import find_most_active_user
from eventsieve.operators.trend import (
    count_trend,
    expand_spans,
    fill_gaps,
    pivot_trend,
    build_user_chart,
)
from eventsieve.plans import visits
from eventsieve.reports.alerts import suggest_type_corrections, detect_trend_spikes
from eventsieve.reports.reach import compute_reach_probabilities
from eventsieve.reports.sequences import frequent_sequences
from eventsieve.session import settings
from eventsieve.sources import tables
from eventsieve.sources.scratch import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows, time_at, rows, run_sql

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_positions_across_range_partitions_with_hot_key(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 500, hash(id) % 1000) AS major", "-id AS minor"
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = rows(with_position(df, ["major", "minor"]))
    assert actual == [
        (*row, position) for position, row in enumerate(sorted(rows(df)), start=1)
    ]


def test_exact_ranks_with_ties_and_extremes(spark):
    rng = random.Random(0)
    groups = {
        size: sorted(
            rng.choice([0, -1, 1, 2**62, -(2**62), rng.randrange(-99, 10**6)])
            for _ in range(size)
        )
        for size in (1, 2, 7, 500)
    }
    df = create_local_dataframe(
        spark,
        [(size, value) for size, values in groups.items() for value in values],
        "size BIGINT, amount BIGINT",
    )
    result_df = values_at_ranks(
        df, ["size"], "amount", least="1", most="n", upper="(3 * n + 3) div 4"
    )
    assert_same_rows(
        result_df,
        [
            (size, values[0], values[-1], values[(3 * size - 1) // 4])
            for size, values in groups.items()
        ],
    )


def test_connected_components_with_long_chains_and_high_degree_node(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-(10**12), 10**12), 2500)
    edges = [(nodes[i], nodes[i + 1]) for i in range(1500) if i % 700] + [
        (nodes[-1], node) for node in nodes[1600:]
    ]
    with settings(spark, NO_COALESCE_CONF):
        actual = rows(
            connected_components(
                create_local_dataframe(spark, edges + edges[:50], "a BIGINT, b BIGINT")
            )
        )
    assert_same_rows(
        actual,
        brute_force.lowest_connected(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


def test_reducing_long_sessions_preserves_frequent_sequences(spark, odd_dir):
    result_df = frequent_sequences(tables.event_log(spark, odd_dir), long_visit=3)
    assert_same_rows(
        result_df, run_sql(odd_dir, visits.FREQUENT_EVENT_SEQUENCES_SQL)[1]
    )


def test_purchase_reach_matches_fixed_point_iteration(spark, data_dir):
    transitions = brute_force.group_by(
        run_sql(data_dir, visits.EVENT_TRANSITIONS_SQL)[1], lambda row: row[0]
    )
    probabilities = defaultdict(float, purchase=1.0)
    for _ in range(5000):
        probabilities.update(
            {
                from_type: sum(row[3] * probabilities[row[1]] for row in outgoing)
                for from_type, outgoing in transitions.items()
                if from_type != "purchase"
            }
        )
    assert_same_rows(
        visits.purchase_reach(spark, data_dir),
        [
            (from_type, sum(row[2] for row in outgoing), probabilities[from_type])
            for from_type, outgoing in transitions.items()
        ],
    )


@pytest.mark.parametrize("block_types", [2, 100])
def test_reach_with_cycles_within_and_across_blocks(spark, block_types):
    transitions = [
        ("a", "a", 800, 0.8),
        ("a", "b", 199, 0.199),
        ("a", "rare", 1, 0.001),
        ("purchase", "a", 1, 1.0),
    ]
    transitions += [
        ("b", "a", 50, 0.5),
        ("b", "purchase", 25, 0.25),
        ("b", "lost", 25, 0.25),
    ]
    transitions += [
        ("rare", "a", 1, 0.1),
        ("rare", None, 9, 0.9),
        ("lost", "lost", 1, 0.5),
        ("lost", None, 1, 0.5),
    ]
    transitions_df = create_local_dataframe(
        spark,
        transitions,
        "from_type STRING, to_type STRING, transitions BIGINT, share DOUBLE",
    )
    actual = rows(compute_reach_probabilities(transitions_df, block_types=block_types))
    prob_a = 0.199 * 0.25 / (1 - 0.8 - 0.199 * 0.5 - 0.001 * 0.1)
    assert ("lost", 2, 0.0) in actual
    assert_same_rows(
        actual,
        [
            ("a", 1000, prob_a),
            ("b", 100, prob_a / 2 + 0.25),
            ("rare", 10, prob_a / 10),
            ("lost", 2, 0.0),
            ("purchase", 1, 1.0),
        ],
    )


def test_type_corrections_allow_at_most_one_edit(spark):
    corrections = {
        "veiw": "view",
        "VIEW ": "view",
        "viéw": "view",
        "clck": "click",
        "clicks": "click",
    }
    events_df = create_local_dataframe(
        spark,
        [
            (1, time_at(), event_type)
            for event_type in (*corrections, "vibe", "vine", "licks", "ivwe")
        ],
        schema.EVENT,
    )
    result_df = suggest_type_corrections(
        events_df,
        create_local_dataframe(spark, [("view",), ("click",)], "event_type STRING"),
    )
    assert dict(rows(result_df.select("event_type", "meant"))) == corrections


def test_spike_detection_handles_multi_year_gaps(spark):
    first = time_at().replace(year=1970)
    last = time_at().replace(year=9999)
    event_times = [first] + [first + timedelta(days=1)] * 5 + [last] * 6
    events_df = create_local_dataframe(
        spark,
        [(user_id, event_time, "a") for user_id, event_time in enumerate(event_times)],
        schema.EVENT,
    )
    expected = [
        (event_times[1], "a", 5, 1 / 288, 287**0.5 / 288),
        (last, "a", 6, 0.0, 0.0),
    ]
    assert_same_rows(detect_trend_spikes(count_trend(events_df)), expected)


def test_roc_auc_distinguishes_nearly_equal_scores(spark, tmp_path):
    scored_df = spark.range(100).selectExpr(
        "0.5 + id * 1e-9 AS score", "id >= 70 AS label"
    )
    assert report_metrics(scored_df, str(tmp_path / "quality"))["area_under_roc"] == 1


def test_most_active_user_ignores_duplicates(spark):
    events = [(9, time_at(), "a")] * 50 + [
        (user_id, time_at(seconds=step), "a")
        for user_id in (9, 0, 4)
        for step in range(3)
    ]
    assert (
        find_most_active_user(create_local_dataframe(spark, events, schema.EVENT)) == 0
    )


def test_session_bounds_as_text_and_as_timestamps(spark):
    first = datetime(1, 1, 1, microsecond=999_999)
    last = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    events_df = create_local_dataframe(
        spark, [(1, first, "a"), (1, last, "a")], schema.EVENT
    )
    assert rows(summarize_users(events_df)) == [
        (1, "0001-01-01T00:00:00Z", "1969-12-31T23:59:59Z", 2)
    ]
    assert rows(summarize_users(events_df, as_text=False)) == [(1, first, last, 2)]


def test_charts_omit_buckets_between_spans(spark):
    events = [
        (1, time_at(minutes=1), "a.b"),
        (2, time_at(minutes=10), "a.b"),
        (1, time_at(seconds=599), "A.B"),
        (2, time_at(minutes=31), ""),
    ]
    events_df = create_local_dataframe(spark, events, schema.EVENT)
    expected_pivot = [
        (time_at(), 0, 0, 1),
        (time_at(minutes=5), 0, 1, 0),
        (time_at(minutes=10), 0, 0, 1),
        (time_at(minutes=30), 1, 0, 0),
    ]
    pivot_df = pivot_trend(events_df)
    assert pivot_df.columns == ["bucket_start", "", "A.B", "a.b"]
    assert_same_rows(pivot_df, expected_pivot)
    assert_same_rows(
        build_user_chart(events_df, None),
        [
            (None, row[0], event_type, count)
            for row in expected_pivot
            for event_type, count in zip(pivot_df.columns[1:], row[1:], strict=True)
        ],
    )
    assert_same_rows(build_user_chart(events_df, 3), [])


def test_pivot_trend_enforces_max_types(spark):
    events_df = create_local_dataframe(
        spark, [(1, time_at(), event_type) for event_type in "abc"], schema.EVENT
    )
    assert len(pivot_trend(events_df, max_types=3).columns) == 4
    with pytest.raises(ValueError, match="More than 2"):
        pivot_trend(events_df, max_types=2)


def test_expand_spans_distributes_identical_spans_across_partitions(spark):
    identical_spans = [(str(i), time_at(), time_at(hours=1)) for i in range(2000)]
    spans_df = create_local_dataframe(
        spark,
        identical_spans,
        "event_type STRING, first_bucket TIMESTAMP, last_bucket TIMESTAMP",
    )
    partition_ids_df = (
        expand_spans(spans_df).selectExpr("spark_partition_id()").distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism


def test_gaps_are_filled_over_years_and_before_1970(spark):
    first = time_at().replace(year=1969, minute=4, microsecond=1)
    last = time_at().replace(year=1979)
    filled_df = fill_gaps(
        count_trend(
            create_local_dataframe(
                spark, [(1, first, "a"), (1, last, "a")], schema.EVENT
            )
        )
    )
    actual = rows(
        filled_df.selectExpr(
            "count(*)", "sum(event_count)", "min(bucket_start)", "max(bucket_start)"
        )
    )
    assert actual == [(3652 * 288 + 1, 2, time_at().replace(year=1969), last)]
