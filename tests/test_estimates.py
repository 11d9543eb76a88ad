"""Test that approximate queries stay within their documented error bounds."""

from collections import Counter
from math import ceil, floor
from pathlib import Path

from eventsieve.jobs import summaries
from eventsieve.plans import audience, estimates, visits
from eventsieve.reports.sketches import estimate_heavy_users
from tests.brute_force import group_by
from tests.support import read_table, rows, run_sql


def read_complete_rows(data_dir):
    return [row for row in read_table(data_dir, "event_log") if None not in row]


def is_within_tolerance(estimate, exact) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_unique_users(spark, data_dir):
    key_funcs = (
        lambda row: (row[2].date(), row[3]),
        lambda row: (row[2].date(), None),
        lambda row: (None, row[3]),
        lambda row: (None, None),
    )
    groups = {
        key: group
        for key_func in key_funcs
        for key, group in group_by(read_complete_rows(data_dir), key_func).items()
    }
    actual = rows(estimates.approx_unique_users(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(groups.keys())
    for day, event_type, row_count, user_count in actual:
        assert row_count == len(groups[day, event_type]) and is_within_tolerance(
            user_count, len({row[1] for row in groups[day, event_type]})
        )


def test_rolling_users(spark, data_dir):
    expected = sorted(run_sql(data_dir, audience.ACTIVE_USERS_SQL)[1])
    for (day, weekly_users, monthly_users), expected_row in zip(
        sorted(rows(estimates.approx_rolling_users(spark, data_dir))),
        expected,
        strict=True,
    ):
        assert (
            day == expected_row[0]
            and is_within_tolerance(weekly_users, expected_row[2])
            and is_within_tolerance(monthly_users, expected_row[3])
        )


def test_session_quantiles(spark, data_dir):
    sessions_by_day = group_by(
        run_sql(data_dir, visits.INACTIVITY_SESSIONS_SQL)[1],
        lambda session: session[2].date(),
    )
    actual = rows(estimates.approx_session_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (day, percentile, len(sessions))
        for day, sessions in sessions_by_day.items()
        for percentile in (50, 90, 99)
    )
    for day, percentile, session_count, duration_seconds, event_count in actual:
        allowed_ranks = slice(
            max(floor((percentile - 0.5) / 100 * session_count) - 1, 0),
            ceil((percentile + 0.5) / 100 * session_count),
        )
        assert (
            duration_seconds
            in sorted(
                (session[3] - session[2]).total_seconds()
                for session in sessions_by_day[day]
            )[allowed_ranks]
        )
        assert (
            event_count
            in sorted(session[4] for session in sessions_by_day[day])[allowed_ranks]
        )


def test_heavy_users(spark, data_dir):
    counts = Counter(
        (row[4].date(), row[1])
        for row in read_table(data_dir, "event_log")
        if row[1] is not None
    )
    daily_totals = Counter(day for day, _ in counts.elements())
    actual = rows(estimates.approx_heavy_users(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        key for key, count in counts.items() if count * 100 >= daily_totals[key[0]]
    }
    for day, user_id, estimate, total in actual:
        assert (
            total == daily_totals[day]
            and counts[day, user_id] * 200 >= total
            and abs(estimate - counts[day, user_id]) * 200 <= total
        )


def test_heavy_users_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 = 2 THEN -3 ELSE id END AS user_id"
    log_df = spark.range(300_000).selectExpr(
        user_id_expr, "timestamp_seconds(0) AS received_at"
    )
    actual = {
        user_id: estimate
        for _, user_id, estimate, _ in rows(estimate_heavy_users(log_df))
    }
    assert set(actual) == {-1, -3} and abs(actual[-1] - 3000) <= 1500


def test_duplicate_screen(spark, data_dir):
    splits = group_by(
        read_complete_rows(data_dir),
        lambda row: row[4] >= estimates.NEW_LOAD_FROM.replace(tzinfo=None),
    )
    historical_events, new_events = (
        {row[1:4] for row in splits[is_new]} for is_new in (False, True)
    )
    actual = rows(estimates.approx_duplicate_screen(spark, data_dir))
    flagged = {row[:3] for row in actual if row[3]}
    assert Counter(row[:3] for row in actual) == Counter(new_events)
    assert flagged >= new_events & historical_events != set()
    assert (
        len(flagged - historical_events)
        <= len(new_events - historical_events) / 100 + 10
    )


def test_bloom_filter_size_and_false_positive_rate(spark, store):
    def create_events_df(start, end):
        return spark.range(start, end).selectExpr(
            "id % 3 AS user_id",
            "timestamp_seconds(id) AS event_time",
            "'view' AS event_type",
        )

    summaries.rebuild_bloom_filter(
        store, create_events_df(0, 200_000).union(create_events_df(0, 100_000))
    )
    assert (
        sum(path.stat().st_size for path in Path(store.root).rglob("*.parquet"))
        <= 4 * 200_000
    )
    flagged_df = summaries.flag_possible_duplicates(
        store, create_events_df(190_000, 300_000)
    ).filter("maybe_seen")
    assert flagged_df.filter("unix_seconds(event_time) < 200000").count() == 10_000
    assert flagged_df.count() - 10_000 <= 500
