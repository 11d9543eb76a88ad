"""Tests for the ML jobs, evaluated on holdout data."""

import json
import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from eventsieve import schema
from eventsieve.models.anomaly import rank_anomalies
from eventsieve.models.forecast import forecast_hours
from eventsieve.models.gap_mixture import fit_gap_mixture
from eventsieve.models.returning import predict_returns
from eventsieve.models.segments import segment_users
from eventsieve.models.suspicion import score_suspicion
from eventsieve.operators.dedup import distinct_events
from eventsieve.plans import learned
from eventsieve.sources import tables
from eventsieve.sources.scratch import create_local_dataframe
from tests.brute_force import floor_time, group_by
from tests.support import assert_same_rows, time_at, read_table, rows

CUTOFF = learned.EVENTS_HOLDOUT_START.replace(tzinfo=None)
BEFORE_CUTOFF = f"event_time < TIMESTAMP '{CUTOFF}Z'"


def read_clean_events(data_dir) -> list[tuple]:
    return sorted(
        {row[1:4] for row in read_table(data_dir, "event_log") if None not in row}
    )


def area_under_roc(labelled_scores) -> float:
    pos, neg = (
        np.array([score for label, score in labelled_scores if label is target])
        for target in (True, False)
    )
    return (np.sign(pos[:, None] - neg).mean() + 1) / 2


def test_suspicion_model_uses_only_training_labels(spark, sample_dir, tmp_path):
    predictions = rows(learned.suspicious_user_model(spark, sample_dir))
    auc = area_under_roc([row[2:] for row in predictions if row[1] == "test"])
    assert sorted(row[0] for row in predictions) == sorted(
        {event[0] for event in read_clean_events(sample_dir)}
    )
    assert auc >= 0.8

    flipped_label_expr = f"suspicious != (reviewed_at >= TIMESTAMP '{learned.REVIEWS_HOLDOUT_START}') AS suspicious"
    reviews_df = tables.user_reviews(spark, sample_dir).selectExpr(
        "* EXCEPT (suspicious)", flipped_label_expr
    )
    rescored_df = score_suspicion(
        distinct_events(tables.event_log(spark, sample_dir)),
        reviews_df,
        learned.REVIEWS_HOLDOUT_START,
        str(tmp_path),
    )
    assert_same_rows(
        rescored_df.select("user_id", "score"),
        [(row[0], row[3]) for row in predictions],
    )
    (report,) = [
        json.loads(text)
        for part in (tmp_path / "quality").glob("part-*")
        if (text := part.read_text())
    ]
    assert report["area_under_roc"] == pytest.approx(1 - auc, abs=0.005)


def test_suspicion_score_is_constant_with_one_training_label(spark, odd_dir):
    actual = {
        row[0]: row[1:] for row in rows(learned.suspicious_user_model(spark, odd_dir))
    }
    assert (actual[1], actual[2], actual[3]) == (
        ("train", False, 0.5),
        ("test", True, 0.5),
        ("unlabelled", None, 0.5),
    )


def test_return_prediction_uses_only_events_before_cutoff(spark, sample_dir, tmp_path):
    predictions = rows(learned.return_prediction(spark, sample_dir))
    counts = Counter(
        user for user, time, _ in read_clean_events(sample_dir) if time < CUTOFF
    )
    returning = {
        user
        for user, time, _ in read_clean_events(sample_dir)
        if CUTOFF <= time < CUTOFF + timedelta(days=7)
    }
    assert_same_rows(
        [row[:3] for row in predictions],
        [(user, n, user in returning) for user, n in counts.items()],
    )
    assert area_under_roc([row[2:] for row in predictions]) >= 0.75

    history_df = distinct_events(tables.event_log(spark, sample_dir)).filter(
        BEFORE_CUTOFF
    )
    assert_same_rows(
        predict_returns(history_df, CUTOFF, str(tmp_path)).select("user_id", "score"),
        [(r[0], r[3]) for r in predictions],
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample_dir):
    result = rows(learned.trend_forecast(spark, sample_dir))
    counts = Counter(
        (floor_time(time, 60), event_type)
        for _, time, event_type in read_clean_events(sample_dir)
    )
    history_counts = Counter(
        event_type
        for _, time, event_type in read_clean_events(sample_dir)
        if CUTOFF - timedelta(days=28) <= time < CUTOFF
    )
    assert len({row[:2] for row in result}) == len(result) == 672
    assert all(
        actual == counts[hour, event_type] and forecast >= 0
        for hour, event_type, actual, forecast in result
    )
    assert sum((r[2] - r[3]) ** 2 for r in result) < sum(
        (r[2] - history_counts[r[1]] / 672) ** 2 for r in result
    )

    history_df = distinct_events(tables.event_log(spark, sample_dir)).filter(
        BEFORE_CUTOFF
    )
    assert_same_rows(
        forecast_hours(history_df, CUTOFF).drop("actual", "flat_mean"),
        [(*r[:2], r[3]) for r in result],
    )


def test_segment_clustering_is_near_optimal(spark, sample_dir):
    actual = rows(learned.user_segments(spark, sample_dir))
    events_by_user = group_by(read_clean_events(sample_dir), lambda event: event[0])
    features = {
        user: [
            sum(e[2] == event_type for e in user_events) / len(user_events)
            for event_type in schema.MAIN_TYPES
        ]
        for user, user_events in events_by_user.items()
        if len(user_events) >= 10
    }
    assert_same_rows(
        [r[:6] for r in actual],
        [(user, *shares, 1 - sum(shares)) for user, shares in features.items()],
    )

    points = np.array([row[1:6] for row in actual])
    segments = np.array([row[6] - 1 for row in actual])

    def squared_distances(labels):
        return (
            (
                points[:, None]
                - [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
            ** 2
        ).sum(axis=2)

    def compute_kmeans_cost(seed):
        labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(50):
            labels = squared_distances(labels).argmin(axis=1)
        return squared_distances(labels).min(axis=1).sum()

    assert set(segments) == {0, 1, 2, 3}
    assert (squared_distances(segments).argmin(axis=1) == segments).mean() >= 0.95
    assert squared_distances(segments)[
        np.arange(len(points)), segments
    ].sum() <= 1.25 * min(map(compute_kmeans_cost, range(20)))


def test_four_distinct_feature_vectors_produce_four_segments(spark, tmp_path):
    click_counts = [0] * 50 + [1, 2, 20]
    events = [
        (user, time_at(seconds=step), "click" if step < count else "view")
        for user, count in enumerate(click_counts)
        for step in range(20)
    ]
    segment_users(
        create_local_dataframe(spark, events, schema.EVENT), f"{tmp_path}/centres"
    )
    assert sorted(
        row.users for row in spark.read.parquet(f"{tmp_path}/centres").collect()
    ) == [1, 1, 1, 50]


def test_two_distinct_feature_vectors_produce_two_segments(spark, tmp_path):
    events = [
        (user, time_at(seconds=step), ("view", "click")[user % 2])
        for user in range(4)
        for step in range(10)
    ]
    segments_df = segment_users(
        create_local_dataframe(spark, events, schema.EVENT), f"{tmp_path}/centres"
    )
    assert [row[6] for row in sorted(rows(segments_df))] in ([1, 2, 1, 2], [2, 1, 2, 1])


def test_identical_feature_vectors_produce_one_segment(spark, tmp_path):
    events = [
        (user, time_at(seconds=step), "view")
        for user in range(3)
        for step in range(9 + user)
    ]
    segments_df = segment_users(
        create_local_dataframe(spark, events, schema.EVENT), f"{tmp_path}/centres"
    )
    assert_same_rows(
        segments_df, [(user, 0.0, 0.0, 0.0, 1.0, 0.0, 1) for user in (1, 2)]
    )


@pytest.mark.parametrize(
    "query, column",
    [
        (learned.return_prediction, "score"),
        (learned.user_anomaly_scores, "score"),
        (learned.trend_forecast, "forecast"),
    ],
)
def test_edge_case_rows_produce_finite_values(spark, odd_dir, query, column):
    values = [value for (value,) in rows(query(spark, odd_dir).select(column))]
    assert values and all(0 <= value < np.inf for value in values)


def test_gap_mixture_log_likelihood_matches_full_data_fit(spark, data_dir):
    pairs = pairwise(read_clean_events(data_dir))
    log_gaps = np.log(
        [
            (b[1] - a[1]).total_seconds()
            for a, b in pairs
            if a[0] == b[0] and a[1] < b[1]
        ]
    )

    def densities(components):
        return (
            np.array(
                [
                    weight / stddev * np.exp(-(((log_gaps - mean) / stddev) ** 2) / 2)
                    for weight, mean, stddev in components
                ]
            )
            + 1e-300
        )

    def score_em_fit(seed):
        components = [
            (0.5, mean, log_gaps.std())
            for mean in np.random.default_rng(seed).choice(log_gaps, 2)
        ]
        for _ in range(100):
            responsibilities = densities(components) / densities(components).sum(axis=0)
            components = [
                (
                    responsibility.mean(),
                    np.average(log_gaps, weights=responsibility),
                    max(
                        np.sqrt(np.cov(log_gaps, aweights=responsibility, ddof=0)), 0.5
                    ),
                )
                for responsibility in responsibilities
            ]
        return np.log(densities(components).sum(axis=0)).mean()

    short, long = rows(learned.session_gap_mixture(spark, data_dir))
    assert (short[:2], long[:2]) == (("short", len(log_gaps)), ("long", len(log_gaps)))
    assert (
        short[2] + long[2] == pytest.approx(1)
        and short[3] < long[3]
        and min(short[4], long[4]) >= 0.5
    )
    assert (
        np.log(densities([short[2:], long[2:]]).sum(axis=0)).mean()
        >= max(map(score_em_fit, range(8))) - 0.002
    )


def test_gap_mixture_is_empty_for_equal_gaps(spark):
    assert fit_gap_mixture(
        create_local_dataframe(
            spark,
            [(1, time_at(minutes=step), "view") for step in range(5)],
            schema.EVENT,
        )
    ).isEmpty()


def test_anomaly_scores_agree_with_unseen_labels(spark, sample_dir):
    scores = dict(
        rows(learned.user_anomaly_scores(spark, sample_dir).select("user_id", "score"))
    )
    reviews = read_table(sample_dir, "user_reviews")
    assert (
        area_under_roc(
            [(label, scores[user]) for _, user, _, label in reviews if user in scores]
        )
        >= 0.75
    )


def test_injected_anomalies_rank_first(spark):
    rng = random.Random(0)
    events = []
    for user in range(200):
        event_time = time_at(days=user % 20, hours=9)
        for _ in range(rng.randrange(20, 60)):
            event_time += timedelta(seconds=3 + rng.expovariate(1 / 60))
            events.append(
                (
                    user,
                    event_time,
                    (
                        "login"
                        if user == 1
                        else rng.choice(["view", "view", "click", "search"])
                    ),
                )
            )
    events += [
        (
            -1,
            time_at(hours=9, seconds=step / 4),
            rng.choice(["view", "view", "click", "search"]),
        )
        for step in range(300)
    ]
    ranking = rank_anomalies(
        create_local_dataframe(spark, events, schema.EVENT)
    ).collect()
    assert [row.position for row in ranking] == list(range(1, 202))
    assert {row.user_id: row.top_trait for row in ranking[:2]} == {
        -1: "rapid_share",
        1: "login_share",
    }
