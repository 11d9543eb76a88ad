"""Unsupervised anomaly ranking of users.

Each feature is converted to a robust z-score using the median and interdecile range across all users.
Both are quantile-based, so the outliers being detected cannot distort them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventsieve.models.behaviour import (
    USER_FEATURES,
    TYPE_SHARES,
    compute_user_features,
)
from eventsieve.operators.numbering import with_position
from eventsieve.sources.scratch import checkpoint

FEATURE_GROUPS = {
    "volume": ("log_events", "log_events_per_visit"),
    "rhythm": ("rapid_share", "log_pause", "pause_spread", "night_share"),
    "mix": tuple(TYPE_SHARES),
}

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563

# Lower bound on the scale, so tiny deviations in a near-constant feature do not become outliers.
_MIN_SPREAD = 0.02

# Event count at which a user's squared z-scores get half weight. Smaller samples are noisier and shrink more.
_SHRINKAGE_PRIOR_EVENTS = 20


def rank_anomalies(events: DataFrame) -> DataFrame:
    """Rank every user in the deduplicated ``events`` by descending anomaly score.

    ``score`` combines the scores of the three ``FEATURE_GROUPS``. ``top_trait`` is the feature with the
    largest absolute deviation, and ``top_deviation`` is its signed deviation.
    """
    users = checkpoint(compute_user_features(events))
    feature_quantiles = users.approxQuantile(
        list(USER_FEATURES), [0.1, 0.5, 0.9], 0.0005
    )
    shrinkage = f"sqrt(event_count / (event_count + {_SHRINKAGE_PRIOR_EVENTS}))"
    z_scores = []
    for name, quantiles in zip(USER_FEATURES, feature_quantiles, strict=True):
        p10, median, p90 = quantiles or (0, 0, 0)
        z_scores.append(
            f"({name} - {median}D) / {max((p90 - p10) / _NORMAL_INTERDECILE_RANGE, _MIN_SPREAD)}D * {shrinkage} AS {name}"
        )

    deviation_structs = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS trait, {name} AS deviation)"
        for name in USER_FEATURES
    )
    group_score_cols = [f"{group}_score" for group in FEATURE_GROUPS]
    scored = users.selectExpr("user_id", "event_count", *z_scores).selectExpr(
        "user_id",
        "event_count",
        *(
            f"{_root_mean_square(features)} AS {group}_score"
            for group, features in FEATURE_GROUPS.items()
        ),
        f"{_root_mean_square(group_score_cols)} AS score",
        f"greatest({deviation_structs}) AS top",
    )
    return with_position(scored, ["-score", "user_id"]).selectExpr(
        "position",
        "user_id",
        "event_count",
        "score",
        *group_score_cols,
        "top.trait AS top_trait",
        "top.deviation AS top_deviation",
    )


def _root_mean_square(columns: Sequence[str]) -> str:
    """Return SQL for the RMS of ``columns``, rounded to nine decimals so summation order does not affect ties."""
    return f"round(sqrt(({' + '.join(f'{column} * {column}' for column in columns)}) / {len(columns)}), 9)"
