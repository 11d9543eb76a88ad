"""A mixture model of within-visit and between-visit gaps, used to choose an inactivity timeout.

A two-component Gaussian mixture is fitted to the log gaps. A single pass aggregates the gaps into narrow
bins with a count, mean and variance. Gaps range from a microsecond to 10,000 years, so there are at most
about 2,000 bins, which makes many restarts and iterations cheap.
"""

import numpy as np
from pyspark.sql import DataFrame

from eventsieve.functions.sql import exprs
from eventsieve.operators.ordered import with_gap_seconds
from eventsieve.sources.scratch import create_local_dataframe

MIXTURE_SCHEMA = (
    "component STRING, gaps BIGINT, weight DOUBLE, log_mean DOUBLE, log_stddev DOUBLE"
)

# Without a floor, a component could collapse onto a single frequent gap value.
MIN_STDDEV = 0.5

_BIN_WIDTH = 0.02
_START_QUANTILES = (0.002, 0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98, 0.998)
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-8


def fit_gap_mixture(events: DataFrame) -> DataFrame:
    """Fit ``short`` and ``long`` mixture components to the gaps between each user's deduplicated events.

    Returns an empty DataFrame if there are fewer than two distinct positive gaps.
    """
    log_gaps = (
        with_gap_seconds(events)
        .filter("gap_seconds > 0")
        .selectExpr("gap_seconds", "ln(gap_seconds) AS value")
    )
    bin_stats = exprs(
        "avg(value)",
        "var_pop(value)",
        "count(*)",
        "max(gap_seconds) > min(gap_seconds)",
    )
    bins = sorted(
        log_gaps.groupBy(*exprs(f"floor(value / {_BIN_WIDTH}D)"))
        .agg(*bin_stats)
        .collect()
    )
    rows = []
    if len(bins) > 1 or any(has_distinct_gaps for *_, has_distinct_gaps in bins):
        _, means, variances, counts, _ = map(np.array, zip(*bins, strict=True))
        components = sorted(
            _best_fit(means, variances, counts / counts.sum()).T.tolist(),
            key=lambda params: params[1],
        )
        rows = [
            (name, int(counts.sum()), *params)
            for name, params in zip(("short", "long"), components, strict=True)
        ]
    return create_local_dataframe(events.sparkSession, rows, MIXTURE_SCHEMA)


def _best_fit(
    means: np.ndarray, variances: np.ndarray, bin_weights: np.ndarray
) -> np.ndarray:
    """Initialise EM from splits at several quantiles and narrow bands around them; keep the highest-likelihood fit."""
    pivots = np.unique(means[np.searchsorted(bin_weights.cumsum(), _START_QUANTILES)])
    initial_masks = [
        mask
        for pivot in pivots
        for mask in (
            means <= pivot,
            means >= pivot,
            abs(means - pivot) <= 2 * MIN_STDDEV,
        )
    ]
    fits = (
        _maximize_likelihood(
            means, variances, bin_weights, np.clip(mask, 1e-9, 1 - 1e-9)
        )
        for mask in initial_masks
    )
    return max(fits, key=lambda fit: fit[0])[1]


def _maximize_likelihood(
    means: np.ndarray,
    variances: np.ndarray,
    bin_weights: np.ndarray,
    initial_probs: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Run expectation-maximisation (EM) and return the mean log-likelihood, up to a constant, and the parameters."""
    responsibilities = np.stack([initial_probs, 1 - initial_probs])
    log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        mass = responsibilities * bin_weights + np.finfo(float).tiny
        weight = mass.sum(axis=1)
        component_mean = mass @ means / weight
        squared_deviations = (means - component_mean[:, None]) ** 2 + variances
        stddev = np.maximum(
            np.sqrt((mass * squared_deviations).sum(axis=1) / weight), MIN_STDDEV
        )

        log_joint = np.log(weight / stddev)[:, None] - squared_deviations / (
            2 * stddev[:, None] ** 2
        )
        log_marginal = np.logaddexp(*log_joint)
        responsibilities = np.exp(log_joint - log_marginal)
        previous_log_likelihood = log_likelihood
        log_likelihood = bin_weights @ log_marginal
        if log_likelihood - previous_log_likelihood < _TOLERANCE:
            break
    return log_likelihood, np.stack([weight, component_mean, stddev])
