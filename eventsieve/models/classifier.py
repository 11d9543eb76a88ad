"""Training, persistence, scoring and evaluation of a binary user classifier."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.sql import exprs
from eventsieve.operators.numbering import totals_before
from eventsieve.sources.scratch import create_local_dataframe

log = logging.getLogger(__name__)

METRICS_SCHEMA = "positives BIGINT, negatives BIGINT, area_under_roc DOUBLE"


def train_and_score(
    training_data: DataFrame, users: DataFrame, features: Sequence[str], model_path: str
) -> DataFrame:
    """Train a model to predict ``label`` on ``training_data``, save it, and reload it to add ``score`` to ``users``.

    ``features`` are SQL expressions that must never be null. If ``training_data`` does not contain both
    classes, no model is trained or saved, and every score is 0.5.
    """
    if training_data.select("label").distinct().count() < 2:
        log.warning(
            "No model was trained for %s, because only one label or none occurs.",
            model_path,
        )
        return users.selectExpr("*", "0.5D AS score")
    examples = _with_features(training_data, features).selectExpr(
        "features", "double(label) AS label"
    )
    # Regularisation keeps the fit stable with small training sets or noisy labels.
    LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(examples).save(
        model_path
    )
    return score(users, features, model_path)


def score(users: DataFrame, features: Sequence[str], model_path: str) -> DataFrame:
    """Add ``score``, the positive-class probability from a saved model trained on the same ``features``."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_features(users, features)
    )
    return scored.withColumn(
        "score", vector_to_array(F.col("probability"))[1]
    ).selectExpr(*users.columns, "score")


def report_metrics(scored: DataFrame, path: str) -> dict:
    """Write, log and return the class counts and the ROC AUC of ``score`` against ``label``. Ties count as 0.5."""
    counts_by_score = scored.groupBy("score").agg(
        *exprs("count_if(label) AS yes", "count_if(NOT label) AS no")
    )
    metrics = (
        totals_before(counts_by_score, ["score"], "no")
        .selectExpr("*", "total_before + no / 2 AS beaten")
        .selectExpr(
            "coalesce(sum(yes), 0) AS positives",
            "coalesce(sum(no), 0) AS negatives",
            "try_divide(sum(yes * beaten), double(sum(yes)) * sum(no)) AS area_under_roc",
        )
        .first()
    )
    create_local_dataframe(scored.sparkSession, [metrics], METRICS_SCHEMA).write.json(
        path
    )
    log.info("Quality in %s: %s", path, metrics.asDict())
    return metrics.asDict()


def _with_features(users: DataFrame, features: Sequence[str]) -> DataFrame:
    features_sql = ", ".join(f"double({feature})" for feature in features)
    return users.withColumn(
        "features", array_to_vector(F.expr(f"array({features_sql})"))
    )
