"""Supervised bot account detection, trained on analyst verdicts."""

from datetime import datetime

from pyspark.sql import DataFrame

from eventsieve.functions.clock import timestamp_literal
from eventsieve.functions.sql import exprs
from eventsieve.models.behaviour import USER_FEATURES, compute_user_features
from eventsieve.models.classifier import report_metrics, train_and_score
from eventsieve.sources.scratch import checkpoint


def score_suspicion(
    events: DataFrame, verdicts: DataFrame, test_start: datetime, output_dir: str
) -> DataFrame:
    """Score every user in the deduplicated ``events`` and save the model and its metrics to a new ``output_dir``.

    A user's label is their latest non-null verdict. Labels reviewed before ``test_start`` form the training set,
    and the rest are held out for evaluation.
    """
    latest_verdicts = verdicts.filter("suspicious IS NOT NULL").groupBy("user_id")
    latest_verdicts = latest_verdicts.agg(
        *exprs("max(struct(reviewed_at, review_id, suspicious)) AS verdict")
    )
    split_expr = f"""CASE
        WHEN verdict IS NULL THEN 'unlabelled'
        WHEN verdict.reviewed_at < {timestamp_literal(test_start)} THEN 'train'
        ELSE 'test' END"""
    users = compute_user_features(events).join(latest_verdicts, "user_id", "left")
    users = checkpoint(
        users.selectExpr(
            "* EXCEPT (verdict)",
            f"{split_expr} AS split",
            "verdict.suspicious AS label",
        )
    )

    scored = train_and_score(
        users.filter("split = 'train'"),
        users,
        list(USER_FEATURES),
        f"{output_dir}/model",
    )
    report_metrics(scored.filter("split = 'test'"), f"{output_dir}/quality")
    return scored.select("user_id", "split", "label", "score")
