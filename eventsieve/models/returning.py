"""A retention model that predicts which users will be active in the coming week.

The model is trained on the last fully observed week: features are computed as of one week before the cutoff,
and the label is whether the user returned that week. Users are then scored on their features as of the cutoff.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from eventsieve.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
)
from eventsieve.functions.sql import exprs
from eventsieve.models.classifier import report_metrics, train_and_score
from eventsieve.sources.scratch import checkpoint

HORIZON_DAYS = 7

# A fixed lookback window keeps features comparable between the training and scoring cutoffs.
LOOKBACK_DAYS = 21

# Aggregates over a user's active days. Age is 1 for the day before the cutoff and null from the cutoff onwards.
_RECENT = f"age <= {LOOKBACK_DAYS}"
_FEATURES = {
    "log_days_since": f"ln(least(min(age), {LOOKBACK_DAYS + 1}))",
    "log_active_days": f"log1p(count_if({_RECENT}))",
    "log_active_days_last_week": "log1p(count_if(age <= 7))",
    "active_weeks": f"bit_count(bit_or(IF({_RECENT}, shiftleft(1, int((age - 1) div 7)), 0)))",
    "log_events": f"log1p(sum(IF({_RECENT}, count, 0)))",
    "is_newcomer": "max(age) <= 7",
}


def predict_returns(events: DataFrame, cutoff: datetime, output_dir: str) -> DataFrame:
    """Score each user with deduplicated ``events`` before ``cutoff``. Later events only determine ``returned``.

    The model and its metrics for the week after the cutoff are saved to ``output_dir``, which must be new.
    """
    offset_micros = micros_between(timestamp_literal(cutoff), "event_time")
    day_expr = f"({offset_micros} - pmod({offset_micros}, {DAY * MICROS_PER_SECOND})) div {DAY * MICROS_PER_SECOND} AS day"
    daily_counts = events.groupBy("user_id", *exprs(day_expr)).count()
    counts_as_of = daily_counts.selectExpr(
        "*", f"explode(array(-{HORIZON_DAYS}, 0)) AS as_of"
    ).selectExpr("*", "IF(day < as_of, as_of - day, NULL) AS age")
    user_snapshots = counts_as_of.groupBy("user_id", "as_of").agg(
        *exprs(
            "sum(IF(age IS NULL, 0, count)) AS events_before",
            f"max(day >= as_of AND day < as_of + {HORIZON_DAYS}) AS label",
            *(f"{feature} AS {name}" for name, feature in _FEATURES.items()),
        )
    )
    users = checkpoint(user_snapshots.filter("events_before > 0"))

    scored = train_and_score(
        users.filter("as_of < 0"),
        users.filter("as_of = 0"),
        list(_FEATURES),
        f"{output_dir}/model",
    )
    report_metrics(scored, f"{output_dir}/quality")
    return scored.selectExpr("user_id", "events_before", "label AS returned", "score")
