"""Models trained on the event log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from eventsieve.models.anomaly import rank_anomalies
from eventsieve.models.forecast import forecast_hours, report_errors
from eventsieve.models.gap_mixture import fit_gap_mixture
from eventsieve.models.returning import predict_returns
from eventsieve.models.segments import segment_users
from eventsieve.models.suspicion import score_suspicion
from eventsieve.plans.inputs import read_distinct_events
from eventsieve.sources.scratch import new_workspace
from eventsieve.sources.tables import user_reviews

# Events and review labels at or after these timestamps are held out for model evaluation.
EVENTS_HOLDOUT_START = datetime(2025, 3, 31, tzinfo=UTC)
REVIEWS_HOLDOUT_START = datetime(2025, 4, 9, tzinfo=UTC)


def suspicious_user_model(
    spark: SparkSession, data_dir: str, test_from: datetime = REVIEWS_HOLDOUT_START
) -> DataFrame:
    """Train a bot detection model on user activity and analyst labels, then score every user."""
    events = read_distinct_events(spark, data_dir)
    return score_suspicion(
        events,
        user_reviews(spark, data_dir),
        test_from,
        new_workspace(spark, "suspicion"),
    )


def return_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = EVENTS_HOLDOUT_START
) -> DataFrame:
    """Predict from each user's history whether they will be active in the week after ``cutoff``."""
    return predict_returns(
        read_distinct_events(spark, data_dir), cutoff, new_workspace(spark, "returning")
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their event type distribution."""
    return segment_users(
        read_distinct_events(spark, data_dir), new_workspace(spark, "segment-centres")
    )


def trend_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = EVENTS_HOLDOUT_START
) -> DataFrame:
    """Forecast hourly counts of each main event type for the week after ``cutoff``, as a baseline for alerts."""
    forecasts = forecast_hours(read_distinct_events(spark, data_dir), cutoff)
    report_errors(forecasts, new_workspace(spark, "forecast-errors"))
    return forecasts.drop("flat_mean")


def session_gap_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model to event gaps within and between visits, to help choose an inactivity timeout."""
    return fit_gap_mixture(read_distinct_events(spark, data_dir))


def user_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by an unsupervised anomaly score based on event volume, timing and type distribution."""
    return rank_anomalies(read_distinct_events(spark, data_dir))
