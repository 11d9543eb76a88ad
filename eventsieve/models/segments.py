"""K-means segmentation of users by event type distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.sql import exprs
from eventsieve.models.behaviour import TYPE_SHARES
from eventsieve.session import run_concurrently
from eventsieve.sources.scratch import checkpoint


def segment_users(
    events: DataFrame,
    centroids_path: str,
    n_segments: int = 4,
    min_events: int = 10,
    n_init: int = 6,
) -> DataFrame:
    """Return the type shares and 1-based ``segment`` of each user with at least ``min_events`` deduplicated events.

    K-means can converge to a poor local optimum, so the best of ``n_init`` runs is used. Segment
    centroids and sizes are written to ``centroids_path``, which must not already exist.
    """
    shares = events.groupBy("user_id").agg(
        *exprs(
            "count(*) AS size",
            *(f"{share} AS {name}" for name, share in TYPE_SHARES.items()),
        )
    )
    users = checkpoint(shares.filter(f"size >= {min_events}").drop("size"))
    features_col = array_to_vector(F.array(*TYPE_SHARES)).alias("features")
    weighted_points = checkpoint(
        users.groupBy(*TYPE_SHARES).count().select(features_col, "count")
    )
    n_distinct = weighted_points.count()
    if n_distinct < 2:
        assignments = users.selectExpr("*", "1L AS segment")
    else:
        clustered = _best_clustering(
            weighted_points, min(n_segments, n_distinct), n_init
        ).transform(users.select("*", features_col))
        assignments = clustered.selectExpr(*users.columns, "prediction + 1L AS segment")

    centroids = assignments.groupBy("segment").agg(
        *exprs("count(*) AS users", *(f"avg({name}) AS {name}" for name in TYPE_SHARES))
    )
    centroids.write.parquet(centroids_path)
    return assignments


def _best_clustering(
    weighted_points: DataFrame, n_segments: int, n_init: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # The points are distinct, so random initialisation always yields k centroids. The default k-means|| may not.
        return KMeans(
            k=n_segments,
            weightCol="count",
            initMode="random",
            seed=seed,
            maxIter=60,
            tol=5e-4,
        ).fit(weighted_points)

    models = run_concurrently(
        weighted_points.sparkSession, *(partial(fit, seed) for seed in range(n_init))
    )
    return min(models, key=lambda model: model.summary.trainingCost)
