"""Cluster children's monthly scores into reading behaviour segments."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from storyhour.operators.metrics import SCORE_KEY
from storyhour.operators.scoring import SCORE_COMPONENTS
from storyhour.session import cached, run_concurrently

Centroid = list[float]


def segment_readers(scores: DataFrame, num_segments: int = 5) -> DataFrame:
    """Fit k-means on the four score components and assign each row to its nearest centroid."""
    return assign_segments(scores, fit_centroids(scores, num_segments))


def fit_centroids(
    scores: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> list[Centroid]:
    """Return the centroids of the lowest-cost k-means run, sorted by ascending total score.

    Components are capped and rounded, so the number of distinct points is bounded regardless of
    the number of children. K-means runs on the distinct points, weighted by row count.
    """
    counts = scores.groupBy(*SCORE_COMPONENTS).agg(expr("double(count(*)) AS weight"))
    features = array_to_vector(array(*SCORE_COMPONENTS)).alias("features")
    with cached(counts.select(features, "weight")) as points:
        if points.isEmpty():
            return [[0.0] * len(SCORE_COMPONENTS)]
        fit_jobs = [
            partial(
                KMeans(k=num_segments, weightCol="weight", seed=seed, tol=0.05).fit,
                points,
            )
            for seed in range(num_runs)
        ]
        models = run_concurrently(scores.sparkSession, *fit_jobs)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [
        [round(float(value), 6) for value in centroid]
        for centroid in best_model.clusterCenters()
    ]
    return sorted(centroids, key=sum)


def assign_segments(scores: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Return the nearest centroid, its index and the squared distance to it for each score row."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance_sql = " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(SCORE_COMPONENTS, centroid)
        )
        coordinates_sql = ", ".join(f"{value!r}D" for value in centroid)
        candidates.append(
            f"struct({distance_sql} AS distance, {segment} AS segment, array({coordinates_sql}) AS centre)"
        )
    nearest = expr(f"array_min(array({', '.join(candidates)}))")
    return scores.withColumn("nearest", nearest).selectExpr(
        *SCORE_KEY,
        "nearest.segment",
        "nearest.centre",
        "nearest.distance AS squared_distance",
    )
