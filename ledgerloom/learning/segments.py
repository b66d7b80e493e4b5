"""Behavioural segmentation of lending users with k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.materialize import materialize, materialize_with_metrics
from ledgerloom.session import run_concurrently

NUM_SEGMENTS = 5
NUM_RESTARTS = 4
MAX_ITERATIONS = 100
FEATURE_COLUMNS = ["events", "active_days", "pools", "borrowings", "liquidations"]


def build_user_features(flows: DataFrame) -> DataFrame:
    """Count each user's events, active days, pools, borrowings and liquidations."""
    return flows.groupBy("user").agg(
        F.count("*").alias("events"),
        F.count_distinct("date").alias("active_days"),
        F.count_distinct("pool_address").alias("pools"),
        F.expr("count_if(debt_delta > 0) AS borrowings"),
        F.sum("is_liquidate").alias("liquidations"),
    )


def segment_users(
    user_features: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a 0-based `segment` by clustering the log-transformed, standardised features.

    Many users have identical features, so k-means runs on the distinct points weighted by user count. It can
    converge to a poor local optimum, so the lowest-cost model from several restarts is used.
    """
    moments = {
        name: F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
        for name in FEATURE_COLUMNS
    }
    users, metrics = materialize_with_metrics(
        user_features, users=F.count("*"), **moments
    )
    if metrics["users"] == 0:
        return users.withColumn("segment", F.lit(0))

    def scale_feature(name: str) -> Column:
        mean, stddev = metrics[name]
        return (F.log1p(name) - mean) / (stddev or 1.0)

    feature_vector = array_to_vector(F.array(*map(scale_feature, FEATURE_COLUMNS)))
    weighted_points = materialize(users.groupBy(*FEATURE_COLUMNS).count()).withColumn(
        "features", feature_vector
    )

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=MAX_ITERATIONS,
            seed=seed,
        )
        return kmeans.fit(weighted_points)

    models = run_concurrently(
        user_features.sparkSession, fit, range(NUM_RESTARTS), at_once=NUM_RESTARTS
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(users.withColumn("features", feature_vector)).drop(
        "features"
    )
