"""Separate normal, leak-prone and faulty sensors with unsupervised clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, stddev_pop, when

from plumeline.concurrency import run_concurrently
from plumeline.functions.numbers import finite_or_null, is_finite, share, steady_mean
from plumeline.rules import DEFAULT_RULES, Rules
from plumeline.scratch import materialize

_FEATURE_COLUMNS = ["mean", "spread", "negative_share", "high_share"]


def build_station_profiles(
    calibrated: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each station's mean, standard deviation, and fractions of negative and above-threshold readings."""
    value = col("calibrated")
    return calibrated.groupBy("station_id").agg(
        steady_mean(value).alias("mean"),
        stddev_pop(value).alias("spread"),
        share(value < 0).alias("negative_share"),
        share(value > rules.leak_threshold).alias("high_share"),
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add each station's `cluster` using k-means on the standardized profiles, keeping the lowest-cost run."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    vectors = profiles.withColumn(
        "raw", array_to_vector(array(*_max_abs_scaled_features(profiles)))
    )
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    estimators = [
        KMeans(k=clusters, seed=seed, maxIter=100, predictionCol="cluster")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        [partial(estimator.fit, scaled) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*profiles.columns, "cluster")


def _max_abs_scaled_features(profiles: DataFrame) -> list[Column]:
    """Scale each feature by its maximum absolute value so squares cannot overflow. Non-finite values map to -1 or 1."""
    max_abs = profiles.agg(
        *(F.max(F.abs(finite_or_null(col(name)))) for name in _FEATURE_COLUMNS)
    ).first()
    return [
        when(is_finite(name), col(name) / (scale or 1.0))
        .when(col(name) < 0, -1.0)
        .otherwise(1.0)
        for name, scale in zip(_FEATURE_COLUMNS, max_abs)
    ]
