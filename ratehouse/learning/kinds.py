"""Clustering and anomaly scoring of currency pairs by their rate movements."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, covar_pop, lit, sqrt

from ratehouse.models.pairs import compute_clipped_changes
from ratehouse.schemas import PAIR_KEY
from ratehouse.sources.scratch import materialize

FEATURES = ["mean_move", "flat_share", "up_share"]

# Restart k-means with a new seed while the fraction of unexplained variance exceeds this.
_MAX_RESIDUAL = 0.2
_NUM_INITIALIZATIONS = 8

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def build_movement_features(histories: DataFrame, min_changes: int = 20) -> DataFrame:
    """Materialize each pair's mean absolute change and its shares of zero and positive changes."""
    change, count = col("change"), F.count("*")
    features = (
        compute_clipped_changes(histories)
        .groupBy(*PAIR_KEY)
        .agg(
            count.alias("changes"),
            avg(F.abs(change)).alias("mean_move"),
            (count_if(change == 0) / count).alias("flat_share"),
            (count_if(change > 0) / count).alias("up_share"),
        )
    )
    return materialize(features.filter(col("changes") >= min_changes).drop("changes"))


def with_clusters(features: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add ``cluster_id`` from k-means on the standardised features."""
    standardized, _ = _standardize(features)
    if not standardized:
        return features.withColumn("cluster_id", lit(0))
    points = features.withColumn("point", array_to_vector(array(*standardized)))
    k_means = KMeans(
        k=num_clusters, featuresCol="point", predictionCol="cluster_id", maxIter=300
    )
    cost_threshold = _MAX_RESIDUAL * len(standardized) * features.count()
    models = []
    for seed in range(_NUM_INITIALIZATIONS):
        models.append(k_means.setSeed(seed).fit(points))
        if models[-1].summary.trainingCost <= cost_threshold:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("point")


def with_anomaly_score(features: DataFrame) -> DataFrame:
    """Add ``score``: the Mahalanobis distance from the mean, or null if it is undefined."""
    standardized, correlation = _standardize(features)
    if (
        len(standardized) < len(FEATURES)
        or np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE
    ):
        return features.withColumn("score", lit(None).cast("double"))
    whitening = np.linalg.inv(np.linalg.cholesky(correlation)).tolist()
    whitened = [
        sum(value * weight for value, weight in zip(standardized, row))
        for row in whitening
    ]
    return features.withColumn("score", sqrt(sum(value * value for value in whitened)))


def _standardize(features: DataFrame) -> tuple[list[Column], np.ndarray]:
    """Return the z-scores of the non-constant features and their correlation matrix."""
    means, varying_mask, covariances = features.agg(
        array(*map(avg, FEATURES)),
        array(*(F.min(name) < F.max(name) for name in FEATURES)),
        array(*(array(*(covar_pop(a, b) for b in FEATURES)) for a in FEATURES)),
    ).first()
    varying_indices = [
        index for index, is_varying in enumerate(varying_mask) if is_varying
    ]
    covariance = np.array(covariances, dtype=float)[varying_indices][:, varying_indices]
    stddevs = np.sqrt(covariance.diagonal())
    columns = [
        (col(FEATURES[index]) - means[index]) / stddev
        for index, stddev in zip(varying_indices, stddevs.tolist())
    ]
    return columns, covariance / np.outer(stddevs, stddevs)
