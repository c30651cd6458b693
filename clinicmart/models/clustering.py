"""K-means clustering over column expressions."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale the features to zero mean and unit variance over ``df``. A constant feature becomes 0."""
    moments = df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if (stddev or 0) > _MIN_STDDEV else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]


def with_cluster(
    df: DataFrame,
    output_col: str,
    features: Sequence[Column],
    k: int,
    seed: int,
    merge_within: float = 0,
) -> DataFrame:
    """Add ``output_col`` with each row's cluster label, numbered from 0 in order of the centroids' first feature.

    Args:
        k: number of clusters to fit. Fewer are returned if there are fewer distinct points.
        merge_within: clusters whose centroids are closer than this distance are merged. Overestimating ``k`` and
            then merging infers the number of clusters.
    """
    has_variance = df.agg(
        *(F.min(feature) < F.max(feature) for feature in features)
    ).first()
    if k == 1 or not any(has_variance):
        return df.withColumn(output_col, F.lit(0))
    points = df.withColumn("_point", array_to_vector(F.array(*features)))
    model = KMeans(
        featuresCol="_point",
        predictionCol=output_col,
        k=k,
        seed=seed,
        maxIter=40,
        tol=0.01,
    ).fit(points)
    labels = _merge_and_number_clusters(np.array(model.clusterCenters()), merge_within)
    return (
        model.transform(points)
        .withColumn(output_col, F.lit(labels)[F.col(output_col)])
        .drop("_point")
    )


def _merge_and_number_clusters(centroids: np.ndarray, merge_within: float) -> list[int]:
    """Merge the two nearest groups while they are closer than ``merge_within``, and return each centroid's label."""

    def centroid(group: tuple[int, ...]) -> list[float]:
        return centroids[list(group)].mean(axis=0).tolist()

    groups = {(i,) for i in range(len(centroids))}
    while len(groups) > 1:
        dist, left, right = min(
            (math.dist(centroid(a), centroid(b)), a, b)
            for a, b in combinations(sorted(groups), 2)
        )
        if dist >= merge_within:
            break
        groups = groups - {left, right} | {left + right}
    labels = {
        i: label
        for label, group in enumerate(sorted(groups, key=centroid))
        for i in group
    }
    return [labels[i] for i in range(len(centroids))]
