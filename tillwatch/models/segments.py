"""Behavioural segmentation that separates coupon abusers and bots from regular shoppers."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import is_event_type
from tillwatch.operators.sizing import rebalance_by_keys
from tillwatch.operators.staging import Staged
from tillwatch.schema import COUPON, ORDER


def _standardize_features(clean_df: DataFrame) -> DataFrame:
    """Build each user's feature vector, ``point``, standardized to mean 0 and variance 1."""
    features = {
        "volume": F.log1p(F.count("*")),
        "addresses": F.log1p(F.count_distinct("ip_address")),
        "coupons": F.count_if(is_event_type(COUPON)) / F.count("*"),
        "orders": F.count_if(is_event_type(ORDER)) / F.count("*"),
    }
    # Merging moments across tasks can give a constant feature a tiny nonzero variance.
    stddevs = {
        name: F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in features
    }
    per_user = rebalance_by_keys(clean_df, "user_id").groupBy("user_id")
    users = Staged(
        per_user.agg(
            F.count("*").alias("actions"),
            *(value.alias(name) for name, value in features.items()),
        ),
        **{name: F.array(F.avg(name), stddevs[name]) for name in features},
    )
    moments = {name: users.totals[name] for name in features}
    scaled = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in moments.items()
    )
    return users.rows.select("user_id", "actions", F.array(*scaled).alias("point"))


def _find_nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the squared ``distance`` to the nearest centroid and that centroid's ``segment``."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        deltas = [
            F.col("point")[axis] - float(value) for axis, value in enumerate(centroid)
        ]
        return sum(delta * delta for delta in deltas)

    candidates = (
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _reseed_empty_clusters(points: DataFrame, centroids: list, k: int) -> list:
    """Reseed each empty cluster with the point farthest from its centroid, while one exists."""
    while True:
        cluster_maxima = (
            points.select("point", _find_nearest_centroid(centroids).alias("nearest"))
            .groupBy("nearest.segment")
            .agg(F.max(F.struct("nearest.distance", "point")).alias("worst"))
            .collect()
        )
        centroids = [
            centroids[segment]
            for segment in sorted(row.segment for row in cluster_maxima)
        ]
        farthest = max(row.worst for row in cluster_maxima)
        if len(centroids) == k or farthest.distance < 1e-20:
            return centroids
        centroids.append(farthest.point)


def cluster_users(clean_df: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Cluster users with k-means on event volume, IP address count, and coupon and order shares.

    Segments are numbered from least to most active. No segment is empty unless there are fewer
    than ``k`` distinct points.
    """
    points = _standardize_features(clean_df)
    centroids = [row.point for row in points.select("point").distinct().take(k + 1)]
    if not centroids:
        return points.select("user_id", "actions", F.lit(0).alias("segment"))
    if len(centroids) > k:
        # KMeans fails if initialization finds too few centroids. Each step finds at least one.
        k_means = KMeans(k=k, seed=seed, initSteps=k, maxIter=50, tol=0.02)
        model = k_means.fit(points.select(array_to_vector("point").alias("features")))
        centroids = _reseed_empty_clusters(
            points, [centroid.tolist() for centroid in model.clusterCenters()], k
        )
    segment = _find_nearest_centroid(sorted(centroids))["segment"].alias("segment")
    return points.select("user_id", "actions", segment)
