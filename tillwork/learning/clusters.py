"""K-means clustering of customers by recency, order count and revenue (RFM)."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.money import mean
from tillwork.operators.customers import is_paying
from tillwork.session import materialize, staged

FEATURE_COLUMNS = ("idle_days", "total_orders", "total_revenue")
# A single initialization can waste a centroid on a few outliers, so run several and keep the lowest-cost one.
NUM_INITIALIZATIONS = 6
RANDOM_DRAW_RANGE = 1 << 52
MAX_PASSES, SETTLED_WITHIN = 100, 5e-3


def cluster_customers(activity: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign a ``cluster_no``, numbered by descending mean revenue, to each paying customer with a dated order.

    Features are log-transformed and standardized to mean 0 and variance 1. K-means iterates over the distinct
    feature vectors, weighted by customer count. The result doesn't depend on partitioning.
    """
    customers = materialize(
        activity.filter(is_paying() & F.col("last_order_date").isNotNull())
        .withColumn("idle_days", F.greatest("days_since_last_order", F.lit(0)))
        .select("customer_id", "loyalty_tier", *FEATURE_COLUMNS)
    )
    features = _standardize_features(customers)
    distances = _squared_distances(
        features,
        [
            F.lit(centroid)
            for centroid in _fit_centroids(customers, features, num_clusters)
        ],
    )
    assigned = customers.withColumn(
        "nearest", F.array_position(distances, F.array_min(distances))
    )
    mean_revenues = assigned.groupBy("nearest").agg(
        F.avg("total_revenue").alias("mean")
    )
    ranked_clusters = [
        row.nearest
        for row in mean_revenues.orderBy(F.desc("mean"), "nearest").take(num_clusters)
    ]
    cluster_no = F.array_position(
        F.lit(ranked_clusters).cast("array<bigint>"), F.col("nearest")
    )
    return assigned.select(
        *customers.columns, cluster_no.cast("int").alias("cluster_no")
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the customer count and feature means of each cluster."""
    means = (mean(column).alias(f"mean_{column}") for column in FEATURE_COLUMNS)
    return clustered.groupBy("cluster_no").agg(
        F.count("*").alias("customer_count"), *means
    )


def _standardize_features(customers: DataFrame) -> list[Column]:
    log_features = [F.log1p(column) for column in FEATURE_COLUMNS]
    moments = customers.agg(
        *(
            F.array(F.round(F.avg(feature), 9), F.round(F.stddev_pop(feature), 9))
            for feature in log_features
        )
    ).first()
    return [
        (feature - avg) / stddev if stddev else F.lit(0.0)
        for feature, (avg, stddev) in zip(log_features, moments, strict=True)
    ]


def _squared_distances(
    features: Sequence[Column], centroids: Sequence[Column]
) -> Column:
    def squared_distance(centroid: Column) -> Column:
        diffs = [feature - centroid[index] for index, feature in enumerate(features)]
        return sum(diff * diff for diff in diffs)

    return F.array(*map(squared_distance, centroids))


def _fit_centroids(
    customers: DataFrame, features: Sequence[Column], num_clusters: int
) -> list[list[float]]:
    points = staged(customers.groupBy(F.array(*features).alias("point")).count())
    # Sample initial centroids weighted by customer count. Hashing makes the sample independent of partitioning.
    uniform_draw = (
        F.pmod(F.xxhash64("point"), F.lit(RANDOM_DRAW_RANGE)) + 1
    ) / RANDOM_DRAW_RANGE
    samples = [
        row.point
        for row in points.orderBy(-F.log(uniform_draw) / F.col("count"), "point").take(
            NUM_INITIALIZATIONS * num_clusters
        )
    ]
    if len(samples) <= num_clusters:
        return samples or [[0.0] * len(features)]
    centroids = np.array(
        samples[: len(samples) // num_clusters * num_clusters]
    ).reshape(-1, num_clusters, len(features))
    for _ in range(MAX_PASSES):
        previous_centroids, (centroids, costs) = centroids, _update_centroids(
            points, centroids
        )
        if (
            np.linalg.norm(centroids - previous_centroids, axis=2).max()
            < SETTLED_WITHIN
        ):
            break
    return centroids[costs.argmin()].tolist()


def _update_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one k-means iteration for all initializations in a single scan, returning their new centroids and costs."""
    num_runs, num_clusters, num_features = centroids.shape
    # Pass the centroids as a single literal so that Spark doesn't recompile the query on every iteration.
    centroid_sets = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "array<array<array<double>>>"
    )
    features = [F.col("point")[index] for index in range(num_features)]
    weight = F.col("count")
    with_distances = points.select(
        "*", F.posexplode(centroid_sets).alias("start", "centres")
    ).withColumn(
        "distances",
        _squared_distances(
            features, [F.col("centres")[index] for index in range(num_clusters)]
        ),
    )
    min_distance = F.array_min("distances")
    means = F.array(*(F.sum(feature * weight) / F.sum(weight) for feature in features))
    cluster_stats = with_distances.groupBy(
        "start", F.array_position("distances", min_distance) - 1
    ).agg(means, F.sum(min_distance * weight))

    new_centroids = centroids.copy()
    costs = np.zeros(num_runs)
    for run, cluster, centroid, cost in cluster_stats.collect():
        new_centroids[run, cluster] = centroid
        costs[run] += cost
    # Round off floating-point differences caused by the order in which partial sums are merged.
    return new_centroids.round(9), costs.astype(np.float32)
