"""K-means clustering of articles by the sentiment of their comments."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    lit,
    struct,
    transform,
)

from moodwire.functions.labels import LABELS, has_valid_label
from moodwire.sources.tables import read_current_comments
from moodwire.workspace import checkpoint_dataframe

SHARE_COLUMNS = tuple(f"{label}_share" for label in LABELS)

Point = tuple[float, ...]


def article_sentiment_features(comments: DataFrame, min_comments: int = 5) -> DataFrame:
    """Return the label shares of each article with at least ``min_comments`` labelled comments."""
    shares = [
        (count_if(col("sentiment") == label) / count("*")).alias(name)
        for label, name in zip(LABELS, SHARE_COLUMNS)
    ]
    return (
        comments.filter(col("article_url").isNotNull() & has_valid_label())
        .groupBy("article_url")
        .agg(count("*").alias("comments"), *shares)
        .filter(col("comments") >= min_comments)
        .drop("comments")
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the squared ``distance`` to the nearest centroid and its 1-based ``cluster_no``."""

    def distance_to(centroid: Column, index: Column) -> Column:
        distance = sum(
            (col(name) - centroid[i]) ** 2 for i, name in enumerate(SHARE_COLUMNS)
        )
        return struct(distance.alias("distance"), (index + 1).alias("cluster_no"))

    return array_min(
        transform(lit([list(centroid) for centroid in centroids]), distance_to)
    )


def fit_centroids(
    points: DataFrame, clusters: int, tolerance: float, max_passes: int = 500
) -> list[Point]:
    """Run Lloyd's algorithm until no centroid moves by more than ``tolerance``.

    A missing or empty cluster is reinitialised at the point farthest from its centroid, whereas
    MLlib's k-means would leave it empty. Points are deduplicated and weighted by count, so each
    pass reads only distinct ones. Raises ``RuntimeError`` if it has not converged in ``max_passes``.
    """
    weighted_points = checkpoint_dataframe(points.groupBy(*SHARE_COLUMNS).count())
    means = [F.sum(col(name) * col("count")) / F.sum("count") for name in SHARE_COLUMNS]
    point = array(*SHARE_COLUMNS)
    target_clusters = min(clusters, weighted_points.count())
    centroids: list[Point] = [(0.0,) * len(SHARE_COLUMNS)]
    if not target_clusters:
        return centroids
    for _ in range(max_passes):
        cluster_stats = (
            weighted_points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.cluster_no")
            .agg(
                array(*means).alias("mean"),
                F.max(struct("nearest.distance", point.alias("point"))).alias(
                    "outlier"
                ),
            )
            .collect()
        )
        max_shift = max(
            math.dist(row.mean, centroids[row.cluster_no - 1]) for row in cluster_stats
        )
        if len(cluster_stats) == target_clusters and max_shift <= tolerance:
            return centroids
        centroids = sorted(tuple(row.mean) for row in cluster_stats)
        if len(centroids) < target_clusters:
            centroids.append(tuple(max(row.outlier for row in cluster_stats).point))
    raise RuntimeError(f"the clusters did not settle in {max_passes} passes")


def cluster_articles_by_sentiment(
    comments: DataFrame, clusters: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Cluster articles so that none is more than ``tolerance`` closer to another cluster's mean."""
    points = checkpoint_dataframe(article_sentiment_features(comments))
    centroids = fit_centroids(points, clusters, tolerance=tolerance / 2)
    return points.withColumn("cluster_no", _nearest_centroid(centroids)["cluster_no"])


def article_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into four sentiment clusters, such as hostile, calm, friendly or polarised."""
    return cluster_articles_by_sentiment(read_current_comments(spark, data_dir))
