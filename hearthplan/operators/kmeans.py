"""K-means clustering for large datasets with a few standardised features.

Spark ML's k-means uses a single initialization, scans every point in each of its many iterations,
and fails on empty clusters. This implementation compares several initializations on a fixed-size
histogram, then refines the best one on the full dataset, which usually takes two scans.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hearthplan.functions.numbers import clamp

Point = list[float]

# The histogram has 41 cells per feature, each 0.25 wide, covering five standard deviations either way.
_CELL_SIZE = 0.25
_GRID_BOUND = 5.0
_NUM_INITS = 12
_MAX_ITERATIONS = 100
# Clustering has converged once at most this fraction of the points is closer to another centroid.
_REASSIGNMENT_TOLERANCE = 0.01


def with_cluster(
    points: DataFrame, feature_cols: Sequence[str], num_clusters: int, seed: int = 0
) -> DataFrame:
    """Add a 1-based ``cluster`` ID and the ``distance`` to the cluster mean. ``points`` is scanned several times.

    No cluster is empty unless there are fewer than ``num_clusters`` distinct points.
    """
    cells = sorted(
        points.groupBy(
            *[
                F.floor(clamp(F.col(feature), -_GRID_BOUND, _GRID_BOUND) / _CELL_SIZE)
                for feature in feature_cols
            ]
        )
        .agg(
            F.array(*map(F.avg, feature_cols)).alias("mean"),
            F.count("*").alias("members"),
        )
        .collect()
    )
    centroids = means = [[0.0] * len(feature_cols)]
    if cells:
        centroids, means = _refine_centroids(
            points,
            feature_cols,
            _initialize_centroids(cells, num_clusters, seed),
            num_clusters,
        )
    distance = F.sqrt(
        F.element_at(_squared_distances(feature_cols, means), F.col("cluster"))
    )
    return points.withColumn(
        "cluster", _nearest_centroid_index(feature_cols, centroids)
    ).withColumn("distance", distance)


def _initialize_centroids(
    cells: list[Row], num_clusters: int, seed: int
) -> list[Point]:
    """Return the best centroids of several weighted k-means++ runs (Arthur and Vassilvitskii, 2007) on the histogram."""
    cell_means = np.array([cell.mean for cell in cells])
    weights = np.array([cell.members for cell in cells], float)
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> tuple[float, list[Point]]:
        sampled_indices, sampling_weights = [], weights
        while len(sampled_indices) < num_clusters and sampling_weights.any():
            sampled_indices.append(
                rng.choice(len(cell_means), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(
                cell_means[sampled_indices]
            ).min(axis=1)
        centroids = cell_means[sampled_indices]
        labels = None
        for _ in range(_MAX_ITERATIONS):
            previous_labels = labels
            labels = squared_distances(centroids).argmin(axis=1)
            if np.array_equal(previous_labels, labels):
                break
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                member_weights @ cell_means / member_weights.sum(axis=1, keepdims=True)
            )
        return weights @ squared_distances(centroids).min(axis=1), sorted(
            centroids.tolist()
        )

    return min(run_kmeans() for _ in range(_NUM_INITS))[1]


def _refine_centroids(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: list[Point],
    num_clusters: int,
) -> tuple[list[Point], list[Point]]:
    """Iterate on the full dataset until no cluster is empty and the assignments have converged.

    Returns the centroids that define the assignments, and the means of the resulting clusters.
    """
    previous_centroids: list[Point] = []
    while True:
        stats = _compute_cluster_stats(
            points, feature_cols, centroids, previous_centroids
        )
        if sum(row.moved for row in stats) <= _REASSIGNMENT_TOLERANCE * sum(
            row.members for row in stats
        ):
            return previous_centroids, centroids
        widest = max(stats, key=lambda row: row.extent)
        if len(stats) < num_clusters and widest.extent > 1e-9:
            members = points.filter(
                _nearest_centroid_index(feature_cols, centroids) == widest.cluster
            )
            extreme_points = members.agg(
                F.min(F.array(*feature_cols)), F.max(F.array(*feature_cols))
            ).first()
            previous_centroids = []
            centroids = [row.mean for row in stats if row is not widest] + list(
                extreme_points
            )
        else:
            previous_centroids = centroids if len(stats) == len(centroids) else []
            centroids = [row.mean for row in stats]


def _compute_cluster_stats(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: list[Point],
    previous_centroids: list[Point],
) -> list[Row]:
    """Return statistics for each non-empty cluster, including the points reassigned to it since ``previous_centroids``."""
    is_reassigned = (
        F.col("cluster") != _nearest_centroid_index(feature_cols, previous_centroids)
        if previous_centroids
        else F.lit(True)
    )
    return sorted(
        points.withColumn("cluster", _nearest_centroid_index(feature_cols, centroids))
        .groupBy("cluster")
        .agg(
            F.count("*").alias("members"),
            F.count_if(is_reassigned).alias("moved"),
            F.array(*map(F.avg, feature_cols)).alias("mean"),
            F.array_max(
                F.array(*[F.max(feature) - F.min(feature) for feature in feature_cols])
            ).alias("extent"),
        )
        .collect()
    )


def _squared_distances(feature_cols: Sequence[str], centroids: list[Point]) -> Column:
    def squared_distance_sql(centroid: Point) -> str:
        deltas = [
            f"({feature} - ({coordinate!r}D))"
            for feature, coordinate in zip(feature_cols, centroid)
        ]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return F.expr(f"array({', '.join(map(squared_distance_sql, centroids))})")


def _nearest_centroid_index(
    feature_cols: Sequence[str], centroids: list[Point]
) -> Column:
    distances = _squared_distances(feature_cols, centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")
