"""K-means for points in the unit cube, initialized from an existing cluster assignment.

MLlib's k-means only supports randomized initialization. Starting from a known assignment makes the result
deterministic and never worse than that assignment. Most Lloyd iterations run on a coarse grid whose size
depends only on the number of features, so only the last few need to scan the points themselves.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    when,
)

_GRID_CELLS = 2**16


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    initial_assignment: Column,
    clusters: int,
    tolerance: float = 0.002,
) -> Column:
    """Refine ``initial_assignment`` (0 to ``clusters`` - 1) with k-means and return the final assignment.

    Stops once the fraction of points that would change cluster is at most ``tolerance``. Each iteration
    aggregates ``points``, so it should be checkpointed.
    """
    mean = array(*map(avg, features)).alias("mean")
    num_bins = int(_GRID_CELLS ** (1 / len(features)))
    cell = array(
        *[least(floor(col(name) * num_bins), lit(num_bins - 1)) for name in features]
    )
    grid = sorted(
        points.groupBy(initial_assignment, cell).agg(count("*"), mean).collect()
    )
    if not grid:
        return initial_assignment
    labels, _, weights, means = map(np.array, zip(*grid))
    assignment = _nearest_centroid(
        _fit_centroids(means, weights, labels, clusters), features
    )
    centroids = dict(points.groupBy(assignment).agg(mean).collect())
    while True:
        next_assignment = _nearest_centroid(centroids, features)
        reassigned_count = count_if(next_assignment != assignment).alias("moved")
        summary = (
            points.groupBy(next_assignment.alias("cluster"))
            .agg(mean, reassigned_count)
            .collect()
        )
        if sum(row.moved for row in summary) <= tolerance * weights.sum():
            return assignment
        assignment = next_assignment
        centroids = {row.cluster: row.mean for row in summary}


def _fit_centroids(
    cells: np.ndarray, weights: np.ndarray, labels: np.ndarray, clusters: int
) -> dict[int, list]:
    """Run Lloyd's algorithm on weighted cells, reseeding empty clusters at the cells with the largest error."""
    best_inertia = np.inf
    while True:
        centroids = np.full((clusters, cells.shape[1]), np.nan)
        for cluster in set(labels):
            centroids[cluster] = np.average(
                cells[labels == cluster], axis=0, weights=weights[labels == cluster]
            )
        squared_errors = weights * ((cells - centroids[labels]) ** 2).sum(axis=1)
        if squared_errors.sum() >= best_inertia:
            return {
                int(cluster): centroids[cluster].tolist() for cluster in set(labels)
            }
        best_inertia = squared_errors.sum()
        for empty_cluster, worst_cell in zip(
            np.flatnonzero(np.isnan(centroids[:, 0])), np.argsort(-squared_errors)
        ):
            centroids[empty_cluster] = cells[worst_cell]
        labels = np.nanargmin(((cells[:, None] - centroids) ** 2).sum(axis=2), axis=1)


def _nearest_centroid(
    centroids: dict[int, Sequence[float]], features: Sequence[str]
) -> Column:
    """Return the cluster ID of the nearest centroid, breaking ties by lowest ID."""
    distances = {
        cluster: expr(
            " + ".join(
                f"pow(`{name}` - ({value!r}D), 2)"
                for name, value in zip(features, centroid)
            )
        )
        for cluster, centroid in sorted(centroids.items())
    }
    min_distance = least(*distances.values(), lit(float("inf")))
    return coalesce(
        *[
            when(distance == min_distance, cluster)
            for cluster, distance in distances.items()
        ]
    )
