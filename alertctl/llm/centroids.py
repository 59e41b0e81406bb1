"""Exact integer k-means using equal-average equal-variance nearest neighbor search (EENNS).

For vectors of n components with means m and deviations s (the norm of the mean-centered vector),

    distance(x, c) >= n (m_x - m_c)^2 + (s_x - s_c)^2    (Lee and Chen, 1994; Baek, Jeon and Sung, 1997).

Centroids are sorted by mean and scanned outward from the vector's mean. The scan stops once the first term alone
exceeds the best distance so far, and a centroid is pruned if the sum of both terms does. Exact integer distances are
computed for the rest, so the result matches a brute-force search on any machine and with any partitioning.
"""

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    count,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sha2,
    transform,
    zeroifnull,
)

from alertctl.llm.tasks import cache_per_worker
from alertctl.operators.columns import with_column_no_pushdown
from alertctl.scratch import materialize_as_table

# Limit on the total number of centroid components, since the Spark driver sends all centroids to every task.
MAX_COMPONENTS = 1 << 23

_COMPONENTS_PER_BATCH = 1 << 18

# Both lower bounds are computed in floating point, so pruning uses a tolerance well above the rounding error.
_ROUNDING_TOLERANCE = 1e-9


class ClusterAssignments(NamedTuple):
    """Each vector's ``cluster`` and squared ``distance``, plus the total number of exact distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    computed: int


class ClusteringResult(NamedTuple):
    """The result of ``cluster_vectors``.

    ``members`` has each vector's id, ``cluster`` and squared ``distance``. ``clusters`` has each ``cluster`` with its
    ``centroid``, ``size`` and ``inertia``, the sum of its squared distances as a decimal.
    """

    members: DataFrame
    clusters: DataFrame


def _project_onto_diagonal(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's projection onto the diagonal (mean * sqrt(n)) and its distance from the diagonal."""
    means = vectors.mean(axis=1)
    return means * np.sqrt(vectors.shape[1]), np.linalg.norm(
        vectors - means[:, None], axis=1
    )


class Codebook:
    """A search index over one or more integer ``centroids``, sorted by mean. Cluster ids are the input row indices."""

    def __init__(self, centroids: np.ndarray) -> None:
        self._numbers = np.argsort(centroids.sum(axis=1), kind="stable")
        self._centroids = centroids[self._numbers]
        projections, self._deviations = _project_onto_diagonal(self._centroids)
        # Append an infinite sentinel, which a scan reaches when it runs past either end.
        self._levels = np.append(projections, np.inf)
        self._longest = np.hypot(projections, self._deviations).max()

    def nearest(self, vectors: np.ndarray) -> ClusterAssignments:
        """Find the nearest centroid for each row of ``vectors``, breaking ties by lowest cluster id."""
        projections, deviations = _project_onto_diagonal(vectors)
        tol = _ROUNDING_TOLERANCE * (np.hypot(projections, deviations) + self._longest)
        cluster = np.zeros(len(vectors), np.int32)
        distance = np.full(len(vectors), np.iinfo(np.int64).max)
        radius = np.full(len(vectors), np.finfo(np.float64).max)
        active, upper, num_computed = (
            np.arange(len(vectors)),
            np.searchsorted(self._levels, projections),
            0,
        )
        lower = upper - 1
        while len(active):
            upper_gap, lower_gap = (
                np.abs(self._levels[side] - projections[active])
                for side in (upper, lower)
            )
            use_upper = upper_gap <= lower_gap
            gap = np.minimum(upper_gap, lower_gap)
            position = np.where(use_upper, upper, lower)
            in_radius = gap <= radius[active]
            active, position, gap = (
                active[in_radius],
                position[in_radius],
                gap[in_radius],
            )
            upper, lower = (upper + use_upper)[in_radius], (lower - ~use_upper)[
                in_radius
            ]

            is_candidate = (
                np.hypot(gap, self._deviations[position] - deviations[active])
                <= radius[active]
            )
            rows = active[is_candidate]
            position = position[is_candidate]
            differences = vectors[rows] - self._centroids[position]
            sq_dist = np.einsum("ij,ij->i", differences, differences)
            label = self._numbers[position]
            better = (sq_dist < distance[rows]) | (sq_dist == distance[rows]) & (
                label < cluster[rows]
            )
            idx = rows[better]
            cluster[idx], distance[idx], radius[idx] = (
                label[better],
                sq_dist[better],
                sq_dist[better] ** 0.5 + tol[idx],
            )
            num_computed += len(rows)
        return ClusterAssignments(cluster, distance, num_computed)


def _iter_point_batches(points: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    """Split ``points`` into batches of integer rows, after checking that no squared distance can overflow."""
    matrix = points.flatten().to_numpy().reshape(-1, dimensions)
    limit = isqrt(np.iinfo(np.int64).max // (4 * dimensions))
    if matrix.min(initial=0) < -limit or matrix.max(initial=0) > limit:
        raise OverflowError(
            f"A scaled component lies beyond {limit}, too far for exact distances. Lower the scale."
        )
    batch_size = max(1, _COMPONENTS_PER_BATCH // dimensions)
    return (
        matrix[start : start + batch_size]
        for start in range(0, len(matrix), batch_size)
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.int64())
    )


def _quantize_vectors(
    df: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: float
) -> DataFrame:
    values = col(vector_col).cast("array<double>")
    is_valid = (F.size(values) == dimensions) & forall(
        values, lambda value: F.abs(value) < float("inf")
    )
    point = transform(values, lambda value: floor(value * scale))
    return df.filter(is_valid).select(col(id_col).alias("id"), point.alias("point"))


def _init_centroids(
    points: DataFrame, k: int, dimensions: int, seed: int
) -> np.ndarray:
    id_hash = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    sample = (
        points.select(id_hash.alias("ticket"), "point")
        .orderBy(asc_nulls_last("ticket"), "point")
        .take(k)
    )
    return np.array([row.point for row in sample], np.int64).reshape(-1, dimensions)


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration. Tasks pre-aggregate by cluster, so only partial sums are shuffled, regardless of skew."""
    get_codebook, (k, dimensions) = (
        cache_per_worker(points.sparkSession, Codebook, centroids),
        centroids.shape,
    )

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions), np.int64)
        sizes = np.zeros(k, np.int64)
        for vectors in (
            matrix
            for batch in batches
            for matrix in _iter_point_batches(batch[0], dimensions)
        ):
            cluster = get_codebook().nearest(vectors).cluster
            np.add.at(sums, cluster, vectors)
            sizes += np.bincount(cluster, minlength=k)
        non_empty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cluster": non_empty,
                "size": sizes[non_empty],
                "sums": _to_list_array(sums[non_empty]),
            }
        )

    partial_sums = points.select("point").mapInArrow(
        sum_by_cluster, "cluster bigint, size bigint, sums array<bigint>"
    )
    total = F.sum(col("sum").cast("decimal(28,0)"))
    size = F.sum("size")
    means = (
        partial_sums.select("cluster", "size", posexplode("sums").alias("axis", "sum"))
        .groupBy("cluster", "axis")
        .agg(((total - pmod(total, size)) / size).cast("bigint"))
    )
    cluster, axis, mean = (column.to_numpy() for column in means.toArrow().columns)
    new_centroids = centroids.copy()
    new_centroids[cluster, axis] = mean
    return new_centroids


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    get_codebook = cache_per_worker(points.sparkSession, Codebook, centroids)
    dimensions = centroids.shape[1]

    @arrow_udf("cluster int, distance bigint")
    def find_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in (
            matrix
            for batch in batches
            for matrix in _iter_point_batches(batch, dimensions)
        ):
            assignments = get_codebook().nearest(vectors)
            yield pa.StructArray.from_arrays(
                [assignments.cluster, assignments.distance], ["cluster", "distance"]
            )

    return with_column_no_pushdown(points, "nearest", find_nearest("point")).select(
        "id", "nearest.*"
    )


def cluster_vectors(
    df: DataFrame,
    k: int,
    dimensions: int,
    rounds: int = 5,
    scale: float = 256,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ClusteringResult:
    """Group vectors into ``k`` clusters, after quantizing each component x to the integer floor(scale * x).

    Centroids are initialized, in order, to the vectors with the smallest SHA-256 of ``<seed>:<id>``. Each round assigns
    every vector to its nearest centroid and updates each centroid to the floor of its cluster's mean. Empty clusters
    keep their centroid. A final assignment follows the last round. Vectors are materialized once and never shuffled.

    A vector is dropped if it is null, does not have exactly ``dimensions`` components, or has a null or non-finite
    component. Null ids are kept and sampled last. Ties go to the lowest cluster id, and duplicate rows all count.
    With fewer than ``k`` vectors there are as many clusters as vectors, and empty input returns two empty DataFrames.
    Other columns are ignored. Raises an error if components are too large for a squared distance to fit in 64 bits.
    """
    if k < 1 or dimensions < 1 or k * dimensions > MAX_COMPONENTS:
        raise ValueError(
            f"The centroids must have between 1 and {MAX_COMPONENTS} components in all."
        )
    points = materialize_as_table(
        _quantize_vectors(df, id_col, vector_col, dimensions, scale)
    )
    centroids = _init_centroids(points, k, dimensions, seed)
    for _ in range(rounds):
        centroids, prev_centroids = _update_centroids(points, centroids), centroids
        if np.array_equal(centroids, prev_centroids):
            break

    members = materialize_as_table(_assign_clusters(points, centroids))
    metrics = {
        "size": count("*"),
        "inertia": F.sum(col("distance").cast("decimal(28,0)")),
    }
    cluster_stats = members.groupBy("cluster").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    indexed = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": _to_list_array(centroids),
        }
    )
    clusters = df.sparkSession.createDataFrame(indexed).join(
        cluster_stats, "cluster", "left"
    )
    return ClusteringResult(
        members.withColumnRenamed("id", id_col),
        clusters.withColumns({name: zeroifnull(name) for name in metrics}),
    )
