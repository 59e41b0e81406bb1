import math
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PySparkException

from alertctl.crosscheck import render_sql
from alertctl.llm.centroids import Codebook, cluster_vectors
from alertctl.llm.queries import embedding_clusters
from tests.comparison import assert_tables_equal
from tests.llm.corpus import read_parquet_rows, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def pairwise_squared_distances(vectors, centroids):
    return np.square(vectors[:, None] - centroids[None]).sum(axis=2)


def brute_force_kmeans(rows, num_clusters, dimensions, iterations, seed):
    """Return (ID, cluster, squared distance) for each valid row, plus the centroids, using exhaustive search."""
    valid_rows = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(value is not None and math.isfinite(value) for value in vector)
    ]
    shuffled_rows = sorted(
        valid_rows,
        key=lambda row: (
            row[0] is None,
            sha256(f"{seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        ),
    )
    points, centroids = (
        np.array([point for _, point in subset])
        for subset in (valid_rows, shuffled_rows[:num_clusters])
    )
    for _ in range(iterations):
        nearest = pairwise_squared_distances(points, centroids).argmin(axis=1)
        for cluster in set(nearest):
            centroids[cluster] = (
                points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    distances = pairwise_squared_distances(points, centroids)
    members = zip(
        [vec_id for vec_id, _ in valid_rows],
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist(),
    )
    return list(members), centroids.tolist()


@settings(max_examples=300, deadline=None)
@given(
    st.data(),
    st.integers(1, 6),
    st.sampled_from([1, 3, 1000]),
    st.sampled_from([0, -(10**8)]),
)
def test_nearest_centroid_matches_brute_force_including_ties(
    data, dimensions, spread, offset
):
    shapes = st.tuples(st.integers(1, 12), st.just(dimensions))
    points_strategy = arrays(
        np.int64, shapes, elements=st.integers(offset - spread, offset + spread)
    )
    vectors = data.draw(points_strategy)
    centroids = data.draw(points_strategy)
    result = Codebook(centroids).nearest(vectors)
    distances = pairwise_squared_distances(vectors, centroids)
    assert result.cluster.tolist() == distances.argmin(axis=1).tolist()
    assert result.distance.tolist() == distances.min(axis=1).tolist()


@pytest.mark.parametrize(
    "direction", [[1] * 16, [1, -1] * 8], ids=["means differ", "deviations differ"]
)
def test_each_lower_bound_prunes_most_distance_computations(direction):
    rng = np.random.default_rng(0)
    centroids = 40 * rng.permutation(64)[:, None] * np.array(direction)
    vectors = centroids[rng.integers(64, size=2000)] + rng.integers(-5, 6, (2000, 16))
    result = Codebook(centroids).nearest(vectors)
    assert (
        result.cluster.tolist()
        == pairwise_squared_distances(vectors, centroids).argmin(axis=1).tolist()
    )
    assert result.computed < 0.1 * len(vectors) * len(centroids)


def test_embedding_clusters_match_brute_force_and_sql(spark, small_data):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_rows(small_data, "embeddings")
    ]
    (members, centroids), inertia = (
        brute_force_kmeans(rows, 40, 64, 5, seed=2),
        Counter(),
    )
    for _, cluster, distance in members:
        inertia[cluster] += distance
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*member, inertia[member[1]], inertia.total(), digests[member[1]])
        for member in members
    ]
    result = embedding_clusters(spark, small_data)
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_data}/embeddings.parquet").create_view("embeddings")
        assert_tables_equal(
            result, conn.sql(render_sql("embedding_clusters")).to_arrow_table()
        )


@pytest.mark.parametrize("count", [6, 500])
def test_handles_invalid_rows_duplicates_and_more_clusters_than_vectors(
    strained_spark, count
):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(60, 3)).tolist()))
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0, None, 2.0],
        [1.0, math.nan, 2.0],
        [-math.inf, 1.0, 2.0],
        [1.0] * 4,
    ]
    rows += [
        *enumerate(invalid_vectors, 100),
        *[rows[0]] * 40,
        (None, [0.0] * 3),
        (-7, [-0.001, 0.0, 2.5e5]),
    ]
    vectors = with_conflicting_columns(
        strained_spark.createDataFrame(rows, VECTOR_SCHEMA),
        "point",
        "cluster",
        "distance",
        "ticket",
    )
    result = cluster_vectors(vectors, count, 3, rounds=3, seed=5)
    members, centroids = brute_force_kmeans(rows, count, 3, 3, seed=5)
    assert Counter(map(tuple, result.members.collect())) == Counter(members)
    distances = [
        [
            distance
            for _, assigned_cluster, distance in members
            if assigned_cluster == cluster
        ]
        for cluster in range(len(centroids))
    ]
    expected = [
        (cluster, centroids[cluster], len(cluster_distances), sum(cluster_distances))
        for cluster, cluster_distances in enumerate(distances)
    ]
    assert sorted(result.clusters.collect()) == expected


def test_empty_input_returns_no_clusters(spark, tmp_path):
    vectors = spark.createDataFrame([], VECTOR_SCHEMA)
    assert [table.count() for table in cluster_vectors(vectors, 4, 3)] == [0, 0]
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embedding_clusters(spark, str(tmp_path)).collect() == []


def test_rejects_out_of_range_values_and_oversized_codebook(spark):
    vectors = spark.createDataFrame([(1, [1e30]), (2, [0.0])], VECTOR_SCHEMA)
    with pytest.raises(PySparkException, match="Lower the scale"):
        cluster_vectors(vectors, 2, 1)
    with pytest.raises(ValueError, match="components in all"):
        cluster_vectors(vectors, 1 << 20, 64)
