import math

import numpy as np
import pytest

from alertctl.llm.kdtree import KdPartitioner, KdTree
from alertctl.llm.neighbours import (
    ShardIndex,
    VectorIndex,
    chi_square_quantile,
    project,
)
from alertctl.llm.queries import embedding_neighbours
from tests.llm.corpus import read_parquet_rows, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def nearest(vectors, query_id, k=10):
    return sorted(
        (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
        for vec_id in vectors
        if vec_id != query_id
    )[:k]


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.95, 8, 15.507), (0.5, 30, 29.336)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


@pytest.mark.parametrize("size", [1, 17, 1000])
def test_kd_tree_yields_all_points_in_distance_order(size):
    points = np.random.default_rng(size).integers(-4, 5, (size, 3)).astype(float)
    distances, indices = map(
        np.concatenate,
        zip(*KdTree(points, leaf_points=8).nearest_first(np.full(3, 0.5))),
    )
    assert sorted(indices) == list(range(size))
    assert (
        distances.tolist()
        == np.square(points[indices] - 0.5).sum(axis=1).tolist()
        == sorted(distances)
    )


def test_kd_partitioner_covers_search_radius_and_prunes_most_cells():
    points = np.random.default_rng(0).normal(size=(3000, 3))
    partitioner = KdPartitioner(points[:1000], levels=6)
    query_indices, cell_ids = partitioner.near(points[:50], np.full(50, 0.1))
    for query_idx, point in enumerate(points[:50]):
        assert set(
            partitioner.home(points[np.square(points - point).sum(axis=1) <= 0.1])
        ) <= set(cell_ids[query_indices == query_idx])
    assert len(cell_ids) < 0.15 * 50 * partitioner.count
    assert (
        np.bincount(partitioner.home(points)).max()
        < 2 * len(points) / partitioner.count
    )


def test_search_terminates_early_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(200, 48)), 40, axis=0) + rng.normal(
        scale=0.1, size=(8000, 48)
    )
    points = project(vectors, projections=8, seed=1)
    index = ShardIndex(np.arange(8000), vectors, points)
    hits = 0
    for query_id in range(0, 8000, 160):
        ids, _ = index.search(
            query_id,
            vectors[query_id],
            points[query_id],
            math.inf,
            10,
            chi_square_quantile(0.97, 8),
        )
        hits += len(
            set(ids)
            & set(np.argsort(np.linalg.norm(vectors - vectors[query_id], axis=1))[1:11])
        )
    assert hits >= 0.97 * 500
    assert index.verified < 0.02 * 50 * 8000


def test_recall_and_scores_against_brute_force(spark, medium_data):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(medium_data, "embeddings")
    }
    results = sorted(embedding_neighbours(spark, medium_data).collect())
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    assert [(row.query_id, row.rank) for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    assert results == sorted(
        results, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for row in results:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-14
        )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for _, vec_id in nearest(vectors, query_id)
    }
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.95 * len(ground_truth)


def test_duplicate_vectors_break_ties_by_lowest_id_across_shards_and_blocks(
    strained_spark,
):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, [0.1] * 6 if vec_id % 3 == 0 else rng.normal(size=6).tolist())
        for vec_id in range(300)
    ]
    vectors_df = strained_spark.createDataFrame(rows, VECTOR_SCHEMA)
    results = sorted(
        VectorIndex(vectors_df, block_values=200).search(vectors_df, k=4).collect()
    )
    assert len(results) == 4 * 300
    assert [row[2:] for row in results if row.query_id == 6] == [
        (0, 0.0),
        (3, 0.0),
        (9, 0.0),
        (12, 0.0),
    ]
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(300)
        for _, vec_id in nearest(dict(rows), query_id, 4)
    }
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.97 * len(ground_truth)


def test_invalid_vectors_are_ignored(strained_spark):
    valid_rows = [
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 4.0]),
        (3, [3.0, 1.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = strained_spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [3.0, 0.0])],
        VECTOR_SCHEMA,
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "rank", "score", "vector", "length", "shard"
    )
    result_df = VectorIndex(vectors_df, block_values=3).search(
        vectors_df.filter("vec_id not in (2, 3)")
    )
    assert sorted(result_df.collect()) == [(1, 1, 3, 1), (1, 2, 2, 5)]


def test_empty_index_or_query_set_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1.0])], VECTOR_SCHEMA)
    assert (
        VectorIndex(empty_df).search(single_row_df).collect()
        == VectorIndex(single_row_df).search(empty_df).collect()
        == []
    )
