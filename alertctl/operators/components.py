"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each round, every vertex merges into its representative: the vertex with the smallest hash among itself and
its neighbors. This removes a constant fraction of the vertices on average, so even long chains take O(log n)
rounds, each on a smaller graph. Before a round, every task converts its edges to star graphs, which resolves
connectivity within a partition immediately. The number of tasks decreases as the graph shrinks.

A vertex is a leaf at most once per chunk of edges, and can only represent itself and its neighbors. Only star
centers can therefore be hot keys, so hot key detection runs once per round and is reused by all of its joins.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from alertctl.operators.skew import find_hot_keys, salted_join, get_shuffle_partitions
from alertctl.scratch import materialize, materialize_as_table

_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return ``vertex`` and ``component`` for every bigint vertex that has an edge to another vertex.

    The component ID is one of the component's vertices, not necessarily the smallest.
    """
    graph = edges.select(col(source_col).alias("a"), col(target_col).alias("b"))
    rounds = []
    num_partitions = get_shuffle_partitions(edges.sparkSession)
    while True:
        seed = len(rounds)
        distinct_edges = (
            graph.filter(col("a") != col("b"))
            .distinct()
            .coalesce(max(num_partitions, 1))
        )
        graph = materialize_as_table(_to_star_graph(distinct_edges, seed))
        num_partitions = ceil(graph.count() / _EDGES_IN_MEMORY)
        if rounds and not num_partitions:
            break
        representatives = materialize(_select_representatives(graph, seed))
        hot_centers = find_hot_keys(graph, ["b"])
        rounds.append((representatives, hot_centers))
        graph = _contract_edges(graph, representatives, hot_centers)

    labels, _ = rounds.pop()
    for representatives, hot_centers in reversed(rounds):
        joined = salted_join(
            representatives,
            labels.toDF("leader", "final"),
            ["leader"],
            hot_centers,
            "left",
        )
        labels = materialize(joined.select("vertex", coalesce("final", "leader")))
    return labels.toDF("vertex", "component")


def _select_representatives(graph: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the vertex with the smallest hash among itself and its neighbors."""
    hash_a = xxhash64("a", lit(seed))
    hash_b = xxhash64("b", lit(seed))
    candidates = graph.select(
        explode(array("a", "b")).alias("vertex"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("leader"),
        least(hash_a, hash_b).alias("ticket"),
    )
    return candidates.groupBy("vertex").agg(min_by("leader", "ticket").alias("leader"))


def _contract_edges(
    star_edges: DataFrame, representatives: DataFrame, hot_centers: list[int]
) -> DataFrame:
    """Replace the endpoints of each edge with their representatives."""
    joined = star_edges.join(representatives.toDF("a", "leader_a"), "a")
    joined = salted_join(
        joined, representatives.toDF("b", "leader_b"), ["b"], hot_centers
    )
    return joined.select(
        least("leader_a", "leader_b").alias("a"),
        greatest("leader_a", "leader_b").alias("b"),
    )


def _to_star_graph(graph: DataFrame, seed: int) -> DataFrame:
    """Convert each chunk's components to stars centered on ``b``, preserving connectivity with at most as many edges."""
    chunk_size = _EDGES_IN_MEMORY

    # The helpers are nested so they are pickled by value for the executors.
    def build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        vertices, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.concatenate([hash_a, hash_b])[first_indices])
        vertices = vertices[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        parent = np.arange(len(vertices))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_leaf = vertices != vertices[parent]
        return pa.record_batch({"a": vertices[is_leaf], "b": vertices[parent][is_leaf]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield build_star_edges(chunk)
                chunk = []
        if chunk:
            yield build_star_edges(chunk)

    hash_cols = [
        xxhash64(endpoint, lit(seed)).alias(f"of_{endpoint}") for endpoint in ("a", "b")
    ]
    return graph.select("a", "b", *hash_cols).mapInArrow(
        process_partition, "a bigint, b bigint"
    )
