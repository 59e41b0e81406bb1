"""Approximate nearest neighbour search using stable projections (Sun, Wang, Qin, Zhang and Lin, VLDB 2014).

Vectors are projected onto a few Gaussian directions and indexed in a kd-tree. A query scans candidates in order of
projected distance and computes their exact distances. The squared ratio of the two is chi-square distributed, so the
search can stop once any vector closer than the current k-th would have been found with the given confidence.

The top levels of the tree partition the rows into cells. An oversized cell, such as one with many duplicate vectors,
is split into shards by id hash, and each task builds the rest of the tree for one shard. A query first searches one
shard of its home cell to bound its k-th distance, then probes only the cells that the stopping test cannot prune.
"""

from collections.abc import Iterator
from math import exp, inf, lgamma, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from alertctl.llm.kdtree import KdPartitioner, KdTree, squared_norms
from alertctl.llm.words import lengths_to_bounds
from alertctl.operators.ranking import top_per_key
from alertctl.operators.skew import get_shuffle_partitions
from alertctl.scratch import materialize_as_table

# Limit the size of the sample used to fit the top levels, and of the broadcast tables with one row per cell.
_MAX_LEVELS = 15
_SAMPLES_PER_CELL = 32

_VISITS_PER_BATCH = 1 << 19

# Relative error tolerance, since projections and distances of identical vectors may round differently.
_ROUNDING_TOLERANCE = 1e-10

_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            exp(power * log(value / 2) - value / 2 - lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def project(vectors: np.ndarray, projections: int, seed: int) -> np.ndarray:
    """Project ``vectors`` onto seeded standard normal directions. Unlike BLAS, this computes every row the same way."""
    directions = np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], projections)
    )
    return np.einsum("ij,jk->ik", vectors, directions)


def _squared_search_radius(
    points: np.ndarray, kth_distance: np.ndarray | float, quantile: float
) -> np.ndarray:
    """Return the stopping threshold: the squared projected distance past which no vector within ``kth_distance`` is expected."""
    return quantile * kth_distance**2 + _ROUNDING_TOLERANCE**2 * np.square(
        points
    ).sum(axis=-1)


class ShardIndex:
    """The vectors of one shard, with a kd-tree over their projected ``points``."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._tree = KdTree(points)
        self.verified = 0

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        point: np.ndarray,
        kth_distance: float,
        k: int,
        quantile: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of up to ``k`` approximate nearest neighbours within ``kth_distance``."""
        ids = self._ids[:0]
        distances = np.empty(0)
        squared_radius = _squared_search_radius(point, kth_distance, quantile)
        for projected_distances, indices in self._tree.nearest_first(point):
            candidates = indices[
                : np.searchsorted(projected_distances, squared_radius, "right")
            ]
            differences = self._vectors.take(candidates, axis=0)
            differences -= query
            exact_distances = np.sqrt(squared_norms(differences))
            self.verified += len(candidates)
            if (
                is_match := (exact_distances <= kth_distance)
                & (self._ids[candidates] != query_id)
            ).any():
                ids = np.append(ids, self._ids[candidates[is_match]])
                distances = np.append(distances, exact_distances[is_match])
                top_k = np.lexsort((ids, distances))[:k]
                ids, distances = ids[top_k], distances[top_k]
                if len(ids) == k:
                    kth_distance = distances[-1]
                    squared_radius = _squared_search_radius(
                        point, distances[-1], quantile
                    )
            if len(candidates) < len(indices):
                break
        return ids, distances


class VectorIndex:
    """A reusable index over ``rows``, projected and partitioned into shards of about ``block_values`` vector components.

    Rows are dropped if they have no integer id, or if the vector is null, empty, all zeros, or has a null or
    non-finite component. Duplicate rows count once, and other columns are ignored. The same rules apply to queries.
    """

    def __init__(
        self,
        rows: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        projections: int = 8,
        block_values: int = 1 << 20,
        seed: int = 0,
    ) -> None:
        if projections < 1:
            raise ValueError("At least one projection is needed.")
        self._columns = (id_column, vector_column)
        self._projection = (projections, seed)
        self._block_values = block_values
        projected_df = self._projected(rows)
        num_rows, num_values = projected_df.agg(
            count("*"), zeroifnull(F.sum("length"))
        ).first()
        levels = min((num_values // block_values).bit_length(), _MAX_LEVELS)
        sample_modulus = max(1, num_rows // (_SAMPLES_PER_CELL << levels))
        sample = (
            projected_df.filter(xxhash64("id", "vector") % sample_modulus == 0)
            .select("point")
            .distinct()
            .toArrow()
        )
        self._cells = KdPartitioner(
            np.unique(_to_matrix(sample["point"], projections), axis=0), levels
        )
        assigned_df = projected_df.withColumn("cell", self._home())
        num_shards = ceil(F.sum("length") / block_values).alias("shards")
        self._shards = broadcast(
            materialize_as_table(assigned_df.groupBy("cell").agg(num_shards))
        )
        self._rows = assigned_df.join(self._shards, "cell").withColumn(
            "shard", _assign_partition("shards")
        )

    def search(
        self, queries: DataFrame, k: int = 10, confidence: float = 0.97
    ) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``score`` is the double-precision Euclidean distance between the original vectors, with ties broken by the
        smaller id. A query is compared with vectors of the same dimension, excluding those with its own id; if there
        are fewer than ``k``, all are returned. Each true neighbour is found with probability at least ``confidence``.
        Empty input returns an empty DataFrame.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError(
                "k must be positive, and the confidence must lie between 0 and 1."
            )
        quantile = chi_square_quantile(confidence, self._projection[0])
        projected_df = self._projected(queries).withColumn("home", self._home())
        home_probes_df = projected_df.withColumns(
            {"cell": col("home"), "kth": lit(inf)}
        ).join(self._shards, "cell")
        home_results_df = materialize_as_table(
            self._visit(
                home_probes_df.withColumn("shard", _assign_partition("shards")),
                k,
                quantile,
            )
        )

        kth_distance = when(
            count("*") >= k, F.max("score") * (1 + _ROUNDING_TOLERANCE)
        ).alias("kth")
        bounded_df = projected_df.join(
            home_results_df.groupBy(col("query_id").alias("id")).agg(kth_distance),
            "id",
            "left",
        ).fillna({"kth": inf})
        remaining_probes_df = (
            materialize_as_table(
                bounded_df.withColumn("cells", self._within_reach(quantile))
            )
            .withColumn("cell", explode("cells"))
            .join(self._shards, "cell")
            .withColumn("shard", _explode_partitions("shards"))
            .filter(
                (col("cell") != col("home"))
                | (col("shard") != _assign_partition("shards"))
            )
        )
        candidates_df = home_results_df.union(
            self._visit(remaining_probes_df, k, quantile)
        )
        top_k_df = top_per_key(
            candidates_df, ["query_id"], ["score", "vec_id"], k, "rank"
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")

    def _projected(self, rows: DataFrame) -> DataFrame:
        """Project the valid ``rows`` and materialize them as ``id``, ``vector``, ``length`` and ``point``."""
        (id_column, vector_column), (projections, seed) = (
            self._columns,
            self._projection,
        )

        @arrow_udf("array<double>")
        def project_vectors(vectors: pa.Array) -> pa.Array:
            lengths = vectors.value_lengths().to_numpy()
            points = np.empty((len(vectors), projections))
            for length in np.unique(lengths):
                length_mask = lengths == length
                points[length_mask] = project(
                    _to_matrix(vectors.filter(length_mask), length), projections, seed
                )
            return pa.FixedSizeListArray.from_arrays(points.ravel(), projections).cast(
                pa.list_(pa.float64())
            )

        vectors_df = rows.select(
            col(id_column).try_cast("bigint").alias("id"),
            col(vector_column).alias("vector"),
        )
        is_finite = forall("vector", lambda value: F.abs(value) < inf)
        valid_df = vectors_df.filter(
            isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
        )
        return materialize_as_table(
            valid_df.withColumns(
                {"length": size("vector"), "point": project_vectors("vector")}
            )
        )

    def _home(self) -> Column:
        partitioner = self._cells
        projections = self._projection[0]

        @arrow_udf("bigint")
        def assign_home_cell(points: pa.Array) -> pa.Array:
            return pa.array(partitioner.home(_to_matrix(points, projections)))

        return assign_home_cell("point")

    def _within_reach(self, quantile: float) -> Column:
        partitioner = self._cells
        projections = self._projection[0]
        chunk_size = _VISITS_PER_BATCH // self._cells.count

        def build_cell_lists(points: np.ndarray, kth_distances: np.ndarray) -> pa.Array:
            query_indices, cell_ids = partitioner.near(
                points, _squared_search_radius(points, kth_distances, quantile)
            )
            offsets = pa.array(
                lengths_to_bounds(np.bincount(query_indices)), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, cell_ids[np.argsort(query_indices, kind="stable")]
            )

        @arrow_udf("array<bigint>")
        def find_candidate_cells(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for points, kth_distances in batches:
                for start in range(0, len(points), chunk_size):
                    yield build_cell_lists(
                        _to_matrix(points.slice(start, chunk_size), projections),
                        kth_distances.slice(start, chunk_size).to_numpy(),
                    )

        return find_candidate_cells("point", "kth")

    def _visit(self, probes_df: DataFrame, k: int, quantile: float) -> DataFrame:
        """Search the shards probed by each query. Queries to a hot shard are split into blocks."""
        projections = self._projection[0]

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(shard) or not len(query_block):
                return _SEARCH_RESULT_SCHEMA.empty_table()
            index = ShardIndex(*_to_numpy_arrays(_deduplicate(shard), projections))
            query_block = _deduplicate(query_block)
            queries = zip(
                *_to_numpy_arrays(query_block, projections),
                query_block["kth"].to_numpy(),
            )
            ids, scores = zip(*(index.search(*query, k, quantile) for query in queries))
            query_ids = np.repeat(query_block["id"].to_numpy(), list(map(len, ids)))
            return pa.table(
                [query_ids, np.concatenate(ids), np.concatenate(scores)],
                schema=_SEARCH_RESULT_SCHEMA,
            )

        group_keys = ["cell", "shard", "block", "length"]
        value_columns = ["id", "vector", "point"]
        num_blocks = ceil(
            F.sum(col("length") / col("shards")) / self._block_values
        ).alias("blocks")
        block_counts_df = broadcast(
            materialize_as_table(probes_df.groupBy("cell").agg(num_blocks))
        )
        index_side = (
            self._rows.join(block_counts_df, "cell")
            .withColumn("block", _explode_partitions("blocks"))
            .select(*group_keys, *value_columns)
        )
        query_side = (
            probes_df.join(block_counts_df, "cell")
            .withColumn("block", _assign_partition("blocks"))
            .select(*group_keys, *value_columns, "kth")
        )
        # The search costs far more than the data size suggests, so fix the partition count instead of leaving it to AQE.
        num_partitions = get_shuffle_partitions(probes_df.sparkSession)
        index_side, query_side = (
            df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
            for df in (index_side, query_side)
        )
        return index_side.cogroup(query_side).applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )


def _assign_partition(count_column: str) -> Column:
    """Assign each row to a partition by hashing its id. ``count_column`` holds the number of partitions."""
    return pmod(xxhash64("id", lit(count_column)), count_column)


def _explode_partitions(count_column: str) -> Column:
    return explode(sequence(lit(0), col(count_column) - 1))


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    return pc.list_flatten(list_array).cast(pa.float64()).to_numpy().reshape(-1, length)


def _to_numpy_arrays(
    rows: pa.Table, projections: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _to_matrix(rows["vector"], rows["length"][0].as_py())
    return rows["id"].to_numpy(), vectors, _to_matrix(rows["point"], projections)


def _deduplicate(rows: pa.Table) -> pa.Table:
    """Deduplicate ``rows`` by id and vector. The output order is independent of the input order."""
    vectors = _to_matrix(rows["vector"], rows["length"][0].as_py())
    records = np.column_stack([rows["id"].to_numpy(), vectors.view(np.int64)])
    return rows.take(
        np.unique(records.view(f"V{records[0].nbytes}"), return_index=True)[1]
    )
