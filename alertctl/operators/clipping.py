"""Exact iterative sigma clipping of integers in a small number of passes.

Clipping can take dozens of iterations, and one Spark job per iteration would dominate the run time. Instead,
values are aggregated into histogram cells whose width grows with the distance from the mean, like floating-point
spacing. The number of cells per key is therefore bounded by the number format rather than the data, and one task
per key iterates on them locally. It stops before convergence only when a clipping bound falls inside a cell. Such
keys need another pass, which applies that bound to the values and recenters the cells.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, isnotnull, lit, log2, struct

from alertctl.operators.columns import union_by_name
from alertctl.operators.skew import lookup_join
from alertctl.scratch import materialize

# 8,192 cells per doubling of the distance, so fewer than a million cells cover all 64-bit values.
_CELL_BITS = 13

_RESULT_SCHEMA = "size bigint, kept bigint, rounds int, mean double, sd double, lowest bigint, highest bigint"


def sigma_clip(
    df: DataFrame,
    key: str,
    value_col: str,
    sigmas: int = 3,
    cell_bits: int = _CELL_BITS,
) -> DataFrame:
    """For each key, drop values more than ``sigmas`` standard deviations from the mean, repeating until convergence.

    Returns the key, the initial ``size``, the number of ``rounds`` that dropped values, and the count
    (``kept``), ``mean``, population standard deviation (``sd``), minimum and maximum of the remaining values.
    Null values are ignored; null keys form their own group.
    """
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(key, col(value_col).cast("bigint").alias("value"))
        .count()
    )
    counts = materialize(
        value_counts.select(struct(key).alias("key"), "value", "count")
    )
    schema = f"key {counts.schema['key'].dataType.simpleString()}, {_RESULT_SCHEMA}, settled boolean"
    clip_group = _make_clip_step(sigmas)

    pending = counts.withColumns({"size": lit(0), "rounds": lit(0), "mean": lit(0.0)})
    converged_dfs = []
    while True:
        stats_df = materialize(
            _cells(pending, cell_bits).groupBy("key").applyInArrow(clip_group, schema)
        )
        converged_dfs.append(stats_df.filter("settled"))
        unconverged_df = stats_df.filter(~col("settled"))
        if unconverged_df.isEmpty():
            return union_by_name(converged_dfs).select("key.*", *stats_df.columns[1:-1])
        pending = lookup_join(counts, unconverged_df, ["key"])
        pending = pending.filter(col("value").between(col("lowest"), col("highest")))


def _cells(value_counts: DataFrame, cell_bits: int) -> DataFrame:
    distance = col("value") - col("mean").cast("bigint")
    exponent = greatest(floor(log2(F.abs(distance) + 1)) - cell_bits, lit(0)).alias(
        "coarseness"
    )
    decimal_value = col("value").cast("decimal(19,0)")
    return value_counts.groupBy(
        "key",
        "size",
        "rounds",
        exponent,
        floor(distance / F.pow(2.0, exponent)).alias("cell"),
    ).agg(
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.sum("count").alias("count"),
        F.sum(decimal_value * col("count")).alias("total"),
        F.sum(decimal_value * decimal_value * col("count")).alias("squares"),
    )


def _make_clip_step(sigmas: int):
    """Build the per-key clipping function as a closure, so it is pickled by value for the executors."""

    def clip_group(table: pa.Table) -> pa.Table:
        cell_min = table["lowest"].to_numpy()
        cell_max = table["highest"].to_numpy()
        moments = [
            [int(value) for value in table[name].to_pylist()]
            for name in ("count", "total", "squares")
        ]
        count, total, sum_squares = map(sum, moments)
        size = table["size"][0].as_py() or count
        rounds = table["rounds"][0].as_py()
        keep_mask = cell_min <= cell_max
        while True:
            low = int(cell_min[keep_mask].min())
            high = int(cell_max[keep_mask].max())
            # Keep x if |count * x - total| <= threshold. Integer arithmetic makes this exact for borderline values.
            scaled_variance = count * sum_squares - total * total
            threshold = math.isqrt(sigmas * sigmas * scaled_variance)
            bounds = max(low, -((threshold - total) // count)), min(
                high, (total + threshold) // count
            )
            if converged := bounds == (low, high):
                break
            rounds += 1
            low, high = bounds
            dropped_indices = (
                keep_mask & ((cell_max < low) | (cell_min > high))
            ).nonzero()[0]
            keep_mask[dropped_indices] = False
            if (keep_mask & ((cell_min < low) | (cell_max > high))).any():
                break
            count, total, sum_squares = (
                moment - sum(cell_moments[index] for index in dropped_indices)
                for moment, cell_moments in zip((count, total, sum_squares), moments)
            )
        return pa.table(
            {
                "key": table["key"].slice(0, 1),
                "size": [size],
                "kept": [count],
                "rounds": pa.array([rounds], pa.int32()),
                "mean": [total / count],
                "sd": [math.sqrt(scaled_variance) / count],
                "lowest": [low],
                "highest": [high],
                "settled": [converged],
            }
        )

    return clip_group
