"""Exact percentiles of integers in groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, shiftright, struct, when

from alertctl.scratch import materialize

_BLOCK_BITS = 12


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute ``size``, ``lowest``, ``highest`` and the nearest-rank percentiles (``p<percent>``) for each key.

    Spark's built-in exact percentile holds a group's distinct values in one task's memory. This function counts
    each value, then aggregates the counts into blocks of 4,096 values. The block counts locate each target rank,
    and only the blocks containing one are searched. Null values are ignored; null keys form their own group.
    """
    values = df.filter(col(value_col).isNotNull()).withColumn(
        "_block", shiftright(value_col, _BLOCK_BITS)
    )
    value_counts = values.groupBy(*keys, "_block", value_col).count()
    counts = materialize(
        value_counts.select(struct(*keys).alias("_key"), "_block", value_col, "count")
    )

    def nearest_rank(percent: int) -> Column:
        return greatest(expr(f"({percent} * size + 99) div 100"), lit(1))

    ranks = {"lowest": nearest_rank(0), "highest": nearest_rank(100)} | {
        f"p{p}": nearest_rank(p) for p in percents
    }
    key_window = Window.partitionBy("_key")
    blocks = counts.groupBy("_key", "_block").agg(F.sum("count").alias("_held"))
    blocks = blocks.withColumns(
        {
            "size": F.sum("_held").over(key_window),
            "_before": F.sum("_held").over(key_window.orderBy("_block")) - col("_held"),
        }
    )
    contains_rank = greatest(
        *[(rank - col("_before")).between(1, col("_held")) for rank in ranks.values()]
    )
    candidates = counts.join(blocks.filter(contains_rank), ["_key", "_block"])
    cum_count = col("_before") + F.sum("count").over(
        Window.partitionBy("_key", "_block").orderBy(value_col)
    )
    return (
        candidates.withColumn("_reached", cum_count)
        .groupBy("_key", "size")
        .agg(
            *[
                F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
                for name, rank in ranks.items()
            ]
        )
        .select("_key.*", "size", *ranks)
    )
