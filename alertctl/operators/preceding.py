"""Skew-resistant running totals and last non-null values per key.

A window function sorts all rows of a key in one task, which creates a straggler when one account holds a third
of a feed. Here a quantile sketch of the key and sort columns supplies cut points. They split large keys into
ordered slices of roughly equal size, regardless of how the rows are distributed over time, and leave small keys
unsplit. The window runs per slice, and the aggregates of preceding slices are joined from a small table with one
row per slice. The cut points affect only load balancing, never the result.

The input is materialized in a columnar format, so only the window reads full rows, and only the slice summaries
read the summed and forward-filled columns a second time.
"""

from collections.abc import Mapping, Sequence
from math import ceil

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    equal_null,
    get,
    last,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from alertctl.operators.columns import prefix_columns
from alertctl.operators.quantile_sketch import quantiles, build_quantile_sketch
from alertctl.operators.skew import get_shuffle_partitions
from alertctl.scratch import materialize_as_table

_SKETCH_ROWS_PER_SLICE = 16

# With the shuffle partition count, this bounds the sketch and both broadcasts: cut points and slices of split keys.
_SLICES_PER_TASK = 8


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add columns that aggregate the rows preceding each row within its key, sorted ascending by ``order_by``.

    Each entry of ``totals`` adds the sum of its expression over those rows, or 0 if there are none. Each
    entry of ``latest`` adds the last non-null value of its expression, or null if there is none. Null keys form
    their own group. Tied rows cannot be split across slices, so ``order_by`` should end with a unique ID.
    """
    totals, latest = totals or {}, latest or {}
    materialized = materialize_as_table(df.withColumn("_key", xxhash64(lit(0), *keys)))
    lazy_cuts = cut_points(materialized, "_key", order_by)
    # Both branches below must use identical cut points, so compute them once and collect them to the driver.
    collected_cuts = lazy_cuts.toArrow()
    cuts_df = df.sparkSession.createDataFrame(collected_cuts, lazy_cuts.schema)
    max_cuts = pc.max(pc.list_value_length(collected_cuts["_cuts"])).as_py() or 0

    sliced = _assign_slices(
        materialized.join(broadcast(cuts_df), "_key", "left"), order_by, max_cuts
    )
    split_key_rows = _assign_slices(
        materialized.join(broadcast(cuts_df), "_key"), order_by, max_cuts
    )
    local_aggs = _prefix_scan(
        sliced, ["_key", "_slice", *keys], order_by, totals, latest
    )
    prior_aggs = prefix_columns(
        _aggregate_preceding_slices(split_key_rows, keys, order_by, totals, latest),
        "_earlier_",
    )
    join_condition = [
        equal_null(name, f"_earlier_{name}") for name in (*keys, "_slice")
    ]
    return local_aggs.join(broadcast(prior_aggs), join_condition, "left").select(
        *df.columns,
        *[
            (col(name) + coalesce(f"_earlier_{name}", lit(0))).alias(name)
            for name in totals
        ],
        *[coalesce(name, f"_earlier_{name}").alias(name) for name in latest],
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    latest: Mapping[str, Column],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: coalesce(F.sum(value).over(window), lit(0))
            for name, value in totals.items()
        }
        | {
            name: last(value, ignorenulls=True).over(window)
            for name, value in latest.items()
        }
    )


def cut_points(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the sorted ``_cuts`` of each ``key`` larger than one slice. Counting Parquet rows reads only metadata."""
    max_sketch_rows = (
        _SKETCH_ROWS_PER_SLICE
        * _SLICES_PER_TASK
        * get_shuffle_partitions(df.sparkSession)
    )
    sketch = build_quantile_sketch(
        df.select(key, *order_by), max(1, ceil(df.count() / max_sketch_rows))
    )
    cuts_df = sketch.groupBy(key).agg(
        quantiles(struct(*order_by), _SKETCH_ROWS_PER_SLICE).alias("_cuts")
    )
    return cuts_df.filter(size("_cuts") > 0)


def _assign_slices(df: DataFrame, order_by: Sequence[str], max_cuts: int) -> DataFrame:
    """Replace ``_cuts`` with ``_slice``, the number of cut points at or before the row's sort key."""
    # Binary search, unrolled so that it stays in generated code and never copies the array.
    sort_key = struct(*order_by)
    slice_index = col("_slice")
    sliced = df.withColumn("_slice", lit(0))
    for bit in reversed(range(max_cuts.bit_length())):
        step = when(
            get("_cuts", slice_index + (2**bit - 1)) <= sort_key, 2**bit
        ).otherwise(0)
        sliced = sliced.withColumn("_slice", slice_index + step)
    return sliced.drop("_cuts")


def _aggregate_preceding_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    latest: Mapping[str, Column],
) -> DataFrame:
    """Return one row per slice, with the totals and latest values over all preceding slices of the same key."""
    sort_key = struct(*order_by)
    summaries = sliced.groupBy("_slice", *keys).agg(
        *[F.sum(value).alias(name) for name, value in totals.items()],
        *[
            max_by(value, when(value.isNotNull(), sort_key)).alias(name)
            for name, value in latest.items()
        ],
    )
    return _prefix_scan(
        summaries,
        keys,
        ["_slice"],
        {n: col(n) for n in totals},
        {n: col(n) for n in latest},
    )
