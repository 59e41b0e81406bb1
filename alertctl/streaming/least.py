"""Streaming minimum aggregation with retractions.

A streaming aggregation emits a key's new value but not its previous one, which a running total must retract.
A Python stateful operator has access to both, but costs one call per key. Instead, this aggregation stores each key's
candidates tagged with the batch they arrived in, and derives both values from them.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    col,
    collect_list,
    current_timestamp,
    inline,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from alertctl.operators.columns import with_column_no_pushdown


def _mark_min_rows(keys: pa.Array, *columns: pa.Array) -> pa.Array:
    """Flag one row with the minimum non-null ranked value per key and column, matching Spark's struct ordering."""
    group_ids = keys.dictionary_encode("encode").indices.to_numpy()
    mask = np.zeros(len(keys), bool)
    for column in columns:
        # Arrow cannot sort nested structs, but it can sort by their fields.
        fields = pa.table({"ranked": column}).flatten().flatten()
        sort_keys = [(name, "ascending") for name in fields.column_names]
        non_null_indices = pc.sort_indices(
            fields, sort_keys, null_placement="at_start"
        ).to_numpy()[column.null_count :]
        _, first_positions = np.unique(group_ids[non_null_indices], return_index=True)
        mask[non_null_indices[first_positions]] = True
    return pa.array(mask)


def track_min_changes(
    df: DataFrame, key: str, rank: Callable[[Column], list[Column]]
) -> DataFrame:
    """Track the minimum non-null value of each non-key column per ``key``. These columns must be flat structs.

    ``rank`` returns a struct's integer sort keys. When a batch lowers any of a key's values, the current row is emitted
    with ``sign`` 1 and, unless the key is new, the previous row is retracted with ``sign`` -1.

    Candidates are kept in Spark's state store. Each task pre-filters its rows to their local minimums, so even for
    a hot key, an Arrow batch adds at most one candidate per column to that key's state.
    """
    value_columns = df.drop(key).columns

    def with_sort_keys(value: Column) -> Column:
        sort_keys = [
            zeroifnull(expr.cast("bigint")).alias(f"rank_{n}")
            for n, expr in enumerate(rank(value))
        ]
        return when(value.isNotNull(), struct(*sort_keys, value.alias("value")))

    def get_min_values(candidates: Column) -> Column:
        return struct(
            *[
                array_min(transform(candidates[name], with_sort_keys))["value"].alias(
                    name
                )
                for name in value_columns
            ]
        )

    # A row's flag depends on the other rows in its Arrow batch, but a key's global minimum is always flagged.
    is_candidate = arrow_udf(_mark_min_rows, "boolean").asNondeterministic()
    # In a stream this is the micro-batch timestamp, stable across replays. It identifies batches without ordering them.
    batch_time = current_timestamp()
    candidates_by_key = (
        df.filter(
            is_candidate(key, *[with_sort_keys(col(name)) for name in value_columns])
        )
        .withColumn("_batch", batch_time)
        .groupBy(key)
        .agg(collect_list(struct("_batch", *value_columns)).alias("_candidates"))
        .withColumn("_batch", batch_time)
    )
    previous_candidates = F.filter(
        "_candidates", lambda candidate: candidate["_batch"] != col("_batch")
    )
    minimums = struct(
        get_min_values(previous_candidates).alias("former"),
        get_min_values(col("_candidates")).alias("now"),
    )
    previous = col("_least.former")
    current = col("_least.now")
    return (
        with_column_no_pushdown(candidates_by_key, "_least", minimums)
        .filter(previous != current)
        .select(
            key,
            inline(
                array(
                    previous.withField("sign", lit(-1)),
                    current.withField("sign", lit(1)),
                )
            ),
        )
        .dropna("all", subset=value_columns)
        .select(key, "sign", *value_columns)
    )
