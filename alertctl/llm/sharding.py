"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only native Spark expressions.

A key's shard depends only on the key and the number of shards, so no hash ring or lookup table is needed. Scaling
from n to m shards moves a fraction (m - n) / m of the keys, all of them to the new shards.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    raise_error,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from alertctl.llm.columns import unique_column_name
from alertctl.operators.skew import get_shuffle_partitions

# The multiplier of the paper's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757

# A key jumps ln(num_shards) times on average. The probability of this many jumps is far below one in 2**64.
_MAX_JUMPS = 96

_LOW_32_BITS_MASK = (1 << 32) - 1


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a bigint ``key`` to a shard from 0 to ``num_shards`` - 1. A null key returns null."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit integer, not {num_shards}."
        )

    def make_state(random: Column, shard: Column, target: Column) -> Column:
        return struct(
            random.alias("random"), shard.alias("shard"), target.alias("target")
        )

    def jump(state: Column, _: Column) -> Column:
        stride = lit(float(1 << 31)) / (shiftrightunsigned(state.random, 33) + 1)
        next_state = make_state(
            _next_random(state.random), state.target, floor((state.target + 1) * stride)
        )
        return when(state.target < num_shards, next_state).otherwise(state)

    def extract_shard(state: Column) -> Column:
        limit_error = raise_error("A key was still jumping after the last step.")
        return when(state.target >= num_shards, state.shard.cast("int")).when(
            state.target < num_shards, limit_error
        )

    zero = lit(0).cast("bigint")
    initial_state = make_state(_next_random(key.cast("bigint")), zero, zero)
    return aggregate(
        array_repeat(lit(0), min(num_shards, _MAX_JUMPS)),
        initial_state,
        jump,
        extract_shard,
    )


def _next_random(value: Column) -> Column:
    """Compute ``value * _LCG_MULTIPLIER + 1`` modulo 2**64, using 32-bit halves to avoid overflow in ANSI mode."""
    mult_high = (_LCG_MULTIPLIER + (1 << 31)) >> 32
    mult_low = _LCG_MULTIPLIER - (mult_high << 32)
    high = shiftrightunsigned(value, 32)
    low = value.bitwiseAND(_LOW_32_BITS_MASK)
    result_low = low * mult_low + 1
    result_high = (
        shiftright(result_low, 32)
        + (high * mult_low).bitwiseAND(_LOW_32_BITS_MASK)
        + (low * mult_high).bitwiseAND(_LOW_32_BITS_MASK)
    )
    return shiftleft(result_high, 32).bitwiseOR(
        result_low.bitwiseAND(_LOW_32_BITS_MASK)
    )


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard for a key column of any type. Keys hash as strings, so widening an integer type moves no rows."""
    return jump_hash(xxhash64(col(key).cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", id_column: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard``, determined by ``key``, and ``slot``, its contiguous zero-based index in that shard.

    Slots are ordered by a hash of ``id_column``, giving a deterministic pseudo-random order. Each shard is split into
    hash buckets that are numbered in parallel, so it is not processed by one task even if all its rows share a key.

    Null keys and ids are treated like any other value. Rows with the same key and id get adjacent slots. Empty input
    gives empty output. Existing ``shard`` and ``slot`` columns are overwritten; all others are preserved.
    """
    shard_col, hash_col, bucket_col, row_number_col, offset_col = (
        unique_column_name(df, name)
        for name in ("_shard", "_ticket", "_lane", "_place", "_before")
    )
    bucket_bits = ceil(
        8 * get_shuffle_partitions(df.sparkSession) / max(num_shards, 1)
    ).bit_length()
    bucketed = df.withColumns(
        {
            shard_col: shard_for_key(key, num_shards),
            hash_col: xxhash64(lit("slot"), col(id_column).cast("string")),
        }
    ).withColumn(bucket_col, shiftrightunsigned(hash_col, 64 - bucket_bits))

    running_count = F.sum("count").over(
        Window.partitionBy(shard_col).orderBy(bucket_col)
    )
    bucket_offsets = (
        bucketed.groupBy(shard_col, bucket_col)
        .count()
        .select(shard_col, bucket_col, (running_count - col("count")).alias(offset_col))
    )
    numbered = bucketed.withColumn(
        row_number_col,
        row_number().over(
            Window.partitionBy(shard_col, bucket_col).orderBy(hash_col, id_column)
        ),
    )
    with_offsets = numbered.join(bucket_offsets, [shard_col, bucket_col], "left")
    output_columns = {
        "shard": col(shard_col),
        "slot": col(offset_col) + col(row_number_col) - 1,
    }
    return with_offsets.withColumns(output_columns).drop(
        shard_col, hash_col, bucket_col, row_number_col, offset_col
    )


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose ``shard`` differs from their ``grown_shard`` after adding shards, without a shuffle."""
    assigned = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "grown_shard": shard_for_key(key, new_num_shards),
        }
    )
    return assigned.filter(col("shard") != col("grown_shard"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to the new directory ``path`` as Parquet, partitioned by ``shard``."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
