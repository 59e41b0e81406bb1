"""Hot key detection and salted many-to-one joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

HOT_ROWS_SETTING = "spark.alertctl.hotKeyRows"

_SAMPLES_PER_HOT_KEY = 50


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys by applying ``find_hot_values`` to a hash of the key columns."""
    return find_hot_values(facts.select(*keys), xxhash64(*keys))


def find_hot_values(facts: DataFrame, key: Column) -> list:
    """Return the values of a non-null ``key`` whose row count reaches ``HOT_ROWS_SETTING`` and the mean partition size.

    Counts are estimated from a small sample. The result size is bounded by the number of shuffle partitions.
    """
    min_rows = int(facts.sparkSession.conf.get(HOT_ROWS_SETTING, "100000"))
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample = facts.sample(fraction, seed=0).select(key.alias("key"))
    # The rollup adds a grand total row with a null key.
    frequent_keys = (
        sample.rollup("key").count().filter(col("count") >= fraction * min_rows)
    )
    sample_counts = dict(frequent_keys.orderBy(desc("count")).take(num_partitions + 1))
    samples_per_partition = sample_counts.pop(None, 0) / num_partitions
    return [
        value
        for value, count in sample_counts.items()
        if count >= samples_per_partition
    ]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    proxy_df: DataFrame | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table of any size that has one row per key and matching key types.

    Fact rows with a hot key are salted across all shuffle partitions, and the lookup row is replicated to each.
    Adaptive query execution (AQE) cannot handle this skew when the lookup comes directly from an aggregation on the
    join keys, which is the usual case here. The choice of hot keys affects only load balancing, never the result.

    Hot key detection scans the key columns, so ``facts`` should be a table or a checkpoint. Otherwise, pass a table
    with a similar key distribution as ``proxy_df``. The salt is a hash of ``salt_by``, or of all columns by default.
    """
    return salted_join(
        facts,
        lookup,
        keys,
        find_hot_keys(facts if proxy_df is None else proxy_df, keys),
        how,
        salt_by,
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_hashes: list[int],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join like ``lookup_join``, using a precomputed ``find_hot_keys`` result that several joins can reuse."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copied lookup rows.")
    if not hot_hashes:
        return facts.join(lookup, list(keys), how)
    num_salts = when(
        xxhash64(*keys).isin(hot_hashes), 4 * get_shuffle_partitions(facts.sparkSession)
    ).otherwise(1)
    # Derive the salt from the row so that partitioning is deterministic across task retries. Identical rows
    # share a salt, but both sides are now reshuffled, so AQE can split the resulting skewed partitions.
    salted_facts = facts.withColumn(
        "_salt", pmod(F.hash(*(salt_by or facts.columns)), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
