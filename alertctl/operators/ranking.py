"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_col``.

    Spark plans this as a window group limit on both sides of the shuffle: each map task emits at most
    ``limit`` rows per key, so a hot key cannot overload one task. Null keys form their own group.
    """
    if limit > 1 and limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        raise ValueError(
            f"Raise {_GROUP_LIMIT_SETTING} to {limit}, or whole groups would meet in one task."
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. The result is deterministic if rows that tie on ``order_by`` are identical."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, assuming rows with the same key are identical. Faster than ``dropDuplicates`` on wide rows."""
    return first_per_key(df, keys, keys)
