"""Filter large tables by a small set of keys, using predicate pushdown and partition pruning."""

from collections.abc import Sequence
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

# Key lists up to this size are broadcast and pushed down to the scans. Longer lists are only joined.
LISTED_KEYS = 10_000

_MAX_RANGES = 128


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """OR the conditions together as a balanced tree. A linear chain takes quadratic time to plan and explain."""
    mid = len(conditions) // 2
    return (
        _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
        if mid
        else conditions[0]
    )


class KeyList:
    """A filter on the ``key`` values of materialized ``rows``. Nulls never match, and duplicates cause no fan-out."""

    def __init__(self, rows: DataFrame, key: str):
        self._key, keys_df = col(key), rows.select(key)
        collected_keys = keys_df.limit(LISTED_KEYS + 1).toArrow()[key]
        if len(collected_keys) > LISTED_KEYS:
            self._values = []
            self._among = lit(True)
            self._keys = keys_df.distinct()
        else:
            self._values = sorted(collected_keys.unique().drop_null().to_pylist())
            self._among = self._key.isin(self._values)
            self._keys = broadcast(keys_df.filter(self._among))

    def rows_of(
        self,
        df: DataFrame,
        is_sorted: bool = False,
        partition_exprs: dict[str, Column] | None = None,
    ) -> DataFrame:
        """Return the rows of ``df`` that match one of the keys.

        The key list is pushed down to the scan, and so to the database behind a catalog. If the table is bucketed by
        the key, only matching buckets are read. If each file is sorted by the key (``is_sorted``), only pages that
        may contain a match are decoded. ``partition_exprs`` derives the table's partition columns from the key. They
        are added to the join keys, so dynamic partition pruning skips all other partitions.
        """
        keys_df = self._keys.withColumns(partition_exprs or {})
        candidates = df.filter(self._among)
        if is_sorted and self._values:
            candidates = candidates.filter(self._in_ranges)
        join_condition = [
            col(f"held.{name}") == col(f"sought.{name}") for name in keys_df.columns
        ]
        return candidates.alias("held").join(
            keys_df.alias("sought"), join_condition, "left_semi"
        )

    @cached_property
    def _in_ranges(self) -> Column:
        """Range predicates for page skipping. Parquet checks each range, but only the min and max of an IN list."""
        step = ceil(len(self._values) / _MAX_RANGES)
        chunks = (
            self._values[start : start + step]
            for start in range(0, len(self._values), step)
        )
        return _balanced_or(
            [
                (
                    self._key.between(chunk[0], chunk[-1])
                    if step > 1
                    else self._key == chunk[0]
                )
                for chunk in chunks
            ]
        )
