"""One-way frequency tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide


def with_frequency_stats(
    counts: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: Column
) -> DataFrame:
    """Add ``pct``, ``cum_count`` and ``cum_pct`` to pre-aggregated counts with one row per level.

    ``keys`` identifies each frequency table. The windows run over the aggregated counts, never the raw rows.
    """
    window = Window.partitionBy(*keys)
    total = F.sum(count).over(window)
    cum_count = F.sum(count).over(window.orderBy(*order_by))
    return counts.withColumns(
        {
            "pct": try_divide(100.0 * count, total),
            "cum_count": cum_count,
            "cum_pct": try_divide(100.0 * cum_count, total),
        }
    )
