"""A mergeable quantile sketch of rows, based on Manku, Rajagopalan and Lindsay (1998) and Agarwal et al. (2012).

Spark's built-in sketches take a single numeric column, but timelines are sorted by key, timestamp and ID. This
sketch accepts any sortable columns. Its only operation is compaction: sort the rows and keep every ``step``-th,
which then represents ``step`` rows. This introduces a rank error of less than ``step``. Sketches with the same step
are merged by union, and the result can be compacted again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
)


def build_quantile_sketch(df: DataFrame, step: int) -> DataFrame:
    """Sort each partition of ``df`` by all columns and keep every ``step``-th row, without a shuffle.

    A value's rank in the sketch times ``step`` estimates its true rank, with an error of up to ``step`` per
    partition. Partitions start at different offsets, so their errors mostly cancel out.
    """
    shifted_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    return df.sortWithinPartitions(*df.columns).filter(
        pmod(shifted_index, lit(step)) == 0
    )


def quantiles(sort_key: Column, step: int) -> Column:
    """Aggregate a sketch's rows into a sorted array of every ``step``-th ``sort_key`` value."""
    return F.filter(
        sort_array(collect_list(sort_key)), lambda _, index: (index + 1) % step == 0
    )
