"""Column and union helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_set, explode, lit


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Set a column and block predicate pushdown on it, so ``expr`` is evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse the same JSON once per predicate. Filters on a generator's output are not pushed down, while
    filters on the other columns still reach the scan.
    """
    return df.withColumn(name, explode(array(expr)))


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``prefix`` to every column name except those in ``keep``."""
    return df.toDF(*[name if name in keep else prefix + name for name in df.columns])


def all_not_null(*names: str) -> Column:
    """Return a condition that is true when all the named columns are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in names])


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[str]:
    """Collect the distinct dates as ISO strings. Date cardinality is bounded, so they can be partition values."""
    return df.agg(collect_set(date_col).cast("array<string>")).first()[0]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(tag_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Apply ``union_by_name``, adding a leading ``tag_col`` column that names each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
