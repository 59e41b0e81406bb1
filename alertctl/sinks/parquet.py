"""Full and date-partition overwrites of Parquet tables, and helpers for weekly partitions."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from alertctl import paths


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the whole table at ``path``, regardless of the session's overwrite mode, and read it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def week_partition_path(path: str, week_ending: date) -> str:
    """Return the partition path for one week of a table."""
    return f"{path}/week_ending={week_ending}"


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the partition values of ``column`` directly under ``path``, as strings."""
    entries = (name.partition("=") for name in paths.list_directory(spark, path))
    return [value for name, _, value in entries if name == column]


def list_week_partitions(spark: SparkSession, path: str) -> list[date]:
    """List a table's ``week_ending`` partition dates, oldest first."""
    return sorted(
        map(date.fromisoformat, list_partition_values(spark, path, "week_ending"))
    )


def overwrite_date_partitions(
    df: DataFrame, path: str, date_col: str, start_date: date, end_date: date
) -> None:
    """Overwrite the ``date_col`` partitions from ``start_date`` to ``end_date`` with the matching rows of ``df``.

    Other partitions are untouched. Existing partitions in the range that have no rows in ``df`` are emptied.
    """
    in_range_df = df.filter(col(date_col).between(start_date, end_date))
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    existing_days = {
        day for day in days if paths.exists(df.sparkSession, f"{path}/{date_col}={day}")
    }
    in_range_df.write.partitionBy(date_col).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
    if existing_days:
        for stale_day in existing_days - set(
            in_range_df.agg(collect_set(date_col)).first()[0]
        ):
            overwrite_table(
                df.drop(date_col).filter(lit(False)), f"{path}/{date_col}={stale_day}"
            )
