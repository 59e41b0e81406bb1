"""Ingest warehouse tables into the data lake."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from alertctl import paths
from alertctl.concurrency import run_concurrently
from alertctl.operators.columns import union_with_tag
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.scratch import new_scratch_path
from alertctl.sinks.parquet import overwrite_date_partitions, overwrite_table
from alertctl.sources.tables import SCHEMAS, SNAPSHOT_TABLES, read_table, get_table_path


def copy_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy a Parquet table unchanged to ``target``, overwriting existing data, and return the copy."""
    if paths.overlap(spark, source, target):
        raise ValueError(f"Overwriting {target} would damage the source {source}.")
    return overwrite_table(spark.read.parquet(source), target)


def extract_snapshots(
    spark: SparkSession, data_dir: str, run: ControlRun, output_dir: str
) -> None:
    """Extract the run's 14 days of each snapshot table, partitioned by date and tagged with ``week_ending``.

    Consecutive runs overlap by a week; the later run overwrites those partitions. ``output_dir`` has the same
    layout as an input directory, so the warehouse reports can read it.
    """

    def extract_table(name: str) -> None:
        df = read_table(spark, data_dir, name, run.snapshot_days).withColumn(
            "week_ending", lit(run.week_end)
        )
        overwrite_date_partitions(
            df,
            get_table_path(output_dir, name),
            "snap_dt",
            run.first_snapshot,
            run.week_end,
        )

    run_concurrently(spark, [partial(extract_table, name) for name in SNAPSHOT_TABLES])


def summarize_landed_days(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count, distinct account count and extract week for each landed table and snapshot date."""
    landed_dfs = {
        name: spark.read.schema(f"{SCHEMAS[name]}, week_ending date").parquet(
            get_table_path(output_dir, name)
        )
        for name in SNAPSHOT_TABLES
    }
    return (
        union_with_tag("source_table", landed_dfs)
        .groupBy("source_table", "snap_dt")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ar_id").alias("accounts"),
            F.max("week_ending").alias("week_ending"),
        )
    )


def warehouse_daily_extract(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
    weeks: int = 2,
) -> DataFrame:
    """Run the warehouse extracts for recent weeks (two by default), oldest first, and summarize the landed data."""
    output_dir = output_dir or new_scratch_path(spark)
    for weeks_back in reversed(range(weeks)):
        extract_snapshots(spark, data_dir, run.weeks_earlier(weeks_back), output_dir)
    return summarize_landed_days(spark, output_dir)
