"""Incrementally convert raw feeds to typed tables, so each daily partition is parsed once.

JSON parsing dominates the cost of every report. Once this job has written to an input directory, reports
read the available partitions from the typed tables, with column pruning and filter pushdown, and parse only
the partitions that have landed or changed since.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from alertctl.concurrency import run_concurrently
from alertctl.operators.columns import union_with_tag
from alertctl.period import DEFAULT_RUN, ControlRun, utc_today
from alertctl.scratch import new_scratch_path
from alertctl.sources.feeds import parse_remaining_days, read_typed_days, typed_path
from alertctl.sources.manifest import Manifest, compute_partition_fingerprints
from alertctl.sources.tables import ALERT_FEEDS, CATALOG_PREFIX, get_table_path


def store_typed_days(
    spark: SparkSession, data_dir: str, feed: str, before: date, output_dir: str
) -> DataFrame:
    """Parse and store completed partitions ``before`` a date that are new or changed; return all valid partitions."""
    if data_dir.startswith(CATALOG_PREFIX):
        raise ValueError(
            "Typed tables are checked against the raw files, so the input must be a folder."
        )
    manifest = Manifest(
        spark, get_table_path(data_dir, feed), typed_path(output_dir, feed)
    )
    raw_fingerprints = compute_partition_fingerprints(spark, manifest.raw_path)
    previous_fingerprints = compute_partition_fingerprints(spark, manifest.typed_path)
    valid_days = manifest.trusted_days(raw_fingerprints)

    is_complete = col("partition_date") < min(before, utc_today())
    writer = (
        parse_remaining_days(spark, data_dir, feed, valid_days)
        .filter(is_complete)
        .hint("rebalance", "partition_date")
        .write
    )
    writer = (
        writer.partitionBy("partition_date")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(manifest.typed_path)

    typed_fingerprints = compute_partition_fingerprints(spark, manifest.typed_path)
    valid_days += [
        day
        for day, fingerprint in typed_fingerprints.items()
        if fingerprint != previous_fingerprints.get(day)
    ]
    manifest.record(valid_days, raw_fingerprints, typed_fingerprints)
    return read_typed_days(spark, output_dir, feed, valid_days)


def typed_feed_tables(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
    feeds: Sequence[str] = ALERT_FEEDS,
) -> DataFrame:
    """Update the typed tables through the day before the run date and return each feed's date range and row count."""
    output_dir = output_dir or new_scratch_path(spark)
    update_tasks = [
        partial(store_typed_days, spark, data_dir, feed, run.run_date, output_dir)
        for feed in feeds
    ]
    typed_df = union_with_tag(
        "feed", dict(zip(feeds, run_concurrently(spark, update_tasks)))
    )
    return typed_df.groupBy("feed").agg(
        F.min("partition_date").alias("first_day"),
        F.max("partition_date").alias("last_day"),
        count("*").alias("row_count"),
    )
