"""Read typed feeds, either in full or filtered to a single run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from alertctl.functions.dates import utc_midnight
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.scratch import new_scratch_path
from alertctl.sinks.parquet import overwrite_table
from alertctl.sources.feeds import read_decisions, read_messages
from alertctl.sources.tables import in_date_range


def in_landing_window(run: ControlRun) -> Column:
    """Return whether an alert feed row's partition date is within the run's landing window."""
    return in_date_range("partition_date", run.landing_days)


def in_transaction_window(run: ControlRun) -> Column:
    """Return whether a transaction falls between the period start and the anchor (exclusive), both at 00:00 UTC.

    The window is one day longer than the period so that it covers the local dates of every processing centre.
    """
    transaction_ts = col("transaction_ts")
    return (transaction_ts >= utc_midnight(run.start)) & (
        transaction_ts < utc_midnight(run.anchor)
    )


def filter_run_decisions(decisions: DataFrame, run: ControlRun) -> DataFrame:
    """Filter decisions to the run's transaction window. Landing dates have no upper bound, to include late arrivals."""
    return decisions.filter(in_landing_window(run) & in_transaction_window(run))


def filter_run_messages(messages: DataFrame, run: ControlRun) -> DataFrame:
    """Filter to messages delivered since the period start. There is no upper bound, to include late deliveries."""
    return messages.filter(
        in_landing_window(run) & (col("source_ts") >= utc_midnight(run.start))
    )


def parse_decision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all low-balance decisions into typed rows with their local business date and warehouse keys."""
    return read_decisions(spark, data_dir)


def parse_inbox_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all low-balance inbox messages to a typed table partitioned by landing date, and read it back."""
    # Rebalancing coalesces small partitions into few files and splits large ones across many tasks.
    messages = read_messages(spark, data_dir).hint("rebalance", "partition_date")
    return overwrite_table(
        messages,
        f"{output_dir or new_scratch_path(spark)}/inbox_messages",
        ["partition_date"],
    )


def extract_week_decisions(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Extract the run's decisions for all activities, including duplicates."""
    return filter_run_decisions(
        read_decisions(spark, data_dir, run.rules, run.landing_days), run
    )


def extract_week_inbox(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Extract the run's inbox messages, including duplicates."""
    return filter_run_messages(read_messages(spark, data_dir, run.landing_days), run)
