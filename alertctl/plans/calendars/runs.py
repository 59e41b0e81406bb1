"""Derive run parameters for multiple run dates at once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, date_sub, greatest, lit

from alertctl.functions.dates import (
    month_key,
    prior_month_end,
    reporting_monday,
    week_anchor,
)
from alertctl.operators.columns import union_by_name
from alertctl.period import SNAPSHOT_DAYS, ControlRun
from alertctl.sources.tables import INCREMENTAL_FEEDS, read_table

_LOOKBACK_DAYS = 180


def run_calendar(
    spark: SparkSession, data_dir: str, launch_date: date = ControlRun.launch_date
) -> DataFrame:
    """Return the date parameters a run would use on each feed partition date, for scheduling and backfills."""
    feeds = union_by_name(
        read_table(spark, data_dir, feed) for feed in INCREMENTAL_FEEDS
    )
    anchor = week_anchor("run_date")
    week_end = date_sub(anchor, 2)
    week_start = date_sub(week_end, 6)
    return (
        feeds.select(col("partition_date").alias("run_date"))
        .distinct()
        .withColumns(
            {
                "anchor": anchor,
                "week_end": week_end,
                "week_start": week_start,
                "partition_after": date_sub(week_start, 7),
                "first_snapshot": date_sub(week_end, SNAPSHOT_DAYS - 1),
                "month_end": prior_month_end("run_date"),
                "floor_start": greatest(
                    date_sub(anchor, _LOOKBACK_DAYS), lit(launch_date)
                ),
                "reporting_monday": reporting_monday("run_date"),
                "week_key": date_format(week_end, "yyyyMMdd"),
                "month_key": month_key("run_date"),
            }
        )
    )
