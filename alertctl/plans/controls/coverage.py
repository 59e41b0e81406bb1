"""Check that every alert was tested exactly once across the weekly runs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from alertctl.functions.dates import reporting_monday
from alertctl.functions.verdicts import SEND
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.feeds.duplicates import processing_order
from alertctl.plans.feeds.extracts import in_landing_window, in_transaction_window
from alertctl.sources.feeds import read_decisions


def _week_ending_if_extracted(run: ControlRun) -> Column:
    """Return the run's week-ending date for rows in its extract as of the run date, and null otherwise."""
    return when(
        in_landing_window(run.as_on_its_day()) & in_transaction_window(run),
        lit(run.week_end),
    )


def weekly_coverage_audit(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    first_run_date: date | None = None,
) -> DataFrame:
    """Report how many times each alert due for testing was tested, with the reason if it was missed.

    Covers the runs from ``first_run_date`` through ``run`` (the last four weeks by default), each as of its own
    run date. An alert is due in the week of its first processed version in the full feed, whereas a run uses
    the first version in its own extract.
    """
    runs = run.weekly_since(first_run_date or run.weeks_earlier(3).run_date)
    # Emit each row once for the full feed (null week) and once for each of the one or two runs that extract it.
    weeks = array_append(
        array_compact(array(*map(_week_ending_if_extracted, runs))),
        lit(None).cast("date"),
    )
    version = struct(
        *processing_order(), "activity", "transaction_date", "partition_date"
    )
    first_versions = (
        read_decisions(spark, data_dir, run.rules)
        .filter(isnotnull("decision_id"))
        .select("decision_id", explode(weeks).alias("week"), version.alias("version"))
        .groupBy("decision_id", "week")
        .agg(F.min("version").alias("kept"))
        .filter(col("kept.activity") == SEND)
    )
    alert_week = reporting_monday("kept.transaction_date")
    is_due = isnull("week") & alert_week.between(runs[0].week_end, runs[-1].week_end)
    is_tested = col("week") == alert_week
    alerts = (
        first_versions.filter(is_due | is_tested)
        .groupBy("decision_id")
        .agg(
            F.min(when(is_due, alert_week)).alias("due_week"),
            count_if(is_tested).cast("int").alias("times_tested"),
            F.min("week").alias("first_tested_week"),
            F.min(when(is_due, col("kept.partition_date"))).alias("landed"),
        )
    )
    status = (
        when(isnull("due_week"), "not_due")
        .when(col("times_tested") > 1, "tested_repeatedly")
        .when(col("first_tested_week") == col("due_week"), "tested")
        .when(col("times_tested") == 1, "wrong_week")
        .when(
            datediff("landed", "due_week") > (runs[0].run_date - runs[0].week_end).days,
            "landed_late",
        )
        .otherwise("not_extracted")
    )
    return alerts.withColumn("status", status).drop("landed")
