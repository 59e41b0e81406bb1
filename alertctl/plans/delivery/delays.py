"""Bucketed delivery delay reports for a control period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from alertctl.functions.delivery_rules import (
    MISSING_DELAY_LABEL,
    DelayBucket,
    delay_label,
    round_delay_minutes,
    is_failure,
    build_delay_buckets,
)
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.delivery.reconciliation import filter_decision_rows, read_reconciled
from alertctl.sinks.store import ControlStore, Dataset


def _count_decisions(alerts: DataFrame, *group_columns: Column | str) -> DataFrame:
    # Decision ids are unique after reconciliation, so a distinct count is not needed.
    return alerts.groupBy(*group_columns).agg(
        count("decision_id").alias("decision_count")
    )


def _alert_time(run: ControlRun) -> Column:
    return delay_label(col("delay_seconds"), build_delay_buckets(run.rules)).alias(
        "alert_time"
    )


def delay_buckets(reconciled: DataFrame, run: ControlRun) -> DataFrame:
    """Count decisions per delay label, ordered by label."""
    return _count_decisions(filter_decision_rows(reconciled), _alert_time(run)).orderBy(
        "alert_time"
    )


def daily_delay_buckets(reconciled: DataFrame, run: ControlRun) -> DataFrame:
    """Count decisions per local transaction date, delay label and result."""
    result = when(is_failure(), "F").otherwise("P").alias("result")
    return _count_decisions(
        filter_decision_rows(reconciled), "transaction_date", _alert_time(run), result
    )


def delay_bucket_report(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the week's alert counts per delay bucket to both the weekly dataset and the latest report."""
    store = ControlStore(spark, output_dir)
    report = delay_buckets(read_reconciled(spark, data_dir, run), run)
    return store.replace_delay_report(
        store.replace(Dataset.DELAY_BUCKETS, run.week_end, report)
    )


def delay_buckets_by_day(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Return delay bucket counts per local transaction date, each marked as pass (P) or fail (F)."""
    return daily_delay_buckets(read_reconciled(spark, data_dir, run), run)


def fine_delay_buckets(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Build the delay report with twelve buckets between one hour and three days; empty buckets show as 0."""
    alerts = filter_decision_rows(read_reconciled(spark, data_dir, run))
    buckets = build_delay_buckets(run.rules, fine=True)
    counts = _count_decisions(
        alerts, delay_label(col("delay_seconds"), buckets).alias("label")
    )
    counts_by_label = counts.agg(
        map_from_entries(collect_list(struct("label", "decision_count"))).alias(
            "counts"
        )
    )
    bucket_structs = [
        struct(
            lit(bucket.label).alias("alert_time"),
            lit(bucket.lowest).cast("bigint").alias("from_seconds"),
            lit(bucket.highest).cast("bigint").alias("to_seconds"),
            coalesce(col("counts")[bucket.label], lit(0)).alias("decision_count"),
        )
        for bucket in (*buckets, DelayBucket(MISSING_DELAY_LABEL, None, None))
    ]
    return counts_by_label.select(inline(array(*bucket_structs)))


def delay_minutes_histogram(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    step_minutes: int = 2,
) -> DataFrame:
    """Count the week's late deliveries in bins of ``step_minutes``; undelivered alerts go in a null bin."""
    failures = filter_decision_rows(read_reconciled(spark, data_dir, run)).filter(
        is_failure()
    )
    minutes = round_delay_minutes(col("delay_seconds"), step_minutes).alias(
        "total_minutes"
    )
    return failures.groupBy(minutes).agg(count("*").alias("alerts"))
