"""Export the weekly reports as CSV files for business users."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from alertctl.concurrency import run_concurrently
from alertctl.functions.values import sum_money
from alertctl.operators.columns import union_with_tag
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.controls.findings import Findings
from alertctl.sinks.delimited import export_csv, read_export
from alertctl.sinks.store import ControlStore, Dataset

# Report directory name -> (source dataset, column summed for the control total).
REPORTS = {
    "weekly_control_run": (Dataset.CONTROL_HISTORY, "bal"),
    "delay_bucket_report": (Dataset.DELAY_BUCKETS, "decision_count"),
    "completeness_fail_detail": (
        Dataset.COMPLETENESS_FAILURES,
        "balance_after_transaction",
    ),
    "timeliness_fail_detail": (
        Dataset.TIMELINESS_FAILURES,
        "balance_after_transaction",
    ),
    "accuracy_fail_detail": (Dataset.ACCURACY_FAILURES, "balance_after_transaction"),
}


def _export_report(rows: DataFrame, path: str, total: str) -> DataFrame:
    export_csv(rows, path)
    exported_df = read_export(rows.sparkSession, path, rows.schema)
    return exported_df.agg(
        count("*").alias("row_count"), sum_money(total).alias("control_total")
    )


def _export_all_reports(
    datasets: Mapping[Dataset, DataFrame], store: ControlStore
) -> DataFrame:
    export_tasks = [
        partial(
            _export_report,
            datasets[dataset],
            f"{store.output_dir}/exports/{report}",
            total_col,
        )
        for report, (dataset, total_col) in REPORTS.items()
    ]
    return union_with_tag(
        "report", dict(zip(REPORTS, run_concurrently(store.spark, export_tasks)))
    )


def publish_stored_week(store: ControlStore, week_ending: date) -> DataFrame:
    """Like ``publish_report_tables``, but export a completed run's stored output, so late data has no effect."""
    week_version = store.edition(week_ending)
    datasets = {
        dataset: week_version.read(dataset).drop("week_ending")
        for dataset, _ in REPORTS.values()
    }
    return _export_all_reports(datasets, store)


def publish_report_tables(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the five weekly reports as CSV and return row counts and control totals read back from the files."""
    return _export_all_reports(
        Findings.compute(spark, data_dir, run).datasets(),
        ControlStore(spark, output_dir),
    )
