"""Shared intermediate results from which all weekly outputs are derived."""

from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from alertctl.concurrency import run_concurrently
from alertctl.period import ControlRun
from alertctl.plans.accuracy.cases import evaluate_sample
from alertctl.plans.accuracy.evidence import accuracy_failures, build_review_form
from alertctl.plans.accuracy.sample import get_latest_daily_decisions
from alertctl.plans.controls.tables import control_table
from alertctl.plans.delivery.delays import delay_buckets
from alertctl.plans.delivery.details import (
    completeness_failures,
    timeliness_failures,
    unexplained_messages,
)
from alertctl.plans.delivery.reconciliation import reconcile
from alertctl.plans.feeds.duplicates import MATCH_KEY
from alertctl.plans.feeds.extracts import extract_week_decisions, extract_week_inbox
from alertctl.plans.preferences.carried import read_period_saves
from alertctl.plans.warehouse.population import read_snapshots
from alertctl.scratch import materialize, materialize_as_table
from alertctl.sinks.store import Dataset

# These columns appear in no output, so they are pruned to avoid parsing and checkpointing them.
UNREPORTED_COLUMNS = ("source_ts", "event_ts", "reason_codes")
_INTERMEDIATE_COLUMNS = (
    MATCH_KEY,
    "partition_date",
    "process_ts",
    "activity",
    "previous_balance",
    "processing_centre",
    "account_close_ind",
    "clnt_no",
    "ar_id",
    "inbox_partition_date",
    "inbox_process_ts",
)


class Findings(NamedTuple):
    """A run's decision and inbox extracts, their reconciliation and the evaluated sample."""

    run: ControlRun
    decisions: DataFrame
    messages: DataFrame
    reconciled: DataFrame
    judged: DataFrame

    @classmethod
    def compute(cls, spark: SparkSession, data_dir: str, run: ControlRun) -> Self:
        """Execute the run's expensive transformations, reading each input once.

        All four DataFrames are materialized so that late-arriving rows cannot change them. The reconciliation
        is partitioned by outcome, so each failure report reads only the partitions it needs.
        """
        extracts = [
            extract_week_decisions(spark, data_dir, run).drop(*UNREPORTED_COLUMNS),
            extract_week_inbox(spark, data_dir, run),
        ]
        decisions, messages = run_concurrently(
            spark, [partial(materialize, df) for df in extracts]
        )

        def reconcile_extracts() -> DataFrame:
            return materialize_as_table(
                reconcile(decisions, messages, run).drop(*_INTERMEDIATE_COLUMNS),
                ["outcome"],
            )

        def evaluate_accuracy() -> DataFrame:
            saves = read_period_saves(spark, data_dir, run)
            snapshots = read_snapshots(spark, data_dir, run)
            return materialize(
                evaluate_sample(
                    get_latest_daily_decisions(decisions, run), saves, snapshots, run
                )
            )

        return cls(
            run,
            decisions,
            messages,
            *run_concurrently(spark, [reconcile_extracts, evaluate_accuracy])
        )

    def datasets(self) -> dict[Dataset, DataFrame]:
        """Return all datasets that the run writes for its week."""
        run, _, _, reconciled, evaluated_cases = self
        return {
            Dataset.CONTROL_HISTORY: control_table(reconciled, evaluated_cases, run),
            Dataset.TIMELINESS_FAILURES: timeliness_failures(reconciled, run),
            Dataset.COMPLETENESS_FAILURES: completeness_failures(reconciled, run),
            Dataset.ACCURACY_FAILURES: accuracy_failures(evaluated_cases, run),
            Dataset.INBOX_ONLY: unexplained_messages(reconciled, run),
            Dataset.DELAY_BUCKETS: delay_buckets(reconciled, run),
            Dataset.ACCURACY_SAMPLE: evaluated_cases,
            Dataset.ACCURACY_REVIEW: build_review_form(evaluated_cases),
        }
