"""Backfill the control table history for past weeks."""

import logging
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, explode

from alertctl.concurrency import run_concurrently
from alertctl.operators.columns import union_by_name
from alertctl.operators.skew import lookup_join
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.accuracy.cases import sample_cases, evaluate_cases
from alertctl.plans.accuracy.sample import get_latest_daily_decisions
from alertctl.plans.controls.findings import UNREPORTED_COLUMNS
from alertctl.plans.controls.tables import RESULT_COLUMNS, control_table
from alertctl.plans.delivery.reconciliation import filter_decision_rows, reconcile
from alertctl.plans.feeds.extracts import (
    filter_run_decisions,
    extract_week_decisions,
    extract_week_inbox,
    filter_run_messages,
)
from alertctl.plans.preferences.carried import read_period_saves
from alertctl.plans.warehouse.population import read_snapshots
from alertctl.scratch import materialize, materialize_as_table
from alertctl.sinks.store import ControlStore, Dataset

_log = logging.getLogger(__name__)


class PartitionedFeeds(NamedTuple):
    """Multi-week alert feeds, parsed once and partitioned by transaction date so weekly reads can prune partitions.

    A run's inbox window has no upper bound, so each message is partitioned by the transaction dates of its
    decision's versions rather than by its own date.
    """

    decisions: DataFrame
    messages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, runs: list[ControlRun]) -> Self:
        """Parse the feeds for all ``runs`` by extending the last run's window back to the start of the first."""
        full_range_run = replace(runs[-1], initial=True, launch_date=runs[0].start)
        message_columns = (
            "event_id",
            "partition_date",
            "process_ts",
            "source_ts",
            "decision_id",
        )
        decisions, messages = run_concurrently(
            spark,
            [
                partial(
                    _materialize_by_date,
                    extract_week_decisions(spark, data_dir, full_range_run).drop(
                        *UNREPORTED_COLUMNS
                    ),
                ),
                partial(
                    materialize,
                    extract_week_inbox(spark, data_dir, full_range_run).select(
                        *message_columns
                    ),
                ),
            ],
        )
        decision_dates = decisions.groupBy("decision_id").agg(
            collect_set("transaction_date").alias("dates")
        )
        dated_messages = lookup_join(messages, decision_dates, ["decision_id"])
        return cls(
            decisions,
            _materialize_by_date(
                dated_messages.select(
                    *message_columns, explode("dates").alias("transaction_date")
                )
            ),
        )

    def extract(self, run: ControlRun) -> DataFrame:
        """Return the run's decisions.

        Partitions use the local date, which can differ by up to one day from the UTC date used for extraction.
        """
        partition_filter = col("transaction_date").between(
            run.start - timedelta(1), run.anchor
        )
        return filter_run_decisions(self.decisions.filter(partition_filter), run)

    def reconciled_alerts(self, run: ControlRun) -> DataFrame:
        """Return the run's reconciliation, excluding messages with no matching decision."""
        period_messages = self.messages.filter(
            col("transaction_date").between(run.start, run.week_end)
        )
        return filter_decision_rows(
            reconcile(self.extract(run), filter_run_messages(period_messages, run), run)
        )


def _materialize_by_date(rows: DataFrame) -> DataFrame:
    return materialize_as_table(
        rows.hint("rebalance", "transaction_date"), ["transaction_date"]
    )


def filter_saves_for_sampled_clients(
    saves: DataFrame, samples: list[DataFrame]
) -> DataFrame:
    """Return the preference saves for all sampled clients in a single scan.

    The daily sample size is fixed, so the client IDs are small enough to broadcast.
    """
    sampled_clients = union_by_name([sample.select("client_id") for sample in samples])
    return materialize(
        saves.join(broadcast(sampled_clients), "client_id", "left_semi").hint(
            "rebalance"
        )
    )


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    first_run_date: date,
    last_run: ControlRun,
    store: ControlStore,
) -> None:
    """Write the control table for each week's ongoing run from ``first_run_date`` up to ``last_run``.

    Each week produces the same result as a standalone run and overwrites only its own partition; the current table
    is not modified. All feeds are parsed once, and no week scans other weeks' alerts or unsampled clients' saves.
    Weeks already published by a full run are skipped, since overwriting them would make the history inconsistent
    with their published details; restate those weeks instead.
    """
    weekly_runs = last_run.weekly_since(first_run_date)
    runs = [
        run
        for run in weekly_runs
        if not any(edition.run for edition in store.editions(run.week_end))
    ]
    _log.info(
        "Backfilling %d weeks and leaving %d that were published whole",
        len(runs),
        len(weekly_runs) - len(runs),
    )
    if not runs:
        return
    feeds = PartitionedFeeds.read(spark, data_dir, runs)

    def sample_week(run: ControlRun) -> DataFrame:
        return sample_cases(get_latest_daily_decisions(feeds.extract(run), run), run)

    samples = run_concurrently(spark, [partial(sample_week, run) for run in runs])
    all_saves = read_period_saves(spark, data_dir, runs[0]).drop(
        "event_ts", "send_alert_eligible", "product_type"
    )
    saves = filter_saves_for_sampled_clients(all_saves, samples)

    def write_week(run: ControlRun, sample: DataFrame) -> None:
        evaluated_cases = evaluate_cases(
            sample, saves, read_snapshots(spark, data_dir, run), run
        )
        store.replace(
            Dataset.CONTROL_HISTORY,
            run.week_end,
            control_table(feeds.reconciled_alerts(run), evaluated_cases, run),
        )

    run_concurrently(
        spark, [partial(write_week, run, sample) for run, sample in zip(runs, samples)]
    )


def rerun_week(
    spark: SparkSession, data_dir: str, run: ControlRun, store: ControlStore
) -> bool:
    """Rerun the backfill for one stored week and return whether its rows are unchanged."""

    def collect_stored_rows() -> Counter:
        # Safe to collect: a control table has one row per test, month, week and verdict, regardless of feed size.
        return Counter(store.week(Dataset.CONTROL_HISTORY, run.week_end).collect())

    rows_before = collect_stored_rows()
    backfill_history(spark, data_dir, run.run_date, run, store)
    return collect_stored_rows() == rows_before


def weekly_history_backfill(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
    weeks: int = 4,
) -> DataFrame:
    """Backfill recent weeks (four by default), rerun the middle week alone as a spot check, and return the history."""
    store = ControlStore(spark, output_dir)
    backfill_history(spark, data_dir, run.weeks_earlier(weeks - 1).run_date, run, store)
    spot_check_run = run.weeks_earlier(weeks // 2)
    if not rerun_week(spark, data_dir, spot_check_run, store):
        _log.warning(
            "The week ending %s changed on its rerun; rows for it may still be landing.",
            spot_check_run.week_end,
        )
    return store.history(Dataset.CONTROL_HISTORY).select(
        col("week_ending").cast("date"), *RESULT_COLUMNS
    )
