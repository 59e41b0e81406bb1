"""The weekly control run."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from alertctl.operators.columns import union_by_name, union_with_tag
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.controls.findings import Findings
from alertctl.plans.controls.review import summarize_review_pack, review_pack
from alertctl.plans.controls.tables import RESULT_COLUMNS
from alertctl.sinks.store import ControlStore, Dataset, PendingVersion, Evidence
from alertctl.sinks.versioned import WriteLease

_log = logging.getLogger(__name__)


def stage_week(
    spark: SparkSession,
    data_dir: str,
    store: ControlStore,
    pending: PendingVersion,
    with_review: bool = False,
) -> dict[str, DataFrame]:
    """Run the controls for a pending version's week, stage its tables and return them as read back from storage.

    The review pack is included if ``with_review`` is set, or if the previous version has one that would otherwise
    be lost.
    """
    run = pending.edition.run
    _log.info(
        "%s run for %s to %s",
        "Initial" if run.initial else "Ongoing",
        run.start,
        run.week_end,
    )
    findings = Findings.compute(spark, data_dir, run)
    tables = findings.datasets()
    if (
        with_review
        or pending.former
        and not pending.former.tables.keys().isdisjoint(Evidence)
    ):
        tables |= review_pack(findings)
    return store.stage_all(pending, tables)


def promote_to_current(
    store: ControlStore,
    lease: WriteLease,
    week_ending: date,
    tables: dict[str, DataFrame],
) -> None:
    """Replace the latest delay report and the current control table with those of a published week."""
    store.replace_delay_report(tables[Dataset.DELAY_BUCKETS])
    store.promote_claimed(lease, tables[Dataset.CONTROL_HISTORY], week_ending)


def run_control(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun,
    store: ControlStore,
    with_review: bool = False,
) -> None:
    """Run the controls for one week, publish its datasets atomically and promote its control table to current.

    The run is an initial run, backfilling from the launch date, if and only if the store has no current table.
    That table is replaced last, so a failed run leaves the previous one in place and is safe to retry: the run
    type stays the same, and partial writes are never read. The table's write lease is acquired up front, so a
    concurrent run raises ``ConcurrentWriteError`` before doing any work.
    """
    with store.current.claim() as lease:
        with store.drafting(
            run.week_end, replace(run, initial=lease.previous is None)
        ) as pending:
            tables = stage_week(spark, data_dir, store, pending, with_review)
        promote_to_current(store, lease, run.week_end, tables)


def weekly_control_run(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the controls, write the results to ``output_dir`` and return the new current table."""
    store = ControlStore(spark, output_dir)
    run_control(spark, data_dir, run, store)
    return store.current.read()


def initial_control_run(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the initial backfill over all data since the launch date and return the control table."""
    store = ControlStore(spark, output_dir)
    if store.current.exists():
        raise FileExistsError(
            f"{store.output_dir} already holds a current control table."
        )
    return weekly_control_run(spark, data_dir, run, store.output_dir)


def weekly_review_pack(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
    num_weeks: int = 2,
) -> DataFrame:
    """Run the last ``num_weeks`` weeks with review packs and summarize the packs.

    Earlier weeks are computed as of their own run dates.
    """
    store = ControlStore(spark, output_dir)
    runs = [
        *(
            run.weeks_earlier(weeks_back).as_on_its_day()
            for weeks_back in range(num_weeks - 1, 0, -1)
        ),
        run,
    ]
    for weekly_run in runs:
        run_control(spark, data_dir, weekly_run, store, with_review=True)
    return union_by_name(
        summarize_review_pack(store.edition(weekly_run.week_end)) for weekly_run in runs
    )


def current_table_with_backup(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
    num_weeks: int = 2,
) -> DataFrame:
    """Run the last ``num_weeks`` weeks in order and return the union of the current table and its backup."""
    store = ControlStore(spark, output_dir)
    for weeks_back in reversed(range(num_weeks)):
        run_control(spark, data_dir, run.weeks_earlier(weeks_back), store)
    tables = {"current": store.current, "backup": store.backup}
    return union_with_tag(
        "table_role",
        {
            role: table.read().select(*RESULT_COLUMNS)
            for role, table in tables.items()
            if table.exists()
        },
    )
