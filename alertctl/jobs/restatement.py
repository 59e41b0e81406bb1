"""Restate a published week to include late-arriving data, recording a row-level diff."""

from contextlib import nullcontext
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count_if, explode, lit, when

from alertctl.jobs.weekly import promote_to_current, stage_week
from alertctl.operators.columns import union_by_name, union_with_tag
from alertctl.plans.accuracy.cases import VERDICT_COLUMNS
from alertctl.sinks.store import ControlStore, Dataset, WeekVersion
from alertctl.sinks.versioned import ConcurrentWriteError

WITHDRAWN, ADDED = "withdrawn", "added"


def changes_table_name(dataset: Dataset) -> str:
    """Return the name of the table that stores a dataset's ``diff_rows`` output in a restated version."""
    return f"changes/{dataset}"


def diff_rows(published_df: DataFrame, restated_df: DataFrame) -> DataFrame:
    """Return the multiset difference in both directions, with ``change`` marking each row as withdrawn or added.

    The comparison is null-safe. A single aggregation computes both directions, so matching rows can cancel out
    before the shuffle.
    """
    signed_df = union_by_name(
        df.withColumn("_sign", lit(sign))
        for df, sign in ((published_df, -1), (restated_df, 1))
    )
    count_delta = col("_surplus")
    diff_df = (
        signed_df.groupBy(*restated_df.columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .filter(count_delta != 0)
    )
    change_labels = array_repeat(
        when(count_delta < 0, WITHDRAWN).otherwise(ADDED),
        F.abs(count_delta).cast("int"),
    )
    return diff_df.select(explode(change_labels).alias("change"), *restated_df.columns)


def _read_comparable_rows(week_version: WeekVersion, dataset: Dataset) -> DataFrame:
    """Read a dataset for diffing. The accuracy sample is compared on verdicts only; the rest is supporting evidence."""
    df = week_version.read(dataset)
    return df.select(*VERDICT_COLUMNS) if dataset is Dataset.ACCURACY_SAMPLE else df


def restate_week(
    spark: SparkSession, data_dir: str, store: ControlStore, week_ending: date
) -> WeekVersion:
    """Rerun a published week on all data landed so far and publish the result.

    Reuses the run date, run type and parameters recorded for that week. The new tables and their diffs are committed
    as one version, so a failure leaves the week unchanged, and the previous version stays readable either way. The
    current table is updated only if it belongs to this week. Other weeks are unaffected.
    """
    published = store.edition(week_ending)
    if published.run is None:
        raise FileNotFoundError(
            f"No whole run has published the week ending {week_ending}."
        )
    run = replace(published.run, landed_through=None)
    with (
        store.current.claim() if store.is_current(week_ending) else nullcontext()
    ) as lease:
        with store.drafting(week_ending, run) as pending:
            if pending.former.version != published.version or bool(
                lease
            ) != store.is_current(week_ending):
                raise ConcurrentWriteError(
                    f"Another writer has just published into {store.output_dir}."
                )
            staged_tables = stage_week(spark, data_dir, store, pending)
            diff_inputs = {
                dataset: [
                    _read_comparable_rows(version, dataset)
                    for version in (pending.former, pending.edition)
                ]
                for dataset in Dataset
            }
            store.stage_all(
                pending,
                {
                    changes_table_name(dataset): diff_rows(*dfs)
                    for dataset, dfs in diff_inputs.items()
                },
            )
        if lease:
            promote_to_current(store, lease, week_ending, staged_tables)
    return pending.edition


def summarize_restatement(restated: WeekVersion) -> DataFrame:
    """Return the published, restated, withdrawn and added row counts for each ``dataset`` of a restated version."""
    change = col("change")
    count_exprs = [count_if(change.isNull()).alias("restated_rows")]
    count_exprs += [
        count_if(change == change_type).alias(change_type)
        for change_type in (WITHDRAWN, ADDED)
    ]

    def count_rows(dataset: Dataset) -> DataFrame:
        tables = restated.read(dataset).select("week_ending"), restated.read(
            changes_table_name(dataset)
        ).select("change")
        return union_by_name(tables).agg(*count_exprs)

    published_count = (col("restated_rows") + col(WITHDRAWN) - col(ADDED)).alias(
        "published_rows"
    )
    summary_df = union_with_tag(
        "dataset", {dataset.value: count_rows(dataset) for dataset in Dataset}
    )
    return summary_df.select(
        "dataset", published_count, "restated_rows", WITHDRAWN, ADDED
    )
