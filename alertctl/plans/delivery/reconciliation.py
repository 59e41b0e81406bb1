"""Reconciliation of a period's alert decisions with inbox messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, when

from alertctl.functions.dates import local_date, seconds_between
from alertctl.functions.delivery_rules import (
    OUTCOMES,
    delivery_outcome,
    unmatched_message_outcome,
)
from alertctl.functions.verdicts import SEND
from alertctl.operators.columns import prefix_columns
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.feeds.duplicates import MATCH_KEY, deduplicate_events
from alertctl.plans.feeds.extracts import extract_week_decisions, extract_week_inbox
from alertctl.scratch import new_scratch_path
from alertctl.sinks.parquet import overwrite_table
from alertctl.sources.feeds import read_messages


def reconcile(decisions: DataFrame, messages: DataFrame, run: ControlRun) -> DataFrame:
    """Full outer join the period's alerts to inbox messages and assign each row an ``outcome``.

    Decision columns keep their names and message columns get the prefix ``inbox_``. Deduplication runs
    before the activity and date filters, so the first processed version determines both values.
    """
    alerts = deduplicate_events(decisions, "decision").filter(
        (col("activity") == SEND)
        & col("transaction_date").between(run.start, run.week_end)
    )
    deliveries = prefix_columns(
        deduplicate_events(messages, "inbox"), "inbox_", keep=[MATCH_KEY]
    )
    joined = alerts.join(deliveries, MATCH_KEY, "full").withColumns(
        {
            "inbox_date": local_date(
                "inbox_source_ts", col("processing_centre"), run.rules
            ),
            "delay_seconds": seconds_between("transaction_ts", "inbox_source_ts"),
        }
    )
    alert_outcome = delivery_outcome(
        isnotnull("inbox_event_id"), col("delay_seconds"), run.rules
    )
    message_outcome = unmatched_message_outcome(
        col("inbox_date"), run.start, run.week_end
    )
    return joined.withColumn(
        "outcome", when(isnotnull("event_id"), alert_outcome).otherwise(message_outcome)
    )


def filter_decision_rows(reconciled: DataFrame) -> DataFrame:
    """Keep rows with a decision. Filtering on event id lets Spark optimize the full join to a left join."""
    return reconciled.filter(isnotnull("event_id"))


def filter_unmatched_messages(reconciled: DataFrame) -> DataFrame:
    """Keep messages with no matching decision."""
    return reconciled.filter(isnull("event_id") & isnotnull("inbox_event_id"))


def read_reconciled(spark: SparkSession, data_dir: str, run: ControlRun) -> DataFrame:
    """Read one run's extracts and apply ``reconcile``."""
    return reconcile(
        extract_week_decisions(spark, data_dir, run),
        extract_week_inbox(spark, data_dir, run),
        run,
    )


def _select_summary_columns(reconciled: DataFrame) -> DataFrame:
    account = when(isnotnull("event_id"), col("account_id")).otherwise(
        col("inbox_account_id")
    )
    return reconciled.select(
        col("event_id").alias("decision_event_id"),
        "inbox_event_id",
        coalesce("decision_id", "inbox_decision_id").alias("decision_id"),
        account.alias("account_id"),
        "transaction_date",
        "inbox_date",
        "delay_seconds",
        "alert_amount",
        "threshold_amount",
        "outcome",
    )


def reconcile_week(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Assign exactly one outcome to every alert decision and inbox message in the run."""
    return _select_summary_columns(read_reconciled(spark, data_dir, run))


def reconcile_outcome_split(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile the run's alerts with the full inbox, write partitioned by outcome, and count all seven outcomes."""
    reconciled = reconcile(
        extract_week_decisions(spark, data_dir, run),
        read_messages(spark, data_dir),
        run,
    )
    stored = overwrite_table(
        _select_summary_columns(reconciled),
        f"{output_dir or new_scratch_path(spark)}/outcomes",
        ["outcome"],
    )
    counts = stored.agg(
        *[count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES]
    )
    return counts.unpivot([], list(OUTCOMES), "outcome", "row_count")
