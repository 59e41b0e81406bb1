"""Diagnostics for unmatched records and mismatches found during reconciliation."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lit,
    unix_seconds,
    when,
)

from alertctl.functions.dates import DAY
from alertctl.functions.delivery_rules import DECISION_ONLY
from alertctl.functions.values import MONEY_TOTAL
from alertctl.functions.verdicts import SEND, SUPPRESS
from alertctl.operators.ranges import events_in_range
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.delivery.ledger import (
    entry_outcome,
    build_ledger_entries,
    read_ledger,
)
from alertctl.plans.delivery.reconciliation import (
    filter_unmatched_messages,
    read_reconciled,
    reconcile,
)
from alertctl.plans.feeds.duplicates import MATCH_KEY, deduplicate_events
from alertctl.plans.feeds.extracts import filter_run_decisions, extract_week_inbox
from alertctl.scratch import materialize
from alertctl.sources.feeds import read_decisions, read_messages


def unmatched_message_causes(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Classify the week's unmatched messages by cause, looking each up in the full decision feed."""
    required_columns = (
        "event_id",
        "partition_date",
        "process_ts",
        "activity",
        "decision_id",
        "processing_centre",
    )
    required_columns += ("transaction_ts", "transaction_date")
    decisions = materialize(
        read_decisions(spark, data_dir, run.rules).select(*required_columns)
    )
    reconciled = reconcile(
        filter_run_decisions(decisions, run),
        extract_week_inbox(spark, data_dir, run),
        run,
    )
    unmatched = filter_unmatched_messages(reconciled).select(
        MATCH_KEY, "inbox_event_id", "inbox_decision_id", "outcome"
    )
    cause = (
        when(isnull("inbox_decision_id"), "no_id")
        .when(isnull("event_id"), "unknown_id")
        .when(col("activity") == SUPPRESS, "suppressed")
        .when(~col("activity").eqNullSafe(SEND), "other_activity")
        .when(isnull("transaction_ts"), "no_transaction_time")
        .when(~col("transaction_date").between(run.start, run.week_end), "other_week")
        .otherwise("not_extracted")
    )
    return unmatched.join(
        deduplicate_events(decisions, "decision"), MATCH_KEY, "left"
    ).select(
        "inbox_event_id",
        col("inbox_decision_id").alias("decision_id"),
        "outcome",
        cause.alias("cause"),
        "transaction_date",
    )


def second_pass_matches(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    max_delay_seconds: int = 3 * DAY,
) -> DataFrame:
    """Match undelivered alerts to unmatched messages by account and amount, up to ``max_delay_seconds`` later."""
    unmatched = materialize(
        read_reconciled(spark, data_dir, run)
        .filter(isnull("event_id") | isnull("inbox_event_id"))
        .select(
            (col("outcome") == DECISION_ONLY).alias("is_alert"),
            coalesce("event_id", "inbox_event_id").alias("id"),
            coalesce("account_id", "inbox_account_id").alias("account_id"),
            coalesce("alert_amount", "inbox_alert_amount").alias("alert_amount"),
            unix_seconds(coalesce("transaction_ts", "inbox_source_ts")).alias("tick"),
        )
    )
    alerts = unmatched.filter("is_alert")
    messages = unmatched.filter(~col("is_alert"))
    return events_in_range(
        alerts, messages, ["account_id", "alert_amount"], max_delay_seconds
    ).toDF("decision_event_id", "candidates", "inbox_event_id", "delay_seconds")


def payload_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered alerts whose account, balance or threshold differs between decision and message."""
    columns_by_flag = {
        "account_differs": "account_id",
        "amount_differs": "alert_amount",
        "threshold_differs": "threshold_amount",
    }
    return (
        read_ledger(spark, data_dir)
        .filter(isnotnull("inbox_event_id"))
        .select(
            "decision_id",
            *[
                (~equal_null(name, f"inbox_{name}")).alias(flag)
                for flag, name in columns_by_flag.items()
            ],
            (col("inbox_alert_amount") - col("alert_amount"))
            .cast(MONEY_TOTAL)
            .alias("amount_gap"),
        )
        .filter(greatest(*columns_by_flag))
    )


def restated_outcomes(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    cut_off: date | None = None,
) -> DataFrame:
    """Return outcomes up to ``cut_off`` (default: end of the previous week) changed by late-arriving data."""
    cut_off = cut_off or run.week_end - timedelta(weeks=1)

    def aggregate_outcome(row_filter: Column) -> Column:
        decision, message = (
            F.min(when(row_filter, col(name))) for name in ("decision", "message")
        )
        return when(
            decision["transaction_date"] <= cut_off,
            entry_outcome(decision, message, run.rules),
        )

    # Compute both ledgers in one aggregation so the feeds are parsed and shuffled only once.
    outcomes = (
        build_ledger_entries(
            read_decisions(spark, data_dir, run.rules), read_messages(spark, data_dir)
        )
        .groupBy("decision_id")
        .agg(
            aggregate_outcome(col("partition_date") <= cut_off).alias(
                "earlier_outcome"
            ),
            aggregate_outcome(lit(True)).alias("final_outcome"),
        )
    )
    change_type = when(isnull("earlier_outcome"), "added").when(
        isnull("final_outcome"), "removed"
    )
    restated = outcomes.filter(~equal_null("earlier_outcome", "final_outcome"))
    return restated.withColumn("change", change_type.otherwise("changed"))
