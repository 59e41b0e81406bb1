"""Row-level reports of delivery failures and unmatched messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from alertctl.functions.account_rules import feed_status_label
from alertctl.functions.delivery_rules import (
    DECISION_ONLY,
    INBOX_ONLY,
    delay_minutes,
    is_failure,
)
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.delivery.reconciliation import (
    filter_decision_rows,
    filter_unmatched_messages,
    read_reconciled,
)
from alertctl.plans.failure_layout import failure_columns
from alertctl.sinks.store import ControlStore, Dataset


def _select_failure_columns(
    failures: DataFrame, run: ControlRun, *extra_columns: Column | str
) -> DataFrame:
    return failures.select(
        *failure_columns(run, col("account_id"), feed_status_label(), *extra_columns)
    )


def timeliness_failures(reconciled: DataFrame, run: ControlRun) -> DataFrame:
    """Return late and undelivered alerts, with the message's header timestamp and the delay in minutes."""
    return _select_failure_columns(
        filter_decision_rows(reconciled).filter(is_failure()),
        run,
        "transaction_ts",
        col("inbox_event_ts").alias("sent_ts"),
        delay_minutes(col("delay_seconds")).alias("total_minutes"),
    )


def completeness_failures(reconciled: DataFrame, run: ControlRun) -> DataFrame:
    """Return undelivered alerts."""
    return _select_failure_columns(
        filter_decision_rows(reconciled).filter(col("outcome") == DECISION_ONLY), run
    )


def unexplained_messages(reconciled: DataFrame, run: ControlRun) -> DataFrame:
    """Return messages within the period that match none of its alerts."""

    def unprefix_inbox_columns(*names: str) -> list[Column]:
        return [col(f"inbox_{name}").alias(name) for name in names]

    return (
        filter_unmatched_messages(reconciled)
        .filter(col("outcome") == INBOX_ONLY)
        .select(
            *unprefix_inbox_columns(
                "event_id", "decision_id", "account_id", "source_ts"
            ),
            "inbox_date",
            *unprefix_inbox_columns(
                "alert_amount", "threshold_amount", "alert_sent", "reason_code"
            ),
            lit(run.week_end).alias("week_ending"),
        )
    )


def timeliness_fail_detail(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the week's late or undelivered alerts, with their delay and a masked client id."""
    failures = timeliness_failures(read_reconciled(spark, data_dir, run), run)
    return ControlStore(spark, output_dir).replace(
        Dataset.TIMELINESS_FAILURES, run.week_end, failures
    )


def completeness_fail_detail(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the week's undelivered alerts, with a masked client id."""
    failures = completeness_failures(read_reconciled(spark, data_dir, run), run)
    return ControlStore(spark, output_dir).replace(
        Dataset.COMPLETENESS_FAILURES, run.week_end, failures
    )


def inbox_only_detail(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the week's inbox messages that have no matching alert decision in that week."""
    messages = unexplained_messages(read_reconciled(spark, data_dir, run), run)
    return ControlStore(spark, output_dir).replace(
        Dataset.INBOX_ONLY, run.week_end, messages
    )
