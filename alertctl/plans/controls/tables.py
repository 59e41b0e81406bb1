"""Results of the three control tests in their shared 27-column schema."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, get, lit, posexplode, trunc

from alertctl.functions.dates import month_key, reporting_monday, utc_date
from alertctl.functions.delivery_rules import DECISION_ONLY, is_failure
from alertctl.functions.values import sum_money
from alertctl.functions.verdicts import (
    LINE_OF_BUSINESS,
    PASS,
    PRODUCT,
    sent_status_columns,
    verdict_columns,
)
from alertctl.operators.columns import union_by_name
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.accuracy.cases import read_evaluated_sample
from alertctl.plans.delivery.reconciliation import filter_decision_rows, read_reconciled
from alertctl.plans.feeds.duplicates import deduplicate_events
from alertctl.plans.feeds.extracts import extract_week_inbox


class Control(NamedTuple):
    """Fields that identify a test in the control table."""

    control_risk: str
    test_type: str
    rde: str


# The three tests as defined in the control inventory.
ACCURACY = Control("Accuracy", "Sample", "Alert001_Accuracy_Balance")
TIMELINESS = Control("Timeliness", "Anomaly", "Alert002_Timeliness_SLA")
COMPLETENESS = Control(
    "Completeness", "Reconciliation", "Alert003_Completeness_All_Clients"
)

# Columns whose values vary across rows and runs.
RESULT_COLUMNS = (
    "control_risk",
    "segment10",
    "snap_date",
    "comment_code",
    "volume",
    "bal",
    "amount",
    "date_completed",
)

_UNUSED_DIMENSIONS = (
    "sub_de",
    "segment",
    *(f"segment{number}" for number in range(2, 10)),
)


def _measures() -> list[Column]:
    return [
        count("account_id").alias("volume"),
        sum_money("alert_amount").alias("bal"),
        sum_money("threshold_amount").alias("amount"),
    ]


def _aggregate_control_results(
    decisions: DataFrame, pass_conditions: dict[Control, Column], run: ControlRun
) -> DataFrame:
    """Aggregate ``decisions`` by month, reporting week and verdict for multiple controls in one pass.

    ``pass_conditions`` maps each control to the predicate a decision must satisfy to pass it.
    """
    verdicts = posexplode(array(*pass_conditions.values())).alias("test", "passed")
    totals = (
        decisions.select("*", verdicts)
        .groupBy(
            "test",
            "passed",
            trunc("transaction_date", "MM").alias("month"),
            reporting_monday("transaction_date").alias("snap_date"),
        )
        .agg(*_measures())
    )

    def get_control_field(field: str) -> Column:
        return get(
            lit([getattr(control, field) for control in pass_conditions]), "test"
        ).alias(field)

    return totals.withColumns(verdict_columns(col("passed"))).select(
        lit(run.regulatory_name).alias("regulatory_name"),
        lit(LINE_OF_BUSINESS).alias("lob"),
        lit(run.report_name).alias("report_name"),
        get_control_field("control_risk"),
        get_control_field("test_type"),
        lit("Portfolio").alias("test_period"),
        lit(PRODUCT).alias("product_type"),
        get_control_field("rde"),
        *[lit("").alias(name) for name in _UNUSED_DIMENSIONS],
        month_key("month").alias("segment10"),
        lit("N").alias("holdout_flag"),
        "comment_code",
        "comments",
        "volume",
        "bal",
        "amount",
        lit(run.run_date).alias("date_completed"),
        "snap_date",
    )


def _aggregate_delivery_results(
    reconciled: DataFrame, run: ControlRun, *controls: Control
) -> DataFrame:
    pass_conditions = {
        TIMELINESS: ~is_failure(),
        COMPLETENESS: col("outcome") != DECISION_ONLY,
    }
    return _aggregate_control_results(
        filter_decision_rows(reconciled),
        {control: pass_conditions[control] for control in controls},
        run,
    )


def _aggregate_accuracy_results(
    evaluated_sample: DataFrame, run: ControlRun
) -> DataFrame:
    return _aggregate_control_results(
        evaluated_sample, {ACCURACY: col("comments") == PASS}, run
    )


def control_table(
    reconciled: DataFrame, evaluated_sample: DataFrame, run: ControlRun
) -> DataFrame:
    """Union the accuracy, timeliness and completeness results."""
    return union_by_name(
        [
            _aggregate_accuracy_results(evaluated_sample, run),
            _aggregate_delivery_results(reconciled, run, TIMELINESS, COMPLETENESS),
        ]
    )


def timeliness_control(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Report how many of the week's alerts reached the inbox within 30 minutes of their transaction."""
    return _aggregate_delivery_results(
        read_reconciled(spark, data_dir, run), run, TIMELINESS
    )


def completeness_control(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Report how many of the week's alerts reached the inbox, regardless of delay."""
    return _aggregate_delivery_results(
        read_reconciled(spark, data_dir, run), run, COMPLETENESS
    )


def accuracy_control(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Report how many of the week's sampled send or suppress decisions were correct."""
    return _aggregate_accuracy_results(read_evaluated_sample(spark, data_dir, run), run)


def sent_status_report(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Report inbox messages that were sent to the client or suppressed, by UTC date."""
    return summarize_sent_statuses(extract_week_inbox(spark, data_dir, run), run)


def summarize_sent_statuses(messages: DataFrame, run: ControlRun) -> DataFrame:
    """Build the ``sent_status_report`` from an inbox extract."""
    totals = (
        deduplicate_events(messages, "inbox")
        .withColumns(sent_status_columns(col("alert_sent")))
        .groupBy(utc_date("source_ts").alias("event_date"), "comment_code", "comments")
        .agg(*_measures())
    )
    return totals.select(
        lit(TIMELINESS.control_risk).alias("control_risk"),
        "*",
        lit(run.run_date).alias("date_completed"),
    )
