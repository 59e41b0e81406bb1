"""Streaming monitors for alert delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from alertctl.functions.dates import seconds_between
from alertctl.functions.delivery_rules import DECISION_ONLY, MET_TIME
from alertctl.functions.values import sum_money
from alertctl.functions.verdicts import SEND
from alertctl.operators.columns import all_not_null, union_by_name
from alertctl.plans.delivery.ledger import (
    entries_to_alerts,
    entry_rank,
    envelopes_to_entries,
)
from alertctl.plans.feeds.duplicates import processing_order
from alertctl.rules import DEFAULT_RULES, Rules
from alertctl.sinks.batches import BatchTable
from alertctl.sources.feeds import typed_decisions, typed_messages, filter_by_activity
from alertctl.streaming.least import track_min_changes
from alertctl.streaming.monitor import KeyedMonitor, Monitor


class FirstMessages(KeyedMonitor):
    """Track each decision's message count and earliest processed inbox message, regardless of arrival order."""

    feeds = ("inbox_feed",)
    keys = ("decision_id",)

    def changes(self, envelopes: DataFrame) -> DataFrame:
        output_columns = ("event_id", "process_ts", "source_ts", "alert_sent")
        first_message = F.min(struct(*processing_order(), "source_ts", "alert_sent"))
        return (
            typed_messages(envelopes)
            .filter(isnotnull("decision_id"))
            .groupBy("decision_id")
            .agg(first_message.alias("first"), count("*").alias("row_count"))
            .select(
                "decision_id",
                *[f"first.{name}" for name in output_columns],
                "row_count",
            )
        )


class OverdueAlerts(KeyedMonitor):
    """Track alerts not delivered within 30 minutes. A late-arriving message updates or retracts the alert's row."""

    feeds = ("decision_feed", "inbox_feed")
    keys = ("decision_id",)

    def changes(self, decisions: DataFrame, messages: DataFrame) -> DataFrame:
        # Aggregating the union keeps one small state row per id, whereas a stream-stream join would keep every row.
        alerts = filter_by_activity(typed_decisions(decisions), SEND).select(
            "decision_id", "transaction_ts"
        )
        deliveries = typed_messages(messages).select(
            "decision_id", col("source_ts").alias("delivered_ts")
        )
        delay = seconds_between("transaction_ts", "delivered_ts")
        status = when(isnull("delivered_ts"), "missing").when(
            delay > self.rules.service_level_seconds, "late"
        )
        return (
            union_by_name(
                df.filter(all_not_null(*df.columns)) for df in (alerts, deliveries)
            )
            .groupBy("decision_id")
            .agg(
                F.min("transaction_ts").alias("transaction_ts"),
                F.min("delivered_ts").alias("delivered_ts"),
            )
            .filter(isnotnull("transaction_ts"))
            .withColumns({"delay_seconds": delay, "status": status})
        )

    def listed(self) -> Column:
        return isnotnull("status")


def _aggregate_daily_totals(contributions: DataFrame) -> DataFrame:
    counts = [
        F.sum(name).alias(name)
        for name in ("decisions", "timely", "delivered", "thresholds")
    ]
    threshold_total = sum_money("threshold_total").alias("threshold_total")
    return contributions.groupBy("transaction_date").agg(*counts, threshold_total)


class ControlTotals(Monitor):
    """Maintain daily timeliness and completeness totals.

    The state store holds the top-ranked decision and message for each id. Each batch writes per-day deltas (the
    current contribution of its ids minus the previous one), so a late row corrects an earlier day without
    re-aggregating that day.
    """

    feeds = ("decision_feed", "inbox_feed")

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(spark, output_dir, rules)
        self.table = BatchTable(spark, f"{output_dir}/result", _aggregate_daily_totals)

    def changes(self, decisions: DataFrame, messages: DataFrame) -> DataFrame:
        changelog = track_min_changes(
            envelopes_to_entries(decisions, messages, self.rules),
            "decision_id",
            entry_rank,
        )
        count_conditions = {
            "decisions": lit(True),
            "timely": col("outcome") == MET_TIME,
            "delivered": col("outcome") != DECISION_ONLY,
            "thresholds": isnotnull("threshold_amount"),
        }
        return entries_to_alerts(changelog, self.rules).select(
            "transaction_date",
            *[
                (condition.cast("bigint") * col("sign")).alias(name)
                for name, condition in count_conditions.items()
            ],
            (col("threshold_amount") * col("sign")).alias("threshold_total"),
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.table.store(_aggregate_daily_totals(changes), batch_id)

    def result(self) -> DataFrame:
        # A sum whose terms have all been retracted must be null, not zero.
        total = when(col("thresholds") > 0, col("threshold_total"))
        return (
            self.table.read()
            .filter(col("decisions") > 0)
            .withColumn("threshold_total", total)
            .drop("thresholds")
        )
