"""Streaming monitors that consume only the decision feed."""

from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    isnotnull,
    isnull,
    struct,
    when,
    window,
    year,
)

from alertctl.functions.account_rules import (
    CLOSED_CODE,
    DECEASED_CODE,
    has_message,
    is_open,
)
from alertctl.functions.accuracy_rules import STATUS_REASONS
from alertctl.functions.verdicts import SEND, SUPPRESS
from alertctl.operators.columns import all_not_null, collect_distinct_dates
from alertctl.operators.skew import lookup_join
from alertctl.period import DateSet
from alertctl.rules import DEFAULT_RULES, Rules
from alertctl.scratch import materialize
from alertctl.sinks.batches import BatchTable
from alertctl.sources.envelopes import is_low_balance, opened
from alertctl.sources.feeds import (
    DECISION_PAYLOAD_FIELDS,
    TYPED_DECISION_SCHEMA,
    localize_transaction_dates,
    select_decision_columns,
    typed_decisions,
    filter_by_activity,
)
from alertctl.sources.tables import ENVELOPE_SCHEMA, read_table
from alertctl.streaming.monitor import KeyedMonitor, Monitor


class DecisionIngest(Monitor):
    """Ingest deduplicated low-balance decisions into a typed table and quarantine malformed payloads.

    Event ids are kept in the state store, so duplicates are dropped no matter how late they arrive.
    """

    feeds = ("decision_feed",)

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(spark, output_dir, rules)
        self.table = BatchTable(
            spark,
            f"{output_dir}/result",
            partition_by=["partition_date"],
            schema=TYPED_DECISION_SCHEMA,
        )

    def changes(self, envelopes: DataFrame) -> DataFrame:
        is_malformed = isnull("payload")
        relevant_envelopes = opened(envelopes, DECISION_PAYLOAD_FIELDS).filter(
            is_malformed | is_low_balance("alertType")
        )
        events = select_decision_columns(
            relevant_envelopes,
            when(is_malformed, struct(*envelopes.columns)).alias("damaged"),
        )
        return events.dropDuplicates(["event_id"])

    def store(self, changes: DataFrame, batch_id: int) -> None:
        events = materialize(changes)
        malformed = (
            events.filter(isnotnull("damaged")).select("damaged.*").hint("rebalance")
        )
        malformed.write.mode("overwrite").parquet(
            f"{self.output_dir}/quarantine/batch={batch_id}"
        )
        self.table.store(events.filter(isnull("damaged")).drop("damaged"), batch_id)

    def quarantine(self) -> DataFrame:
        """Return the raw envelopes whose payload is not a complete JSON object."""
        return (
            self.spark.read.schema(ENVELOPE_SCHEMA)
            .parquet(f"{self.output_dir}/quarantine")
            .drop("batch")
        )


class DecisionVolumes(KeyedMonitor):
    """Count rows, sends and suppressions per centre over a sliding hour. Includes duplicates, as it measures load."""

    feeds = ("decision_feed",)
    keys = ("period_start", "processing_centre")

    def changes(self, envelopes: DataFrame) -> DataFrame:
        counts = {
            "row_count": F.count("*"),
            "sends": count_if(col("activity") == SEND),
            "suppressions": count_if(col("activity") == SUPPRESS),
        }
        return (
            typed_decisions(envelopes)
            .groupBy(
                window("source_ts", "60 minutes", "15 minutes"), "processing_centre"
            )
            .agg(*[count.alias(name) for name, count in counts.items()])
            .select(
                col("window.start").alias("period_start"),
                col("window.end").alias("period_end"),
                "processing_centre",
                *counts,
            )
        )


class IneligibleAlerts(KeyedMonitor):
    """Flag alerts on accounts closed, in transfer or restrained as of the prior day, the latest snapshot available."""

    feeds = ("decision_feed",)
    keys = ("event_id",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        warehouse_dir: str,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, output_dir, rules)
        self.warehouse_dir = warehouse_dir

    def changes(self, envelopes: DataFrame) -> DataFrame:
        alerts = filter_by_activity(
            typed_decisions(envelopes).filter(
                all_not_null("account_id", "transaction_ts")
            ),
            SEND,
        )
        return localize_transaction_dates(alerts, self.rules).select(
            "event_id", "decision_id", "ar_id", "transaction_date"
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        alerts = materialize(
            changes.distinct().withColumn("snap_dt", date_sub("transaction_date", 1))
        )
        ineligible_alerts = lookup_join(
            alerts, self._barred_on_days_of(alerts), ["ar_id", "snap_dt"]
        )
        self.table.store(ineligible_alerts.select(*changes.columns, "reason"), batch_id)

    def _barred_on_days_of(self, alerts: DataFrame) -> DataFrame:
        """Read ineligible accounts for only the dates in ``alerts``. Runs every batch to pick up new snapshots."""
        reason = (
            when(~is_open(), STATUS_REASONS["acct_status"])
            .when(has_message(DECEASED_CODE), STATUS_REASONS["deceased_status"])
            .when(has_message(CLOSED_CODE), STATUS_REASONS["closed_status"])
        )
        # A corrupt timestamp can fall outside Python's date range, where no snapshot exists anyway.
        snapshot_dates = collect_distinct_dates(
            alerts.filter(year("snap_dt").between(MINYEAR, MAXYEAR)), "snap_dt"
        )
        return (
            read_table(
                self.spark,
                self.warehouse_dir,
                "deposit_daily",
                DateSet(map(date.fromisoformat, snapshot_dates)),
            )
            .select("ar_id", "snap_dt", reason.alias("reason"))
            .filter(isnotnull("reason"))
            .distinct()
        )
