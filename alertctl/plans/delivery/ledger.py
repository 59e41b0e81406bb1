"""The delivery ledger: one record per alert across the full history.

The ledger comes in two forms. ``build_ledger`` builds it from the full feeds and lets Spark prune the columns
that a report doesn't need. ``build_ledger_entries`` produces the minimal state per decision id needed to merge
later rows in any order, which is what the incremental jobs store.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, unix_micros, when

from alertctl.functions.dates import seconds_between
from alertctl.functions.delivery_rules import delivery_outcome
from alertctl.functions.verdicts import SEND
from alertctl.operators.columns import prefix_columns, union_by_name
from alertctl.plans.feeds.duplicates import first_per_decision, processing_order
from alertctl.rules import DEFAULT_RULES, Rules
from alertctl.sources.feeds import (
    localize_transaction_dates,
    read_decisions,
    read_messages,
    typed_decisions,
    typed_messages,
)


def build_ledger(decisions: DataFrame, messages: DataFrame, rules: Rules) -> DataFrame:
    """Join each timestamped alert's first processed decision and message (``inbox_``), adding delay and outcome."""
    alerts = first_per_decision(decisions).filter(
        (col("activity") == SEND) & isnotnull("transaction_ts")
    )
    deliveries = prefix_columns(
        first_per_decision(messages), "inbox_", keep=["decision_id"]
    )
    delay = seconds_between("transaction_ts", "inbox_source_ts")
    return alerts.join(deliveries, "decision_id", "left").withColumns(
        {
            "delay_seconds": delay,
            "outcome": delivery_outcome(isnotnull("inbox_event_id"), delay, rules),
        }
    )


def read_ledger(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read the full feeds and apply ``build_ledger``."""
    return build_ledger(
        read_decisions(spark, data_dir, rules), read_messages(spark, data_dir), rules
    )


def delivery_ledger(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per alert across the full history, with its delivery time, delay and outcome."""
    return read_ledger(spark, data_dir, rules).select(
        "decision_id",
        "clnt_no",
        "ar_id",
        "processing_centre",
        "account_status",
        "transaction_ts",
        "transaction_date",
        "threshold_amount",
        col("inbox_source_ts").alias("delivered_ts"),
        "delay_seconds",
        "outcome",
    )


def build_ledger_entries(decisions: DataFrame, messages: DataFrame) -> DataFrame:
    """Convert each row that has a decision id to a ``decision`` or ``message`` struct, with its partition date.

    The structs start with the processing order fields, so the minimum per id is the first processed record.
    """
    decision = struct(
        *processing_order(),
        "activity",
        "transaction_ts",
        "transaction_date",
        "threshold_amount"
    )
    message = struct(*processing_order(), "source_ts")
    feed_entries = [
        decisions.select("decision_id", "partition_date", decision.alias("decision")),
        messages.select("decision_id", "partition_date", message.alias("message")),
    ]
    return union_by_name(feed_entries).filter(isnotnull("decision_id"))


def envelopes_to_entries(
    decision_envelopes: DataFrame, inbox_envelopes: DataFrame, rules: Rules
) -> DataFrame:
    """Parse raw batch or streaming envelopes into ledger entries, dropping ``partition_date``."""
    decisions = localize_transaction_dates(typed_decisions(decision_envelopes), rules)
    return build_ledger_entries(decisions, typed_messages(inbox_envelopes)).drop(
        "partition_date"
    )


def entry_rank(entry: Column) -> list[Column]:
    """Return an entry's processing order as integer sort keys."""
    return [
        entry["untimed"].cast("int"),
        unix_micros(entry["process_ts"]),
        entry["event_id"],
    ]


def _entry_delay(decision: Column, message: Column) -> Column:
    return seconds_between(decision["transaction_ts"], message["source_ts"])


def entry_outcome(decision: Column, message: Column, rules: Rules) -> Column:
    """Derive the outcome from an id's first processed entries; null if it is not (yet) a timestamped alert."""
    is_alert = (decision["activity"] == SEND) & decision["transaction_ts"].isNotNull()
    return when(
        is_alert,
        delivery_outcome(message.isNotNull(), _entry_delay(decision, message), rules),
    )


def entries_to_alerts(first_entries: DataFrame, rules: Rules) -> DataFrame:
    """Add date, threshold, delay and outcome to each id's first processed entries, keeping only alerts."""
    decision = col("decision")
    message = col("message")
    enriched = first_entries.withColumns(
        {
            "transaction_date": decision["transaction_date"],
            "threshold_amount": decision["threshold_amount"],
            "delay_seconds": _entry_delay(decision, message),
            "outcome": entry_outcome(decision, message, rules),
        }
    )
    return enriched.filter(isnotnull("outcome"))
