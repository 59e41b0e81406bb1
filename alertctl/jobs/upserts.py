"""Merge-on-read tables that are updated incrementally from each new batch.

Both tables reduce each key's rows to a minimum or maximum, so an upsert needs no lookup: it appends the
pre-aggregated batch, and reads apply the same aggregation across batches. Upserts are order-independent and
idempotent, and the result always matches a full rebuild.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from alertctl.operators.columns import all_not_null
from alertctl.operators.ranking import first_per_key
from alertctl.plans.delivery.ledger import entries_to_alerts, envelopes_to_entries
from alertctl.plans.preferences.history import SETTING_COLUMNS, SETTING_KEY, precedence
from alertctl.rules import DEFAULT_RULES, Rules
from alertctl.sinks.batches import BatchTable


def _aggregate_ledger_entries(entries: DataFrame) -> DataFrame:
    agg_funcs = {"decision": F.min, "message": F.min, "last_batch": F.max}
    return entries.groupBy("decision_id").agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )


def _get_latest_settings(saves: DataFrame) -> DataFrame:
    return first_per_key(saves, SETTING_KEY, [desc("source_ts"), precedence().desc()])


class StoredLedger:
    """Persisted delivery ledger. Also stores IDs that are not alerts yet, since a later row may make them qualify."""

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: Rules = DEFAULT_RULES
    ):
        self.table = BatchTable(
            spark, f"{output_dir}/delivery_ledger", _aggregate_ledger_entries
        )
        self.rules = rules

    def merge(
        self, batch_id: int, decision_envelopes: DataFrame, inbox_envelopes: DataFrame
    ) -> None:
        """Upsert one batch from both feeds. ``batch_id`` only tags rows, so it may be reused or arrive out of order."""
        entries_df = envelopes_to_entries(
            decision_envelopes, inbox_envelopes, self.rules
        )
        self.table.append(
            _aggregate_ledger_entries(
                entries_df.withColumn("last_batch", lit(batch_id))
            )
        )

    def read(self) -> DataFrame:
        """Return one row per alert, with its current outcome and the last batch it appeared in."""
        alerts_df = entries_to_alerts(self.table.read(), self.rules)
        return alerts_df.select(
            "decision_id", "transaction_date", "delay_seconds", "outcome", "last_batch"
        )


class CurrentPreferences:
    """Latest setting per client and account. Opt-outs are retained as rows."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = BatchTable(
            spark, f"{output_dir}/current_preferences", _get_latest_settings
        )

    def merge(self, saves: DataFrame) -> None:
        """Upsert preference history rows, creating the table on the first call."""
        valid_df = saves.filter(all_not_null(*SETTING_KEY, "source_ts"))
        self.table.append(
            _get_latest_settings(
                valid_df.select(*SETTING_KEY, *SETTING_COLUMNS, "process_ts")
            )
        )

    def read(self) -> DataFrame:
        """Return the table as of the last completed merge."""
        return self.table.read().select(*SETTING_KEY, *SETTING_COLUMNS)
