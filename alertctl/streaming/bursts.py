"""Detect accounts that trigger several alerts in quick succession.

Spark's session windows require a watermark, cannot count distinct ids, and put an account's rows in one task.
Instead, time is split into buckets (``cell``) as wide as the maximum gap. All rows in a bucket belong to one burst,
so sessionization runs on buckets rather than individual rows, and a skewed account is spread across its buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    floor,
    lag,
    unix_micros,
    unix_seconds,
)

from alertctl.functions.verdicts import SEND
from alertctl.operators.columns import all_not_null
from alertctl.operators.skew import lookup_join
from alertctl.sources.feeds import typed_decisions, filter_by_activity
from alertctl.streaming.monitor import KeyedMonitor

GAP_SECONDS = 1800
_ACCOUNT_KEYS = ("client_id", "account_id")
_CELL_KEYS = (*_ACCOUNT_KEYS, "cell")


def _build_bounds_aggregates() -> list[Column]:
    agg_funcs = {"first_ts": F.min, "last_ts": F.max, "lowest_balance": F.min}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def detect_bursts(alerts: DataFrame) -> DataFrame:
    """Sessionize stored ``alerts`` (bounds per id and time bucket) into bursts. Duplicate rows have no effect."""
    # There is one row per account and bucket, so the time range bounds the size of each window partition.
    account_window = Window.partitionBy(*_ACCOUNT_KEYS).orderBy("cell")
    gap = unix_micros("first_ts") - lag(unix_micros("last_ts")).over(account_window)
    buckets = (
        alerts.groupBy(*_CELL_KEYS)
        .agg(*_build_bounds_aggregates())
        .withColumn("opens", gap > GAP_SECONDS * 1_000_000)
    )
    burst_ids = buckets.select(
        *_CELL_KEYS, count_if("opens").over(account_window).alias("burst")
    )
    return (
        lookup_join(alerts, burst_ids, _CELL_KEYS)
        .groupBy(*_ACCOUNT_KEYS, "burst")
        .agg(*_build_bounds_aggregates(), count_distinct("decision_id").alias("alerts"))
        .filter(col("alerts") >= 2)
        .select(*_ACCOUNT_KEYS, "first_ts", "last_ts", "alerts", "lowest_balance")
    )


class AlertBursts(KeyedMonitor):
    """Track bursts of two or more distinct alerts on one account, each at most 30 minutes after the previous one.

    The state store holds each alert's bounds within its time bucket, and each batch writes only the updated ones.
    Buckets are sessionized on read, so a late row that merges two bursts requires no rewrite.
    """

    feeds = ("decision_feed",)
    keys = (*_CELL_KEYS, "decision_id")

    def changes(self, envelopes: DataFrame) -> DataFrame:
        valid_decisions = typed_decisions(envelopes).filter(
            all_not_null(*_ACCOUNT_KEYS, "decision_id", "transaction_ts")
        )
        ts = col("transaction_ts")
        initial_bounds = {
            "first_ts": ts,
            "last_ts": ts,
            "lowest_balance": col("alert_amount"),
        }
        alerts = filter_by_activity(valid_decisions, SEND).withColumns(
            {**initial_bounds, "cell": floor(unix_seconds(ts) / GAP_SECONDS)}
        )
        return alerts.groupBy(*self.keys).agg(*_build_bounds_aggregates())

    def result(self) -> DataFrame:
        return detect_bursts(self.table.unresolved())
