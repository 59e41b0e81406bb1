"""Balance recovery after an alert, by delivery outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    explode,
    floor,
    isnotnull,
    sequence,
    struct,
    unix_date,
    when,
)

from alertctl.operators.columns import all_not_null
from alertctl.operators.skew import lookup_join
from alertctl.plans.delivery.ledger import read_ledger
from alertctl.rules import DEFAULT_RULES, Rules
from alertctl.scratch import materialize
from alertctl.sources.tables import read_table

_BLOCK_DAYS = 32


def _balance_blocks(balances: DataFrame, follow_up_days: int) -> DataFrame:
    """Collect non-null balances per account and 32-day block, including the follow-up days after each block."""
    day = unix_date("snap_dt")
    blocks = sequence(
        floor((day - follow_up_days) / _BLOCK_DAYS), floor(day / _BLOCK_DAYS)
    )
    return (
        balances.filter(isnotnull("bal"))
        .withColumn("block", explode(blocks))
        .groupBy("ar_id", "block")
        .agg(collect_set(struct(day.alias("day"), "bal")).alias("balances"))
    )


def recovery_after_alert(
    spark: SparkSession,
    data_dir: str,
    follow_up_days: int = 7,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report the days until balances recover to the threshold after on-time, late and undelivered alerts."""
    day = unix_date("transaction_date")
    alerts = materialize(
        read_ledger(spark, data_dir, rules)
        .filter(all_not_null("ar_id", "threshold_amount"))
        .groupBy(
            "ar_id",
            floor(day / _BLOCK_DAYS).alias("block"),
            day.alias("day"),
            "threshold_amount",
            "outcome",
        )
        .count()
    )
    blocks = _balance_blocks(
        read_table(spark, data_dir, "balance_daily"), follow_up_days
    )
    follow_up = F.filter(
        "balances",
        lambda snapshot: (snapshot["day"] - col("day")).between(0, follow_up_days),
    )
    recovered = F.filter(
        "follow_up", lambda snapshot: snapshot["bal"] >= col("threshold_amount")
    )
    overdrawn_count = when(array_min("follow_up.bal") < 0, col("count")).otherwise(0)
    return (
        lookup_join(alerts, blocks, ["ar_id", "block"], "left")
        .withColumn("follow_up", follow_up)
        .groupBy(
            "outcome",
            (array_min(recovered["day"]) - col("day")).alias("days_to_recover"),
        )
        .agg(F.sum("count").alias("alerts"), F.sum(overdrawn_count).alias("overdrawn"))
    )
