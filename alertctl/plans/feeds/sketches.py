"""Approximate feed statistics from fixed-size sketches, for dashboards where exact distinct counts are too expensive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
)

from alertctl.functions.verdicts import SEND
from alertctl.operators.columns import all_not_null, union_with_tag
from alertctl.rules import DEFAULT_RULES, Rules
from alertctl.scratch import new_scratch_path
from alertctl.sinks.parquet import overwrite_table
from alertctl.sources.feeds import read_decisions, read_messages, filter_by_activity

# 2^14 HyperLogLog registers: about 8 KB per day and a standard error of 0.8%.
_CLIENT_SKETCH_BITS = 14

# With 10,000 counters the estimation error is under 0.04% of the feed, so a 0.75% threshold keeps every
# account with 1% of the rows and none with less than 0.5%. At most 133 accounts can reach the threshold.
_ACCOUNT_COUNTERS = 10_000
_HEAVY_HITTER_MIN_SHARE = 0.0075
_HEAVY_HITTER_CANDIDATES = 200
_MERGE_GROUPS = 1000


def build_daily_client_sketches(decisions: DataFrame) -> DataFrame:
    """Aggregate alerts by transaction date into a row count and a mergeable HyperLogLog sketch of client ids."""
    alerts = filter_by_activity(
        decisions.filter(all_not_null("client_id", "transaction_ts")), SEND
    )
    return alerts.groupBy("transaction_date").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("client_id", _CLIENT_SKETCH_BITS).alias("clients"),
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct client counts from daily sketches."""
    date_window = Window.orderBy(unix_date("transaction_date"))
    merged_sketch = hll_union_agg("clients")
    return sketches.select(
        "transaction_date",
        "row_count",
        hll_sketch_estimate("clients").alias("clients_day"),
        hll_sketch_estimate(merged_sketch.over(date_window.rangeBetween(-6, 0))).alias(
            "clients_7d"
        ),
        hll_sketch_estimate(merged_sketch.over(date_window)).alias("clients_to_date"),
    )


def approx_clients_alerted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write daily client sketches and use them to estimate the number of distinct clients alerted."""
    sketches = build_daily_client_sketches(read_decisions(spark, data_dir, rules))
    return estimate_distinct_clients(
        overwrite_table(
            sketches, f"{output_dir or new_scratch_path(spark)}/client_sketches"
        )
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with about 1% or more of either alert feed's rows, in a single pass that shuffles only sketches."""
    feeds = {
        "decision": read_decisions(spark, data_dir),
        "inbox": read_messages(spark, data_dir),
    }
    # Aggregate in two stages so that one task per feed does not have to merge the sketches of every map task.
    feed_sketches = (
        union_with_tag("feed", feeds)
        .filter(isnotnull("account_id"))
        .groupBy(
            "feed", pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group")
        )
        .agg(
            expr(f"approx_top_k_accumulate(account_id, {_ACCOUNT_COUNTERS})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        .groupBy("feed")
        .agg(
            expr(f"approx_top_k_combine(sketch, {_ACCOUNT_COUNTERS})").alias("sketch"),
            F.sum("rows").alias("feed_rows"),
        )
        .withColumn(
            "top", expr(f"approx_top_k_estimate(sketch, {_HEAVY_HITTER_CANDIDATES})")
        )
    )
    candidates = feed_sketches.select(
        "feed", inline("top").alias("account_id", "est_rows"), "feed_rows"
    )
    return candidates.filter(
        col("est_rows") >= _HEAVY_HITTER_MIN_SHARE * col("feed_rows")
    )
