"""The distribution of delivery delays across all weeks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, percentile_approx

from alertctl.functions.dates import reporting_monday
from alertctl.operators.clipping import sigma_clip
from alertctl.operators.percentiles import exact_percentiles
from alertctl.plans.delivery.ledger import read_ledger
from alertctl.rules import DEFAULT_RULES, Rules

PERCENTILES = (50, 90, 99)

# The relative rank error within each group is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def _read_delivered_alerts(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    return read_ledger(spark, data_dir, rules).filter(isnotnull("delay_seconds"))


def delay_percentiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact nearest-rank delay percentiles per week and processing centre."""
    keys = ["week_ending", "processing_centre"]
    delays = _read_delivered_alerts(spark, data_dir, rules).withColumn(
        "week_ending", reporting_monday("transaction_date")
    )
    return exact_percentiles(delays, keys, "delay_seconds", PERCENTILES).select(
        *keys,
        col("size").alias("delivered"),
        col("lowest").alias("min_delay"),
        *[f"p{percent}" for percent in PERCENTILES],
        col("highest").alias("max_delay"),
    )


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute approximate delay quantiles per day, plus a rollup row with a null date for the full history."""
    estimates = percentile_approx(
        "delay_seconds", [percent / 100 for percent in PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        _read_delivered_alerts(spark, data_dir, rules)
        .rollup("transaction_date")
        .agg(
            count("*").alias("delivered"),
            *[
                estimates[index].alias(f"p{percent}")
                for index, percent in enumerate(PERCENTILES)
            ],
        )
    )


def robust_delay_baseline(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each centre's baseline delay, removing outliers with iterative three-sigma clipping."""
    return sigma_clip(
        _read_delivered_alerts(spark, data_dir, rules),
        "processing_centre",
        "delay_seconds",
    ).withColumnsRenamed(
        {
            "size": "delivered",
            "mean": "mean_delay",
            "sd": "sd_delay",
            "lowest": "min_delay",
            "highest": "max_delay",
        }
    )
