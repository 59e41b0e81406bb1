"""Cluster accounts by how often their balances are low."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from alertctl.operators.clustering import refine_clusters
from alertctl.plans.warehouse.balances import read_known_balances
from alertctl.scratch import materialize

BALANCE_THRESHOLDS = {
    "under_0": 0,
    "under_100": 100,
    "under_500": 500,
    "under_1000": 1000,
}

# Heuristic cluster initialization: five equal-width bins on the share of days under 500.
_INITIAL_BIN_EDGES = (0.2, 0.4, 0.6, 0.8)


def balance_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's share of days below four balance thresholds, and cluster accounts into five segments."""
    shares = [
        (count_if(col("bal") < threshold) / count("*")).alias(name)
        for name, threshold in BALANCE_THRESHOLDS.items()
    ]
    accounts = materialize(
        read_known_balances(spark, data_dir).groupBy("ar_id").agg(*shares)
    )
    initial_cluster = sum(
        (col("under_500") >= edge).cast("int") for edge in _INITIAL_BIN_EDGES
    )
    segment = refine_clusters(
        accounts,
        list(BALANCE_THRESHOLDS),
        initial_cluster,
        clusters=len(_INITIAL_BIN_EDGES) + 1,
    )
    return accounts.withColumn("segment", segment)
