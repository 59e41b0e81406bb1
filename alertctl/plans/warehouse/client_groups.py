"""Groups of clients connected through shared accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, when

from alertctl.functions.account_rules import is_agent
from alertctl.operators.components import connected_components
from alertctl.operators.skew import lookup_join
from alertctl.scratch import materialize
from alertctl.sources.tables import read_table


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into connected components by shared accounts, ignoring agent relationships.

    This allows failures to be followed up once per group. The group ID is its smallest client number.
    """
    held_account = when(~is_agent(), col("ar_id")).alias("ar_id")
    holdings = materialize(
        read_table(spark, data_dir, "relation_daily")
        .select("clnt_no", held_account)
        .distinct()
    )
    # An edge from each holder to the account's first holder connects them all without generating every pair.
    first_holders = (
        holdings.filter(isnotnull("ar_id"))
        .groupBy("ar_id")
        .agg(F.min("clnt_no").alias("first_holder"))
    )
    edges = materialize(
        lookup_join(holdings, first_holders, ["ar_id"], "left").drop("ar_id")
    )

    components = connected_components(
        edges, "clnt_no", "first_holder"
    ).withColumnRenamed("vertex", "clnt_no")
    clients = materialize(
        edges.groupBy("clnt_no")
        .agg(count_if(col("clnt_no") == col("first_holder")).alias("accounts"))
        .join(components, "clnt_no", "left")
        .withColumn("component", coalesce("component", "clnt_no"))
    )
    groups = clients.groupBy("component").agg(
        F.min("clnt_no").alias("group_id"),
        count("*").alias("group_clients"),
        F.sum("accounts").alias("group_accounts"),
    )
    return lookup_join(clients, groups, ["component"]).drop("component", "accounts")
