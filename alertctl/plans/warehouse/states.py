"""Account status history and snapshot completeness checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    unix_date,
    when,
)

from alertctl.functions.account_rules import (
    CLOSED_CODE,
    DECEASED_CODE,
    deposit_status_label,
    has_message,
)
from alertctl.operators.columns import union_by_name
from alertctl.operators.runs import consecutive_runs
from alertctl.sources.snapshots import SnapshotTables
from alertctl.sources.tables import read_table

_STATE_COLUMNS = ("dep_acct_sts", "deceased", "closed_restraint")


def _read_daily_states(spark: SparkSession, data_dir: str) -> DataFrame:
    restraints = {
        "deceased": has_message(DECEASED_CODE),
        "closed_restraint": has_message(CLOSED_CODE),
    }
    deposits = read_table(spark, data_dir, "deposit_daily").withColumns(restraints)
    return deposits.select("ar_id", "snap_dt", *_STATE_COLUMNS).distinct()


def account_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts, and their deceased and closed restraints, by day and status label."""
    return (
        _read_daily_states(spark, data_dir)
        .groupBy("snap_dt", deposit_status_label().alias("account_status"))
        .agg(
            count("*").alias("accounts"),
            count_if("deceased").alias("deceased"),
            count_if("closed_restraint").alias("closed_restraint"),
        )
    )


def account_state_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse daily deposit snapshots into spans of consecutive days with unchanged state."""
    spans = consecutive_runs(
        _read_daily_states(spark, data_dir),
        ["ar_id", *_STATE_COLUMNS],
        unix_date("snap_dt"),
        F.min("snap_dt").alias("first_dt"),
        F.max("snap_dt").alias("last_dt"),
        count("*").cast("int").alias("day_count"),
    )
    return spans.select("ar_id", "first_dt", "last_dt", "day_count", *_STATE_COLUMNS)


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts missing from each of the four snapshot tables, by day."""
    snapshots = SnapshotTables.read(spark, data_dir)
    # A bitmask per account and day lets a single aggregation replace three outer joins.
    account_bit = 1
    relation_bit = 2
    deposit_bit = 4
    balance_bit = 8
    null_balance_bit = 16
    table_flags = [
        (snapshots.accounts, lit(account_bit)),
        (snapshots.relations, lit(relation_bit)),
        (snapshots.deposits, lit(deposit_bit)),
        (
            snapshots.balances,
            when(isnull("bal"), balance_bit | null_balance_bit).otherwise(balance_bit),
        ),
    ]
    flagged_df = union_by_name(
        table.select("ar_id", "snap_dt", flags.alias("seen"))
        for table, flags in table_flags
    )
    account_days = flagged_df.groupBy("ar_id", "snap_dt").agg(
        bit_or("seen").alias("seen")
    )

    def count_matching(name: str, present: int, absent: int = 0) -> Column:
        return count_if(col("seen").bitwiseAND(present | absent) == present).alias(name)

    return account_days.groupBy("snap_dt").agg(
        count_matching("accounts", account_bit),
        count_matching("no_relation", account_bit, absent=relation_bit),
        count_matching("no_deposit", account_bit, absent=deposit_bit),
        count_matching("no_balance", account_bit, absent=balance_bit),
        count_matching("null_balance", account_bit | null_balance_bit),
        count_matching("orphans", 0, absent=account_bit),
    )
