"""Closing balances, forward-filled over days that are missing from the warehouse.

Rows are deduplicated before any window function runs, so each account has at most one row per day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    coalesce,
    col,
    collect_set,
    count_if,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from alertctl.functions.account_rules import DEFAULT_THRESHOLD
from alertctl.functions.values import MONEY
from alertctl.operators.columns import union_by_name
from alertctl.period import DEFAULT_RUN, ControlRun, DateRange
from alertctl.sinks.carried import BalanceStateStore, Source
from alertctl.sinks.warehouse import LandedWarehouse
from alertctl.sources.snapshots import bucket_partition_columns
from alertctl.sources.tables import read_table


def account_date_window() -> WindowSpec:
    """Return a window partitioned by account and ordered by snapshot date."""
    return Window.partitionBy("ar_id").orderBy("snap_dt")


def _preceding_days_window() -> WindowSpec:
    return account_date_window().rowsBetween(Window.unboundedPreceding, -1)


def get_balance_source(spark: SparkSession, data_dir: str, run: ControlRun) -> Source:
    """Return a balance reader for the run's landed warehouse if configured, otherwise for the input directory."""
    if run.warehouse_dir:
        return lambda date_range: LandedWarehouse(spark, run.warehouse_dir).table(
            "balance_daily", date_range
        )
    return lambda date_range: read_table(spark, data_dir, "balance_daily", date_range)


def read_balances(
    spark: SparkSession, data_dir: str, run: ControlRun, num_buckets: int | None = None
) -> DataFrame:
    """Read the run's 14 days of balances, plus at least each account's latest and latest non-null earlier balance.

    Earlier balances come from the run's state store if configured, with partition columns added for ``num_buckets``.
    """
    source = get_balance_source(spark, data_dir, run)
    if not run.carried_dir:
        return source(DateRange(last=run.week_end))
    return BalanceStateStore(spark, run.carried_dir).rows(
        source, run.snapshot_days, bucket_partition_columns(num_buckets)
    )


def read_known_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read non-null balances, deduplicated to one row per account and day."""
    return (
        read_table(spark, data_dir, "balance_daily").filter(isnotnull("bal")).distinct()
    )


def carried_balances(
    balances: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forward-fill each account's latest balance row over every day from ``start_date`` to ``end_date``.

    Returns that row's ``observed_dt`` and ``bal``, plus ``previous_bal`` from the preceding row (for rows
    within the range). Regardless of how much history precedes the range, each map task shuffles only one
    row of it per account.
    """
    observation = struct(col("snap_dt").alias("observed_dt"), "bal")
    in_range = col("snap_dt") >= start_date
    history = array_append(
        collect_set(when(in_range, observation)), F.max(when(~in_range, observation))
    )
    previous_row, next_row = (get("known", col("place") + offset) for offset in (-1, 1))
    observations = (
        balances.filter(col("snap_dt") <= end_date)
        .groupBy("ar_id")
        .agg(sort_array(array_compact(history)).alias("known"))
        .select("*", posexplode("known").alias("place", "row"))
        .select(
            "ar_id",
            "row.*",
            previous_row.bal.alias("previous_bal"),
            greatest("row.observed_dt", lit(start_date)).alias("since"),
            coalesce(date_sub(next_row.observed_dt, 1), lit(end_date)).alias("until"),
        )
    )
    return observations.filter(col("since") <= col("until")).select(
        "ar_id",
        explode(sequence("since", "until")).alias("snap_dt"),
        "bal",
        "observed_dt",
        "previous_bal",
    )


def compute_balance_changes(
    balances: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return, per account and day, that day's ``bal`` and the latest earlier balance as ``bal_yesterday``."""
    is_observed = col("observed_dt") == col("snap_dt")
    return carried_balances(balances, start_date, end_date).select(
        "ar_id",
        "snap_dt",
        when(is_observed, col("bal")).alias("bal"),
        when(is_observed, col("previous_bal"))
        .otherwise(col("bal"))
        .alias("bal_yesterday"),
    )


def fill_missing_previous_balance(df: DataFrame) -> DataFrame:
    """Default a null ``bal_yesterday`` to 0, as for a newly opened account."""
    return df.withColumn("bal_yesterday", coalesce("bal_yesterday", lit(0).cast(MONEY)))


def prior_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing balance and the latest strictly earlier balance for each account and day."""
    accounts = read_table(spark, data_dir, "account_daily").select(
        "ar_id", "snap_dt", lit(True).alias("on_file")
    )
    balances = read_table(spark, data_dir, "balance_daily").withColumn(
        "has_balance", lit(True)
    )
    account_days = (
        union_by_name([accounts, balances])
        .groupBy("ar_id", "snap_dt")
        .agg(*[F.max(name).alias(name) for name in ("on_file", "has_balance", "bal")])
    )
    prior_struct = struct(
        col("snap_dt").alias("prior_dt"), col("bal").alias("bal_yesterday")
    )
    balance_row = when(col("has_balance"), prior_struct)
    return fill_missing_previous_balance(
        account_days.withColumn(
            "prior", last(balance_row, ignorenulls=True).over(_preceding_days_window())
        )
        .filter("on_file")
        .select("ar_id", "snap_dt", "bal", "prior.*")
    )


def balance_forward_fill(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Forward-fill each account's balance over the run's 14 days and add its staleness in days."""
    balances = read_balances(spark, data_dir, run).filter(isnotnull("bal"))
    filled = carried_balances(balances, run.first_snapshot, run.week_end).drop(
        "previous_bal"
    )
    return filled.withColumn("days_stale", datediff("snap_dt", "observed_dt"))


def low_balance_spells(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each period an account stayed below ``threshold``, with its lowest balance and recovery date."""
    is_low = col("bal") < threshold
    # Counting only preceding recoveries groups a low-balance period with the row that ends it.
    spell_id = count_if(~is_low).over(_preceding_days_window())
    return (
        read_known_balances(spark, data_dir)
        .withColumn("spell", spell_id)
        .groupBy("ar_id", "spell")
        .agg(
            F.min("snap_dt").alias("first_dt"),
            F.max(when(is_low, col("snap_dt"))).alias("last_dt"),
            count_if(is_low).alias("low_days"),
            F.min("bal").alias("lowest_bal"),
            F.max(when(~is_low, col("snap_dt"))).alias("recovered_dt"),
        )
        .filter(col("low_days") > 0)
        .drop("spell")
    )
