"""Maintain the warehouse, balance and settings stores that let a weekly run skip old days and unsampled accounts."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    max_by,
    size,
    when,
    xxhash64,
)

from alertctl.operators.columns import union_by_name, union_with_tag
from alertctl.period import ALL_DAYS, DEFAULT_RUN, ControlRun, DateRange
from alertctl.plans.accuracy.cases import accuracy_verdicts
from alertctl.plans.accuracy.sample import read_sampled_holdings
from alertctl.plans.preferences.carried import SettingsStateStore
from alertctl.plans.preferences.history import get_saves_source
from alertctl.plans.warehouse.balances import get_balance_source
from alertctl.plans.warehouse.population import account_population
from alertctl.scratch import new_scratch_path
from alertctl.sinks.carried import BalanceStateStore
from alertctl.sinks.warehouse import LandedWarehouse
from alertctl.sources.snapshots import SnapshotTables
from alertctl.sources.tables import SNAPSHOT_TABLES

_STORE_FOLDERS = {
    "warehouse_dir": "warehouse",
    "carried_dir": "carried_balances",
    "settings_dir": "carried_settings",
}


def with_store_dirs(run: ControlRun, output_dir: str) -> ControlRun:
    """Return a copy of ``run`` with any unset store directories defaulted to subdirectories of ``output_dir``."""
    store_dirs = {
        field: getattr(run, field) or f"{output_dir}/{name}"
        for field, name in _STORE_FOLDERS.items()
    }
    return replace(run, **store_dirs)


def prepare_warehouse(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun,
    date_range: DateRange = ALL_DAYS,
    buckets: int | None = None,
) -> None:
    """Update the run's landed warehouse and roll its balances forward to the day before the run's first snapshot.

    If the source was corrected, ``date_range.first`` is the earliest day that changed.
    """
    LandedWarehouse(spark, run.warehouse_dir).land(data_dir, date_range, buckets)
    balance_source = get_balance_source(spark, data_dir, run)
    BalanceStateStore(spark, run.carried_dir).roll_forward(
        balance_source, run.first_snapshot - timedelta(1), date_range.first
    )


def prepare_stores(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun,
    date_range: DateRange = ALL_DAYS,
    buckets: int | None = None,
) -> None:
    """Run ``prepare_warehouse``, then roll the settings state forward to the end of the previous week."""
    prepare_warehouse(spark, data_dir, run, date_range, buckets)
    saves_source = get_saves_source(spark, data_dir, run)
    SettingsStateStore(spark, run).roll_forward(
        saves_source, run.weeks_earlier(1).week_end, date_range.first
    )


def summarize_sample_coverage(
    warehouse: LandedWarehouse, sample_df: DataFrame, run: ControlRun
) -> DataFrame:
    """Return the sampled client count, day count per table and opening balance for each account in a stored sample."""
    balances_df = warehouse.table("balance_daily", DateRange(last=run.week_end))
    snapshots = warehouse.snapshots(run.snapshot_days)._replace(balances=balances_df)
    account_snapshots_df = union_with_tag(
        "table", snapshots.of_accounts(sample_df, sample_df).tables()
    )
    snapshot_date = col("snap_dt")
    is_before_period = col("snap_dt") < run.first_snapshot
    dates_by_table = {
        name: collect_set(
            when((col("table") == name) & ~is_before_period, snapshot_date)
        )
        for name in SNAPSHOT_TABLES
    }
    return (
        union_by_name(
            [
                sample_df.select("ar_id").dropna(),
                account_snapshots_df.select(
                    "ar_id", "table", "snap_dt", "clnt_no", "bal"
                ),
            ]
        )
        .groupBy(lit(run.week_end).alias("week_ending"), "ar_id")
        .agg(
            size(collect_set("clnt_no")).cast("bigint").alias("clients"),
            *[
                size(dates).alias(name.replace("daily", "days"))
                for name, dates in dates_by_table.items()
            ],
            F.max(when(is_before_period, snapshot_date)).alias("opening_dt"),
            max_by("bal", when(is_before_period, snapshot_date)).alias("opening_bal"),
        )
    )


def reconcile_with_source(
    warehouse: LandedWarehouse, data_dir: str, date_range: DateRange
) -> DataFrame:
    """Return source and landed row counts per table and day, with ``same`` indicating whether the contents match.

    Rows are compared by checksum (the sum of their hashes), so only a few values per day are shuffled.
    """
    snapshots_by_sign = {
        1: SnapshotTables.read(warehouse.spark, data_dir, date_range),
        -1: warehouse.snapshots(date_range).without_buckets(),
    }

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(28,0)")
        return df.select("snap_dt", lit(sign).alias("sign"), row_hash.alias("digest"))

    hashes_df = union_by_name(
        union_with_tag(
            "source_table",
            {name: hash_rows(df, sign) for name, df in snapshots.tables().items()},
        )
        for sign, snapshots in snapshots_by_sign.items()
    )
    return hashes_df.groupBy("source_table", "snap_dt").agg(
        count_if(col("sign") > 0).alias("source_rows"),
        count_if(col("sign") < 0).alias("landed_rows"),
        ((F.sum("sign") == 0) & (F.sum(col("sign") * col("digest")) == 0)).alias(
            "same"
        ),
    )


def find_first_changed_day(warehouse: LandedWarehouse, data_dir: str) -> date | None:
    """Return the earliest landed day that no longer matches the source, if any. Requires a scan of both copies."""
    if last_complete_day := warehouse.complete_through():
        reconciliation_df = reconcile_with_source(
            warehouse, data_dir, DateRange(last=last_complete_day)
        )
        return reconciliation_df.filter(~col("same")).agg(F.min("snap_dt")).first()[0]
    return None


def warehouse_account_lookup(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
    num_weeks: int = 2,
) -> DataFrame:
    """Load the warehouse and summarize its coverage of the accounts sampled in the last ``num_weeks`` weekly runs."""
    warehouse = LandedWarehouse(
        spark, with_store_dirs(run, output_dir or new_scratch_path(spark)).warehouse_dir
    )
    warehouse.land(data_dir)
    runs = [run.weeks_earlier(weeks_back) for weeks_back in range(num_weeks)]
    return union_by_name(
        summarize_sample_coverage(
            warehouse, read_sampled_holdings(spark, data_dir, weekly_run), weekly_run
        )
        for weekly_run in runs
    )


def landed_warehouse_audit(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the landed warehouse and reconcile it with the source per table and day."""
    warehouse = LandedWarehouse(
        spark, with_store_dirs(run, output_dir or new_scratch_path(spark)).warehouse_dir
    )
    warehouse.land(data_dir)
    return reconcile_with_source(warehouse, data_dir, DateRange(last=run.week_end))


def landed_account_population(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the warehouse, roll balances forward and build the run's client-account state with bucketed joins."""
    run = with_store_dirs(run, output_dir or new_scratch_path(spark))
    prepare_warehouse(spark, data_dir, run)
    return account_population(spark, data_dir, run)


def landed_accuracy_verdicts(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Update all three stores and compute the week's accuracy verdicts, reading only the rows the sample needs."""
    run = with_store_dirs(run, output_dir or new_scratch_path(spark))
    prepare_stores(spark, data_dir, run)
    return accuracy_verdicts(spark, data_dir, run)


def balance_carry_forward(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
    num_weeks: int = 4,
) -> DataFrame:
    """Roll each account's latest balance forward through the last ``num_weeks`` weeks and return all stored weeks."""
    state_store = BalanceStateStore(
        spark, with_store_dirs(run, output_dir or new_scratch_path(spark)).carried_dir
    )
    balance_source = get_balance_source(spark, data_dir, run)
    state_store.roll_forward(
        balance_source, run.week_end, since=run.weeks_earlier(num_weeks - 1).week_end
    )
    return state_store.history()


def preference_carry_forward(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
    num_weeks: int = 4,
) -> DataFrame:
    """Roll the effective settings forward through the last ``num_weeks`` weeks and return all stored weeks."""
    state_store = SettingsStateStore(
        spark, with_store_dirs(run, output_dir or new_scratch_path(spark))
    )
    state_store.roll_forward(
        get_saves_source(spark, data_dir, run),
        run.week_end,
        since=run.weeks_earlier(num_weeks - 1).week_end,
    )
    return state_store.history()
