"""Daily state of every client and account over a run's 14-day snapshot window."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, datediff

from alertctl.functions.account_rules import eligibility_columns
from alertctl.operators.ranking import first_per_key, deduplicate_by_key
from alertctl.operators.skew import find_hot_values, lookup_join
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.warehouse.balances import (
    compute_balance_changes,
    read_balances,
    fill_missing_previous_balance,
)
from alertctl.sinks.warehouse import LandedWarehouse
from alertctl.sources.snapshots import SnapshotTables
from alertctl.sources.tables import in_date_range

ACCOUNT_DAY_KEY = ["ar_id", "snap_dt"]
HOLDING_KEY = ["clnt_no", "ar_id"]
_ROLE_COLUMNS = ("reltn_typ", "prmry_clnt_ind", "clnt_typ")

# Joins two DataFrames on account and day; the third argument is the join type.
_DayJoin = Callable[[DataFrame, DataFrame, str], DataFrame]


def read_snapshots(
    spark: SparkSession, data_dir: str, run: ControlRun
) -> SnapshotTables:
    """Read the run's 14 days of snapshots, plus at least each account's latest earlier balance.

    Uses the run's landed warehouse and balance state store where configured.
    """
    if run.warehouse_dir:
        snapshots = LandedWarehouse(spark, run.warehouse_dir).snapshots(
            run.snapshot_days
        )
    else:
        snapshots = SnapshotTables.read(spark, data_dir, run.snapshot_days)
    return snapshots._replace(
        balances=read_balances(spark, data_dir, run, snapshots.buckets)
    )


def filter_snapshot_window(snapshot: DataFrame, run: ControlRun) -> DataFrame:
    """Filter a snapshot table to the run's 14 days."""
    return snapshot.filter(in_date_range("snap_dt", run.snapshot_days))


def _shuffle_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    return left.join(right, ACCOUNT_DAY_KEY, how)


def _broadcast_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    return left.join(broadcast(right), ACCOUNT_DAY_KEY, how)


def _bucketed_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Match dates with a non-equi condition, as Spark skips the shuffle only if the join key is the bucket key."""
    renamed_right = right.withColumnsRenamed({"ar_id": "_account", "snap_dt": "_day"})
    join_conditions = [
        col("ar_id") == col("_account"),
        datediff("snap_dt", "_day") == 0,
    ]
    return left.join(renamed_right, join_conditions, how).drop("_account", "_day")


def _build_account_states(
    snapshots: SnapshotTables, run: ControlRun, join: _DayJoin
) -> DataFrame:
    """Build one row per account and snapshot day, left-joined to its deposit state and balances."""
    accounts = deduplicate_by_key(
        filter_snapshot_window(snapshots.accounts, run), ACCOUNT_DAY_KEY
    )
    deposits = filter_snapshot_window(snapshots.deposits, run).dropDuplicates(
        ACCOUNT_DAY_KEY
    )
    balances = compute_balance_changes(
        snapshots.balances, run.first_snapshot, run.week_end
    )
    return fill_missing_previous_balance(
        join(join(accounts, deposits, "left"), balances, "left")
    )


def _select_primary_role(joined_df: DataFrame) -> DataFrame:
    """Keep the lowest role code per client, account and day (owner before agent) and add eligibility statuses.

    The join already co-locates the rows of each account and day, so this needs no extra shuffle.
    """
    primary_df = first_per_key(
        joined_df,
        [*ACCOUNT_DAY_KEY, "clnt_no"],
        [asc_nulls_last(name) for name in _ROLE_COLUMNS],
    )
    return primary_df.withColumns(eligibility_columns())


def _build_broadcast_population(
    snapshots: SnapshotTables, run: ControlRun
) -> DataFrame:
    """Build ``population`` for a bounded number of accounts with any number of clients.

    Account states have at most 14 rows per account, so they are broadcast. The result is partitioned by
    ``HOLDING_KEY``, which both role selection and downstream per-holding windows reuse.
    """
    relations = filter_snapshot_window(snapshots.relations, run).repartition(
        *HOLDING_KEY
    )
    return _select_primary_role(
        _broadcast_join(
            relations, _build_account_states(snapshots, run, _broadcast_join), "inner"
        )
    )


def _build_bucketed_population(snapshots: SnapshotTables, run: ControlRun) -> DataFrame:
    """Build ``population`` with bucketed joins, repartitioning hot keys (a task's share of relations) separately."""
    hot_keys = find_hot_values(
        filter_snapshot_window(snapshots.relations, run).select("ar_id"), col("ar_id")
    )
    non_skewed = snapshots.without_buckets().each(
        lambda table: table.filter(~col("ar_id").isin(hot_keys))
    )
    if run.carried_dir:
        non_skewed = non_skewed._replace(
            balances=non_skewed.balances.repartition(snapshots.buckets, "ar_id")
        )
    relations = filter_snapshot_window(non_skewed.relations, run).select(
        *ACCOUNT_DAY_KEY, "clnt_no", *_ROLE_COLUMNS
    )
    df = _select_primary_role(
        _bucketed_join(
            relations, _build_account_states(non_skewed, run, _bucketed_join), "inner"
        )
    )
    if not hot_keys:
        return df
    hot_accounts = df.sparkSession.createDataFrame(pa.table({"ar_id": hot_keys}))
    return df.unionByName(
        _build_broadcast_population(snapshots.of_accounts(hot_accounts), run)
    )


def population(snapshots: SnapshotTables, run: ControlRun) -> DataFrame:
    """Build one row per client, account and day, with all warehouse columns and the four eligibility statuses."""
    if snapshots.buckets:
        return _build_bucketed_population(snapshots, run)
    relations = filter_snapshot_window(snapshots.relations, run)
    return _select_primary_role(
        lookup_join(
            relations,
            _build_account_states(snapshots, run, _shuffle_join),
            ACCOUNT_DAY_KEY,
        )
    )


def build_sampled_population(
    snapshots: SnapshotTables, sample: DataFrame, run: ControlRun
) -> DataFrame:
    """Build the ``population`` rows whose account and client each appear somewhere in the materialized ``sample``.

    A sample has a fixed number of rows per day, regardless of feed size.
    """
    return _build_broadcast_population(snapshots.of_accounts(sample, sample), run)


def account_population(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Return the run's 14 days of client-account state, with the prior balance and four eligibility statuses."""
    df = population(read_snapshots(spark, data_dir, run), run)
    return df.select("clnt_no", *df.drop("clnt_no").columns)
