"""Reconcile alert settings with the warehouse's account holders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from alertctl.functions.account_rules import is_ineligible
from alertctl.functions.dates import utc_midnight
from alertctl.functions.identifiers import short_account
from alertctl.operators.columns import all_not_null, union_by_name
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.preferences.carried import read_period_saves
from alertctl.plans.preferences.history import SETTING_KEY, precedence
from alertctl.plans.warehouse.population import HOLDING_KEY, population, read_snapshots
from alertctl.sources.snapshots import SnapshotTables


def get_latest_holdings(snapshots: SnapshotTables, run: ControlRun) -> DataFrame:
    """Return the setting key and latest ``eligible`` flag for each holding in the run's 14-day window."""
    daily_holdings = population(
        snapshots._replace(balances=snapshots.balances.limit(0)), run
    )
    holdings = daily_holdings.groupBy(*HOLDING_KEY).agg(
        max_by(~is_ineligible(), "snap_dt").alias("eligible")
    )
    key_columns = col("clnt_no").cast("string"), short_account(col("ar_id"))
    return holdings.select(*key_columns, "eligible").toDF(*SETTING_KEY, "eligible")


def build_enrolments(holdings: DataFrame, saves: DataFrame) -> DataFrame:
    """Return the latest save and a ``status`` for each client and short account number with a holding or a save.

    Settings identify an account without its branch, so one setting can match several holdings. Both inputs are
    unioned and aggregated once, so partial aggregation reduces a client's saves before the shuffle.
    """
    save_struct = struct(
        "source_ts",
        precedence().alias("precedence"),
        "origin",
        "event_id",
        "opt_out_date",
    )
    settings = saves.filter(all_not_null(*SETTING_KEY, "source_ts")).select(
        *SETTING_KEY, save_struct.alias("setting")
    )
    status = (
        when(col("holdings") == 0, "orphan")
        .when(col("eligible_holdings") == 0, "ineligible")
        .when(isnull("setting"), "no_setting")
        .when(col("holdings") > 1, "ambiguous")
        .when(isnotnull("setting.opt_out_date"), "opted_out")
        .otherwise("enrolled")
    )
    counts = count("eligible").alias("holdings"), count_if("eligible").alias(
        "eligible_holdings"
    )
    preference_columns = {
        f"preference_{name}": col("setting")[name] for name in ("origin", "event_id")
    }
    aggregated = (
        union_by_name([holdings, settings])
        .groupBy(*SETTING_KEY)
        .agg(*counts, F.max("setting").alias("setting"))
    )
    return aggregated.withColumns({**preference_columns, "status": status}).drop(
        "setting"
    )


def enrolment_reconciliation(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Reconcile enrolments at week end, flagging eligible clients without a setting and orphaned or ambiguous settings."""
    saves = read_period_saves(spark, data_dir, run)
    saves = saves.filter(col("source_ts") <= utc_midnight(run.week_end + timedelta(1)))
    return build_enrolments(
        get_latest_holdings(read_snapshots(spark, data_dir, run), run), saves
    )
