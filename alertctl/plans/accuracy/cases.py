"""Evaluate decisions against client preferences and warehouse snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    array_min,
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    when,
)

from alertctl.functions.account_rules import ELIGIBILITY, deposit_status_label
from alertctl.functions.accuracy_rules import decided_rightly, fail_reason, pass_flag
from alertctl.functions.values import yes_no
from alertctl.functions.verdicts import verdict_columns
from alertctl.operators.asof import as_of_lookup
from alertctl.operators.columns import all_not_null
from alertctl.operators.key_lists import KeyList
from alertctl.operators.ranking import first_per_key
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.accuracy.sample import draw_sample, read_frame
from alertctl.plans.preferences.carried import read_period_saves
from alertctl.plans.preferences.history import deduplicate_saves, with_preference
from alertctl.plans.warehouse.population import (
    HOLDING_KEY,
    population,
    read_snapshots,
    build_sampled_population,
)
from alertctl.scratch import materialize
from alertctl.sources.snapshots import SnapshotTables

VERDICT_COLUMNS = (
    "event_id",
    *HOLDING_KEY,
    "activity",
    "transaction_date",
    "pass_flag",
    "comment_code",
    "comments",
)


def _judged(decisions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each decision to its snapshot and add the verdict, dropping decisions with no matching holding.

    Uses the transaction date's snapshot, falling back to the holding's earliest, because an account opened on a
    weekend first appears in the warehouse on Monday. Each snapshot row includes its holding's snapshot dates
    (at most 14), so the join selects a single snapshot without a separate deduplication step.
    """
    snapshot_date = col("snap_dt")
    transaction_date = col("transaction_date")
    history = snapshots.withColumn(
        "days_on_file",
        collect_set(snapshot_date).over(Window.partitionBy(*HOLDING_KEY)),
    )
    is_same_day = snapshot_date == transaction_date
    is_fallback = (snapshot_date == array_min("days_on_file")) & ~array_contains(
        "days_on_file", transaction_date
    )
    cases = (
        decisions.join(history, HOLDING_KEY)
        .filter(is_same_day | is_fallback)
        .drop("days_on_file")
    )
    passed = col("passed")
    return (
        cases.withColumns(
            {
                "correct_date": yes_no(is_same_day),
                "account_status": deposit_status_label(),
            }
        )
        .withColumn("pass_flag", pass_flag())
        .withColumn("passed", decided_rightly())
        .withColumns(
            {**verdict_columns(passed), "fail_reason": when(~passed, fail_reason())}
        )
        .drop("passed")
    )


def sample_cases(sampling_frame: DataFrame, run: ControlRun) -> DataFrame:
    """Draw the sample and materialize the earliest sampled decision per client and account."""
    sample = draw_sample(sampling_frame, run).filter(all_not_null(*HOLDING_KEY))
    earliest_first = ["transaction_ts", asc_nulls_last("decision_id"), "event_id"]
    return materialize(first_per_key(sample, HOLDING_KEY, earliest_first))


def evaluate_cases(
    sample: DataFrame, saves: DataFrame, snapshots: SnapshotTables, run: ControlRun
) -> DataFrame:
    """Evaluate the ``sample`` returned by ``sample_cases``.

    The result contains the decision, preference, snapshot and verdict columns. Preferences and snapshots are
    filtered to the sampled keys at read time, so neither is shuffled.
    """
    if run.settings_dir:
        saves = KeyList(sample, "client_id").rows_of(saves, is_sorted=True)
    decisions = with_preference(
        sample, saves, col("account_id"), "transaction_ts", join=as_of_lookup
    )
    return _judged(
        broadcast(decisions), build_sampled_population(snapshots, sample, run)
    )


def evaluate_sample(
    sampling_frame: DataFrame,
    saves: DataFrame,
    snapshots: SnapshotTables,
    run: ControlRun,
) -> DataFrame:
    """Sample cases from the sampling frame and evaluate them."""
    return evaluate_cases(sample_cases(sampling_frame, run), saves, snapshots, run)


def evaluate_all(
    sampling_frame: DataFrame,
    saves: DataFrame,
    snapshots: SnapshotTables,
    run: ControlRun,
) -> DataFrame:
    """Evaluate every decision in the sampling frame using the same rules as ``evaluate_sample``."""
    valid_decisions = sampling_frame.filter(all_not_null(*HOLDING_KEY))
    decisions = with_preference(
        valid_decisions, deduplicate_saves(saves), col("account_id"), "transaction_ts"
    )
    return _judged(decisions, population(snapshots, run))


def read_evaluated_sample(
    spark: SparkSession, data_dir: str, run: ControlRun
) -> DataFrame:
    """Read the run's inputs and apply ``evaluate_sample``."""
    saves = read_period_saves(spark, data_dir, run)
    snapshots = read_snapshots(spark, data_dir, run)
    return evaluate_sample(read_frame(spark, data_dir, run), saves, snapshots, run)


def accuracy_cases(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Return each sampled client and account with the preference and warehouse snapshot used to evaluate it."""
    return read_evaluated_sample(spark, data_dir, run).select(
        *HOLDING_KEY,
        "event_id",
        "decision_id",
        "activity",
        "transaction_date",
        "snap_dt",
        "correct_date",
        "bal",
        "bal_yesterday",
        *ELIGIBILITY,
        "threshold",
        "opt_out_date",
    )


def accuracy_verdicts(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Report whether each sampled alert was correctly sent or suppressed."""
    return read_evaluated_sample(spark, data_dir, run).select(*VERDICT_COLUMNS)
