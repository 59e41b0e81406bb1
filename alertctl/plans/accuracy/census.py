"""Full-population accuracy checks, covering all decisions and missed alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_min,
    array_remove,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    sqrt,
    timestamp_seconds,
    transform,
    trim,
    unix_date,
    when,
)

from alertctl.functions.account_rules import is_ineligible
from alertctl.functions.accuracy_rules import fell_below_threshold
from alertctl.functions.dates import DAY
from alertctl.functions.values import holds
from alertctl.functions.verdicts import FAIL, SEND, SUPPRESS
from alertctl.operators.skew import lookup_join
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.accuracy.cases import evaluate_all
from alertctl.plans.accuracy.sample import (
    summarize_daily_strata,
    draw_sample,
    get_latest_daily_decisions,
    read_frame,
)
from alertctl.plans.feeds.extracts import extract_week_decisions
from alertctl.plans.preferences.carried import read_period_saves
from alertctl.plans.preferences.history import deduplicate_saves, with_preference
from alertctl.plans.warehouse.population import (
    ACCOUNT_DAY_KEY,
    HOLDING_KEY,
    account_population,
    filter_snapshot_window,
    read_snapshots,
)
from alertctl.scratch import materialize
from alertctl.sources.feeds import read_decisions


def _evaluate_census(
    spark: SparkSession, data_dir: str, decisions: DataFrame, run: ControlRun
) -> DataFrame:
    return evaluate_all(
        decisions,
        read_period_saves(spark, data_dir, run),
        read_snapshots(spark, data_dir, run),
        run,
    )


def accuracy_census(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Run the accuracy test on every final decision of the week."""
    return _evaluate_census(
        spark, data_dir, read_frame(spark, data_dir, run), run
    ).select(
        "event_id",
        *HOLDING_KEY,
        "activity",
        "transaction_date",
        "snap_dt",
        "correct_date",
        "pass_flag",
        "comments",
        "fail_reason",
    )


def suppression_reason_audit(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Count total and incorrect suppressions for each reason code reported by the engine.

    A suppression counts under each of its codes, or under null if it has none. ``sole_failures`` counts the
    failures that have no other reason code.
    """
    decisions = get_latest_daily_decisions(
        extract_week_decisions(spark, data_dir, run), run, "reason_codes"
    )
    reason_codes = transform(
        split(coalesce("reason_codes", lit("")), ","), lambda code: trim(code)
    )
    failed = col("comments") == FAIL
    return (
        _evaluate_census(
            spark, data_dir, decisions.filter(col("activity") == SUPPRESS), run
        )
        .withColumn("codes", array_distinct(array_remove(reason_codes, "")))
        .withColumn("reason_code", explode_outer("codes"))
        .groupBy("reason_code")
        .agg(
            count("*").alias("suppressions"),
            count_if(failed).alias("failures"),
            count_if(failed & (size("codes") <= 1)).alias("sole_failures"),
            count_distinct(when(failed, col("clnt_no"))).alias("affected_clients"),
        )
    )


def accuracy_rate_estimate(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Return daily failure counts estimated from the sample, with the standard error and the actual count."""
    sampling_frame = materialize(read_frame(spark, data_dir, run))
    sampled_ids = draw_sample(sampling_frame, run).select(
        "event_id", lit(True).alias("drawn")
    )
    failures = (
        _evaluate_census(spark, data_dir, sampling_frame, run)
        .filter(col("comments") == FAIL)
        .join(broadcast(sampled_ids), "event_id", "left")
        .groupBy("transaction_date")
        .agg(
            count("drawn").alias("sample_failures"), count("*").alias("actual_failures")
        )
    )
    daily_stats = summarize_daily_strata(sampling_frame, run).join(
        failures, "transaction_date", "left"
    )
    stratum_size = col("stratum_size")
    sample_size = col("sample_size")
    failure_rate = col("sample_failures") / sample_size
    variance = (
        (1 - col("selection_prob"))
        * failure_rate
        * (1 - failure_rate)
        / (sample_size - 1)
    )
    return daily_stats.fillna(0, ["sample_failures", "actual_failures"]).select(
        "transaction_date",
        stratum_size,
        sample_size,
        "sample_failures",
        (stratum_size * col("sample_failures") / sample_size).alias(
            "estimated_failures"
        ),
        when(sample_size == stratum_size, 0.0)
        .when(sample_size > 1, stratum_size * sqrt(variance))
        .alias("standard_error"),
        "actual_failures",
    )


def decisions_without_snapshot(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Return the week's final decisions with no same-day snapshot, classified as new account, gap or unknown key."""
    snapshots = read_snapshots(spark, data_dir, run)
    relations = filter_snapshot_window(snapshots.relations, run).select(
        "clnt_no", *ACCOUNT_DAY_KEY
    )
    accounts = (
        filter_snapshot_window(snapshots.accounts, run)
        .select(*ACCOUNT_DAY_KEY)
        .distinct()
    )
    snapshot_dates = (
        lookup_join(relations, accounts, ACCOUNT_DAY_KEY, "left_semi")
        .groupBy(*HOLDING_KEY)
        .agg(collect_set("snap_dt").alias("days"))
    )
    decisions = materialize(
        read_frame(spark, data_dir, run).select(
            "event_id", *HOLDING_KEY, "transaction_date"
        )
    )
    transaction_date = col("transaction_date")
    first_snapshot = array_min("days")
    kind = (
        when(first_snapshot.isNull(), "unknown")
        .when(first_snapshot > transaction_date, "new")
        .otherwise("gap")
    )
    return (
        lookup_join(decisions, snapshot_dates, HOLDING_KEY, "left")
        .filter(~holds(array_contains("days", transaction_date)))
        .select(
            *decisions.columns,
            first_snapshot.alias("fallback_snap_dt"),
            array_min(F.filter("days", lambda day: day > transaction_date)).alias(
                "next_snap_dt"
            ),
            kind.alias("kind"),
        )
    )


def missed_alerts(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Find eligible, subscribed clients whose closing balance fell below their threshold with no send decision."""
    # A threshold can only be crossed when the balance decreases, so look up preferences for those days only.
    balance_drops = (
        account_population(spark, data_dir, run)
        .filter(
            (col("snap_dt") >= run.start)
            & ~is_ineligible()
            & (col("bal") < col("bal_yesterday"))
        )
        .select(
            *HOLDING_KEY,
            "snap_dt",
            "bal_yesterday",
            "bal",
            col("clnt_no").cast("string").alias("client_id"),
            timestamp_seconds(unix_date("snap_dt").cast("bigint") * DAY).alias(
                "day_start"
            ),
        )
    )
    saves = deduplicate_saves(read_period_saves(spark, data_dir, run))
    expected_alerts = with_preference(
        balance_drops, saves, col("ar_id"), "day_start"
    ).filter(
        isnotnull("preference_event_id")
        & isnull("opt_out_date")
        & fell_below_threshold()
    )
    activity = col("activity")
    daily_decisions = (
        read_decisions(spark, data_dir, run.rules)
        .filter(col("transaction_date").between(run.start, run.week_end))
        .groupBy(*HOLDING_KEY, col("transaction_date").alias("snap_dt"))
        .agg(
            bool_or(activity == SEND).alias("alerted"),
            count_distinct(when(activity == SUPPRESS, col("event_id"))).alias(
                "suppressions"
            ),
        )
    )
    return (
        expected_alerts.join(daily_decisions, [*HOLDING_KEY, "snap_dt"], "left")
        .filter(~holds(col("alerted")))
        .select(
            *HOLDING_KEY, "snap_dt", "threshold", "bal_yesterday", "bal", "suppressions"
        )
        .fillna(0, ["suppressions"])
    )
