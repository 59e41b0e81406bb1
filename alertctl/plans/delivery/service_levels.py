"""Service level reports on delivery failures by centre, time and client, across all weeks."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    isnotnull,
    least,
    unix_date,
    weekday,
    when,
)

from alertctl.functions.dates import hour_start, local_hour, reporting_monday, utc_hour
from alertctl.functions.delivery_rules import DECISION_ONLY, LATE, MET_TIME, is_failure
from alertctl.operators.ranking import top_per_key
from alertctl.operators.runs import consecutive_runs
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.calendars.holidays import holiday_calendar, with_holiday_flag
from alertctl.plans.delivery.ledger import read_ledger
from alertctl.rules import DEFAULT_RULES, Rules
from alertctl.scratch import materialize

CONTEXT_COLUMNS = ("processing_centre", "account_status", "local_weekday", "local_hour")


def with_local_weekday_and_hour(alerts: DataFrame, rules: Rules) -> DataFrame:
    """Add the local weekday (1 is Monday) and hour of each alert's transaction."""
    return alerts.withColumns(
        {
            "local_weekday": weekday("transaction_date") + 1,
            "local_hour": local_hour("transaction_ts", col("processing_centre"), rules),
        }
    )


def failure_counts() -> list[Column]:
    """Return the ``decisions`` and ``failures`` count expressions for ledger rows."""
    return [count("*").alias("decisions"), count_if(is_failure()).alias("failures")]


def _failure_totals() -> list[Column]:
    return [F.sum("decisions").alias("decisions"), F.sum("failures").alias("failures")]


def _count_outcome(outcome: str) -> Column:
    return count_if(col("outcome") == outcome)


def _read_weekly_ledger(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    return read_ledger(spark, data_dir, rules).withColumn(
        "week_ending", reporting_monday("transaction_date")
    )


def service_level_trend(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Compute each centre's on-time rate per day and over a rolling seven calendar days, flagging holidays."""
    daily = (
        read_ledger(spark, data_dir, run.rules)
        .groupBy("processing_centre", "transaction_date")
        .agg(
            count("*").alias("decisions"),
            _count_outcome(MET_TIME).alias("in_time"),
            _count_outcome(LATE).alias("late"),
            _count_outcome(DECISION_ONLY).alias("missing"),
        )
    )
    window_7d = (
        Window.partitionBy("processing_centre")
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(-6, 0)
    )
    rates = {
        "in_time_rate": col("in_time") / col("decisions"),
        "rate_7d": F.sum("in_time").over(window_7d)
        / F.sum("decisions").over(window_7d),
    }
    return with_holiday_flag(
        daily.withColumns(rates), holiday_calendar(spark, data_dir, run)
    )


def service_level_subtotals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count failures and affected clients by week, centre and account status, with all subtotals."""
    dimensions = {
        "all_weeks": "week_ending",
        "all_centres": "processing_centre",
        "all_statuses": "account_status",
    }
    # Pre-aggregate by dimensions and affected client, because the cube expands each input row into eight.
    affected_client = when(is_failure(), col("clnt_no")).alias("affected")
    base_counts = (
        _read_weekly_ledger(spark, data_dir, rules)
        .groupBy(*dimensions.values(), affected_client)
        .agg(*failure_counts())
    )
    subtotals = base_counts.cube(*dimensions.values()).agg(
        *[(grouping(name) == 1).alias(flag) for flag, name in dimensions.items()],
        *_failure_totals(),
        count_distinct("affected").alias("affected_clients"),
    )
    return subtotals.select(
        *dimensions, *dimensions.values(), "decisions", "failures", "affected_clients"
    )


def outage_episodes(
    spark: SparkSession,
    data_dir: str,
    min_failures: int = 2,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find runs of consecutive hours in which most of a centre's alerts were late or undelivered."""
    hourly = (
        read_ledger(spark, data_dir, rules)
        .groupBy("processing_centre", utc_hour("transaction_ts").alias("hour"))
        .agg(*failure_counts(), F.max("delay_seconds").alias("max_delay"))
    )
    failures = col("failures")
    return consecutive_runs(
        hourly.filter((failures >= min_failures) & (2 * failures > col("decisions"))),
        ["processing_centre"],
        col("hour"),
        hour_start(F.min("hour")).alias("start_ts"),
        hour_start(F.max("hour") + 1).alias("end_ts"),
        count("*").alias("bad_hours"),
        *_failure_totals(),
        F.max("max_delay").alias("max_delay"),
    )


def most_affected_clients(
    spark: SparkSession, data_dir: str, top_n: int = 20, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each week's ``top_n`` clients with the most late or undelivered alerts, for remediation."""
    clients = (
        _read_weekly_ledger(spark, data_dir, rules)
        .filter(isnotnull("clnt_no"))
        .groupBy("week_ending", "clnt_no")
        .agg(
            *failure_counts(),
            _count_outcome(DECISION_ONLY).alias("missing"),
            count_distinct(when(is_failure(), col("ar_id"))).alias("accounts"),
        )
        .filter(col("failures") > 0)
    )
    sort_order = [desc("failures"), desc("missing"), "clnt_no"]
    ranked = top_per_key(clients, ["week_ending"], sort_order, top_n, "place")
    return ranked.select(
        "week_ending",
        "place",
        "clnt_no",
        "decisions",
        "failures",
        "missing",
        "accounts",
    )


def delivery_failure_drivers(
    spark: SparkSession,
    data_dir: str,
    min_failures: int = 3,
    min_percent: int = 1,
    min_lift: int = 2,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find combinations of up to three dimensions (centre, status, weekday, hour) with elevated failure rates."""
    alerts = with_local_weekday_and_hour(read_ledger(spark, data_dir, rules), rules)
    base_counts = materialize(alerts.groupBy(*CONTEXT_COLUMNS).agg(*failure_counts()))
    total_decisions, total_failures = (
        total or 0 for total in base_counts.agg(*_failure_totals()).first()
    )

    grouping_sets = [
        list(subset)
        for size in (1, 2, 3)
        for subset in combinations(CONTEXT_COLUMNS, size)
    ]
    keys_not_null = least(
        *[isnotnull(name) | (grouping(name) == 1) for name in CONTEXT_COLUMNS]
    )
    patterns = base_counts.groupingSets(grouping_sets, *CONTEXT_COLUMNS).agg(
        *_failure_totals(), keys_not_null.alias("stated")
    )

    # Compare rates by cross-multiplying. Use decimals because the products can overflow 64-bit integers.
    failures = col("failures").cast("decimal(19,0)")
    decisions = col("decisions").cast("decimal(19,0)")
    observed = failures * total_decisions
    expected = decisions * total_failures
    failure_drivers = patterns.filter(
        col("stated")
        & (failures >= min_failures)
        & (failures * 100 >= min_percent * total_failures)
        & (observed >= expected * min_lift)
    )
    return failure_drivers.drop("stated").withColumn(
        "lift", observed.cast("double") / expected.cast("double")
    )
