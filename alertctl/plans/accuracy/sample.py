"""Daily stratified sampling for the accuracy test."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, coalesce, col, desc

from alertctl.functions.account_rules import ELIGIBILITY
from alertctl.functions.dates import reporting_monday
from alertctl.functions.identifiers import short_account
from alertctl.operators.columns import prefix_columns
from alertctl.operators.ranking import first_per_key
from alertctl.operators.sampling import draw, sampling_hash, summarize_strata
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.calendars.holidays import holiday_calendar, with_holiday_flag
from alertctl.plans.feeds.extracts import extract_week_decisions, extract_week_inbox
from alertctl.plans.warehouse.population import (
    HOLDING_KEY,
    read_snapshots,
    build_sampled_population,
)
from alertctl.scratch import materialize

# Decision columns required by the accuracy test.
_DECISION_COLUMNS = (
    "event_id",
    "client_id",
    "account_id",
    "clnt_no",
    "ar_id",
    "transaction_date",
    "transaction_ts",
    "decision_id",
    "activity",
    "alert_amount",
    "threshold_amount",
    "previous_balance",
    "account_close_ind",
)


def get_latest_daily_decisions(
    decisions: DataFrame, run: ControlRun, *extra_columns: str
) -> DataFrame:
    """Return the sampling frame: the latest decision per client, account and local date in the period.

    The warehouse only stores closing balances, so only a day's final decision can be validated against it.
    The result contains the columns required by the accuracy test, plus any ``extra_columns``.
    """
    in_period = decisions.filter(
        col("transaction_date").between(run.start, run.week_end)
    ).select(*_DECISION_COLUMNS, *extra_columns)
    latest_first = [desc("transaction_ts"), asc_nulls_last("decision_id"), "event_id"]
    return first_per_key(
        in_period, ["client_id", "account_id", "transaction_date"], latest_first
    )


def draw_sample(sampling_frame: DataFrame, run: ControlRun) -> DataFrame:
    """Sample up to ``run.sample_per_day`` rows per date.

    The sample size is bounded by the number of dates, regardless of feed volume.
    """
    sort_key = sampling_hash(
        run.seed, coalesce("decision_id", col("event_id").cast("string"))
    )
    return draw(
        sampling_frame, "transaction_date", run.sample_per_day, sort_key, "event_id"
    ).drop("draw_no")


def summarize_daily_strata(sampling_frame: DataFrame, run: ControlRun) -> DataFrame:
    """Return one row per date with the stratum size, sample size and sampling weight."""
    return summarize_strata(sampling_frame, "transaction_date", run.sample_per_day)


def read_frame(spark: SparkSession, data_dir: str, run: ControlRun) -> DataFrame:
    """Build the sampling frame by applying ``get_latest_daily_decisions`` to the run's extract."""
    return get_latest_daily_decisions(extract_week_decisions(spark, data_dir, run), run)


def read_sampled_holdings(
    spark: SparkSession, data_dir: str, run: ControlRun
) -> DataFrame:
    """Materialize the client and account keys of each decision sampled by the run."""
    return materialize(
        draw_sample(read_frame(spark, data_dir, run), run).select(*HOLDING_KEY)
    )


def last_decision_per_day(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Return the latest decision per client, account and local date in the week, with a holiday flag."""
    decisions = read_frame(spark, data_dir, run).select(
        "event_id",
        "client_id",
        "account_id",
        "transaction_date",
        "transaction_ts",
        "decision_id",
        "activity",
        "alert_amount",
    )
    flagged = with_holiday_flag(decisions, holiday_calendar(spark, data_dir, run))
    return flagged.withColumn("snap_date", reporting_monday("transaction_date"))


def daily_sample(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Return a reproducible random sample of final decisions, with selection probabilities and weights.

    Up to ``run.sample_per_day`` decisions (ten by default) are sampled per day.
    """
    columns = ["event_id", "transaction_date", "decision_id", *HOLDING_KEY, "activity"]
    decisions = materialize(read_frame(spark, data_dir, run).select(*columns))
    weighted = draw_sample(decisions, run).join(
        broadcast(summarize_daily_strata(decisions, run)), "transaction_date"
    )
    return weighted.select(
        *columns, "stratum_size", "selection_prob", "sampling_weight"
    )


def sample_with_inbox(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Left join sampled decisions to all their inbox messages. A message's account overrides the decision's."""
    sampled_decisions = draw_sample(read_frame(spark, data_dir, run), run)
    sample = materialize(
        sampled_decisions.select("event_id", "decision_id", "ar_id", "account_id")
    )
    messages = prefix_columns(
        extract_week_inbox(spark, data_dir, run), "inbox_", keep=["decision_id"]
    )
    # A left join cannot broadcast its left side, so compute the matched and unmatched rows separately.
    matched = materialize(
        messages.join(broadcast(sample), "decision_id").select(
            "event_id",
            "decision_id",
            "ar_id",
            "inbox_event_id",
            col("inbox_source_ts").alias("inbox_ts"),
            *[
                col(f"inbox_{name}").alias(name)
                for name in ("alert_sent", "reason_code", "account_id")
            ],
        )
    )
    unmatched = sample.join(
        broadcast(matched.select("event_id").distinct()), "event_id", "left_anti"
    )
    combined = matched.unionByName(unmatched, allowMissingColumns=True)
    return combined.withColumn("account", short_account(col("account_id")))


def sampled_account_population(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Return the run's 14 days of warehouse snapshots, filtered to the sampled accounts and clients."""
    sample = read_sampled_holdings(spark, data_dir, run)
    return build_sampled_population(
        read_snapshots(spark, data_dir, run), sample, run
    ).select(
        *HOLDING_KEY,
        "snap_dt",
        "reltn_typ",
        "dep_acct_sts",
        "bal",
        "bal_yesterday",
        *ELIGIBILITY,
    )
