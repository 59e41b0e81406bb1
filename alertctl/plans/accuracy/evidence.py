"""Audit evidence and reports built from the evaluated sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    trim,
)

from alertctl.functions.account_rules import ELIGIBILITY, MESSAGE_SLOTS
from alertctl.functions.values import yes_no
from alertctl.functions.verdicts import FAIL, SEND, SUPPRESS
from alertctl.operators.columns import union_with_tag
from alertctl.operators.frequencies import with_frequency_stats
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.accuracy.cases import read_evaluated_sample
from alertctl.plans.failure_layout import failure_columns
from alertctl.plans.warehouse.population import account_population
from alertctl.sinks.store import ControlStore, Dataset
from alertctl.sources.envelopes import LOW_BALANCE


def accuracy_failures(evaluated_cases: DataFrame, run: ControlRun) -> DataFrame:
    """Return the cases that failed the accuracy test, each with its first failure reason."""
    columns = failure_columns(
        run, col("ar_id"), col("account_status"), col("activity").alias("decision")
    )
    return evaluated_cases.filter(col("comments") == FAIL).select(
        *columns, "previous_balance", "fail_reason"
    )


def build_review_form(evaluated_cases: DataFrame) -> DataFrame:
    """Select the 23 columns an auditor needs to verify a verdict."""
    return evaluated_cases.select(
        "ar_id",
        "clnt_no",
        "reltn_typ",
        "dep_acct_sts",
        *MESSAGE_SLOTS,
        *ELIGIBILITY,
        "account_close_ind",
        "decision_id",
        "activity",
        lit(LOW_BALANCE).alias("alert_type"),
        "transaction_date",
        "threshold",
        "opt_out_date",
        "alert_amount",
        "previous_balance",
        "comments",
    )


def accuracy_fail_detail(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the week's failed sampled decisions, with the failure reason and a masked client ID."""
    failures = accuracy_failures(read_evaluated_sample(spark, data_dir, run), run)
    return ControlStore(spark, output_dir).replace(
        Dataset.ACCURACY_FAILURES, run.week_end, failures
    )


def accuracy_sample_archive(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the week's full evaluated sample and its review form as audit evidence, and return the review form."""
    store = ControlStore(spark, output_dir)
    with store.drafting(run.week_end) as draft:
        staged_sample = store.stage(
            draft, Dataset.ACCURACY_SAMPLE, read_evaluated_sample(spark, data_dir, run)
        )
        return store.stage(
            draft, Dataset.ACCURACY_REVIEW, build_review_form(staged_sample)
        )


def verdict_check(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Count sampled accounts by activity, status, pass flag and verdict to reveal inconsistent combinations."""
    return count_verdicts(read_evaluated_sample(spark, data_dir, run))


def count_verdicts(evaluated_cases: DataFrame) -> DataFrame:
    """Compute the ``verdict_check`` counts for the given evaluated cases."""
    return (
        evaluated_cases.filter(col("activity").isin(SEND, SUPPRESS))
        .groupBy("activity", "account_status", "pass_flag", "comments")
        .agg(count_distinct("ar_id").alias("ar_id_count"))
    )


def acceptance_flags(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Flag each evaluated case so that acceptance testers can select cases of every type."""
    return build_case_flags(read_evaluated_sample(spark, data_dir, run))


def build_case_flags(evaluated_cases: DataFrame) -> DataFrame:
    """Compute the ``acceptance_flags`` columns for the given evaluated cases."""
    activity, verdict = (
        coalesce(trim(name), lit("")) for name in ("activity", "comments")
    )
    return evaluated_cases.select(
        "event_id",
        concat_ws("-", activity, verdict).alias("case_type"),
        yes_no(col("alert_amount") <= col("threshold_amount")).alias(
            "bal_below_threshold"
        ),
        yes_no(isnull("previous_balance")).alias("new_account"),
    )


def status_frequencies(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Build account status frequency tables to check that the sample is representative of the population."""
    sample = read_evaluated_sample(spark, data_dir, run)
    population = account_population(spark, data_dir, run)
    return count_statuses(sample=sample, population=population)


def count_statuses(**scopes: DataFrame) -> DataFrame:
    """Compute the ``status_frequencies`` table for each named DataFrame."""
    status_columns = ["dep_acct_sts", "acct_status"]
    statuses = union_with_tag(
        "scope", {scope: df.select(*status_columns) for scope, df in scopes.items()}
    )
    counts = (
        statuses.groupBy(
            "scope",
            col("dep_acct_sts").cast("string").alias("dep_acct_sts"),
            "acct_status",
        )
        .count()
        .unpivot(["scope", "count"], status_columns, "variable", "level")
        .filter(isnotnull("level"))
        .groupBy("scope", "variable", "level")
        .agg(F.sum("count").alias("frequency"))
        .withColumn("code", col("level").try_cast("int"))
    )
    frequency_stats = with_frequency_stats(
        counts, ["scope", "variable"], ["code", "level"], col("frequency")
    )
    return frequency_stats.drop("code").withColumnRenamed("cum_count", "cum_frequency")
