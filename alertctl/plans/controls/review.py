"""Random samples for manual review and their accompanying validation tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from alertctl.functions.delivery_rules import (
    DECISION_ONLY,
    INBOX_ONLY,
    LATE,
    MET_TIME,
    UTC_ISSUE,
)
from alertctl.operators.columns import union_by_name
from alertctl.operators.sampling import draw, sampling_hash, summarize_strata
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.accuracy.evidence import (
    build_case_flags,
    count_statuses,
    count_verdicts,
)
from alertctl.plans.controls.findings import Findings
from alertctl.plans.controls.tables import summarize_sent_statuses
from alertctl.plans.delivery.delays import daily_delay_buckets
from alertctl.plans.feeds.duplicates import count_id_frequencies
from alertctl.sinks.store import WeekVersion, Evidence

ROWS_PER_SET = 25
ACCURACY_SET = "accuracy"

# The delivery outcomes that make up each review set.
DELIVERY_SETS = {
    "timeliness_fails": (LATE, DECISION_ONLY),
    "completeness_fails": (DECISION_ONLY,),
    "timeliness_all": (MET_TIME, LATE, DECISION_ONLY),
    "completeness_all": (MET_TIME, LATE, DECISION_ONLY),
    **{outcome: (outcome,) for outcome in (UTC_ISSUE, LATE, DECISION_ONLY, INBOX_ONLY)},
}


def build_review_sets(findings: Findings) -> DataFrame:
    """Return one row per review set and member, where a member is a decision or an unmatched inbox message."""
    memberships = [
        when(col("outcome").isin(*outcomes), name)
        for name, outcomes in DELIVERY_SETS.items()
    ]
    delivery = findings.reconciled.select(
        explode(array(*memberships)).alias("review_set"),
        coalesce("event_id", "inbox_event_id").alias("event_id"),
        coalesce("decision_id", "inbox_decision_id").alias("decision_id"),
    )
    accuracy = findings.judged.select(
        lit(ACCURACY_SET).alias("review_set"), "event_id", "decision_id"
    )
    return union_by_name([delivery.filter(isnotnull("review_set")), accuracy])


def sample_review_sets(
    findings: Findings, rows_per_set: int = ROWS_PER_SET
) -> DataFrame:
    """Sample up to ``rows_per_set`` members from each review set and add the set's total size."""
    members = build_review_sets(findings)
    sort_key = sampling_hash(
        findings.run.seed, "review_set", col("event_id").cast("string")
    )
    sample = draw(members, "review_set", rows_per_set, sort_key, "event_id")
    joined = sample.join(
        broadcast(summarize_strata(members, "review_set", rows_per_set)), "review_set"
    )
    return joined.select(
        "review_set",
        "draw_no",
        col("stratum_size").alias("set_size"),
        "event_id",
        "decision_id",
    )


def review_samples(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    rows_per_set: int = ROWS_PER_SET,
) -> DataFrame:
    """Sample up to ``rows_per_set`` rows (25 by default) independently from each of the week's nine review sets.

    The run's seed makes the sample deterministic.
    """
    return sample_review_sets(Findings.compute(spark, data_dir, run), rows_per_set)


def review_pack(findings: Findings) -> dict[Evidence, DataFrame]:
    """Build the review samples and validation tables from the same rows as the run's control table."""
    run, decisions, messages, reconciled, evaluated_cases = findings
    return {
        Evidence.REVIEW_SAMPLES: sample_review_sets(findings),
        Evidence.VERDICT_CHECK: count_verdicts(evaluated_cases),
        Evidence.ACCEPTANCE_FLAGS: build_case_flags(evaluated_cases),
        Evidence.STATUS_FREQUENCIES: count_statuses(sample=evaluated_cases),
        Evidence.DELAY_BUCKETS_BY_DAY: daily_delay_buckets(reconciled, run),
        Evidence.SENT_STATUS_REPORT: summarize_sent_statuses(messages, run),
        Evidence.DUPLICATE_ID_FREQUENCIES: count_id_frequencies(
            decision=decisions, inbox=messages
        ),
    }


def summarize_review_pack(version: WeekVersion) -> DataFrame:
    """Return a row count and a reconciliation control total for each sample and validation table stored for a week."""

    def build_summary(name: str, row_count: Column, total: Column) -> Column:
        control_total = zeroifnull(total).alias("control_total")
        return struct(
            lit(name).alias("dataset"), row_count.alias("row_count"), control_total
        )

    def build_sample_summary(name: str) -> Column:
        is_member = col("review_set") == name
        return build_summary(
            f"review_{name}",
            count_if(is_member),
            F.max(when(is_member, col("set_size"))),
        )

    totals = {
        Evidence.VERDICT_CHECK: F.sum("ar_id_count"),
        Evidence.ACCEPTANCE_FLAGS: count_if(col("bal_below_threshold") == "Y"),
        Evidence.STATUS_FREQUENCIES: F.sum("frequency"),
        Evidence.DELAY_BUCKETS_BY_DAY: F.sum("decision_count"),
        Evidence.SENT_STATUS_REPORT: F.sum("volume"),
        Evidence.DUPLICATE_ID_FREQUENCIES: F.sum("id_count"),
    }
    agg_exprs = {
        table: [build_summary(table.value, count("*"), total)]
        for table, total in totals.items()
    }
    agg_exprs[Evidence.REVIEW_SAMPLES] = [
        build_sample_summary(name) for name in (*DELIVERY_SETS, ACCURACY_SET)
    ]
    summaries = union_by_name(
        version.read(table).agg(array(exprs).alias("lines"))
        for table, exprs in agg_exprs.items()
    )
    return summaries.select(
        lit(version.week_ending).alias("week_ending"), inline("lines")
    )
