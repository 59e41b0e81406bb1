"""Reconcile row counts to show that the control's population is complete."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from alertctl.functions.values import holds
from alertctl.functions.verdicts import SEND
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.feeds.duplicates import match_key, processing_order
from alertctl.plans.feeds.extracts import in_transaction_window
from alertctl.sources.envelopes import is_low_balance, opened
from alertctl.sources.feeds import (
    DECISION_PAYLOAD_FIELDS,
    localize_transaction_dates,
    select_decision_columns,
)
from alertctl.sources.tables import read_envelopes

FUNNEL_OUTCOMES = (
    "unreadable_payload",
    "other_type",
    "no_transaction_time",
    "outside_extract",
    "duplicate",
    "not_an_alert",
    "outside_local_week",
    "tested",
)


def decision_funnel(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Count the run's decision envelopes excluded at each filtering step, and the alerts left to test.

    The counts sum to the row count of the run's partitions. The last one is the timeliness test's population.
    """
    (
        unreadable,
        other_type,
        no_timestamp,
        outside_extract,
        duplicate,
        not_an_alert,
        outside_week,
        tested,
    ) = FUNNEL_OUTCOMES
    envelopes = read_envelopes(spark, data_dir, "decision_feed", run.landing_days)
    unusable_reason = when(isnull("payload"), unreadable).when(
        ~holds(is_low_balance("alertType")), other_type
    )
    decisions = localize_transaction_dates(
        select_decision_columns(
            opened(envelopes, DECISION_PAYLOAD_FIELDS),
            unusable_reason.alias("unusable"),
        ),
        run.rules,
    )
    drop_reason = coalesce(
        "unusable",
        when(isnull("transaction_ts"), no_timestamp).when(
            ~in_transaction_window(run), outside_extract
        ),
    )

    # Group rows dropped before deduplication by reason, and all other rows by decision.
    groups = decisions.groupBy(
        drop_reason.alias("dropped"), when(drop_reason.isNull(), match_key("decision"))
    ).agg(
        count("*").alias("rows"),
        F.min(struct(*processing_order(), "activity", "transaction_date")).alias(
            "kept"
        ),
    )
    kept_outcome = (
        when(~col("kept.activity").eqNullSafe(SEND), not_an_alert)
        .when(
            ~col("kept.transaction_date").between(run.start, run.week_end), outside_week
        )
        .otherwise(tested)
    )
    first_row_outcome = coalesce("dropped", kept_outcome)
    other_rows_outcome = coalesce("dropped", lit(duplicate))

    def count_rows(outcome: str) -> Column:
        return count_if(first_row_outcome == outcome) + zeroifnull(
            F.sum(when(other_rows_outcome == outcome, col("rows") - 1))
        )

    steps = [
        struct(
            lit(step).alias("step"),
            lit(outcome).alias("fate"),
            count_rows(outcome).alias("row_count"),
        )
        for step, outcome in enumerate(FUNNEL_OUTCOMES, start=1)
    ]
    return groups.agg(array(*steps).alias("steps")).select(inline("steps"))
