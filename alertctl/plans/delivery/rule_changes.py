"""Impact analysis for proposed business rule changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, when

from alertctl.functions.dates import local_date, seconds_between
from alertctl.functions.delivery_rules import (
    delay_label,
    delivery_outcome,
    build_delay_buckets,
)
from alertctl.functions.verdicts import SEND
from alertctl.operators.columns import prefix_columns
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.calendars.holidays import holiday_calendar, with_holiday_flag
from alertctl.plans.feeds.duplicates import MATCH_KEY, deduplicate_events
from alertctl.plans.feeds.extracts import extract_week_decisions, extract_week_inbox
from alertctl.rules import Rules

# A two-minute SLA, separate time zones for the Prairie and Atlantic centres, and BC holidays.
PROPOSED_RULES = Rules(
    service_level_seconds=120,
    centre_zones={"P": "America/Winnipeg", "A": "America/Halifax"},
    holiday_regions=("ON", "BC"),
)

_EVALUATION_COLUMNS = ("transaction_date", "outcome", "alert_time")


def _evaluate_with_rules(rules: Rules, run: ControlRun, prefix: str) -> list[Column]:
    """Derive an alert's date, outcome and delay label under ``rules``; all null if the date is outside the period."""
    day = local_date("transaction_ts", col("processing_centre"), rules)
    delay = col("delay_seconds")
    outcome = delivery_outcome(isnotnull("inbox_event_id"), delay, rules)
    values = (day, outcome, delay_label(delay, build_delay_buckets(rules)))
    in_period = day.between(run.start, run.week_end)
    return [
        when(in_period, value).alias(f"{prefix}_{name}")
        for name, value in zip(_EVALUATION_COLUMNS, values)
    ]


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    run: ControlRun = DEFAULT_RUN,
    proposed: Rules = PROPOSED_RULES,
) -> DataFrame:
    """Compare the dates, outcomes and delay buckets of the week's alerts under current and proposed rules.

    The rules don't affect which rows match, so the feeds are read and joined once and each alert is evaluated twice.
    """
    rule_sets = {"old": run.rules, "new": proposed}
    alerts = deduplicate_events(
        extract_week_decisions(spark, data_dir, run), "decision"
    ).filter(col("activity") == SEND)
    messages = prefix_columns(
        deduplicate_events(extract_week_inbox(spark, data_dir, run), "inbox"),
        "inbox_",
        keep=[MATCH_KEY],
    )
    transitions = (
        alerts.join(messages, MATCH_KEY, "left")
        .withColumn(
            "delay_seconds", seconds_between("transaction_ts", "inbox_source_ts")
        )
        .groupBy(
            *[
                column
                for prefix, rules in rule_sets.items()
                for column in _evaluate_with_rules(rules, run, prefix)
            ]
        )
        .agg(count("*").alias("alerts"))
        .filter(isnotnull("old_outcome") | isnotnull("new_outcome"))
    )
    for prefix, rules in rule_sets.items():
        calendar = holiday_calendar(
            spark, data_dir, ControlRun(run.run_date, rules=rules)
        )
        transitions = with_holiday_flag(
            transitions, calendar, f"{prefix}_transaction_date", f"{prefix}_is_holiday"
        )
    return transitions.select(
        *[
            f"{prefix}_{name}"
            for prefix in rule_sets
            for name in (*_EVALUATION_COLUMNS, "is_holiday")
        ],
        "alerts",
    )
