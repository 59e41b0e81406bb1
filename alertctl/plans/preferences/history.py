"""Change history and point-in-time lookups for client alert settings."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, struct

from alertctl.functions.account_rules import threshold_or_default
from alertctl.functions.identifiers import short_account
from alertctl.functions.values import holds, is_true
from alertctl.functions.verdicts import SEND
from alertctl.operators.asof import as_of_join
from alertctl.operators.columns import all_not_null, union_with_tag
from alertctl.operators.ranking import first_per_key, deduplicate_by_key
from alertctl.operators.runs import build_validity_periods
from alertctl.period import DEFAULT_RUN, ControlRun, DateRange
from alertctl.sinks.carried import Source
from alertctl.sources.feeds import read_decisions, read_feed, filter_by_activity

INITIAL, ONGOING = "initial", "ongoing"
SETTING_KEY = ("client_id", "account")
SETTING_COLUMNS = (
    "origin",
    "event_id",
    "source_ts",
    "threshold",
    "opt_out_date",
    "active",
)


def precedence() -> Column:
    """Return the tiebreaker for saves with equal timestamps: latest processed, then ongoing, then highest event id.

    The greatest value takes precedence.
    """
    return struct("process_ts", (col("origin") == ONGOING).alias("ongoing"), "event_id")


def read_initial_load(spark: SparkSession, data_dir: str, run: ControlRun) -> DataFrame:
    """Read the initial preference load, excluding trial loads. Duplicates are retained."""
    return read_feed(spark, data_dir, "preference_load", run.load_days)


def get_saves_source(spark: SparkSession, data_dir: str, run: ControlRun) -> Source:
    """Return a reader of initial and ongoing saves by landing date, tagged with ``origin``. Duplicates are retained."""

    def read_date_range(days: DateRange) -> DataFrame:
        initial_load = (
            {INITIAL: read_initial_load(spark, data_dir, run)}
            if days.holds(run.preference_load_date)
            else {}
        )
        return union_with_tag(
            "origin",
            initial_load
            | {ONGOING: read_feed(spark, data_dir, "preference_feed", days)},
        )

    return read_date_range


def read_saves(
    spark: SparkSession, data_dir: str, run: ControlRun, since: date | None = None
) -> DataFrame:
    """Read all save events visible to the run, or only those that landed on or after ``since``."""
    return get_saves_source(spark, data_dir, run)(DateRange(since, run.landed_through))


def deduplicate_saves(saves: DataFrame) -> DataFrame:
    """Deduplicate save events by event id and origin."""
    return deduplicate_by_key(saves, ["event_id", "origin"])


def with_preference(
    df: DataFrame,
    saves: DataFrame,
    account: Column,
    timestamp_col: str,
    join: Callable[..., DataFrame] = as_of_join,
) -> DataFrame:
    """Add the setting in effect for each row's ``client_id`` and ``account`` as of ``timestamp_col``.

    All setting columns come from the same save; only ``threshold`` falls back to the bank's default.
    """
    history = saves.select(*SETTING_KEY, *SETTING_COLUMNS, "process_ts")
    keyed_df = df.withColumn("account", short_account(account))
    return join(
        keyed_df,
        history,
        SETTING_KEY,
        timestamp_col,
        "source_ts",
        precedence(),
        "setting",
    ).select(
        *df.columns,
        col("setting.origin").alias("preference_origin"),
        col("setting.event_id").alias("preference_event_id"),
        col("setting.source_ts").alias("preference_ts"),
        threshold_or_default(col("setting.threshold")).alias("threshold"),
        "setting.opt_out_date",
        "setting.active",
    )


def _events_with_preference(
    decisions: DataFrame, saves: DataFrame, *extra_columns: str
) -> DataFrame:
    events = decisions.select(
        "event_id", "client_id", "account_id", "transaction_ts", *extra_columns
    ).distinct()
    return with_preference(events, saves, col("account_id"), "transaction_ts")


def preference_history(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Combine the initial load and the ongoing feed into one typed, deduplicated history with a common account key."""
    return deduplicate_saves(read_saves(spark, data_dir, run))


def preference_in_force(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Look up the client's setting as of the transaction time for each decision event."""
    events = _events_with_preference(
        read_decisions(spark, data_dir), preference_history(spark, data_dir, run)
    )
    return events.drop("client_id", "account_id", "transaction_ts")


def preference_breaches(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Count the alerts per day that were sent after an opt-out, for an inactive setting or with the wrong threshold."""
    alerts = filter_by_activity(
        read_decisions(spark, data_dir, run.rules).filter(isnotnull("transaction_ts")),
        SEND,
    )
    history = preference_history(spark, data_dir, run)
    has_preference = isnotnull("preference_event_id")
    breaches = {
        "opted_out": isnotnull("opt_out_date"),
        "inactive": ~is_true(col("active")),
        "wrong_threshold": holds(col("threshold_amount") != col("threshold")),
    }
    breaches["breaches"] = greatest(*breaches.values())
    return (
        _events_with_preference(alerts, history, "transaction_date", "threshold_amount")
        .groupBy("transaction_date")
        .agg(
            count("*").alias("alerts"),
            count_if(~has_preference).alias("no_preference"),
            *[
                count_if(has_preference & breach).alias(name)
                for name, breach in breaches.items()
            ],
        )
    )


def preference_intervals(
    spark: SparkSession, data_dir: str, run: ControlRun = DEFAULT_RUN
) -> DataFrame:
    """Collapse each setting's history into validity periods with the same threshold and opt-out status."""
    version_key = [*SETTING_KEY, "source_ts"]
    saves = read_saves(spark, data_dir, run).filter(all_not_null(*version_key))
    tracked_columns = {
        "threshold": threshold_or_default(col("threshold")),
        "opted_out": isnotnull("opt_out_date"),
    }
    change_log = first_per_key(saves, version_key, [precedence().desc()]).withColumns(
        tracked_columns
    )
    return build_validity_periods(
        change_log, SETTING_KEY, "source_ts", list(tracked_columns)
    ).withColumnRenamed("events", "saves")
