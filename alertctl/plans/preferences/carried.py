"""Incremental state for effective settings, so that a run parses only the save events in its own date range."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, greatest

from alertctl.functions.dates import utc_midnight
from alertctl.functions.values import MONEY
from alertctl.operators.columns import all_not_null
from alertctl.operators.ranking import first_per_key
from alertctl.period import ControlRun, DateRange
from alertctl.plans.preferences.history import (
    SETTING_COLUMNS,
    SETTING_KEY,
    precedence,
    read_saves,
    get_saves_source,
)
from alertctl.sinks.carried import WeeklyStateStore
from alertctl.sources.manifest import PARSER_VERSION


class SettingsStateStore(WeeklyStateStore):
    """Weekly snapshots of each setting's save in effect at the midnight after week end, plus any future-dated saves.

    Saves are assigned to weeks by landing date, so a late-arriving save goes into a later week and never changes a
    stored snapshot. The state depends on the run's load date and the parser version, so each combination has its
    own directory under the run's ``settings_dir``.
    """

    schema = f"""
        client_id string, account string, origin string, event_id bigint, source_ts timestamp, threshold {MONEY},
        opt_out_date string, active string"""

    def __init__(self, spark: SparkSession, run: ControlRun):
        super().__init__(
            spark,
            f"{run.settings_dir}/load-{run.preference_load_date}-parser-{PARSER_VERSION}",
        )

    def lasting(self, rows: DataFrame, week_ending: date) -> DataFrame:
        effective_ts = greatest(
            "source_ts", utc_midnight(week_ending + timedelta(1))
        ).alias("takes_effect")
        valid_rows = rows.filter(all_not_null(*SETTING_KEY, "source_ts"))
        saves = valid_rows.select(
            *SETTING_KEY, *SETTING_COLUMNS, "process_ts", effective_ts
        )
        latest_first = [desc("source_ts"), precedence().desc()]
        return first_per_key(saves, [*SETTING_KEY, "takes_effect"], latest_first).drop(
            "takes_effect"
        )


def read_period_saves(spark: SparkSession, data_dir: str, run: ControlRun) -> DataFrame:
    """Read a superset of the saves in effect at any time from the period start onward. May contain duplicates."""
    if not run.settings_dir:
        return read_saves(spark, data_dir, run)
    return SettingsStateStore(spark, run).rows(
        get_saves_source(spark, data_dir, run), DateRange(run.start, run.landed_through)
    )
