"""Weekly state snapshots that let runs avoid scanning the full history.

A balance or setting stays in effect until its next update, which can be years later, so looking it up in the source
requires a full scan. A weekly snapshot keeps only the rows still needed at the end of the week and replaces all history
up to that date. Each snapshot is built incrementally from the previous one and seven days of source data.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, max_by, struct, when

from alertctl import paths
from alertctl.operators.columns import union_by_name
from alertctl.period import DateRange, utc_today, get_week_ending
from alertctl.sinks.parquet import list_week_partitions, week_partition_path
from alertctl.sinks.versioned import VersionedTable
from alertctl.sources.tables import read_partition_dirs

# Reads a table's rows for a date range without scanning other dates.
Source = Callable[[DateRange], DataFrame]


class WeeklyStateStore(ABC):
    """A state store at ``path`` with one snapshot table per week. ``schema`` defines the columns of ``history``."""

    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def lasting(self, df: DataFrame, week_ending: date) -> DataFrame:
        """Reduce source rows up to ``week_ending`` to the state to persist. The first column is the lookup key."""

    def restored(self, state_df: DataFrame) -> DataFrame:
        """Convert a weekly snapshot back to source rows."""
        return state_df

    def week(self, week_ending: date) -> VersionedTable:
        """Return the snapshot table for a week."""
        return VersionedTable(self.spark, week_partition_path(self.path, week_ending))

    def last_week_through(self, as_of: date) -> date | None:
        """Return the latest committed week ending on or before ``as_of``."""
        candidates = (
            week
            for week in reversed(list_week_partitions(self.spark, self.path))
            if week <= as_of
        )
        return next((week for week in candidates if self.week(week).exists()), None)

    def rows(
        self,
        source: Source,
        date_range: DateRange,
        extra_columns: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Read the source rows in ``date_range``, plus at least the earlier rows still needed for it.

        Combines the latest snapshot before ``date_range`` with only the source rows after it, or reads the full
        history if there is no such snapshot. ``extra_columns`` derives the source columns that the snapshot lacks.
        """
        week = self.last_week_through(
            min(date_range.first - timedelta(1), date_range.last or date.max)
        )
        if week is None:
            return source(DateRange(last=date_range.last))
        restored_df = self.restored(self.week(week).read()).withColumns(
            extra_columns or {}
        )
        return union_by_name(
            [source(DateRange(week + timedelta(1), date_range.last)), restored_df]
        )

    def roll(self, source: Source, week_ending: date) -> None:
        """Atomically write or replace the snapshot for a week that has ended.

        Later weeks are not updated, so use ``roll_forward`` after a source correction.
        """
        if week_ending != get_week_ending(week_ending) or week_ending >= utc_today():
            raise ValueError(
                f"A week must end on a Monday that is over, which {week_ending} is not."
            )
        state_df = self.lasting(
            self.rows(source, DateRange(week_ending, week_ending)), week_ending
        )
        # Sorting by key lets selective lookups skip unrelated files and pages.
        self.week(week_ending).write(state_df.sort(state_df.columns[0]))

    def roll_forward(
        self, source: Source, end_week: date, since: date | None = None
    ) -> list[date]:
        """Snapshot every week after the latest stored one through ``end_week``, and return those weeks.

        ``since`` is the earliest date whose source data changed, or the start date for an empty store. All stored
        weeks from the one containing it onward are rebuilt, including any after ``end_week``.
        """
        latest_week = self.last_week_through(date.max)
        start_week = latest_week + timedelta(weeks=1) if latest_week else end_week
        if since:
            oldest = (
                list_week_partitions(self.spark, self.path)[0] if latest_week else since
            )
            start_week, end_week = min(
                start_week, get_week_ending(max(since, oldest))
            ), max(end_week, latest_week or end_week)
        weeks = [
            start_week + timedelta(offset)
            for offset in range(0, (end_week - start_week).days + 1, 7)
        ]
        for week in weeks:
            self.roll(source, week)
        return weeks

    def history(self) -> DataFrame:
        """Read all weekly snapshots, with a ``week_ending`` column."""
        tables = map(self.week, list_week_partitions(self.spark, self.path))
        version_dirs = [
            table.folder(commit.version)
            for table in tables
            if (commit := table.latest())
        ]
        df = read_partition_dirs(
            self.spark.read.schema(f"{self.schema}, week_ending date, version int"),
            self.path,
            version_dirs,
        )
        return df.select("week_ending", *df.drop("week_ending", "version").columns)


class BalanceStateStore(WeeklyStateStore):
    """Stores each account's latest balance, even if null, as ``last_dt`` and ``last_bal``.

    The latest non-null balance is also stored, as ``known_dt`` and ``known_bal``.
    """

    schema = "ar_id string, last_dt date, last_bal decimal(18,2)"

    def lasting(self, df: DataFrame, week_ending: date) -> DataFrame:
        known_balance_date = when(isnotnull("bal"), col("snap_dt"))
        return df.groupBy("ar_id").agg(
            F.max("snap_dt").alias("last_dt"),
            max_by("bal", "snap_dt").alias("last_bal"),
            F.max(known_balance_date).alias("known_dt"),
            max_by("bal", known_balance_date).alias("known_bal"),
        )

    def restored(self, state_df: DataFrame) -> DataFrame:
        def build_row(prefix: str) -> Column:
            return struct(
                col(f"{prefix}_dt").alias("snap_dt"), col(f"{prefix}_bal").alias("bal")
            )

        known_and_last = when(
            col("known_dt") < col("last_dt"),
            array(build_row("known"), build_row("last")),
        )
        return state_df.select(
            "ar_id", inline(known_and_last.otherwise(array(build_row("last"))))
        )
