"""Versioned output store for the weekly control.

Each week has its own version log, where a single commit publishes all of the week's tables atomically. Each version
(an "edition") is immutable and has its own directories, ``<table>/week_ending=<day>/version=<n>``. A failed rerun
therefore leaves published data intact, and a reader pinned to a version never sees a mix of two runs.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from enum import StrEnum, auto
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from alertctl import paths
from alertctl.concurrency import run_concurrently
from alertctl.period import ControlRun
from alertctl.scratch import new_scratch_path
from alertctl.sinks.parquet import (
    overwrite_table,
    list_week_partitions,
    week_partition_path,
)
from alertctl.sinks.versioned import WriteLease, Commit, VersionedTable, VersionLog

_log = logging.getLogger(__name__)


class Dataset(StrEnum):
    """The tables a run writes for every week, each in a directory of the same name."""

    CONTROL_HISTORY = auto()
    TIMELINESS_FAILURES = auto()
    COMPLETENESS_FAILURES = auto()
    ACCURACY_FAILURES = auto()
    INBOX_ONLY = auto()
    DELAY_BUCKETS = auto()
    ACCURACY_SAMPLE = auto()
    ACCURACY_REVIEW = auto()


class Evidence(StrEnum):
    """The review pack: optional audit tables that a run can write for reviewers."""

    REVIEW_SAMPLES = auto()
    VERDICT_CHECK = auto()
    ACCEPTANCE_FLAGS = auto()
    STATUS_FREQUENCIES = auto()
    DELAY_BUCKETS_BY_DAY = auto()
    SENT_STATUS_REPORT = auto()
    DUPLICATE_ID_FREQUENCIES = auto()


class WeekVersion(NamedTuple):
    """A week's output as of one commit. ``tables`` maps each table to its directory version.

    ``run`` is the run that wrote all the tables, or None if they were written individually.
    """

    store: "ControlStore"
    week_ending: date
    version: int
    tables: dict[str, int]
    run: ControlRun | None

    def folder(self, table: str) -> str:
        """Return a table's data directory for this version."""
        if table not in self.tables:
            raise FileNotFoundError(
                f"The week ending {self.week_ending} has no table {table}."
            )
        return f"{week_partition_path(self.store.path(table), self.week_ending)}/version={self.tables[table]}"

    def read(self, table: str) -> DataFrame:
        """Read a table with a ``week_ending`` column, without listing the files of other weeks or versions."""
        return self.store.read_editions(table, [self])


class PendingVersion(NamedTuple):
    """The ``edition`` that is being written, and the ``former`` one, which readers still see."""

    edition: WeekVersion
    former: WeekVersion | None


class ControlStore:
    """Stores the weekly datasets, the current control table, its backup and the latest delay report."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output_dir = output_dir or new_scratch_path(spark)
        self.current = VersionedTable(spark, f"{self.output_dir}/current")
        self.backup = VersionedTable(spark, f"{self.output_dir}/backup")

    def path(self, table: str) -> str:
        """Return a table's root directory."""
        return f"{self.output_dir}/{table}"

    def weeks(self) -> list[date]:
        """List the weeks for which a write has been started, oldest first."""
        return list_week_partitions(self.spark, self.path("editions"))

    def editions(self, week_ending: date) -> Iterator[WeekVersion]:
        """Iterate over all published versions of a week, newest first."""
        return (
            self._edition(week_ending, commit)
            for commit in self._versions(week_ending).commits()
        )

    def edition(self, week_ending: date) -> WeekVersion:
        """Return a week's latest published version. Read related tables from the same version for consistency."""
        for week_version in self.editions(week_ending):
            return week_version
        raise FileNotFoundError(
            f"{self.output_dir} holds no week ending {week_ending}."
        )

    def week(self, table: str, week_ending: date) -> DataFrame:
        """Read one published week of a table, with a ``week_ending`` column."""
        return self.edition(week_ending).read(table)

    def history(self, table: str) -> DataFrame:
        """Read all published weeks of a table, with a ``week_ending`` column."""
        latest_versions = (next(self.editions(week), None) for week in self.weeks())
        return self.read_editions(
            table,
            [
                version
                for version in latest_versions
                if version and table in version.tables
            ],
        )

    def read_editions(self, table: str, week_versions: list[WeekVersion]) -> DataFrame:
        """Read a table across all of ``week_versions``, with a ``week_ending`` column."""
        if not week_versions:
            raise FileNotFoundError(f"{self.output_dir} holds no week of {table}.")
        version_dirs = [
            paths.literal(version.folder(table)) for version in week_versions
        ]
        df = self.spark.read.option("basePath", self.path(table)).parquet(*version_dirs)
        return df.withColumn("week_ending", col("week_ending").cast("date")).drop(
            "version"
        )

    @contextmanager
    def drafting(
        self, week_ending: date, run: ControlRun | None = None
    ) -> Iterator[PendingVersion]:
        """Acquire a week's write lease and publish all staged tables if the block exits without an error.

        Passing ``run`` replaces the whole week. Otherwise, unstaged tables are left unchanged; such a partial update
        is rejected for a week published by a run, since its tables would become inconsistent.
        """
        with self._versions(week_ending).claim() as lease:
            previous = lease.previous and self._edition(week_ending, lease.previous)
            if previous and previous.run and not run:
                raise FileExistsError(
                    f"The week ending {week_ending} was published whole. Restate it instead."
                )
            tables = dict(previous.tables) if previous and not run else {}
            yield PendingVersion(
                WeekVersion(self, week_ending, lease.version, tables, run), previous
            )
            lease.facts.update(tables=tables, run=run and run.as_record())
        _log.info(
            "Published version %d of the week ending %s", lease.version, week_ending
        )

    def stage(self, pending: PendingVersion, table: str, rows: DataFrame) -> DataFrame:
        """Write one table to a pending version and read it back."""
        week_version = pending.edition
        _log.info("Writing %s for the week ending %s", table, week_version.week_ending)
        version_dir = week_version._replace(
            tables={table: week_version.version}
        ).folder(table)
        output_df = rows.drop("week_ending")
        output_df.write.parquet(version_dir)
        week_version.tables[table] = week_version.version
        staged_df = self.spark.read.schema(output_df.schema).parquet(
            paths.literal(version_dir)
        )
        return staged_df.withColumn(
            "week_ending", lit(week_version.week_ending)
        ).select(*rows.columns)

    def stage_all(
        self, pending: PendingVersion, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Stage several tables with bounded concurrency."""
        writes = [
            partial(self.stage, pending, table, rows) for table, rows in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def replace(self, table: str, week_ending: date, rows: DataFrame) -> DataFrame:
        """Replace one week of a single table and read it back."""
        with self.drafting(week_ending) as pending:
            return self.stage(pending, table, rows)

    def replace_delay_report(self, delay_buckets: DataFrame) -> DataFrame:
        """Overwrite the latest delay report, regardless of which week it covered, and read it back."""
        return overwrite_table(
            delay_buckets.coalesce(1).sortWithinPartitions("alert_time"),
            self.path("delay_report"),
        )

    def promote(self, control_table: DataFrame) -> None:
        """Back up the current table, if any, and then replace it. Neither table is lost on failure."""
        with self.current.claim() as lease:
            self.promote_claimed(lease, control_table)

    def promote_claimed(
        self,
        lease: WriteLease,
        control_table: DataFrame,
        week_ending: date | None = None,
    ) -> None:
        """Promote a control table when the caller already holds the write lease on ``current``."""
        if lease.previous:
            self.backup.write(self.current.read(lease.previous))
        self.current.fill(lease, control_table, week_ending=week_ending)

    def is_current(self, week_ending: date) -> bool:
        """Return whether the current table belongs to the given week."""
        latest = self.current.latest()
        return latest is not None and latest.facts.get("week_ending") == str(
            week_ending
        )

    def _versions(self, week_ending: date) -> VersionLog:
        return VersionLog(
            self.spark, week_partition_path(self.path("editions"), week_ending)
        )

    def _edition(self, week_ending: date, commit: Commit) -> WeekVersion:
        run = commit.facts["run"] and ControlRun.from_record(commit.facts["run"])
        return WeekVersion(
            self, week_ending, commit.version, commit.facts["tables"], run
        )
