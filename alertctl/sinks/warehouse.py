"""A copy of the four snapshot tables, optimized for the control's two access patterns: full joins and lookups.

The tables are identically bucketed and sorted by account, so full-table joins need no shuffle. A run's 14 days span
two weeks, and a sample of 70 accounts falls in at most 70 buckets, so a lookup opens only those files regardless of
the total number of accounts. Spark reads bucketing metadata only from its catalog, so each table is registered there
once as an external table. Tables are partitioned by reporting week and a few bucket ranges, so the catalog does not
grow with the number of buckets.

Each landing (an incremental load) writes its weeks under its own version and never modifies existing files:

    deposit_daily/landing=7/week_ending=2024-11-04/account_bucket=12/

Its commit maps each week of all four tables to a landing version. Readers apply that as an extra partition filter.
"""

from datetime import date, timedelta
from functools import partial
from hashlib import sha256
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from alertctl import paths
from alertctl.concurrency import run_concurrently
from alertctl.functions.dates import reporting_monday
from alertctl.operators.skew import get_shuffle_partitions
from alertctl.period import ALL_DAYS, DateRange, utc_today, get_week_ending
from alertctl.sinks.parquet import (
    list_partition_values,
    list_week_partitions,
    week_partition_path,
)
from alertctl.sinks.versioned import Commit, VersionLog
from alertctl.sources.snapshots import (
    BUCKET_COLUMN,
    SnapshotTables,
    account_bucket,
    bucket_partition_columns,
)
from alertctl.sources.tables import SCHEMAS, SNAPSHOT_TABLES, read_table, in_date_range

# The bucket count defaults to the session's shuffle partition count, clamped to these bounds. With fewer buckets, a
# sample would touch them all; with more, years of weekly partitions would have too many files to list.
_FEWEST_BUCKETS, _MOST_BUCKETS = 64, 4096

# Some rows arrive in the source this long after their snapshot date.
_LATE_ARRIVAL_WINDOW = timedelta(days=4)


class Landing(NamedTuple):
    """The warehouse state after a landing: loaded up to ``through``, with no late rows expected up to ``settled``.

    ``holders`` maps each table and week-ending date to the version of the landing that wrote its rows.
    """

    number: int
    buckets: int
    through: date
    settled: date
    holders: dict[str, dict[date, int]]

    @classmethod
    def of(cls, commit: Commit) -> Self:
        """Build a landing from a commit's metadata."""
        metadata = commit.facts
        parse_date = date.fromisoformat
        week_versions = {
            table: {parse_date(week): version for week, version in weeks}
            for table, weeks in metadata["holders"].items()
        }
        return cls(
            commit.version,
            metadata["buckets"],
            parse_date(metadata["through"]),
            parse_date(metadata["settled"]),
            week_versions,
        )

    def resumed_at(self, days: DateRange) -> date | None:
        """Return the Tuesday from which the next landing of ``days`` must read, or None for a full load."""
        if not all(self.holders.values()):
            return None
        reload_from = min(
            self.settled + timedelta(1),
            *map(max, self.holders.values()),
            *filter(None, days),
        )
        return get_week_ending(reload_from) - timedelta(6)

    def partitions(self, table: str, weeks: DateRange) -> Column:
        """Return a partition filter selecting the ``weeks`` of ``table`` as of this landing."""
        active_partitions = [
            f"{week} {version}"
            for week, version in self.holders[table].items()
            if weeks.holds(week)
        ]
        return in_date_range("week_ending", weeks) & concat_ws(
            " ", "week_ending", "landing"
        ).isin(active_partitions)


class LandedWarehouse:
    """The landed snapshot tables at ``path``. Supports a single writer and any number of concurrent readers.

    Reads see the latest landing, or the earlier version given by ``as_of``.
    """

    def __init__(self, spark: SparkSession, path: str, as_of: int | None = None):
        self.spark = spark
        self.path = paths.qualify_path(spark, path).rstrip("/")
        self._log = VersionLog(spark, self.path)
        self._as_of = as_of

    def landings(self) -> list[Landing]:
        """Return all committed landings, newest first."""
        return list(map(Landing.of, self._log.commits()))

    def complete_through(self) -> date | None:
        """Return the date up to which the source has been loaded, or None if there is no landing."""
        landing = self._state()
        return landing and landing.through

    def land(
        self, data_dir: str, days: DateRange = ALL_DAYS, buckets: int | None = None
    ) -> None:
        """Load the source rows, including duplicates, up to ``days.last`` if it is set.

        The first landing is a full load and fixes the number of ``buckets``. Later ones are incremental: they start
        at the first week still open to late data last time, or at the week of an earlier ``days.first`` to backfill
        corrections. Those weeks are replaced atomically across all four tables.
        """
        with self._log.claim() as lease:
            previous = lease.previous and Landing.of(lease.previous)
            yesterday = utc_today() - timedelta(1)
            buckets = previous.buckets if previous else buckets
            buckets = buckets or min(
                max(get_shuffle_partitions(self.spark), _FEWEST_BUCKETS), _MOST_BUCKETS
            )
            load_range = DateRange(previous and previous.resumed_at(days), days.last)
            land_table = partial(
                self._land_table, data_dir, load_range, buckets, previous, lease.version
            )
            week_versions = run_concurrently(
                self.spark, [partial(land_table, table) for table in SNAPSHOT_TABLES]
            )
            loaded_through = min(days.last or yesterday, yesterday)
            lease.facts.update(
                buckets=buckets,
                through=loaded_through,
                settled=min(loaded_through, yesterday - _LATE_ARRIVAL_WINDOW),
            )
            lease.facts.update(holders=dict(zip(SNAPSHOT_TABLES, week_versions)))

    def table(self, table: str, days: DateRange = ALL_DAYS) -> DataFrame:
        """Read ``days`` of one table, including ``BUCKET_COLUMN``. Only the matching week partitions are listed."""
        return self._days_of(table, days, self._state_holding(days))

    def snapshots(self, days: DateRange = ALL_DAYS) -> SnapshotTables:
        """Read all four tables as of the same landing, isolated from later landings."""
        landing = self._state_holding(days)
        return SnapshotTables(
            *[self._days_of(table, days, landing) for table in SNAPSHOT_TABLES],
            landing.buckets,
        )

    def fetch(
        self,
        accounts_df: DataFrame,
        clients_df: DataFrame | None = None,
        days: DateRange = ALL_DAYS,
    ) -> SnapshotTables:
        """Look up the full rows for the given accounts and days; see ``SnapshotTables.of_accounts``."""
        return self.snapshots(days).of_accounts(accounts_df, clients_df)

    def superseded(self, keep: int = 1) -> list[str]:
        """List the week directories not referenced by the last ``keep`` landings, which a retention job may delete.

        Includes directories from failed landings, but never from one that may still be in progress.
        """
        if keep < 1:
            raise ValueError("The latest landing must be kept.")
        retained_landings = self.landings()[:keep]
        return [
            week_partition_path(self._folder(table, version), week)
            for table in SNAPSHOT_TABLES
            for version in sorted(
                map(
                    int,
                    list_partition_values(
                        self.spark, f"{self.path}/{table}", "landing"
                    ),
                )
            )
            if retained_landings and version < retained_landings[0].number
            for week in list_week_partitions(self.spark, self._folder(table, version))
            if all(
                landing.holders[table].get(week) != version
                for landing in retained_landings
            )
        ]

    def _state(self) -> Landing | None:
        matching_commits = (
            commit
            for commit in self._log.commits()
            if self._as_of in (None, commit.version)
        )
        return next(map(Landing.of, matching_commits), None)

    def _state_holding(self, days: DateRange) -> Landing:
        landing = self._state()
        if landing is None and self._as_of is not None:
            raise FileNotFoundError(
                f"{self.path} has no finished landing {self._as_of}."
            )
        loaded_through = landing and landing.through
        if loaded_through is None or (days.last or loaded_through) > loaded_through:
            raise FileNotFoundError(
                f"{self.path} is complete through {loaded_through}, which is not enough. Land it first."
            )
        return landing

    def _days_of(self, table: str, days: DateRange, landing: Landing) -> DataFrame:
        days = days._replace(last=days.last or landing.through)
        weeks = DateRange(
            days.first and get_week_ending(days.first), get_week_ending(days.last)
        )
        # Spark silently treats a partition whose directory is missing as empty.
        for week, version in landing.holders[table].items():
            if weeks.holds(week) and not paths.exists(
                self.spark, week_partition_path(self._folder(table, version), week)
            ):
                raise FileNotFoundError(
                    f"The week ending {week} has been removed from {self._folder(table, version)}."
                )
        df = self.spark.table(self._registered(table, landing.buckets, landing.number))
        return df.filter(
            landing.partitions(table, weeks) & in_date_range("snap_dt", days)
        ).drop("landing", "week_ending")

    def _land_table(
        self,
        data_dir: str,
        days: DateRange,
        buckets: int,
        previous: Landing | None,
        version: int,
        table: str,
    ) -> list[tuple[date, int]]:
        """Write ``days`` of one table and return (week ending, landing version) pairs for all of its weeks."""
        catalog_table = self._registered(
            table, buckets, previous.number if previous else 0
        )
        rebalance_keys = {
            "week_ending": reporting_monday("snap_dt"),
            "_bucket": account_bucket(buckets),
        }
        # Rebalancing yields one file per week and bucket, or several if a skewed account is too large for one task.
        rebalanced_df = (
            read_table(self.spark, data_dir, table, days)
            .withColumns(rebalance_keys)
            .hint("rebalance", *rebalance_keys)
        )
        output_df = rebalanced_df.drop("_bucket").withColumns(
            bucket_partition_columns(buckets)
        )
        target = f"{catalog_table} partition (landing = {version}, week_ending, {BUCKET_COLUMN})"
        self.spark.sql(f"insert into {target} table {{rows}}", rows=output_df)
        self._mark(catalog_table, version)
        unchanged_weeks = (
            [
                entry
                for entry in previous.holders[table].items()
                if entry[0] < days.first
            ]
            if days.first
            else []
        )
        return unchanged_weeks + [
            (week, version)
            for week in list_week_partitions(self.spark, self._folder(table, version))
        ]

    def _folder(self, table: str, version: int) -> str:
        return f"{self.path}/{table}/landing={version}"

    def _registered(self, table: str, buckets: int, version: int) -> str:
        """Register the table and sync its partitions for landing ``version`` if needed. Return its catalog name."""
        catalog_table = (
            f"alertctl_{table}_{sha256(self.path.encode()).hexdigest()[:12]}"
        )
        location = f"{self.path}/{table}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""create table if not exists {catalog_table} ({SCHEMAS[table]}, landing int, week_ending date, {BUCKET_COLUMN} int)
            using parquet partitioned by (landing, week_ending, {BUCKET_COLUMN})
            clustered by (ar_id) sorted by (ar_id, snap_dt) into {buckets} buckets
            location '{location}' tblproperties (landing = '0')"""
        )
        if self.spark.sql(
            f"show tblproperties {catalog_table} (landing)"
        ).first().value != str(version):
            if paths.exists(self.spark, f"{self.path}/{table}"):
                self.spark.sql(f"repair table {catalog_table} sync partitions")
            self._mark(catalog_table, version)
        return catalog_table

    def _mark(self, catalog_table: str, version: int) -> None:
        self.spark.sql(
            f"alter table {catalog_table} set tblproperties (landing = '{version}')"
        )
