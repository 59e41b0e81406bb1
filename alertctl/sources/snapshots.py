"""The warehouse's four daily snapshot tables."""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from alertctl.operators.key_lists import KeyList
from alertctl.period import ALL_DAYS, DateRange
from alertctl.sources.tables import SNAPSHOT_TABLES, read_table

BUCKET_COLUMN = "account_bucket"

# Each directory costs a catalog entry and a listing. Spark lists up to 32 (a run's two weeks) without starting a job.
FOLDERS_PER_WEEK = 16


def account_bucket(num_buckets: int) -> Column:
    """Return the bucket ID of a row's account, using the same hash as Spark's bucketing."""
    return pmod(F.hash("ar_id"), lit(num_buckets))


def bucket_partition_columns(num_buckets: int | None) -> dict[str, Column]:
    """Return the extra partition column of a bucketed table, or an empty dict for an unbucketed one.

    Consecutive buckets share a partition, whose value is the first bucket ID in the range.
    """
    if not num_buckets:
        return {}
    bucket_id = account_bucket(num_buckets)
    return {BUCKET_COLUMN: bucket_id - bucket_id % ceil(num_buckets / FOLDERS_PER_WEEK)}


class SnapshotTables(NamedTuple):
    """Daily snapshots of client-account relations, account master data, deposit state and closing balances.

    If ``buckets`` is set, each table is bucketed and sorted by account and has the partition column ``BUCKET_COLUMN``.
    """

    relations: DataFrame
    accounts: DataFrame
    deposits: DataFrame
    balances: DataFrame
    buckets: int | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, days: DateRange = ALL_DAYS
    ) -> Self:
        """Read the four input tables for ``days``."""
        return cls(
            *[
                read_table(spark, data_dir, table_name, days)
                for table_name in SNAPSHOT_TABLES
            ]
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the four tables keyed by name."""
        return dict(zip(SNAPSHOT_TABLES, self))

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``transform`` to all four tables."""
        return self._make([*map(transform, self.tables().values()), self.buckets])

    def without_buckets(self) -> Self:
        """Drop the bucket partition column, leaving only the declared columns."""
        return (
            self.each(lambda df: df.drop(BUCKET_COLUMN))._replace(buckets=None)
            if self.buckets
            else self
        )

    def of_accounts(
        self, accounts_df: DataFrame, clients_df: DataFrame | None = None
    ) -> Self:
        """Filter all tables by ``ar_id`` in ``accounts_df``, and relations also by ``clnt_no`` in ``clients_df``.

        The two filters are applied independently, and both are pushed down to the scans; see ``KeyList``.
        """
        account_keys = KeyList(accounts_df, "ar_id")
        partition_columns = bucket_partition_columns(self.buckets)
        filtered_tables = self.each(
            lambda df: account_keys.rows_of(df, bool(self.buckets), partition_columns)
        ).without_buckets()
        if clients_df is None:
            return filtered_tables
        return filtered_tables._replace(
            relations=KeyList(clients_df, "clnt_no").rows_of(filtered_tables.relations)
        )
