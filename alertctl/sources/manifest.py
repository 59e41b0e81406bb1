"""Track which partitions of a typed table are up to date and can be read instead of the raw feed.

A typed partition becomes stale when its source files change. The manifest stores two fingerprints per day: hashes of
the names, sizes and modification times of its raw and typed files. A day is valid while both fingerprints and the
parser version are unchanged. If the raw feed is not partitioned by day, any new file invalidates all days.
"""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    bit_xor,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    xxhash64,
)

from alertctl import paths
from alertctl.period import ALL_DAYS, DateRange
from alertctl.sinks.versioned import VersionedTable
from alertctl.sources.tables import (
    list_partition_dirs,
    parse_partition_date,
    read_partition_dirs,
)

# Increment this whenever the same envelope would parse to a different typed row.
PARSER_VERSION = 2

PartitionFingerprints = dict[date | None, int]


def compute_partition_fingerprints(
    spark: SparkSession, path: str, days: DateRange = ALL_DAYS
) -> PartitionFingerprints:
    """Fingerprint each partition in ``days`` without opening any file. An unpartitioned table is keyed by None."""
    partition_dirs = list_partition_dirs(spark, path, "partition_date", days)
    if partition_dirs == [] or not paths.exists(spark, path):
        return {}
    files_df = read_partition_dirs(
        spark.read.option("recursiveFileLookup", "true"),
        path,
        partition_dirs,
        "binaryFile",
    )
    partition_value = nullif(
        regexp_extract("path", r"/partition_date=([\d-]+)/", 1), lit("")
    )
    fingerprint = bit_xor(
        xxhash64(substring_index("path", "/", -2), "length", "modificationTime")
    )
    return dict(
        files_df.groupBy(parse_partition_date(partition_value))
        .agg(fingerprint)
        .collect()
    )


class Manifest:
    """The per-day fingerprints recorded when the typed table at ``typed_path`` was parsed from ``raw_path``."""

    def __init__(self, spark: SparkSession, raw_path: str, typed_path: str):
        self.spark = spark
        self.raw_path = raw_path
        self.typed_path = typed_path
        self._entries = VersionedTable(spark, f"{typed_path}.manifest")

    def trusted_days(
        self,
        raw_fingerprints: PartitionFingerprints | None = None,
        days: DateRange = ALL_DAYS,
    ) -> list[date]:
        """Return the ``days`` whose manifest entries are valid. Pass ``raw_fingerprints`` to avoid recomputing them."""
        if not self._entries.exists():
            return []
        raw_fingerprints = (
            compute_partition_fingerprints(self.spark, self.raw_path, days)
            if raw_fingerprints is None
            else raw_fingerprints
        )
        typed_fingerprints = compute_partition_fingerprints(
            self.spark, self.typed_path, days
        )
        entries = (
            entry for entry in self._entries.read().collect() if days.holds(entry.day)
        )
        return sorted(
            entry.day
            for entry in entries
            if entry
            == _build_manifest_entry(entry.day, raw_fingerprints, typed_fingerprints)
        )

    def record(
        self,
        days: list[date],
        raw_fingerprints: PartitionFingerprints,
        typed_fingerprints: PartitionFingerprints,
    ) -> None:
        """Overwrite the manifest with ``days``. ``raw_fingerprints`` must be computed before the raw rows are read."""
        entries = [
            _build_manifest_entry(day, raw_fingerprints, typed_fingerprints)
            for day in days
        ]
        schema = "day date, raw_seal bigint, typed_seal bigint, parser int"
        self._entries.write(self.spark.createDataFrame(entries, schema).repartition(1))


def _build_manifest_entry(
    day: date,
    raw_fingerprints: PartitionFingerprints,
    typed_fingerprints: PartitionFingerprints,
) -> tuple:
    return (
        day,
        raw_fingerprints.get(day, 0) ^ raw_fingerprints.get(None, 0),
        typed_fingerprints.get(day),
        PARSER_VERSION,
    )
