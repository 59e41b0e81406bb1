"""A merge-on-read table stored as batches of plain Parquet.

Writing a batch reads no existing data, so its cost depends only on the batch size. A key may therefore appear in
several batches, which a single aggregation merges at read time. A periodic ``compact`` job persists the merged result,
which readers use instead of the batches it covers.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from alertctl import paths
from alertctl.operators.columns import union_by_name
from alertctl.sinks.versioned import Commit, VersionedTable, VersionLog

# Overwrite the whole directory and write a _SUCCESS marker, regardless of the session config.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class BatchTable:
    """A table of batches at ``path``, with each row's batch ID in the ``batch`` column.

    ``merge_fn`` merges those rows into the final table. Its result must not change when the earliest batches are
    replaced by their merged output. ``schema`` is required with ``partition_by``, because an empty partitioned
    batch writes no data files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._resolve = merge_fn
        self._partition_by = partition_by
        self._schema = schema and StructType.fromDDL(f"{schema}, batch int")
        self._batches = f"{path}/batches"
        self._compacted = VersionedTable(spark, f"{path}/compacted")

    def holds(self, batch_id: int) -> bool:
        """Return whether a batch has been fully written."""
        return paths.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def store(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any output of a failed attempt. Batch IDs must increase, as in a stream."""
        # Rebalancing merges small partitions into few files and splits large ones over many tasks.
        df = df.hint("rebalance", *self._partition_by) if self._partition_by else df
        df.write.partitionBy(*self._partition_by).options(
            **_STATIC_OVERWRITE_OPTIONS
        ).parquet(self._folder(batch_id), "overwrite")

    def append(self, df: DataFrame) -> None:
        """Write a batch under the next ID, for jobs without their own batch IDs. Concurrent writers are rejected."""
        with VersionLog(self.spark, self.path).claim() as lease:
            self.store(df, lease.version)

    def unresolved(self) -> DataFrame:
        """Read the compacted rows and all later batches without merging them."""
        compaction = self._compacted.latest()
        return self._rows(compaction, self._after(compaction))

    def read(self) -> DataFrame:
        """Read the merged table as of the latest complete batch."""
        return self._resolve(self.unresolved()).drop("batch")

    def compact(self) -> list[str]:
        """Compact the table and return the directories new readers no longer need. Batches may arrive concurrently.

        The latest batch is never returned, because a restarted stream checks for it.
        """
        if self._after(self._compacted.latest()):
            with self._compacted.claim() as lease:
                batch_ids = self._after(lease.previous)
                merged_df = self._resolve(self._rows(lease.previous, batch_ids)).hint(
                    "rebalance", *self._partition_by
                )
                self._compacted.fill(
                    lease, merged_df, self._partition_by, through=max(batch_ids)
                )
        commits = list(self._compacted.commits())
        obsolete_ids = [
            batch_id
            for batch_id in self._after(None)
            if commits and batch_id < commits[0].facts["through"]
        ]
        return [
            *map(self._folder, obsolete_ids),
            *(self._compacted.folder(commit.version) for commit in commits[1:]),
        ]

    def _folder(self, batch_id: int) -> str:
        return f"{self._batches}/batch={batch_id}"

    def _after(self, compaction: Commit | None) -> list[int]:
        dir_names = paths.list_dirs_with_marker(self.spark, self._batches, "_SUCCESS")
        batch_ids = sorted(int(name.removeprefix("batch=")) for name in dir_names)
        return [
            batch_id
            for batch_id in batch_ids
            if not compaction or batch_id > compaction.facts["through"]
        ]

    def _rows(self, compaction: Commit | None, batch_ids: list[int]) -> DataFrame:
        dfs = [self._compacted.read(compaction)] if compaction else []
        if batch_ids:
            reader = (
                self.spark.read.schema(self._schema)
                if self._schema
                else self.spark.read
            )
            batch_dirs = [
                paths.literal(self._folder(batch_id)) for batch_id in batch_ids
            ]
            dfs.append(reader.option("basePath", self._batches).parquet(*batch_dirs))
        if not dfs:
            raise FileNotFoundError(f"There is no complete batch at {self.path}.")
        df = union_by_name(dfs)
        return df.select(*self._schema.names) if self._schema else df
