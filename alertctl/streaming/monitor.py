"""Base classes for streaming monitors: query startup, checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from alertctl.operators.ranking import first_per_key
from alertctl.rules import DEFAULT_RULES, Rules
from alertctl.sinks.batches import BatchTable

# Without watermarks, state grows with the number of keys, so keep it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored afterwards."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Monitor(ABC):
    """A streaming query over raw envelopes that maintains a result in its own output directory.

    All state lives in Spark's state store, so a batch is written without reading ``table``.
    """

    feeds: ClassVar[tuple[str, ...]]
    table: BatchTable

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: Rules = DEFAULT_RULES
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.rules = rules

    @abstractmethod
    def changes(self, *envelopes: DataFrame) -> DataFrame:
        """Build the streaming plan from one envelope stream per entry in ``feeds``."""

    def store(self, changes: DataFrame, batch_id: int) -> None:
        """Write one batch of ``changes``. The write to ``table`` must come last."""
        self.table.store(changes, batch_id)

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def _store_once(self, changes: DataFrame, batch_id: int) -> None:
        if self.table.holds(batch_id):
            # The last batch is replayed after a restart, and Spark only commits its state if it is evaluated.
            changes.write.format("noop").mode("overwrite").save()
        else:
            self.store(changes, batch_id)

    def start(
        self,
        *envelopes: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Run indefinitely if ``every`` is set (e.g. ``"1 minute"``), else until caught up.

        ``partitions`` is the number of state store partitions and defaults to the session's shuffle partition count.
        It is fixed by the first run.
        """
        settings = {
            name: self.spark.conf.get(name, None) or value
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writer = (
            self.changes(*envelopes)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_once)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _override_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.output_dir}/checkpoint"
            ).start()


class KeyedMonitor(Monitor):
    """A monitor whose changes are full-row upserts on ``keys``."""

    keys: ClassVar[tuple[str, ...]]

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(spark, output_dir, rules)
        self.table = BatchTable(spark, f"{output_dir}/result", self._newest)

    def listed(self) -> Column:
        """Return the predicate that a key's latest row must satisfy to appear in the result."""
        return lit(True)

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, [desc("batch")]).filter(self.listed())
