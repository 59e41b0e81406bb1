"""Versioned, single-writer outputs that stay readable while they are being overwritten.

Overwriting a Parquet directory deletes it first, so a failure loses the table. Instead, a writer claims the next
version number, writes to that version's directories, and then commits. Both steps atomically create a marker file:

    _log/7.claim    version 7 is claimed. Its writer periodically rewrites this file as a heartbeat.
    _log/7.end      version 7 is finalized: its commit metadata as JSON, or ``null`` if it was aborted.

A claim with no heartbeat for a full lease period is aborted by the next writer. If the original writer resumes, it
can no longer commit, so clocks only affect how long a restart waits. Superseded directories are left to the storage
retention policy.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Event, Thread
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from alertctl import paths
from alertctl.sinks import markers

LEASE_SETTING = "spark.alertctl.writerLeaseSeconds"

_RENEWALS_PER_LEASE = 4
_LOG_ENTRY_PATTERN = re.compile(r"(\d+)\.(claim|end)")


class ConcurrentWriteError(RuntimeError):
    """Another writer holds the lease or has taken it over. No data visible to readers was changed."""


class Commit(NamedTuple):
    """A committed ``version``, with the metadata recorded by its writer in ``facts``."""

    version: int
    facts: dict[str, Any]


class WriteLease(NamedTuple):
    """An exclusive lease to write ``version``, which follows ``previous``. ``facts`` becomes its commit metadata."""

    version: int
    previous: Commit | None
    facts: dict[str, Any]


class VersionLog:
    """The transaction log of claims and commits for the output at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def commits(self) -> Iterator[Commit]:
        """Yield the committed versions, newest first."""
        for version in reversed(self._versions("end")):
            metadata = json.loads(
                markers.read_text(self.spark, self._file(version, "end"))
            )
            if metadata is not None:
                yield Commit(version, metadata)

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been committed."""
        return next(self.commits(), None)

    @contextmanager
    def claim(self) -> Iterator[WriteLease]:
        """Lease the next version, or raise ``ConcurrentWriteError``. Commit it if the block exits without an error."""
        lease_seconds = float(self.spark.conf.get(LEASE_SETTING, "120"))
        version = self._after_last_writer(lease_seconds)
        if not markers.create_if_absent(self.spark, self._file(version, "claim")):
            raise ConcurrentWriteError(f"Another writer has just claimed {self.path}.")
        try:
            with self._renewed(version, lease_seconds / _RENEWALS_PER_LEASE):
                lease = WriteLease(version, self.latest(), {})
                yield lease
                metadata_json = json.dumps(lease.facts, default=str)
        except BaseException:
            self._give_up(version)
            raise
        if not markers.create_if_absent(
            self.spark, self._file(version, "end"), metadata_json
        ):
            raise ConcurrentWriteError(
                f"Another writer took {self.path} over while this one was silent."
            )

    def _after_last_writer(self, lease_seconds: float) -> int:
        last_version = max(self._versions("claim"), default=0)
        if last_version and not paths.exists(
            self.spark, self._file(last_version, "end")
        ):
            if (
                markers.age_seconds(self.spark, self._file(last_version, "claim"))
                < lease_seconds
            ):
                raise ConcurrentWriteError(
                    f"{self.path} is being written. If that writer has died, retry in {lease_seconds:g} seconds."
                )
            self._give_up(last_version)
        return last_version + 1

    @contextmanager
    def _renewed(self, version: int, interval_seconds: float) -> Iterator[None]:
        def send_heartbeats() -> None:
            while not stop_event.wait(interval_seconds):
                markers.write_text(self.spark, self._file(version, "claim"), "")

        stop_event = Event()
        heartbeat_thread = Thread(target=send_heartbeats, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()

    def _give_up(self, version: int) -> None:
        markers.create_if_absent(
            self.spark, self._file(version, "end"), json.dumps(None)
        )

    def _versions(self, marker_type: str) -> list[int]:
        entries = map(
            _LOG_ENTRY_PATTERN.fullmatch,
            paths.list_directory(self.spark, f"{self.path}/_log"),
        )
        return sorted(
            int(entry[1]) for entry in entries if entry and entry[2] == marker_type
        )

    def _file(self, version: int, marker_type: str) -> str:
        return f"{self.path}/_log/{version}.{marker_type}"


class VersionedTable(VersionLog):
    """A table that is fully overwritten by each write. Readers see the latest committed version."""

    def folder(self, version: int) -> str:
        """Return the data directory of ``version``."""
        return f"{self.path}/version={version}"

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest() is not None

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of ``commit``, which defaults to the latest."""
        commit = commit or self.latest()
        if commit is None:
            raise FileNotFoundError(f"There is no complete table at {self.path}.")
        schema = StructType.fromJson(commit.facts["schema"])
        df = self.spark.read.schema(schema).parquet(
            paths.literal(self.folder(commit.version))
        )
        return df if df.columns == schema.names else df.select(*schema.names)

    def fill(
        self,
        lease: WriteLease,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> None:
        """Write ``rows`` as the leased version, and add their schema and any ``metadata`` to the pending commit."""
        rows.write.partitionBy(*partition_by).parquet(self.folder(lease.version))
        lease.facts.update(metadata, schema=rows.schema.jsonValue())

    def write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **metadata: Any
    ) -> None:
        """Atomically overwrite the table with ``rows``."""
        with self.claim() as lease:
            self.fill(lease, rows, partition_by, **metadata)
