"""Tests for single-writer locking and atomic commits."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from threading import Barrier

import pytest

from alertctl.sinks import markers
from alertctl.sinks.store import ControlStore
from alertctl.sinks.versioned import (
    LEASE_SETTING,
    VersionedTable,
    VersionLog,
    ConcurrentWriteError,
)
from tests.sessions import create_isolated_session


def test_exactly_one_concurrent_writer_creates_marker(spark, tmp_path):
    def create_marker(writer_id: int) -> bool:
        barrier.wait()
        return markers.create_if_absent(spark, path, str(writer_id))

    barrier = Barrier(8)
    for path in (f"{tmp_path}/new folder/{attempt}" for attempt in range(20)):
        with ThreadPoolExecutor(8) as pool:
            created = list(pool.map(create_marker, range(8)))
        assert created.count(True) == 1 and markers.read_text(spark, path) == str(
            created.index(True)
        )
    assert len(os.listdir(tmp_path / "new folder")) == 20


def test_marker_is_created_once_on_viewfs(spark, tmp_path):
    viewfs_spark = create_isolated_session(
        spark, {"fs.viewfs.mounttable.markers.link./data": tmp_path.as_uri()}
    )
    path = "viewfs://markers/data/log/marker"
    assert [
        markers.create_if_absent(viewfs_spark, path, text)
        for text in ("first", "second")
    ] == [True, False]
    assert markers.read_text(viewfs_spark, path) == "first"
    assert [file.name for file in tmp_path.glob("log/[!.]*")] == ["marker"]


def test_concurrent_writers_never_share_a_version_or_lose_updates(spark, tmp_path):
    def try_increment(_) -> bool:
        with suppress(ConcurrentWriteError):
            with VersionLog(spark, str(tmp_path)).claim() as claim:
                claim.facts["count"] = (
                    claim.previous.facts["count"] + 1 if claim.previous else 1
                )
            return True
        return False

    with ThreadPoolExecutor(6) as pool:
        commit_count = sum(pool.map(try_increment, range(60)))
    counts = [
        commit.facts["count"] for commit in VersionLog(spark, str(tmp_path)).commits()
    ]
    assert commit_count > 0 and counts == list(range(commit_count, 0, -1))


def test_concurrent_promotion_fails_without_side_effects(spark, tmp_path):
    store = ControlStore(spark, str(tmp_path))
    store.promote(spark.range(1))
    with store.current.claim() as claim:
        with pytest.raises(ConcurrentWriteError, match="is being written"):
            ControlStore(spark, str(tmp_path)).promote(spark.range(5))
        assert not store.backup.exists()
        store.promote_claimed(claim, spark.range(2))
        assert store.current.read().count() == 1
    assert (store.current.read().count(), store.backup.read().count()) == (2, 1)


def test_stale_writer_cannot_commit_after_lease_takeover(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(
        ConcurrentWriteError, match="took .* over"
    ), table.claim() as stale_claim:
        os.utime(tmp_path / "_log/1.claim", (0, 0))
        table.write(spark.range(2))
        table.fill(stale_claim, spark.range(9))
    assert [commit.version for commit in table.commits()] == [
        2
    ] and table.read().count() == 2


def test_active_writer_renews_lease(spark, tmp_path):
    log = VersionLog(
        create_isolated_session(spark, {LEASE_SETTING: "3"}), str(tmp_path)
    )
    with log.claim():
        time.sleep(4)
        with pytest.raises(ConcurrentWriteError), log.claim():
            pass
    assert log.latest().version == 1
