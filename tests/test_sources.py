from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import date_format

from alertctl.catalog import reports
from alertctl.jobs.typed_feeds import typed_feed_tables
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.controls.tables import timeliness_control
from alertctl.plans.feeds.extracts import extract_week_inbox, parse_inbox_feed
from alertctl.plans.feeds.validation import feed_validation
from alertctl.scratch import get_scratch_dir
from alertctl.sources.snapshots import SnapshotTables
from alertctl.sources.tables import (
    ALERT_FEEDS,
    SNAPSHOT_TABLES,
    SchemaMismatch,
    check_schema,
    get_partition_column,
    read_table,
    get_table_path,
)
from tests.builders import (
    AR_ID,
    DAY,
    to_arrow_table,
    decision,
    make_envelope,
    message,
    write_tables,
)
from tests.comparison import assert_tables_equal
from tests.plans import count_listed_files


def test_catalog_source_matches_file_source(spark, tiny_data):
    for feed in ALERT_FEEDS:
        read_table(spark, tiny_data, feed).createOrReplaceGlobalTempView(feed)
    assert_tables_equal(
        timeliness_control(spark, "catalog:global_temp"),
        timeliness_control(spark, tiny_data),
    )


@pytest.mark.parametrize(
    ("key_format", "old_days"), [("yyyy-MM-dd", "2024-10-1*"), ("yyyyMMdd", "2024101*")]
)
def test_partitions_before_run_window_are_pruned(
    any_spark, tiny_data, tmp_path, key_format, old_days
):
    for feed in ALERT_FEEDS:
        partition_key = date_format("partition_date", key_format)
        df = read_table(any_spark, tiny_data, feed).withColumn(
            "partition_date", partition_key
        )
        df.write.partitionBy("partition_date").parquet(
            get_table_path(str(tmp_path), feed)
        )
        check_schema(any_spark, str(tmp_path), feed)
    old_files = list(tmp_path.glob(f"*/partition_date={old_days}/*.parquet"))
    for file in old_files:
        file.write_text("made-up damage that would fail any reader")
    assert old_files
    assert_tables_equal(
        timeliness_control(any_spark, str(tmp_path)),
        timeliness_control(any_spark, tiny_data),
    )


@pytest.mark.parametrize("typed", [False, True])
def test_file_listing_skips_partitions_before_run_window(spark, tmp_path, typed):
    def write_partitions(days):
        for name, day in ((name, day) for name in tables for day in days):
            partition_key = f"{day:%Y%m%d}" if name == "decision_feed" else day
            partition_dir = (
                Path(get_table_path(data_dir, name))
                / f"{get_partition_column(name)}={partition_key}"
            )
            partition_dir.mkdir(parents=True)
            pq.write_table(
                to_arrow_table(name, tables[name]).drop_columns(
                    get_partition_column(name)
                ),
                partition_dir / "rows.parquet",
            )
        if typed:
            typed_feed_tables(spark, data_dir, DEFAULT_RUN, data_dir)

    def count_files_listed_by_run() -> int:
        initial_count = count_listed_files(spark)
        check_schema(spark, data_dir, "decision_feed", DEFAULT_RUN.landing_days)
        assert (
            SnapshotTables.read(
                spark, data_dir, DEFAULT_RUN.snapshot_days
            ).balances.count()
            == 1
        )
        control_df = timeliness_control(spark, data_dir)
        assert (
            control_df.first().volume == 1
            and any("_typed" in file for file in control_df.inputFiles()) == typed
        )
        return count_listed_files(spark) - initial_count

    data_dir = str(tmp_path)
    tables = {"decision_feed": [decision(1)], "inbox_feed": [message(1, "d1")]}
    tables |= dict.fromkeys(SNAPSHOT_TABLES, [{"ar_id": AR_ID}])
    write_partitions([DAY])
    baseline_count = count_files_listed_by_run()
    write_partitions([DAY - timedelta(days_ago) for days_ago in range(10, 16)])
    assert count_files_listed_by_run() == baseline_count > 0
    assert (
        timeliness_control(spark, data_dir, ControlRun(date(2025, 6, 5))).collect()
        == []
    )


@pytest.mark.parametrize("key", ["20241331", "2024", "yesterday"])
def test_invalid_partition_date_raises(strained_spark, tmp_path, key):
    df = strained_spark.createDataFrame(
        to_arrow_table("inbox_feed", [decision(1)])
    ).drop("partition_date")
    df.write.parquet(
        f"{get_table_path(str(tmp_path), 'inbox_feed')}/partition_date={key}"
    )
    with pytest.raises(PySparkException, match=f"Not a landing day: {key}"):
        extract_week_inbox(strained_spark, str(tmp_path)).collect()


def test_parse_inbox_feed_overwrites_existing_table(
    spark, tiny_data, awkward_data, tmp_path
):
    parse_inbox_feed(spark, awkward_data, str(tmp_path))
    assert_tables_equal(
        parse_inbox_feed(spark, tiny_data, str(tmp_path)),
        parse_inbox_feed(spark, tiny_data),
    )
    assert list(tmp_path.glob("inbox_messages/partition_date=*"))


@pytest.mark.parametrize(
    "name",
    [
        "parse_inbox_feed",
        "reconcile_outcome_split",
        "feed_validation",
        "removed_duplicates",
    ],
)
def test_rerun_on_empty_input_removes_stale_output(
    strained_spark, awkward_data, empty_data, tmp_path, name
):
    reports()[name](strained_spark, awkward_data, output_dir=str(tmp_path))
    old_files = set(tmp_path.rglob("*.parquet"))
    reports()[name](strained_spark, empty_data, output_dir=str(tmp_path))
    assert old_files and not old_files & set(tmp_path.rglob("*.parquet"))


def test_quarantine_preserves_malformed_envelopes_and_is_idempotent(spark, tmp_path):
    # The truncated payload and those with trailing content are synthetic.
    malformed = [make_envelope(2, '{"alertType":"BAL'), decision(3, alertAmount="n/a")]
    malformed += [
        make_envelope(5 + n, '{"alertType":"BALANCE_ALERT"}' + suffix)
        for n, suffix in enumerate([',"x":1', "}]junk"])
    ]
    data_dir = write_tables(
        tmp_path / "in",
        decision_feed=[decision(1), *malformed, decision(4, alertType="OTHER")],
    )
    for _ in range(2):
        counts_df = feed_validation(spark, data_dir, str(tmp_path))
    expected = {"valid": 1, "bad_payload": 3, "bad_amount": 1, "other_type": 1}
    assert {row.status: row.row_count for row in counts_df.collect()} == expected
    quarantined_df = (
        spark.read.parquet(f"{tmp_path}/quarantine")
        .orderBy("event_id")
        .drop("feed", "status")
    )
    assert [row.asDict() for row in quarantined_df.collect()] == malformed


def test_schema_mismatch_reports_table_and_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    invalid_df = spark.createDataFrame(
        [("1", {"a": "b"})], "event_id string, eventattributes map<string,string>"
    )
    invalid_df.write.mode("overwrite").parquet(get_table_path(data_dir, "inbox_feed"))
    expected_error = (
        "inbox_feed: event_id should be bigint but is string; partition_date .* missing"
    )
    with pytest.raises(SchemaMismatch, match=expected_error):
        feed_validation(spark, data_dir)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_spark)
    cluster_spark.conf.get.return_value = "hdfs:///shared"
    get_scratch_dir(cluster_spark)
    cluster_spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
