import shutil
from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from alertctl.crosscheck import complete, render_sql
from alertctl.jobs.backfill import (
    backfill_history,
    rerun_week,
    filter_saves_for_sampled_clients,
)
from alertctl.jobs.landing import copy_table, extract_snapshots
from alertctl.jobs.typed_feeds import typed_feed_tables
from alertctl.jobs.upserts import CurrentPreferences, StoredLedger
from alertctl.jobs.weekly import initial_control_run, run_control
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.plans.controls.tables import completeness_control
from alertctl.plans.delivery.delays import delay_bucket_report
from alertctl.plans.delivery.ledger import delivery_ledger
from alertctl.plans.preferences.history import read_saves
from alertctl.sinks.store import ControlStore, Dataset, Evidence
from alertctl.sources.feeds import read_feed, list_valid_typed_days
from alertctl.sources.tables import (
    ENVELOPE_SCHEMA,
    EVENT_FEEDS,
    read_table,
    get_table_path,
)
from tests.builders import DAY, to_arrow_table, decision, message, write_tables
from tests.comparison import assert_tables_equal, run_sql

STATEMENT_BY_DATASET = {
    Dataset.CONTROL_HISTORY: "control_table",
    Dataset.TIMELINESS_FAILURES: "timeliness_fail_detail",
    Dataset.COMPLETENESS_FAILURES: "completeness_fail_detail",
    Dataset.ACCURACY_FAILURES: "accuracy_fail_detail",
    Dataset.INBOX_ONLY: "inbox_only_detail",
    Dataset.DELAY_BUCKETS: "delay_bucket_report",
    Dataset.ACCURACY_SAMPLE: "accuracy_cases",
    Dataset.ACCURACY_REVIEW: "accuracy_sample_archive",
}


class CrashingStore(ControlStore):
    """Store that stages duplicate rows for one dataset, then raises to simulate a crash."""

    def stage(self, draft, table, df):
        if table is Dataset.INBOX_ONLY:
            super().stage(draft, table, df.union(df))
            raise OSError("lost the cluster")
        return super().stage(draft, table, df)


def list_parquet_files(directory) -> set:
    return set(directory.rglob("*.parquet"))


def test_restart_after_crash_matches_uninterrupted_run(spark, awkward_data, tmp_path):
    store = ControlStore(spark, str(tmp_path))
    previous_df = spark.range(3)
    store.promote(previous_df)
    with pytest.raises(OSError, match="lost the cluster"):
        run_control(
            spark, awkward_data, DEFAULT_RUN, CrashingStore(spark, str(tmp_path))
        )
    assert_tables_equal(store.current.read(), previous_df)

    run_control(spark, awkward_data, DEFAULT_RUN, store)
    assert_tables_equal(store.backup.read(), previous_df)
    assert_tables_equal(
        store.current.read(), run_sql(render_sql("control_table"), awkward_data)
    )
    for dataset in Dataset:
        expected = run_sql(render_sql(STATEMENT_BY_DATASET[dataset]), awkward_data)
        assert_tables_equal(
            store.week(dataset, DEFAULT_RUN.week_end).select(*expected.column_names),
            expected,
        )


def test_initial_run_creates_no_backup_and_rejects_rerun(spark, tiny_data, tmp_path):
    run = replace(DEFAULT_RUN, regulatory_name="Rule 1", report_name="Weekly")
    control_df = initial_control_run(spark, tiny_data, run, str(tmp_path))
    assert control_df.select("regulatory_name", "report_name").distinct().collect() == [
        ("Rule 1", "Weekly")
    ]
    assert {path.name for path in tmp_path.iterdir()} == {
        "current",
        "delay_report",
        "editions",
        *Dataset,
    }
    with pytest.raises(FileExistsError):
        initial_control_run(spark, tiny_data, run, str(tmp_path))


def test_review_evidence_matches_published_rows_when_feeds_change_mid_run(
    spark, awkward_data, tmp_path
):
    data_dir = str(shutil.copytree(awkward_data, tmp_path / "lake"))

    class FeedMutatingStore(ControlStore):
        def stage(self, draft, table, df):
            write_tables(tmp_path / "lake", decision_feed=[decision(1)])
            return super().stage(draft, table, df)

    store = FeedMutatingStore(spark, str(tmp_path / "out"))
    store.promote(spark.range(1))
    run_control(spark, data_dir, DEFAULT_RUN, store, with_review=True)
    for table in Evidence:
        where_clause = (
            "where scope = 'sample'" if table is Evidence.STATUS_FREQUENCIES else ""
        )
        expected = run_sql(
            complete(f"select * from {table} {where_clause}"), awkward_data
        )
        assert_tables_equal(
            store.week(table, DEFAULT_RUN.week_end).drop("week_ending"), expected
        )


def test_delay_report_overwrites_latest_and_keeps_weekly_partitions(
    spark, tiny_data, tmp_path
):
    for run in (DEFAULT_RUN.weeks_earlier(1), DEFAULT_RUN):
        delay_bucket_report(spark, tiny_data, run, str(tmp_path))
    expected = run_sql(render_sql("delay_bucket_report"), tiny_data).sort_by(
        "alert_time"
    )
    assert pq.read_table(tmp_path / "delay_report").to_pylist() == expected.to_pylist()
    assert len(list(tmp_path.glob("delay_buckets/week_ending=*"))) == 2


def test_rerunning_backfilled_week_rewrites_only_its_partition(
    spark, tiny_data, awkward_data, tmp_path
):
    store = ControlStore(spark, str(tmp_path))
    backfill_history(spark, tiny_data, date(2024, 10, 31), DEFAULT_RUN, store)
    history = store.history(Dataset.CONTROL_HISTORY).toArrow()
    files = list_parquet_files(tmp_path)
    assert rerun_week(spark, tiny_data, DEFAULT_RUN, store)
    assert {file.parents[1].name for file in files ^ list_parquet_files(tmp_path)} == {
        "week_ending=2024-11-04"
    }
    assert_tables_equal(store.history(Dataset.CONTROL_HISTORY), history)
    assert not store.current.exists()
    assert not rerun_week(spark, awkward_data, DEFAULT_RUN, store)


def test_backfill_filters_saves_to_sampled_clients(spark):
    saves = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)],
        "client_id string, event_id int",
    )
    samples = [
        spark.createDataFrame(rows, "client_id string")
        for rows in ([("a",)], [("a",), ("c",), (None,)], [])
    ]
    assert sorted(
        row.event_id
        for row in filter_saves_for_sampled_clients(saves, samples).collect()
    ) == [1, 2, 4]


def test_copy_table_matches_source_and_rejects_overlapping_paths(
    spark, tiny_data, awkward_data, tmp_path
):
    target = str(tmp_path / "copy")
    copy_table(spark, get_table_path(awkward_data, "account_daily"), target)
    copied_df = copy_table(spark, get_table_path(tiny_data, "account_daily"), target)
    for overlapping_path in (
        target,
        f"file:{target}/",
        str(tmp_path),
        f"{target}/inner",
    ):
        with pytest.raises(ValueError, match="would damage"):
            copy_table(spark, target, overlapping_path)
    assert_tables_equal(copied_df, run_sql("select * from account_daily", tiny_data))


def test_extracted_snapshots_preserve_all_rows_and_columns(spark, tiny_data, tmp_path):
    extract_snapshots(spark, tiny_data, DEFAULT_RUN, str(tmp_path))
    expected = run_sql(
        "select * from account_daily where snap_dt between '2024-10-22' and '2024-11-04'",
        tiny_data,
    )
    assert_tables_equal(read_table(spark, str(tmp_path), "account_daily"), expected)


def test_ledger_upsert_matches_full_rebuild_regardless_of_batching(
    spark, awkward_data, tmp_path
):
    feeds = [
        read_table(spark, awkward_data, feed)
        for feed in ("decision_feed", "inbox_feed")
    ]
    for batch_id, bucket in [(1, 2), (2, 0), (2, 0), (3, 99), (4, 1), (5, 0)]:
        StoredLedger(spark, str(tmp_path)).merge(
            batch_id, *[df.filter(col("event_id") % 3 == bucket) for df in feeds]
        )
    stored_df = StoredLedger(spark, str(tmp_path)).read().drop("last_batch")
    assert_tables_equal(
        stored_df, delivery_ledger(spark, awkward_data).select(*stored_df.columns)
    )


def test_later_batches_update_stored_outcome(spark, tmp_path):
    ledger = StoredLedger(spark, str(tmp_path))
    earlier_ts = "2024-10-31T15:00:00Z"
    steps = [
        ([decision(1)], [], [("decision_only", 0)]),
        ([], [message(2, "d1", source="2024-10-31T18:00:00Z")], [("late", 1)]),
        ([], [message(3, "d1", processed=earlier_ts)], [("met_time", 2)]),
        (
            [
                decision(
                    4,
                    decisionId="d1",
                    processed=earlier_ts,
                    activity="AlertSuppression",
                )
            ],
            [],
            [],
        ),
    ]
    for batch_id, (*feeds, expected) in enumerate(steps):
        ledger.merge(
            batch_id,
            *[
                spark.createDataFrame(to_arrow_table("inbox_feed", rows))
                for rows in feeds
            ],
        )
        assert ledger.read().select("outcome", "last_batch").collect() == expected


def test_reused_or_lower_batch_id_drops_no_rows(spark, tmp_path):
    ledger = StoredLedger(spark, str(tmp_path))
    empty_df = spark.createDataFrame([], ENVELOPE_SCHEMA)
    for event_id, batch_id in enumerate([2, 2, 1]):
        ledger.merge(
            batch_id,
            spark.createDataFrame(
                to_arrow_table("decision_feed", [decision(event_id)])
            ),
            empty_df,
        )
    assert sorted(ledger.read().select("decision_id", "last_batch").collect()) == [
        ("d0", 2),
        ("d1", 2),
        ("d2", 1),
    ]


def test_preferences_upsert_is_idempotent_and_order_independent(
    spark, awkward_data, tmp_path
):
    saves = read_saves(spark, awkward_data, DEFAULT_RUN)
    preferences = CurrentPreferences(spark, str(tmp_path))
    for bucket in (2, 0, 1, 0):
        preferences.merge(saves.filter(col("event_id") % 3 == bucket))
    latest_query = """
        select distinct on (client_id, account)
               client_id, account, origin, event_id, source_ts, threshold, opt_out_date, active
        from preference_history
        where client_id is not null and account is not null and source_ts is not null
        order by source_ts desc, process_ts desc nulls last, origin desc, event_id desc"""
    assert_tables_equal(
        preferences.read(), run_sql(complete(latest_query), awkward_data)
    )


def test_typed_partitions_match_parsed_feeds_and_are_not_rewritten(
    spark, awkward_data, tmp_path
):
    data_dir = str(shutil.copytree(awkward_data, tmp_path / "lake"))
    typed_feed_tables(
        spark, data_dir, ControlRun(date(2024, 10, 20)), data_dir, EVENT_FEEDS
    )
    initial_files = list_parquet_files(tmp_path)
    typed_feed_tables(
        spark, data_dir, ControlRun(date(2024, 11, 1)), data_dir, EVENT_FEEDS
    )
    assert initial_files < list_parquet_files(tmp_path)
    for feed in EVENT_FEEDS:
        feed_df = read_feed(spark, data_dir, feed)
        assert any("_typed" in file for file in feed_df.inputFiles())
        assert_tables_equal(feed_df, read_feed(spark, awkward_data, feed))


def test_typed_partition_is_invalidated_when_its_files_change(spark, tmp_path):
    data_dir = str(tmp_path)
    days = [DAY, DAY + timedelta(1)]

    def write_raw_file(day, name, *rows):
        partition_dir = (
            tmp_path / "decision_feed.parquet" / f"partition_date={day:%Y%m%d}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table("decision_feed", list(rows)).drop_columns("partition_date"),
            partition_dir / f"{name}.parquet",
        )

    def build_typed_table():
        typed_feed_tables(spark, data_dir, DEFAULT_RUN, data_dir, ["decision_feed"])

    def get_valid_days_and_undelivered_count():
        return (
            list_valid_typed_days(spark, data_dir, "decision_feed"),
            completeness_control(spark, data_dir).first().volume,
        )

    pq.write_table(
        to_arrow_table("inbox_feed", []), get_table_path(data_dir, "inbox_feed")
    )
    write_raw_file(days[0], "first", decision(1))
    write_raw_file(days[1], "first", decision(2))
    build_typed_table()
    write_raw_file(days[0], "late", decision(3))
    assert get_valid_days_and_undelivered_count() == (days[1:], 3)

    write_raw_file(days[1], "first", decision(2, alertType="OTHER"))
    build_typed_table()
    assert get_valid_days_and_undelivered_count() == (days[:1], 2)

    typed_file = next(
        tmp_path.glob(f"decision_feed_typed.parquet/partition_date={DAY}/*.parquet")
    )
    shutil.copy(typed_file, typed_file.with_name("half-committed.parquet"))
    assert get_valid_days_and_undelivered_count() == ([], 2)
