"""Check that weekly publishing is atomic and that a restatement records every changed row."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from alertctl.jobs.backfill import backfill_history
from alertctl.jobs.restatement import (
    changes_table_name,
    restate_week,
    summarize_restatement,
    diff_rows,
)
from alertctl.jobs.weekly import run_control
from alertctl.period import DEFAULT_RUN, ControlRun
from alertctl.rules import Rules
from alertctl.sinks.store import ControlStore, Dataset
from alertctl.sinks.versioned import ConcurrentWriteError
from tests.builders import decision, message, write_tables

WEEK_END = DEFAULT_RUN.week_end


def publish(
    store: ControlStore,
    value: int,
    run: ControlRun = DEFAULT_RUN,
    failing: Dataset | None = None,
):
    """Publish a week with a single ``value`` row per dataset. If ``failing`` is set, that dataset's write raises."""
    df = store.spark.range(value, value + 1, numPartitions=1)
    failing_df = df.filter(assert_true(col("id") < 0, "disk full").isNull())
    with store.drafting(run.week_end, run) as draft:
        store.stage_all(
            draft,
            {dataset: failing_df if dataset is failing else df for dataset in Dataset},
        )


def count_rows_by_id(version) -> Counter:
    return Counter(
        row.id
        for row in version.store.spark.read.parquet(
            *map(version.folder, Dataset)
        ).collect()
    )


def test_any_failed_write_leaves_previous_version_intact(spark, tmp_path):
    store = ControlStore(spark, str(tmp_path))
    publish(store, 1)
    original = store.edition(WEEK_END)
    for failing in Dataset:
        with pytest.raises(PySparkException, match="disk full"):
            publish(store, 2, failing=failing)
        assert count_rows_by_id(store.edition(WEEK_END)) == {1: 8}
    publish(store, 3)
    assert [
        count_rows_by_id(version) for version in (*store.editions(WEEK_END), original)
    ] == [{3: 8}, {1: 8}, {1: 8}]
    assert store.history(Dataset.INBOX_ONLY).collect() == [(3, WEEK_END)]


def test_uncommitted_week_is_isolated_and_locked_without_blocking_other_weeks(
    spark, tmp_path
):
    store, other_store = (ControlStore(spark, str(tmp_path)) for _ in range(2))
    previous_run = DEFAULT_RUN.weeks_earlier(1)
    with store.drafting(WEEK_END, DEFAULT_RUN) as draft:
        store.stage(draft, Dataset.INBOX_ONLY, spark.range(1))
        with pytest.raises(FileNotFoundError):
            other_store.week(Dataset.INBOX_ONLY, WEEK_END)
        with pytest.raises(ConcurrentWriteError):
            run_control(spark, "an input that is never read", DEFAULT_RUN, other_store)
        publish(other_store, 7, previous_run)
        assert other_store.history(Dataset.INBOX_ONLY).collect() == [
            (7, previous_run.week_end)
        ]
    assert (
        other_store.history(Dataset.INBOX_ONLY).count() == 2
        and not other_store.current.exists()
    )


def test_single_table_writes_accumulate_but_cannot_mix_with_full_run(spark, tmp_path):
    store = ControlStore(spark, str(tmp_path))
    store.replace("first", WEEK_END, spark.range(1))
    store.replace("second", WEEK_END, spark.range(2))
    assert store.edition(WEEK_END).tables == {"first": 1, "second": 2}
    with pytest.raises(FileNotFoundError, match="No whole run"):
        restate_week(spark, "an input that is never read", store, WEEK_END)
    publish(store, 5)
    with pytest.raises(FileExistsError, match="Restate it"):
        store.replace(Dataset.INBOX_ONLY, WEEK_END, spark.range(3))
    backfill_history(
        spark, "an input that is never read", DEFAULT_RUN.run_date, DEFAULT_RUN, store
    )
    assert store.edition(WEEK_END).tables == dict.fromkeys(Dataset, 3)


def test_diff_rows_counts_duplicates_and_is_null_safe(spark):
    published = ["kept", None, "gone", "less", "less", "less"]
    restated = ["kept", None, None, "less", "new"]
    changes = diff_rows(
        *(
            spark.createDataFrame(zip(values), "value string")
            for values in (published, restated)
        )
    )
    expected = {
        ("withdrawn", "gone"): 1,
        ("withdrawn", "less"): 2,
        ("added", None): 1,
        ("added", "new"): 1,
    }
    assert Counter(changes.collect()) == expected


def test_run_parameters_round_trip_through_json():
    rules = Rules(60, {"X": "Asia/Tokyo"}, holiday_regions=("BC",))
    run = ControlRun(
        date(2024, 10, 31), initial=True, seed=7, rules=rules, carried_dir="/carried"
    ).as_on_its_day()
    assert ControlRun.from_record(json.loads(json.dumps(run.as_record()))) == run


def test_restatement_withdraws_failures_for_late_arriving_messages(spark, tmp_path):
    late_date = date(2024, 11, 9)
    delayed_ts = "2024-10-31T16:02:00Z"
    messages = [
        message(1, "d1", landed=late_date),
        message(2, "d2", landed=late_date, source=delayed_ts),
    ]
    data_dir = write_tables(
        tmp_path / "lake",
        decision_feed=[*map(decision, (1, 2, 3))],
        inbox_feed=messages,
    )
    store = ControlStore(spark, str(tmp_path / "out"))
    run = replace(DEFAULT_RUN, rules=Rules(60))
    run_control(spark, data_dir, run.as_on_its_day(), store)
    store.promote(spark.range(99))

    restated = restate_week(spark, data_dir, store, WEEK_END)
    assert (
        restated.run == replace(run, initial=True)
        and store.current.read().count() == 99
    )
    assert {
        row.dataset: row[1:] for row in summarize_restatement(restated).collect()
    } == {
        **dict.fromkeys(Dataset, (0, 0, 0, 0)),
        Dataset.CONTROL_HISTORY: (2, 4, 2, 4),
        Dataset.TIMELINESS_FAILURES: (3, 2, 2, 1),
        Dataset.COMPLETENESS_FAILURES: (3, 1, 2, 0),
        Dataset.DELAY_BUCKETS: (1, 3, 1, 3),
    }
    changes = store.week(
        changes_table_name(Dataset.COMPLETENESS_FAILURES), WEEK_END
    ).select("change", "decision_id")
    assert sorted(changes.collect()) == [("withdrawn", "d1"), ("withdrawn", "d2")]
