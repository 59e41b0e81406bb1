"""Tests that settings snapshots give the same results as the full preference history without reading old partitions."""

import shutil
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from alertctl.catalog import reports
from alertctl.crosscheck import render_sql
from alertctl.period import DEFAULT_RUN
from alertctl.plans.accuracy.cases import accuracy_cases
from alertctl.plans.preferences.carried import SettingsStateStore, read_period_saves
from alertctl.plans.preferences.history import get_saves_source
from alertctl.sources.tables import get_table_path
from tests.builders import (
    DAY,
    to_arrow_table,
    corrupt_files,
    decision,
    save,
    write_tables,
)
from tests.comparison import assert_tables_equal, run_sql
from tests.examples import make_account_holder, warehouse

PREVIOUS_WEEK_END = DEFAULT_RUN.weeks_earlier(1).week_end
OLD_DATE = date(2023, 5, 1)


def saved(event_id: int, client_id: int, event_date: date, landing_date: date) -> dict:
    """Build a synthetic preference save event whose threshold equals its event ID."""
    key = {"clientId": str(client_id), "account": f"{client_id:07}"}
    return save(
        event_id,
        **key,
        threshold=str(event_id),
        source=f"{event_date}T00:00:00Z",
        landed=landing_date,
    )


@pytest.fixture(scope="module")
def rolled_run(strained_spark, awkward_data, tmp_path_factory):
    run = replace(DEFAULT_RUN, settings_dir=str(tmp_path_factory.mktemp("settings")))
    source = get_saves_source(strained_spark, awkward_data, run)
    SettingsStateStore(strained_spark, run).roll_forward(
        source, run.week_end, since=PREVIOUS_WEEK_END - timedelta(7)
    )
    return run


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    """Return a data directory with five alerted clients and a run with a settings snapshot for the previous week."""
    base_dir = tmp_path_factory.mktemp("worked")
    client_ids = range(1, 6)
    load_date = DEFAULT_RUN.preference_load_date
    superseded = [
        saved(21, 2, OLD_DATE, OLD_DATE),
        saved(22, 2, DEFAULT_RUN.start, PREVIOUS_WEEK_END),
    ]
    future_dated = [
        saved(31, 3, OLD_DATE, OLD_DATE),
        saved(32, 3, DAY, OLD_DATE),
        saved(33, 3, DAY + timedelta(1), OLD_DATE),
    ]
    late_and_older = [
        saved(41, 4, OLD_DATE, OLD_DATE),
        saved(42, 4, OLD_DATE - timedelta(1), DAY),
    ]
    late_and_newer = [
        saved(51, 5, OLD_DATE, OLD_DATE),
        saved(52, 5, OLD_DATE + timedelta(1), DAY),
    ]
    data_dir = write_tables(
        base_dir / "lake",
        decision_feed=[
            decision(client_id, **make_account_holder(client_id))
            for client_id in client_ids
        ],
        preference_load=[saved(11, 1, load_date, load_date)],
        **warehouse(*zip(client_ids, client_ids)),
    )
    feed_df = spark.createDataFrame(
        to_arrow_table(
            "preference_feed",
            superseded + future_dated + late_and_older + late_and_newer,
        )
    )
    feed_df.write.partitionBy("partition_date").parquet(
        get_table_path(data_dir, "preference_feed"), "overwrite"
    )
    run = replace(DEFAULT_RUN, settings_dir=str(base_dir / "settings"))
    SettingsStateStore(spark, run).roll(
        get_saves_source(spark, data_dir, run), PREVIOUS_WEEK_END
    )
    return data_dir, run


def read_event_ids(spark, data_dir, run) -> list[int]:
    return sorted(
        row.event_id for row in read_period_saves(spark, data_dir, run).collect()
    )


@pytest.mark.parametrize("name", ["accuracy_census", "missed_alerts"])
def test_reports_from_snapshot_match_full_history(
    strained_spark, awkward_data, rolled_run, name
):
    assert_tables_equal(
        reports()[name](strained_spark, awkward_data, rolled_run),
        run_sql(render_sql(name), awkward_data),
    )


def test_snapshot_is_used_only_by_compatible_runs(spark, worked):
    data_dir, run = worked
    assert read_event_ids(spark, data_dir, run) == [11, 22, 31, 32, 33, 41, 42, 51, 52]
    assert read_event_ids(spark, data_dir, replace(run, initial=True)) == [
        11,
        21,
        22,
        31,
        32,
        33,
        41,
        42,
        51,
        52,
    ]
    assert read_event_ids(spark, data_dir, replace(run, landed_through=OLD_DATE)) == [
        11,
        21,
        31,
        32,
        33,
        41,
        51,
    ]
    assert read_event_ids(
        spark, data_dir, replace(run, preference_load_date=OLD_DATE)
    ) == [21, 22, 31, 32, 33, 41, 42, 51, 52]


def test_finds_old_future_dated_and_late_saves_without_reading_old_partitions(
    spark, worked, tmp_path
):
    data_dir = str(shutil.copytree(worked[0], tmp_path / "lake"))
    run = worked[1]
    files = tmp_path.glob("lake/preference_feed.parquet/*/*.parquet")
    assert corrupt_files(
        file for file in files if file.parent.name != f"partition_date={DAY}"
    )
    corrupt_files([Path(get_table_path(data_dir, "preference_load"))])
    thresholds = dict(
        accuracy_cases(spark, data_dir, run).select("clnt_no", "threshold").collect()
    )
    assert thresholds == {1: 11, 2: 22, 3: 32, 4: 41, 5: 52}
