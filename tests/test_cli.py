import re
from pathlib import Path

import pytest

from alertctl.catalog import reports
from alertctl.cli import MONITORS, main
from alertctl.crosscheck import render_sql
from alertctl.jobs.upserts import CurrentPreferences, StoredLedger
from alertctl.period import DEFAULT_RUN
from alertctl.plans.delivery.ledger import delivery_ledger
from alertctl.sinks.delimited import read_export
from alertctl.sinks.store import ControlStore
from alertctl.sources.tables import read_table, get_table_path
from alertctl.streaming import FirstMessages
from tests.comparison import assert_tables_equal, run_sql


@pytest.fixture
def command(spark, tiny_data, tmp_path):
    def run_cli(command_line, input_path=tiny_data, output_path=tmp_path):
        main(
            [*command_line.split(), f"--input={input_path}", f"--output={output_path}"]
        )

    return run_cli


def test_list_describes_reports_and_monitors(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert (
        "timeliness_control: How many" in stdout
        and "overdue_alerts: The alerts" in stdout
    )


def test_docs_list_all_reports_and_monitors():
    markdown = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| \[`(\w+)`", markdown, re.MULTILINE)) == sorted(
        [*reports(), *MONITORS]
    )


def test_run_applies_arguments_and_publish_exports_results(
    command, spark, tmp_path, capsys
):
    command("run --run-date 2024-10-31 --report-name Weekly")
    current_df = ControlStore(spark, str(tmp_path)).current.read()
    assert {
        (row.report_name, str(row.date_completed)) for row in current_df.collect()
    } == {("Weekly", "2024-10-31")}
    assert "Timeliness" in capsys.readouterr().out
    main(["publish", "--run-date=2024-10-31", f"--output={tmp_path}"])
    assert_tables_equal(
        read_export(spark, f"{tmp_path}/exports/weekly_control_run", current_df.schema),
        current_df,
    )


def test_runs_and_restates_week_from_landed_stores(
    command, spark, tiny_data, tmp_path, capsys
):
    store = ControlStore(spark, str(tmp_path))
    store.promote(spark.range(1))
    command("land --run-date 2024-10-31 --buckets 3 --verify")
    store_args = capsys.readouterr().out.removeprefix("Run with")
    command(f"run --run-date 2024-10-31 --landed-through 2024-10-27 {store_args}")
    command("restate --week-ending 2024-10-28")
    assert "withdrawn" in capsys.readouterr().out
    assert_tables_equal(
        store.current.read(),
        run_sql(render_sql("control_table", DEFAULT_RUN.weeks_earlier(1)), tiny_data),
    )
    main(["editions", f"--output={tmp_path}"])
    assert re.findall(
        r"2024-10-28, edition (\d) \(run of 2024-10-31", capsys.readouterr().out
    ) == ["2", "1"]

    ar_id = run_sql(
        "select min(ar_id) as least from account_daily where snap_dt = '2024-10-30'",
        tiny_data,
    )[0][0]
    date_args = "--first-day 2024-10-30 --last-day 2024-10-30"
    command(
        f"fetch --accounts {ar_id} {date_args}",
        tmp_path / "warehouse",
        tmp_path / "fetched",
    )
    expected = run_sql(
        f"select * from account_daily where ar_id = '{ar_id}' and snap_dt = '2024-10-30'",
        tiny_data,
    )
    assert_tables_equal(
        read_table(spark, f"{tmp_path}/fetched", "account_daily"), expected
    )
    with pytest.raises(FileNotFoundError, match="no finished landing 2"):
        command(
            f"fetch --landing 2 --accounts {ar_id} {date_args}",
            tmp_path / "warehouse",
            tmp_path / "fetched",
        )
    main(["landings", f"--output={tmp_path}/warehouse"])
    assert re.search(
        r"Landing 1, complete through \S+\nSuperseded:\n\Z", capsys.readouterr().out
    )


def test_report_writes_result_to_parquet(command, spark, tiny_data, tmp_path):
    command("report delay_bucket_report --run-date 2024-10-31")
    expected = run_sql(
        render_sql("delay_bucket_report", DEFAULT_RUN.weeks_earlier(1)), tiny_data
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/reports/delay_bucket_report"), expected
    )


def test_merge_commands_accept_landing_date_range(command, spark, tiny_data, tmp_path):
    command("merge-ledger --batch 1 --first-day 2024-01-01 --last-day 2024-10-20")
    main(["compact", "delivery_ledger", f"--output={tmp_path}"])
    command("merge-ledger --batch 2 --first-day 2024-10-21 --last-day 2024-12-31")
    assert (
        StoredLedger(spark, str(tmp_path)).read().count()
        == delivery_ledger(spark, tiny_data).count()
    )
    command("merge-preferences --first-day 2022-03-24 --last-day 2022-03-24")
    assert {
        row.origin for row in CurrentPreferences(spark, str(tmp_path)).read().collect()
    } == {"initial"}


def test_monitor_processes_backlog_from_copied_feed(
    command, spark, tiny_data, tmp_path
):
    command(
        "copy",
        get_table_path(tiny_data, "inbox_feed"),
        get_table_path(f"{tmp_path}/landing", "inbox_feed"),
    )
    command("monitor first_messages --files-per-batch 1", f"{tmp_path}/landing")
    main(["compact", "first_messages", f"--output={tmp_path}"])
    stored_df = (
        FirstMessages(spark, f"{tmp_path}/monitors/first_messages")
        .result()
        .drop("row_count")
    )
    assert_tables_equal(
        stored_df,
        run_sql(render_sql("first_messages"), tiny_data).select(stored_df.columns),
    )


def test_run_requires_run_date(command):
    with pytest.raises(SystemExit):
        command("run")
