from datetime import date

import pytest

from alertctl import ControlRun
from alertctl.plans.calendars.runs import run_calendar


@pytest.mark.parametrize(
    "run_date, start, week_end, month_end",
    [
        ("2024-11-05", "2024-10-22", "2024-10-28", "2024-10-31"),
        ("2024-11-06", "2024-10-29", "2024-11-04", "2024-10-31"),
        ("2024-03-01", "2024-02-20", "2024-02-26", "2024-02-29"),
        ("2025-01-01", "2024-12-24", "2024-12-30", "2024-12-31"),
    ],
)
def test_reporting_week_rolls_over_on_wednesday(run_date, start, week_end, month_end):
    run = ControlRun(date.fromisoformat(run_date))
    assert [str(day) for day in (run.start, run.week_end, run.month_end)] == [
        start,
        week_end,
        month_end,
    ]


def test_initial_run_starts_at_launch_without_extending_snapshot_window():
    run = ControlRun(date(2024, 11, 7), initial=True)
    assert (run.start, run.partition_after) == (date(2022, 6, 30), date(2022, 6, 23))
    assert run.first_snapshot == date(2024, 10, 22)


def test_run_calendar_matches_control_run_dates(spark, tiny_data):
    for row in run_calendar(spark, tiny_data).collect():
        run = ControlRun(row.run_date)
        assert row[1:7] == (
            run.anchor,
            run.week_end,
            run.start,
            run.partition_after,
            run.first_snapshot,
            run.month_end,
        )
