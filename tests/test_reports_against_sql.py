"""Check that every report with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from alertctl import ControlRun
from alertctl.catalog import reports
from alertctl.crosscheck import render_sql, statements
from tests.comparison import assert_tables_equal, run_sql

REPORTS_WITH_SQL = sorted(set(reports()) & set(statements()))
SESSION_BY_DATA_FIXTURE = {
    "small_data": "spark",
    "awkward_data": "strained_spark",
    "empty_data": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases' reports concurrently, since each uses only one core on small data."""

    def run_report(name, session, data_dir):
        return reports()[name](session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(
                run_report,
                case["name"],
                *map(
                    request.getfixturevalue,
                    (SESSION_BY_DATA_FIXTURE[case["data"]], case["data"]),
                )
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
@pytest.mark.parametrize("data", SESSION_BY_DATA_FIXTURE)
def test_report_matches_reference_sql(results, request, data, name):
    expected = run_sql(render_sql(name), request.getfixturevalue(data))
    assert_tables_equal(results[data, name].result(), expected)
    assert expected.num_rows > 0 or data == "empty_data"


@pytest.mark.parametrize(
    "name", ["reconcile_week", "accuracy_verdicts", "holiday_calendar"]
)
@pytest.mark.parametrize(
    "run",
    [ControlRun(date(2024, 10, 29)), ControlRun(date(2024, 10, 30), initial=True)],
)
def test_reports_respect_run_parameters(spark, awkward_data, name, run):
    assert_tables_equal(
        reports()[name](spark, awkward_data, run),
        run_sql(render_sql(name, run), awkward_data),
    )
