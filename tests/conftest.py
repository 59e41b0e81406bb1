import os

import pytest

from alertctl import build_session
from alertctl.catalog import reports
from alertctl.operators.skew import HOT_ROWS_SETTING
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.examples import sort_rows
from tests.sessions import create_isolated_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that exercises large-data code paths: a hot-key threshold of 20 rows and no auto-broadcast.

    It also uses a time zone far from UTC with a half-hour offset, disables ANSI mode and enables dynamic
    partition overwrite. Results must not depend on any of these settings.
    """
    return create_isolated_session(
        spark,
        {
            HOT_ROWS_SETTING: "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.sources.partitionOverwriteMode": "dynamic",
        },
    )


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tiny_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def medium_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a report on the given tables and returns its rows as sorted tuples."""

    def run_report(name, *args, **tables):
        rows = (
            reports()[name](spark, write_tables(tmp_path / name, **tables), *args)
            .toArrow()
            .to_pylist()
        )
        return sort_rows(tuple(row.values()) for row in rows)

    return run_report
