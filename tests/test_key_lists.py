"""Tests for Parquet page pruning when filtering a sorted table by a key list."""

import pytest
from pyspark.sql.functions import col, format_string, lit

from alertctl.operators.key_lists import KeyList
from alertctl.period import DEFAULT_RUN
from alertctl.sinks.carried import BalanceStateStore
from tests.builders import DAY
from tests.plans import count_scanned_rows
from tests.sessions import create_isolated_session

ACCOUNTS, PAGE_ROWS = 100_000, 100


@pytest.fixture(scope="module")
def stored_week(spark, tmp_path_factory):
    session = create_isolated_session(
        spark,
        {
            "parquet.page.row.count.limit": str(PAGE_ROWS),
            "spark.sql.adaptive.enabled": "false",
        },
    )
    columns = {
        "ar_id": format_string("%020d", "id"),
        "snap_dt": lit(DAY),
        "bal": col("id").cast("decimal(18,2)"),
    }
    state_store = BalanceStateStore(session, str(tmp_path_factory.mktemp("carried")))
    state_store.roll(
        lambda days: session.range(ACCOUNTS).withColumns(columns), DEFAULT_RUN.week_end
    )
    return state_store.restored(state_store.week(DEFAULT_RUN.week_end).read())


def sought(df, account_numbers) -> KeyList:
    account_ids = [f"{number:020}" for number in account_numbers]
    return KeyList(
        df.sparkSession.createDataFrame(
            zip([*account_ids, *account_ids, None]), "ar_id string"
        ),
        "ar_id",
    )


def test_sorted_lookup_scans_one_page_per_key_while_plain_filter_scans_most_rows(
    stored_week,
):
    account_numbers = range(7, ACCOUNTS, ACCOUNTS // 69)
    keys = sought(stored_week, account_numbers)
    assert count_scanned_rows(keys.rows_of(stored_week)) > 0.9 * ACCOUNTS
    result = keys.rows_of(stored_week, is_sorted=True)
    assert count_scanned_rows(result) <= len(account_numbers) * PAGE_ROWS
    assert sorted(row.bal for row in result.collect()) == list(account_numbers)


@pytest.mark.parametrize(
    "count",
    [0, 1000, 6000],
    ids=["no key", "more keys than ranges", "too many to list"],
)
def test_key_list_of_any_size_returns_each_matching_row_once(stored_week, count):
    account_numbers = range(0, 13 * count, 13)
    result = sought(stored_week, account_numbers).rows_of(stored_week, is_sorted=True)
    assert sorted(row.bal for row in result.collect()) == list(account_numbers)
