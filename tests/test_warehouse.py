"""Test that the landed warehouse and balance state store match the source tables and scan only the required data."""

import re
import shutil
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from alertctl.catalog import reports
from alertctl.crosscheck import render_sql
from alertctl.jobs.warehouse import (
    reconcile_with_source,
    find_first_changed_day,
    summarize_sample_coverage,
    prepare_stores,
    with_store_dirs,
)
from alertctl.operators.skew import HOT_ROWS_SETTING
from alertctl.period import ALL_DAYS, DEFAULT_RUN, DateRange, utc_today, get_week_ending
from alertctl.plans.warehouse.balances import balance_forward_fill, get_balance_source
from alertctl.plans.warehouse.population import account_population
from alertctl.sinks.carried import BalanceStateStore
from alertctl.sinks.warehouse import LandedWarehouse
from alertctl.sources.snapshots import FOLDERS_PER_WEEK, account_bucket
from alertctl.sources.tables import SNAPSHOT_TABLES, read_table, get_table_path
from tests.builders import AR_ID, DAY, balance, corrupt_files, write_tables
from tests.comparison import assert_tables_equal, run_sql
from tests.plans import get_explain_output, compute_max_task_share, operators
from tests.sessions import create_isolated_session

MONDAYS = [date(2024, 10, 14) + timedelta(weeks=week) for week in range(4)]


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    return create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture(scope="module")
def landed_run(strained_spark, awkward_data, tmp_path_factory):
    run = with_store_dirs(DEFAULT_RUN, str(tmp_path_factory.mktemp("stores")))
    prepare_stores(strained_spark, awkward_data, run, buckets=5)
    return run


@pytest.fixture(scope="module")
def feeds_alone(awkward_data, tmp_path_factory):
    data_dir = str(
        shutil.copytree(awkward_data, tmp_path_factory.mktemp("feeds") / "lake")
    )
    corrupt_files(Path(get_table_path(data_dir, name)) for name in SNAPSHOT_TABLES)
    return data_dir


def write_snapshot_tables(
    data_dir: Path, *account_days: tuple[str, date], **tables
) -> str:
    """Write a row per (account, date) pair to all four snapshot tables and return the data directory."""
    rows = [
        {"clnt_no": 1, "ar_id": account, "snap_dt": day}
        for account, day in account_days
    ]
    return write_tables(data_dir, **dict.fromkeys(SNAPSHOT_TABLES, rows) | tables)


def make_accounts_df(spark, *account_ids):
    return spark.createDataFrame(zip(account_ids), "ar_id string")


@pytest.mark.parametrize(
    "name",
    [
        "accuracy_cases",
        "account_population",
        "balance_forward_fill",
        "decisions_without_snapshot",
        "enrolment_reconciliation",
    ],
)
def test_reports_from_stores_match_sql_without_source_snapshots(
    strained_spark, awkward_data, feeds_alone, landed_run, name
):
    assert_tables_equal(
        reports()[name](strained_spark, feeds_alone, landed_run),
        run_sql(render_sql(name), awkward_data),
    )


def test_sample_triggers_dynamic_partition_pruning_on_all_snapshot_scans(
    shuffling_spark, feeds_alone, landed_run
):
    plan = get_explain_output(
        reports()["accuracy_cases"](shuffling_spark, feeds_alone, landed_run)
    )
    filters = re.findall(r"^PartitionFilters: (.*)", plan, re.MULTILINE)
    assert len(filters) == 4
    assert all(
        "dynamicpruningexpression(account_bucket" in predicate
        and ">= 2024-10-28" in predicate
        for predicate in filters
    )
    assert plan.count("GreaterThanOrEqual(snap_dt,2024-10-22)") == 4


@pytest.mark.parametrize(("carried", "shuffles"), [(False, 0), (True, 1)])
def test_landed_tables_use_bucketed_joins(
    shuffling_spark, awkward_data, landed_run, carried, shuffles
):
    run = landed_run if carried else replace(landed_run, carried_dir=None)
    population_df = account_population(
        shuffling_spark, "an input that is never read", run
    )
    plan = get_explain_output(population_df)
    assert (operators(plan).count("Exchange"), plan.count("Bucketed: true")) == (
        shuffles,
        4,
    )
    assert_tables_equal(
        population_df, run_sql(render_sql("account_population"), awkward_data)
    )


def test_hot_account_does_not_skew_bucketed_join(spark, tmp_path):
    relations = [
        {"clnt_no": number, "ar_id": str(max(number, 3000)), "snap_dt": DAY}
        for number in range(9000)
    ]
    data_dir = write_snapshot_tables(
        tmp_path / "lake",
        *((str(n), DAY) for n in range(3000, 9000)),
        relation_daily=relations,
    )
    settings = {HOT_ROWS_SETTING: "100", "spark.sql.adaptive.enabled": "false"}
    session = create_isolated_session(
        spark, {**settings, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    run = replace(DEFAULT_RUN, warehouse_dir=str(tmp_path / "landed"))
    LandedWarehouse(session, run.warehouse_dir).land(data_dir, buckets=8)
    population_df = account_population(session, data_dir, run)
    assert compute_max_task_share(population_df) < 0.15
    assert_tables_equal(
        population_df, run_sql(render_sql("account_population"), data_dir)
    )


@pytest.mark.parametrize("listed_keys", [0, 100])
def test_fetch_returns_full_rows_regardless_of_key_list_limit(
    spark, awkward_data, landed_run, monkeypatch, listed_keys
):
    monkeypatch.setattr("alertctl.operators.key_lists.LISTED_KEYS", listed_keys)
    keys_sql = "select distinct clnt_no, ar_id from relation_daily order by all limit 3"
    duplicate_and_null_keys_sql = (
        f"({keys_sql}) union all ({keys_sql}) union all select null, null"
    )
    keys_df = spark.createDataFrame(run_sql(duplicate_and_null_keys_sql, awkward_data))
    fetched = LandedWarehouse(spark, landed_run.warehouse_dir).fetch(
        keys_df, keys_df, DateRange(date(2024, 10, 20), DAY)
    )
    for name, df in fetched.tables().items():
        key_columns = {*keys_df.columns} & {*df.columns}
        predicate = " and ".join(
            f"{key} in (select {key} from ({keys_sql}))" for key in key_columns
        )
        expected_sql = f"select * from {name} where {predicate} and snap_dt between '2024-10-20' and '{DAY}'"
        assert_tables_equal(df, run_sql(expected_sql, awkward_data))


def test_fetch_prunes_other_buckets_and_weeks(spark, tmp_path):
    data_dir = write_snapshot_tables(
        tmp_path / "lake",
        *((str(number), day) for number in range(20) for day in MONDAYS[2:]),
    )
    warehouse = LandedWarehouse(spark, str(tmp_path / "it's landed"))
    accounts_df = make_accounts_df(spark, "7")
    warehouse.land(data_dir, buckets=4)
    target_partition = f"week_ending={MONDAYS[3]}/account_bucket={accounts_df.select(account_bucket(4)).first()[0]}/"
    assert (
        corrupt_files(
            file
            for file in tmp_path.glob("it's landed/**/*.parquet")
            if target_partition not in str(file)
        )
        == 4 * 7
    )
    fetched = warehouse.fetch(accounts_df, days=DateRange(DAY)).tables().values()
    assert [df.select("ar_id", "snap_dt").collect() for df in fetched] == [
        [("7", MONDAYS[3])]
    ] * 4


def test_fetch_prunes_buckets_within_shared_partition_dirs(spark, tmp_path):
    data_dir = write_snapshot_tables(
        tmp_path / "lake", *((str(number), DAY) for number in range(1000))
    )
    warehouse = LandedWarehouse(spark, str(tmp_path / "landed"))
    accounts_df = make_accounts_df(spark, "7", "70", "700")
    warehouse.land(data_dir, buckets=47)
    files = list(tmp_path.glob("landed/**/*.parquet"))
    assert (len(files), len({file.parent for file in files})) == (
        4 * 47,
        4 * FOLDERS_PER_WEEK,
    )
    bucket_suffixes = {
        f"_{row[0]:05}.c000" for row in accounts_df.select(account_bucket(47)).collect()
    }
    assert corrupt_files(
        file
        for file in files
        if not any(suffix in file.name for suffix in bucket_suffixes)
    ) == 4 * (47 - len(bucket_suffixes))
    fetched = warehouse.fetch(accounts_df).tables().values()
    assert [sorted(row.ar_id for row in df.collect()) for df in fetched] == [
        ["7", "70", "700"]
    ] * 4


def test_incremental_landing_applies_corrections_and_recovers_from_failure(
    strained_spark, tmp_path
):
    def find_mismatched_dates(data_dir) -> set[date]:
        return {
            row.snap_dt
            for row in reconcile_with_source(warehouse, data_dir, ALL_DAYS)
            .filter("not same")
            .collect()
        }

    warehouse = LandedWarehouse(strained_spark, str(tmp_path / "landed"))
    with pytest.raises(FileNotFoundError, match="Land it first"):
        warehouse.snapshots()
    original_dir = write_snapshot_tables(
        tmp_path / "original", *((account, day) for account in "abc" for day in MONDAYS)
    )
    warehouse.land(original_dir, DateRange(last=MONDAYS[2]), buckets=2)
    with pytest.raises(FileNotFoundError, match=f"complete through {MONDAYS[2]}"):
        warehouse.snapshots(DEFAULT_RUN.snapshot_days)

    account_days = [(account, MONDAYS[0]) for account in "abc"] + [
        (account, MONDAYS[1]) for account in "abx"
    ]
    corrected_dir = write_snapshot_tables(
        tmp_path / "corrected", *account_days, ("a", MONDAYS[3])
    )
    oldest_files = set(
        tmp_path.glob(f"landed/*/*/week_ending={MONDAYS[0]}/*/*.parquet")
    )
    warehouse.land(corrected_dir, buckets=99)
    assert (
        find_mismatched_dates(corrected_dir) == {MONDAYS[1]}
        and warehouse.snapshots().buckets == 2
    )
    assert find_first_changed_day(warehouse, corrected_dir) == MONDAYS[1]
    assert oldest_files and all(file.exists() for file in oldest_files)

    watermark = warehouse.complete_through()
    corrupt_files([Path(get_table_path(original_dir, "deposit_daily"))])
    with pytest.raises(Py4JJavaError):
        warehouse.land(original_dir, DateRange(MONDAYS[1]))
    assert warehouse.complete_through() == watermark and find_mismatched_dates(
        corrected_dir
    ) == {MONDAYS[1]}
    uncommitted_dirs = {
        f"file:{directory}"
        for directory in tmp_path.glob("landed/*/landing=3/week_ending=*")
    }
    assert uncommitted_dirs and uncommitted_dirs.isdisjoint(warehouse.superseded())
    warehouse.land(corrected_dir, DateRange(MONDAYS[1]))
    assert find_mismatched_dates(corrected_dir) == set() and uncommitted_dirs <= set(
        warehouse.superseded()
    )


def test_readers_have_snapshot_isolation_across_landings(spark, tmp_path):
    def collect_account_ids(snapshots) -> list[list[str]]:
        return [
            sorted(row.ar_id for row in df.collect())
            for df in snapshots.tables().values()
        ]

    path = str(tmp_path / "landed")
    warehouse = LandedWarehouse(spark, path)
    warehouse_v1 = LandedWarehouse(spark, path, as_of=1)
    assert warehouse.superseded() == []
    warehouse.land(
        write_snapshot_tables(
            tmp_path / "original", ("kept", MONDAYS[0]), ("wrong", MONDAYS[1])
        ),
        buckets=2,
    )
    original_snapshots = warehouse.snapshots()
    warehouse.land(
        write_snapshot_tables(
            tmp_path / "corrected", ("kept", MONDAYS[0]), ("right", MONDAYS[1])
        )
    )
    assert (
        collect_account_ids(original_snapshots)
        == collect_account_ids(warehouse_v1.snapshots())
        == [["kept", "wrong"]] * 4
    )

    assert warehouse.superseded(keep=2) == []
    superseded_dirs = [
        f"{path}/{table}/landing=1/week_ending={MONDAYS[1]}"
        for table in SNAPSHOT_TABLES
    ]
    assert warehouse.superseded() == [
        f"file:{directory}" for directory in superseded_dirs
    ]
    for directory in superseded_dirs:
        shutil.rmtree(directory)
    assert collect_account_ids(warehouse.snapshots()) == [["kept", "right"]] * 4
    with pytest.raises(FileNotFoundError, match="has been removed"):
        warehouse_v1.snapshots()
    with pytest.raises(FileNotFoundError, match="no finished landing 3"):
        LandedWarehouse(spark, path, as_of=3).snapshots()


def test_next_landing_ingests_late_arriving_rows(spark, tmp_path, monkeypatch):
    def land_on(today, *account_days):
        monkeypatch.setattr("alertctl.sinks.warehouse.utc_today", lambda: today)
        warehouse.land(
            write_snapshot_tables(tmp_path / str(today), *account_days), buckets=2
        )

    warehouse = LandedWarehouse(spark, str(tmp_path / "landed"))
    on_time = [("a", MONDAYS[2]), ("a", DAY)]
    assert find_first_changed_day(warehouse, "an input that is never read") is None
    land_on(DAY + timedelta(1), *on_time)
    land_on(DAY + timedelta(8), *on_time, ("late", MONDAYS[2]))
    assert warehouse.table("account_daily", DateRange(last=MONDAYS[2])).count() == 2


def test_partitions_are_discovered_for_store_not_in_catalog(
    spark, awkward_data, landed_run, tmp_path
):
    copied_warehouse = LandedWarehouse(
        spark, str(shutil.copytree(landed_run.warehouse_dir, tmp_path / "moved"))
    )
    assert_tables_equal(
        copied_warehouse.snapshots().without_buckets().deposits,
        run_sql("select * from deposit_daily", awkward_data),
    )


def test_sample_coverage_reports_days_per_table_and_opening_balance(spark, tmp_path):
    relations = [
        {"clnt_no": client, "ar_id": "a", "snap_dt": DAY - timedelta(client)}
        for client in (1, 1, 2, 3)
    ]
    balances = [
        balance(date(2020, 1, 1), 5, "a"),
        balance(date(2021, 1, 1), None, "a"),
        balance(DAY, 7, "a"),
    ]
    data_dir = write_snapshot_tables(
        tmp_path,
        ("a", DAY),
        ("a", MONDAYS[1]),
        relation_daily=relations,
        balance_daily=balances,
    )
    warehouse = LandedWarehouse(spark, str(tmp_path / "landed"))
    warehouse.land(data_dir)
    sample_df = spark.createDataFrame(
        [(1, "a"), (None, "a"), (2, "unknown"), (9, None)],
        "clnt_no bigint, ar_id string",
    )
    assert sorted(
        summarize_sample_coverage(warehouse, sample_df, DEFAULT_RUN)
        .drop("week_ending")
        .collect()
    ) == [
        ("a", 2, 2, 1, 1, 1, date(2021, 1, 1), None),
        ("unknown", 0, 0, 0, 0, 0, None, None),
    ]


def test_balances_are_read_incrementally_and_retained_for_inactive_accounts(
    spark, tmp_path
):
    balances = [
        balance(date(2023, 10, 1), 250),
        balance(MONDAYS[0], 5, "null"),
        balance(MONDAYS[1], None, "null"),
    ]
    balances += [
        balance(MONDAYS[0], 1, "busy"),
        *[balance(MONDAYS[1], 2, "busy")] * 2,
        balance(DAY, 3, "busy"),
    ]
    unpartitioned_dir = write_snapshot_tables(
        tmp_path / "flat",
        (AR_ID, DAY),
        ("null", DAY),
        ("busy", DAY),
        balance_daily=balances,
    )
    data_dir = str(
        shutil.copytree(
            unpartitioned_dir,
            tmp_path / "lake",
            ignore=shutil.ignore_patterns("balance*"),
        )
    )
    read_table(spark, unpartitioned_dir, "balance_daily").write.partitionBy(
        "snap_dt"
    ).parquet(get_table_path(data_dir, "balance_daily"))
    run = replace(DEFAULT_RUN, carried_dir=str(tmp_path / "carried"))
    state_store = BalanceStateStore(spark, run.carried_dir)
    for monday in MONDAYS[:2]:
        state_store.roll(get_balance_source(spark, data_dir, DEFAULT_RUN), monday)
        assert corrupt_files(
            file
            for file in tmp_path.glob("lake/*/*/*.parquet")
            if file.parent.name <= f"snap_dt={monday}"
        )
    assert corrupt_files(tmp_path.glob(f"carried/week_ending={MONDAYS[0]}/*/*.parquet"))
    population_df = account_population(spark, data_dir, run)
    assert dict(population_df.select("ar_id", "bal_yesterday").collect()) == {
        AR_ID: 250,
        "null": 0,
        "busy": 2,
    }
    assert set(
        re.findall(r"snap_dt=([\d-]+)", " ".join(population_df.inputFiles()))
    ) == {str(DAY)}
    filled_df = balance_forward_fill(spark, data_dir, run).filter(f"snap_dt = '{DAY}'")
    assert dict(filled_df.select("ar_id", "bal").collect()) == {
        AR_ID: 250,
        "null": 5,
        "busy": 3,
    }


def test_roll_forward_backfills_gaps_and_propagates_corrections(spark, tmp_path):
    def make_balance_source(amount):
        data_dir = write_tables(
            tmp_path / str(amount), balance_daily=[balance(MONDAYS[1], amount)]
        )
        return get_balance_source(spark, data_dir, DEFAULT_RUN)

    def get_stored_balances() -> dict:
        return dict(state_store.history().select("week_ending", "last_bal").collect())

    state_store = BalanceStateStore(spark, str(tmp_path / "carried [by week]"))
    assert (
        get_stored_balances() == {}
        and state_store.roll_forward(make_balance_source(1), MONDAYS[0]) == MONDAYS[:1]
    )
    assert state_store.roll_forward(make_balance_source(2), MONDAYS[3]) == MONDAYS[1:]
    assert state_store.roll_forward(
        make_balance_source(3), MONDAYS[3]
    ) == [] and get_stored_balances() == dict.fromkeys(MONDAYS[1:], 2)
    assert (
        state_store.roll_forward(
            make_balance_source(4), MONDAYS[1], since=date(2024, 10, 17)
        )
        == MONDAYS[1:]
    )
    assert get_stored_balances() == dict.fromkeys(MONDAYS[1:], 4)
    assert (
        state_store.roll_forward(
            make_balance_source(5), MONDAYS[0], since=date(2020, 1, 1)
        )
        == MONDAYS
    )
    for day in (DAY, get_week_ending(utc_today())):
        with pytest.raises(ValueError, match="Monday that is over"):
            state_store.roll(make_balance_source(6), day)


@pytest.mark.parametrize("rolled", [[], MONDAYS[:1], MONDAYS[2:]])
def test_population_is_correct_without_balance_state_for_run_week(
    spark, awkward_data, tmp_path, rolled
):
    for monday in rolled:
        BalanceStateStore(spark, str(tmp_path)).roll(
            get_balance_source(spark, awkward_data, DEFAULT_RUN), monday
        )
    population_df = account_population(
        spark, awkward_data, replace(DEFAULT_RUN, carried_dir=str(tmp_path))
    )
    assert_tables_equal(
        population_df, run_sql(render_sql("account_population"), awkward_data)
    )
