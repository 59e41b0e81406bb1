"""Tests for physical plan properties that matter at scale but do not show in results on small data."""

import re
from datetime import date

import pytest

from alertctl.catalog import reports
from alertctl.jobs.backfill import PartitionedFeeds
from alertctl.period import DEFAULT_RUN
from alertctl.plans.controls.findings import Findings
from alertctl.sinks.store import Dataset
from alertctl.sources.tables import PARSING_TASKS_SETTING
from tests.plans import get_explain_output, operators
from tests.sessions import create_isolated_session


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    return create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture(scope="module")
def plan_of(shuffling_spark, tiny_data):
    return lambda name, data_dir=tiny_data: get_explain_output(
        reports()[name](shuffling_spark, data_dir)
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("parse_decision_feed", 0),
        ("reconcile_week", 2),
        ("delivery_ledger", 2),
        ("timeliness_control", 3),
        ("restated_outcomes", 1),
        ("prior_balance", 2),
        ("account_population", 5),
        ("accuracy_control", 6),
        ("weekly_coverage_audit", 2),
        ("snapshot_coverage", 2),
        ("account_state_spans", 2),
    ],
)
def test_shuffle_count_is_independent_of_data_size(
    plan_of, medium_data, name, shuffles
):
    plan_nodes = operators(plan_of(name))
    assert plan_nodes.count("Exchange") == shuffles
    assert operators(plan_of(name, medium_data)) == plan_nodes


def test_feed_is_repartitioned_for_parsing_when_configured(spark, tiny_data):
    parsed_df = reports()["parse_decision_feed"](
        create_isolated_session(spark, {PARSING_TASKS_SETTING: "5"}), tiny_data
    )
    assert "RoundRobinPartitioning(5)" in get_explain_output(parsed_df)


@pytest.mark.parametrize(
    "name, documents",
    [
        ("extract_week_decisions", 2),
        ("timeliness_control", 3),
        ("delivery_ledger", 3),
        ("sent_status_report", 1),
    ],
)
def test_each_json_document_is_parsed_at_most_once(plan_of, name, documents):
    assert plan_of(name).count("from_json(") == documents


def test_partial_deduplication_runs_before_shuffle(plan_of):
    assert plan_of("reconcile_week").count("row_number(), 1, Partial") == 2


def test_partition_and_snapshot_date_filters_are_pushed_down(plan_of):
    assert (
        plan_of("timeliness_control").count(
            "GreaterThanOrEqual(partition_date,2024-10-23)"
        )
        == 2
    )
    assert (
        plan_of("account_population").count("GreaterThanOrEqual(snap_dt,2024-10-22)")
        == 3
    )


def test_snapshot_scans_filter_by_sampled_keys_and_prune_columns(plan_of):
    plan = plan_of("accuracy_verdicts")
    assert plan.count("BroadcastHashJoin LeftSemi") >= 5
    assert (plan.count("In(ar_id, ["), plan.count("In(clnt_no, [")) == (4, 1)
    assert "shrt_nm" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "accuracy_census",
        "preference_in_force",
        "second_pass_matches",
        "decision_anomaly_ranking",
    ],
)
def test_lookups_avoid_cross_joins_and_python_udfs(plan_of, name):
    slow_operators = {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    }
    assert not slow_operators & set(operators(plan_of(name)))


def test_detail_datasets_prune_partitions_by_outcome(shuffling_spark, tiny_data):
    datasets = Findings.compute(shuffling_spark, tiny_data, DEFAULT_RUN).datasets()
    for name in (
        Dataset.TIMELINESS_FAILURES,
        Dataset.COMPLETENESS_FAILURES,
        Dataset.INBOX_ONLY,
    ):
        assert re.search(
            r"PartitionFilters: .*outcome#\d+ = ", get_explain_output(datasets[name])
        )


def test_backfilled_week_prunes_date_partitions_of_both_feeds(
    shuffling_spark, tiny_data
):
    runs = DEFAULT_RUN.weekly_since(date(2024, 10, 17))
    plan = get_explain_output(
        PartitionedFeeds.read(shuffling_spark, tiny_data, runs).reconciled_alerts(
            runs[1]
        )
    )
    date_ranges = re.findall(r"PartitionFilters: .* >= ([\d-]+).* <= ([\d-]+)", plan)
    assert sorted(date_ranges) == [
        ("2024-10-14", "2024-10-23"),
        ("2024-10-15", "2024-10-21"),
    ]
