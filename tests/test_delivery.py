"""Tests for the delivery rules, using hand-built rows with manually derived outcomes."""

from datetime import date
from decimal import Decimal

import pytest

from alertctl.plans.controls.tables import completeness_control, timeliness_control
from alertctl.plans.delivery.details import (
    completeness_fail_detail,
    timeliness_fail_detail,
)
from alertctl.plans.delivery.investigations import (
    second_pass_matches,
    unmatched_message_causes,
)
from alertctl.plans.delivery.reconciliation import (
    reconcile_outcome_split,
    reconcile_week,
)
from alertctl.plans.feeds.duplicates import removed_duplicates
from alertctl.plans.feeds.extracts import extract_week_decisions
from tests.builders import CLIENT, decision, message, write_tables
from tests.comparison import assert_tables_equal

EARLIER = "2024-10-31T15:00:00Z"


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    decisions = [
        decision(1),
        decision(2),
        decision(3, accountId=None),
        decision(4, decisionId=None),
        decision(4, decisionId=None),
        decision(5),
        decision(6, decisionId="d5", processed=EARLIER, activity="AlertSuppression"),
        decision(7, transactionTimestamp="2024-11-05T07:59:59Z", processingCentre="B"),
        decision(8, transactionTimestamp="2024-11-05T07:59:59Z"),
        decision(9, landed=date(2024, 10, 22)),
    ]
    messages = [
        message(101, "d1", source="2024-10-31T16:30:00.999Z"),
        message(102, "d2", processed=None),
        message(103, "d2", source="2024-10-31T16:30:01Z"),
        message(104, None, source="2024-10-31T16:01:00Z"),
        message(105, "d5", alertAmount="1"),
        message(107, "d7"),
        message(108, "d8", source="2024-11-05T08:00:00Z"),
        message(109, "d9", source="2024-10-30T03:59:59Z"),
        message(110, "d3", source=None),
        message(111, "stray", source=None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("week"), decision_feed=decisions, inbox_feed=messages
    )


def test_assigns_one_outcome_per_decision_and_message(spark, week):
    rows = (
        reconcile_week(spark, week)
        .select("decision_event_id", "inbox_event_id", "outcome")
        .collect()
    )
    assert len(rows) == 9
    assert set(rows) == {
        (1, 101, "met_time"),
        (2, 103, "late"),
        (3, None, "decision_only"),
        (4, None, "decision_only"),
        (7, 107, "met_time"),
        (None, 104, "inbox_only"),
        (None, 105, "inbox_only"),
        (None, 108, "buffer"),
        (None, 109, "utc_issue"),
    }


def test_message_with_null_timestamp_is_classified_as_late_or_remaining(
    spark, week, tmp_path
):
    counts = dict(
        reconcile_outcome_split(spark, week, output_dir=str(tmp_path)).collect()
    )
    assert (counts["late"], counts["decision_only"], counts["remaining"]) == (2, 1, 1)
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("outcomes/outcome=*")
    } == {f"outcome={name}" for name in counts}


def test_null_accounts_are_excluded_from_volume_but_not_amounts(spark, week):
    def collect_totals(report):
        return {
            (row.segment10, row.comments): (row.volume, row.bal)
            for row in report(spark, week).collect()
        }

    oct_pass = ("202410", "Pass")
    oct_fail = ("202410", "Potential Fail")
    nov_pass = ("202411", "Pass")
    assert collect_totals(timeliness_control) == {
        oct_pass: (1, 50),
        oct_fail: (2, 150),
        nov_pass: (1, 50),
    }
    assert collect_totals(completeness_control) == {
        oct_pass: (2, 100),
        oct_fail: (1, 100),
        nov_pass: (1, 50),
    }


def test_timeliness_failures_include_completeness_failures_and_store_no_client_id(
    spark, week, tmp_path
):
    late_or_missing_df = timeliness_fail_detail(spark, week, output_dir=str(tmp_path))
    missing_df = completeness_fail_detail(spark, week, output_dir=str(tmp_path))
    assert_tables_equal(
        late_or_missing_df.filter("total_minutes is null").select(*missing_df.columns),
        missing_df,
    )
    assert late_or_missing_df.filter(
        "decision_id = 'd2'"
    ).first().total_minutes == Decimal("30.02")
    log_dir = tmp_path / "editions"
    for table_dir in set(tmp_path.iterdir()) - {log_dir}:
        assert CLIENT not in str(spark.read.parquet(str(table_dir)).collect())
    assert not any(
        CLIENT.encode() in file.read_bytes()
        for file in log_dir.rglob("*")
        if file.is_file()
    )


def test_classifies_unmatched_messages_by_cause(spark, week):
    causes = dict(
        unmatched_message_causes(spark, week)
        .select("inbox_event_id", "cause")
        .collect()
    )
    assert causes == {
        104: "no_id",
        105: "suppressed",
        108: "other_week",
        109: "not_extracted",
    }


def test_matches_on_account_and_amount_when_decision_id_is_missing(spark, week):
    assert set(second_pass_matches(spark, week).collect()) == {
        (3, 0, None, None),
        (4, 1, 104, 60),
    }


def test_retained_rows_and_removed_duplicates_reconcile_to_extract(
    spark, week, tmp_path
):
    removed_df = removed_duplicates(spark, week, output_dir=str(tmp_path))
    assert sorted(removed_df.select("event_id", "kept_event_id").collect()) == [
        (4, 4),
        (5, 6),
        (102, 103),
    ]
    extract_df = extract_week_decisions(spark, week)
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/decision_duplicates").select(
            *extract_df.columns
        ),
        extract_df,
    )
