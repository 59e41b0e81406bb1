"""Test reports on small synthetic datasets against manually calculated expected results."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from alertctl import ControlRun, Rules
from alertctl.period import DEFAULT_RUN
from tests.builders import (
    ACCOUNT,
    AR_ID,
    DAY,
    balance,
    decision,
    make_envelope,
    message,
)
from tests.examples import (
    EARLIER,
    MONDAY,
    SUPPRESSED,
    alerts,
    day,
    make_account_holder,
    make_holiday,
    sort_rows,
    warehouse,
)


def test_decision_funnel_accounts_for_all_rows_and_matches_reconciliation(report):
    feed = [
        make_envelope(1, '{"alertType":"BAL'),
        decision(2, alertType="OTHER"),
        decision(3, transactionTimestamp="soon"),
        decision(4, transactionTimestamp="2024-10-28T23:59:59Z"),
        *[decision(5)] * 2,
        decision(6, decisionId="d7"),
        decision(7, **SUPPRESSED, **EARLIER),
        decision(8, transactionTimestamp="2024-10-29T03:59:59Z"),
        decision(9, decisionId=None),
        decision(10, landed=date(2024, 10, 22)),
    ]
    assert [count for _, _, count in report("decision_funnel", decision_feed=feed)] == [
        1,
        1,
        1,
        1,
        2,
        1,
        1,
        2,
    ]
    assert [row[0] for row in report("reconcile_week", decision_feed=feed)] == [5, 9]


def test_conflicting_resends_flags_differing_or_missing_values(report):
    feed = [
        decision(1),
        decision(2, decisionId="d1"),
        decision(3),
        decision(5, decisionId=None),
    ]
    feed += [decision(4, decisionId="d3", alertAmount="", **SUPPRESSED, **EARLIER)] * 2
    assert report("conflicting_resends", decision_feed=feed) == [
        ("d3", 4, 3, "activity,alert_amount")
    ]


def test_late_arriving_rows_restate_outcomes(report):
    prior_week_ts = "2024-10-25T16:00:00Z"
    landed_on_time = {"landed": date(2024, 10, 28)}
    decisions = [
        decision(event_id, transactionTimestamp=prior_week_ts, **landed_on_time)
        for event_id in (1, 2, 3)
    ]
    decisions += [
        decision(4, transactionTimestamp=prior_week_ts),
        decision(5, decisionId="d2", **SUPPRESSED, **EARLIER),
    ]
    actual = report(
        "restated_outcomes",
        decision_feed=[*decisions, decision(6)],
        inbox_feed=[message(1, "d1")],
    )
    assert actual == [
        ("d1", "decision_only", "late", "changed"),
        ("d2", "decision_only", None, "removed"),
        ("d4", None, "decision_only", "added"),
    ]


def test_recovery_uses_seven_day_lookahead_and_per_alert_threshold(report):
    late_alert = (1801, {"thresholdAmount": "200"})
    undelivered_alert = (None, {"thresholdAmount": "201"})
    feeds = alerts(
        (0, {}), (0, {}), late_alert, undelivered_alert, (0, make_account_holder(9))
    )
    closing_balances = {-1: 999, 0: 50, 1: None, 2: 100, 5: -1, 7: 200, 8: 999}
    actual = report(
        "recovery_after_alert",
        **feeds,
        balance_daily=[balance(day(n), bal) for n, bal in closing_balances.items()],
    )
    assert actual == [
        ("decision_only", None, 1, 1),
        ("late", 7, 1, 1),
        ("met_time", 2, 2, 2),
        ("met_time", None, 1, 0),
    ]


def test_outage_spans_midnight_and_ends_at_hour_with_no_alerts_or_half_on_time(report):
    undelivered = [None, None]
    delays_by_hour = {
        "10-31T23": [None, 4000, 5],
        "11-01T00": undelivered,
        "11-01T02": undelivered,
        "11-01T03": [*undelivered, 1, 1],
    }
    alert_specs = [
        (delay, {"transactionTimestamp": f"2024-{hour}:30:00Z"})
        for hour in delays_by_hour
        for delay in delays_by_hour[hour]
    ]
    bounds = [
        datetime(2024, 11, 1, tzinfo=UTC) + timedelta(hours=hour)
        for hour in (-1, 1, 2, 3)
    ]
    assert report("outage_episodes", **alerts(*alert_specs)) == [
        ("O", *bounds[:2], 2, 5, 4, 4000),
        ("O", *bounds[2:], 1, 2, 2, None),
    ]


def test_failure_pattern_requires_three_failures_and_twice_baseline_rate(report):
    feeds = alerts(
        *[(None, {"processingCentre": "Q", "accountStatus": None})] * 3, *[(0, {})] * 3
    )
    patterns = [
        ("Q", None, weekday, hour, 3, 3, 2.0)
        for weekday in (4, None)
        for hour in (12, None)
    ]
    assert report("delivery_failure_drivers", **feeds) == patterns


def test_subtotals_distinguish_null_status_from_rollup_and_count_distinct_clients(
    report,
):
    actual = report(
        "service_level_subtotals",
        **alerts(
            (None, {}), (None, {"accountStatus": None}), (0, make_account_holder(9))
        ),
    )
    status_groups = [
        (False, "A", 2, 1, 1),
        (False, None, 1, 1, 1),
        (True, None, 3, 2, 1),
    ]
    assert actual == sort_rows(
        (week is None, centre is None, all_statuses, week, centre, *group_values)
        for week in (MONDAY, None)
        for centre in ("O", None)
        for all_statuses, *group_values in status_groups
    )


def test_accuracy_estimate_weights_sample_and_is_exact_for_full_population(report):
    decisions_with_odd_ids_failing = [
        decision(n, previousBalance=("150", "99")[n % 2], **make_account_holder(n))
        for n in range(20)
    ]
    friday_decisions = [
        decision(
            20 + n,
            transactionTimestamp="2024-11-01T16:00:00Z",
            **make_account_holder(n),
        )
        for n in (0, 99)
    ]
    friday_decisions += [
        decision(
            22,
            transactionTimestamp="2024-11-01T16:00:00Z",
            previousBalance="99",
            **make_account_holder(2),
        )
    ]
    tables = {
        "decision_feed": decisions_with_odd_ids_failing + friday_decisions,
        **warehouse(*((n, n) for n in range(20))),
    }
    failure_count = sum(
        event_id % 2
        for event_id, sample_date, *_ in report("daily_sample", **tables)
        if sample_date == DAY
    )
    standard_error = 20 * math.sqrt(
        0.5 * failure_count / 10 * (1 - failure_count / 10) / 9
    )
    assert report("accuracy_rate_estimate", **tables) == [
        (
            DAY,
            20,
            10,
            failure_count,
            2 * failure_count,
            pytest.approx(standard_error),
            10,
        ),
        (day(1), 3, 3, 1, 1, 0, 1),
    ]


def test_message_account_overrides_sampled_decision_account_even_if_null(report):
    messages = [
        *[message(7, "d1", accountId="42")] * 2,
        message(8, "d1", accountId=None),
        message(9, None),
    ]
    decisions = [decision(1, **make_account_holder(1)), decision(2, decisionId=None)]
    actual = report("sample_with_inbox", decision_feed=decisions, inbox_feed=messages)
    expected = [
        (1, 7, "42", "42"),
        (1, 7, "42", "42"),
        (1, 8, None, None),
        (2, None, ACCOUNT, "1234567"),
    ]
    assert [(row[0], row[3], *row[-2:]) for row in actual] == expected


def test_sampled_clients_and_accounts_are_looked_up_independently(report):
    feed = [
        decision(1, **make_account_holder(1)),
        decision(2, **make_account_holder(2)),
    ]
    actual = report(
        "sampled_account_population",
        decision_feed=feed,
        **warehouse((1, 1), (1, 2), (1, 3), (3, 1)),
    )
    assert [row[:7] for row in actual] == [
        (1, f"{account:020}", DAY, 1, 0, 50, 150) for account in (1, 2)
    ]


def test_last_decision_per_local_day_selects_latest_and_breaks_ties_by_smallest_id(
    report,
):
    end_of_local_day = {"transactionTimestamp": "2024-11-01T03:59:59Z"}
    feed = [
        decision(1),
        decision(2, decisionId=None, **end_of_local_day),
        decision(3, decisionId="b", **end_of_local_day),
    ]
    feed += [decision(4, decisionId="a", **end_of_local_day, **SUPPRESSED)]
    feed += [decision(5, transactionTimestamp="2024-11-01T04:00:00Z")]
    actual = report(
        "last_decision_per_day",
        decision_feed=feed,
        holidays=[make_holiday(day(-1), "F")] * 2,
    )
    assert [(row[0], row[3], *row[-2:]) for row in actual] == [
        (4, DAY, True, MONDAY),
        (5, day(1), False, MONDAY),
    ]


def test_prior_balance_spans_date_gaps_but_does_not_skip_nulls(report):
    accounts = [{"ar_id": AR_ID, "snap_dt": day(n)} for n in (-30, 0, 0, 1, 2)]
    balances = [
        balance(day(-30), 70),
        balance(DAY, 40),
        balance(DAY, 40),
        balance(day(1), None),
    ]
    assert [
        row[1:]
        for row in report(
            "prior_balance", account_daily=accounts, balance_daily=balances
        )
    ] == [
        (day(-30), 70, None, 0),
        (DAY, 40, day(-30), 70),
        (day(1), None, DAY, 40),
        (day(2), None, day(1), 0),
    ]


def test_low_balance_period_ends_only_when_balance_reaches_threshold(report):
    closing_balances = [
        (0, 500),
        (1, 99),
        (1, 99),
        (2, None),
        (9, -5),
        (10, 100),
        (11, 200),
        (12, 1),
    ]
    assert report(
        "low_balance_spells",
        balance_daily=[balance(day(n), bal) for n, bal in closing_balances],
    ) == [
        (AR_ID, day(1), day(9), 2, -5, day(10)),
        (AR_ID, day(12), day(12), 1, 1, None),
    ]


def test_holiday_calendar_uses_latest_snapshot_and_includes_following_day(report):
    included = [
        make_holiday(DAY, "F"),
        make_holiday(day(1), "P", "QC"),
        make_holiday(day(7), "P", "ON"),
    ]
    excluded = [
        make_holiday(day(3), "P", "on"),
        make_holiday(day(3), "P", "BC"),
        make_holiday(day(3), "O"),
        make_holiday(day(9), "F"),
    ]
    excluded += [
        make_holiday(day(3), "F", edition=date(2024, 9, 30)),
        make_holiday(date(2021, 10, 31), "F"),
    ]
    expected = [
        (DAY, False),
        (day(1), False),
        (day(2), True),
        (day(7), False),
        (day(8), True),
    ]
    assert report("holiday_calendar", holidays=included + excluded) == expected


def test_outcomes_and_delay_buckets_use_configured_sla(report):
    feeds = alerts((600, {}), (601, {}), (1800, {}))
    run = ControlRun(DEFAULT_RUN.run_date, rules=Rules(600))
    assert [row[-1] for row in report("reconcile_week", run, **feeds)] == [
        "met_time",
        "late",
        "late",
    ]
    assert report("delay_buckets_by_day", run, **feeds) == [
        (DAY, "01 - Less than or equal to 10 minutes", "P", 1),
        (DAY, "02 - Greater than 10 mins and less than or equal to 60 mins", "F", 2),
    ]


def test_proposed_rules_shift_alerts_across_day_and_week_boundaries(report):
    def make_prairie_overrides(date_hour):
        return {
            "processingCentre": "P",
            "transactionTimestamp": f"2024-{date_hour}:30:00Z",
        }

    feeds = alerts(
        (121, {}),
        (121, {}),
        (None, make_prairie_overrides("10-29T04")),
        (120, make_prairie_overrides("11-05T05")),
    )
    actual = report(
        "rule_change_impact",
        **feeds,
        holidays=[make_holiday(DAY, "P", "QC"), make_holiday(MONDAY, "P", "BC")],
    )
    assert [
        tuple(value[:2] if isinstance(value, str) else value for value in row)
        for row in actual
    ] == [
        (day(-2), "de", "99", False, None, None, None, None, 1),
        (DAY, "me", "01", True, DAY, "la", "02", False, 2),
        (None, None, None, None, MONDAY, "me", "01", True, 1),
    ]


def test_weekly_coverage_audit_classifies_each_coverage_issue(report):
    prior_week = {"transactionTimestamp": "2024-10-25T16:00:00Z"}
    prior_week_end = date(2024, 10, 28)
    feed = [
        *[decision(1)] * 2,
        *[decision(2), decision(12, decisionId="d2", **prior_week)],
        *[decision(3, **prior_week, landed=day(1)), decision(13, decisionId="d3")],
        decision(4, **prior_week, landed=day(1)),
        decision(5, landed=date(2024, 10, 22)),
        *[decision(6, **prior_week, **SUPPRESSED), decision(16, decisionId="d6")],
        *[decision(7, **SUPPRESSED), decision(8, decisionId=None)],
    ]
    assert report("weekly_coverage_audit", decision_feed=feed) == [
        ("d1", MONDAY, 1, MONDAY, "tested"),
        ("d2", MONDAY, 2, prior_week_end, "tested_repeatedly"),
        ("d3", prior_week_end, 1, MONDAY, "wrong_week"),
        ("d4", prior_week_end, 0, None, "landed_late"),
        ("d5", MONDAY, 0, None, "not_extracted"),
        ("d6", None, 1, MONDAY, "not_due"),
    ]


def test_incorrect_suppression_is_counted_under_each_reason_code(report):
    cases = [
        (" A ,B,,A", "100"),
        ("A", "100"),
        ("A", "99"),
        ("a", "99"),
        (" , ", "100"),
        (None, "100"),
    ]
    feed = [
        decision(
            n,
            reasonCodes=codes,
            previousBalance=previous_balance,
            **make_account_holder(n),
            **SUPPRESSED,
        )
        for n, (codes, previous_balance) in enumerate(cases)
    ]
    feed.append(
        decision(6, reasonCodes="A", previousBalance="99", **make_account_holder(6))
    )
    actual = report(
        "suppression_reason_audit",
        decision_feed=feed * 2,
        **warehouse(*((n, n) for n in range(7))),
    )
    assert actual == [
        ("A", 3, 2, 1, 2),
        ("B", 1, 1, 0, 1),
        ("a", 1, 0, 0, 0),
        (None, 2, 2, 2, 2),
    ]
