"""Test the check and profiling reports on small synthetic datasets against hand-computed results."""

from decimal import Decimal

import pytest

from alertctl.period import DEFAULT_RUN
from tests.builders import ACCOUNT, DAY, balance, decision, make_envelope, message, save
from tests.examples import (
    EARLIER,
    MONDAY,
    SUPPRESSED,
    alerts,
    day,
    make_account_holder,
    make_holiday,
    warehouse,
)


def make_accuracy_cases() -> dict:
    """Build inputs with correct alerts for two joint owners, an incorrect suppression, and another event type."""
    decisions = [
        decision(1, **make_account_holder(1)),
        decision(2, **make_account_holder(1) | {"clientId": "2"}),
    ]
    decisions += [
        decision(
            3,
            **make_account_holder(3),
            **SUPPRESSED,
            alertAmount="100.01",
            previousBalance="n/a",
        )
    ]
    decisions += [decision(4, **make_account_holder(4), activity=" Other ")]
    tables = warehouse((1, 1), (2, 1), (3, 3), (4, 4))
    (
        tables["deposit_daily"][2]["dep_acct_sts"],
        tables["deposit_daily"][3]["dep_acct_sts"],
    ) = (2, 10)
    return {"decision_feed": decisions, **tables}


def test_verdict_check(report):
    assert report("verdict_check", **make_accuracy_cases()) == [
        ("AlertDecision", "Active", "Y", "Pass", 1),
        ("AlertSuppression", "Dormant", "N", "Potential Fail", 1),
    ]


def test_acceptance_flags(report):
    assert report("acceptance_flags", **make_accuracy_cases()) == [
        (1, "AlertDecision-Pass", "Y", "N"),
        (2, "AlertDecision-Pass", "Y", "N"),
        (3, "AlertSuppression-Potential Fail", "N", "Y"),
        (4, "Other-", "Y", "N"),
    ]


def test_status_frequencies(report):
    tables, unsampled = make_accuracy_cases(), [
        {"clnt_no": 5, "ar_id": "5", "snap_dt": DAY}
    ]
    tables |= {
        name: tables[name] + unsampled for name in ("relation_daily", "account_daily")
    }
    code_frequencies = [("0", 2, 50, 2, 50), ("10", 1, 25, 4, 100), ("2", 1, 25, 3, 75)]
    assert report("status_frequencies", **tables) == [
        ("population", "acct_status", "Invalid Status", 2, 40, 2, 40),
        ("population", "acct_status", "Valid Status", 3, 60, 5, 100),
        *(("population", "dep_acct_sts", *row) for row in code_frequencies),
        ("sample", "acct_status", "Invalid Status", 1, 25, 1, 25),
        ("sample", "acct_status", "Valid Status", 3, 75, 4, 100),
        *(("sample", "dep_acct_sts", *row) for row in code_frequencies),
    ]


def test_decisions_without_snapshot(report):
    snapshot_offsets = {1: [0], 2: [2, 4], 3: [-2, 1], 4: [-10, 5]}
    rows = [
        {"clnt_no": n, "ar_id": f"{n:020}", "snap_dt": day(offset)}
        for n, offsets in snapshot_offsets.items()
        for offset in offsets
    ]
    decisions = [decision(n, **make_account_holder(n)) for n in snapshot_offsets]
    tables = {"decision_feed": decisions, "relation_daily": rows, "account_daily": rows}
    assert [
        (row[0], *row[4:]) for row in report("decisions_without_snapshot", **tables)
    ] == [
        (2, day(2), day(2), "new"),
        (3, day(-2), day(1), "gap"),
        (4, None, None, "unknown"),
    ]


def test_sent_status_report(report):
    messages = [
        message(1, "a"),
        message(2, "a", alertSent="false", **EARLIER),
        *[message(3, None)] * 2,
    ]
    messages += [
        message(4, "b", accountId=""),
        message(5, "c", alertSent="TRUE", alertAmount=""),
    ]
    assert [row[1:7] for row in report("sent_status_report", inbox_feed=messages)] == [
        (DAY, "COM25", "Alert Sent", 1, 100, 200),
        (DAY, "COM26", "Alert Suppressed", 1, 50, 100),
        (DAY, None, None, 1, None, 100),
    ]


def test_duplicate_id_frequencies(report):
    decisions = [
        *map(decision, (1, 1, 2, 3, 4)),
        decision(5, decisionId="d1"),
        decision(6, decisionId=""),
    ]
    assert report(
        "duplicate_id_frequencies",
        decision_feed=decisions,
        inbox_feed=[message(1, "d1")] * 2,
    ) == [
        ("decision", 1, 3, 75, 3, 75),
        ("decision", 3, 1, 25, 4, 100),
        ("inbox", 2, 1, 100, 1, 100),
    ]


def test_fine_delay_buckets(report):
    rows = report(
        "fine_delay_buckets",
        **alerts(*((delay, {}) for delay in (-1, 0, 1800, 7200, 7201, 259_201, None))),
    )
    assert len(rows) == 17
    assert {row[1:3]: row[3] for row in rows if row[3]} == {
        (None, -1): 1,
        (0, 1800): 2,
        (3601, 7200): 1,
        (7201, 10_800): 1,
        (259_201, None): 1,
        (None, None): 1,
    }


def test_delay_minutes_histogram(report):
    feeds = alerts(*((delay, {}) for delay in (1800, 1801, 1859, 1860, None)))
    assert report("delay_minutes_histogram", **feeds) == [(30, 2), (32, 1), (None, 1)]


def test_payload_mismatches(report):
    decisions = [
        decision(1, alertAmount="1,000.00", thresholdAmount=""),
        *map(decision, (2, 3, 4)),
    ]
    messages = [
        message(1, "d1", alertAmount="1000", thresholdAmount=""),
        message(2, "d2", alertAmount="49.50"),
    ]
    messages += [
        message(3, "d3", accountId=ACCOUNT[1:], alertAmount="", thresholdAmount="5")
    ]
    assert report(
        "payload_mismatches", decision_feed=decisions, inbox_feed=messages
    ) == [
        ("d2", False, True, False, Decimal("-0.50")),
        ("d3", True, True, True, None),
    ]


def test_service_level_trend(report):
    def make_timestamp_field(offset):
        return {"transactionTimestamp": f"{day(offset)}T16:00:00Z"}

    feeds = alerts(
        (0, make_timestamp_field(-7)),
        (0, make_timestamp_field(-6)),
        (1801, make_timestamp_field(-6)),
        (None, make_timestamp_field(0)),
        (None, make_timestamp_field(0)),
    )
    assert report(
        "service_level_trend", holidays=[make_holiday(day(-7), "F")], **feeds
    ) == [
        ("O", day(-7), 1, 1, 0, 0, 1, 1, True),
        ("O", day(-6), 2, 1, 1, 0, 1 / 2, pytest.approx(2 / 3), True),
        ("O", day(0), 2, 0, 0, 2, 0, 1 / 4, False),
    ]


def test_most_affected_clients(report):
    twice_late = [
        (1801, make_account_holder(30)),
        (1801, make_account_holder(31) | {"clientId": "30"}),
        (0, make_account_holder(32) | {"clientId": "30"}),
    ]
    feeds = alerts(
        *twice_late,
        (None, make_account_holder(29)),
        (0, make_account_holder(1)),
        *((1801, make_account_holder(n)) for n in range(2, 25)),
    )
    assert report("most_affected_clients", **feeds) == [
        (MONDAY, 1, 30, 3, 2, 0, 2),
        (MONDAY, 2, 29, 1, 1, 1, 1),
        *((MONDAY, rank, rank - 1, 1, 1, 0, 1) for rank in range(3, 21)),
    ]


def test_feed_landing_profile(report):
    events = [
        *map(decision, (1, 1, 2)),
        decision(3, landed=day(-1)),
        decision(4, landed=day(9)),
    ]
    assert report(
        "feed_landing_profile", decision_feed=[*events, decision(5, processed="never")]
    ) == [
        ("decision_feed", -1, 1, 0, 0.25),
        ("decision_feed", 0, 2, 1, 0.75),
        ("decision_feed", 9, 1, 0, 1),
        ("decision_feed", None, 1, 0, None),
    ]


def test_payload_member_profile(report):
    payloads = ['{"a": 1, "a": 2}', '{"\\u0061": null, "b": {"c": 1}}', '{"cut": ']
    events = [
        make_envelope(n, payload, landed=day(n)) for n, payload in enumerate(payloads)
    ]
    assert report("payload_member_profile", inbox_feed=events) == [
        ("inbox_feed", "a", 2, 1, day(0), day(1)),
        ("inbox_feed", "b", 1, 0.5, day(1), day(1)),
    ]


def setting(client_id: int, event_id: int | None = None, **fields) -> dict:
    return save(
        event_id or client_id,
        clientId=str(client_id),
        account=f"{client_id:07}",
        **fields,
    )


def test_preference_breaches(report):
    preferences = [
        setting(1, active="TRUE"),
        setting(2, optOutDate="2024-05-01", active="true "),
        setting(3, threshold="75"),
    ]
    preferences += [setting(4, source="2024-10-31T16:00:01Z")]
    decisions = [
        *(decision(n, **make_account_holder(n)) for n in (1, 1, 2, 3, 4)),
        decision(5, **make_account_holder(2), **SUPPRESSED),
    ]
    assert report(
        "preference_breaches", decision_feed=decisions, preference_feed=preferences
    ) == [(DAY, 4, 1, 1, 1, 1, 2)]


def test_enrolment_reconciliation(report):
    other_branch_account = 10**7 + 3
    tables = warehouse(
        (1, 1), (2, 2), (3, 3), (3, other_branch_account), (4, 4), (5, 5)
    )
    tables["relation_daily"].append(
        tables["relation_daily"][-1] | {"snap_dt": MONDAY, "msg_cd2": 51}
    )
    opted_out = {"optOutDate": "2024-11-01"}
    preferences = [
        setting(1),
        setting(1, 11, source="2024-11-05T00:00:00.001Z", **opted_out),
        setting(2),
        setting(3),
    ]
    preferences += [
        setting(2, 12, source="2024-11-05T00:00:00Z", **opted_out),
        setting(5),
    ]
    initial_load = [
        setting(*ids, landed=DEFAULT_RUN.preference_load_date)
        for ids in ((6, 6), (1, 99))
    ]
    assert report(
        "enrolment_reconciliation",
        preference_feed=preferences,
        preference_load=initial_load,
        **tables,
    ) == [
        ("1", "0000001", 1, 1, "ongoing", 1, "enrolled"),
        ("2", "0000002", 1, 1, "ongoing", 12, "opted_out"),
        ("3", "0000003", 2, 2, "ongoing", 3, "ambiguous"),
        ("4", "0000004", 1, 1, None, None, "no_setting"),
        ("5", "0000005", 1, 0, "ongoing", 5, "ineligible"),
        ("6", "0000006", 0, 0, "initial", 6, "orphan"),
    ]


def test_balance_forward_fill(report):
    balances = [
        balance(day(-100), 1, "old"),
        balance(day(3), None, "old"),
        *[balance(day(3), 2, "new")] * 2,
    ]
    assert report("balance_forward_fill", balance_daily=balances) == [
        ("new", day(3), 2, day(3), 0),
        ("new", MONDAY, 2, day(3), 1),
        *(("old", day(offset), 1, day(-100), 100 + offset) for offset in range(-9, 5)),
    ]


def test_account_status_counts(report):
    statuses = [
        {"dep_acct_sts": 7, "msg_cd1": 51, "msg_cd5": 65},
        {"dep_acct_sts": 9, "msg_cd3": 65},
    ]
    statuses += [{"dep_acct_sts": 1}, {"dep_acct_sts": None}, {"dep_acct_sts": 4}]
    deposits = [
        {"ar_id": str(n), "snap_dt": DAY, **status} for n, status in enumerate(statuses)
    ]
    assert report("account_status_counts", deposit_daily=deposits * 2) == [
        (DAY, "Closed", 2, 1, 2),
        (DAY, "Opened Today", 1, 0, 0),
        (DAY, "Unknown", 2, 0, 0),
    ]


def test_snapshot_coverage(report):
    def make_rows(accounts: str, snapshot_date=DAY):
        return [
            {"clnt_no": 1, "ar_id": account, "snap_dt": snapshot_date}
            for account in accounts
        ]

    tables = {
        "account_daily": make_rows("aabcd"),
        "relation_daily": make_rows("aax"),
        "deposit_daily": make_rows("abcxy"),
    }
    balances = [
        balance(DAY, 1, "a"),
        balance(DAY, None, "b"),
        balance(DAY, None, "x"),
        balance(day(1), 1, "a"),
    ]
    assert report("snapshot_coverage", balance_daily=balances, **tables) == [
        (DAY, 4, 3, 1, 2, 1, 2),
        (day(1), 0, 0, 0, 0, 0, 1),
    ]
