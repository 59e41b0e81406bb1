"""Tests for the accuracy rules, using hand-built cases with manually derived verdicts."""

from dataclasses import dataclass, field
from datetime import date, timedelta

import pytest

from alertctl.plans.accuracy.cases import accuracy_verdicts
from alertctl.plans.accuracy.census import accuracy_census, missed_alerts
from tests.builders import DAY, NOON, balance, decision, save, write_tables
from tests.comparison import assert_tables_equal

PASS, FAIL = "Pass", "Potential Fail"
SUPPRESSED = {"activity": "AlertSuppression"}
MONDAY = date(2024, 11, 4)


@dataclass
class AccuracyCase:
    """An expected verdict and overrides to the base case, an alert on a balance that fell from 150 to 50."""

    expected: tuple
    decided: dict = field(default_factory=dict)
    saved: dict = field(default_factory=dict)
    warehouse: dict = field(default_factory=dict)
    balances: tuple = ("150", "50")
    on_file: date = DAY


CASES = {
    "rightly sent": AccuracyCase(("Y", PASS, None)),
    "closed at the threshold": AccuracyCase(
        ("N", FAIL, "Threshold not breached"), balances=("150", "100")
    ),
    "opened at the threshold": AccuracyCase(
        ("N", FAIL, "Threshold not breached"), balances=("100", "50")
    ),
    "no balance": AccuracyCase(
        ("N", FAIL, "Threshold not breached"), balances=("150", None)
    ),
    "lower threshold saved": AccuracyCase(
        ("N", FAIL, "Threshold not breached"), saved={"threshold": "20"}
    ),
    "status first": AccuracyCase(
        ("N", FAIL, "Invalid status"), warehouse={"dep_acct_sts": None, "reltn_typ": 4}
    ),
    "agent": AccuracyCase(
        ("N", FAIL, "Invalid Relationship Type"),
        warehouse={"reltn_typ": 6, "msg_cd1": 51},
    ),
    "deceased": AccuracyCase(
        ("N", FAIL, "Deceased"), warehouse={"msg_cd2": 65, "msg_cd5": 51}
    ),
    "restrained": AccuracyCase(
        ("N", FAIL, "Closed account"), warehouse={"msg_cd3": 65}
    ),
    "opted out that instant": AccuracyCase(
        ("N", FAIL, "Opted out"), saved={"optOutDate": "2024-10-31", "source": NOON}
    ),
    "opted out afterwards": AccuracyCase(
        ("Y", PASS, None),
        saved={"optOutDate": "x", "source": "2024-10-31T16:00:00.001Z"},
    ),
    "closing": AccuracyCase(
        ("N", FAIL, "Closing account"), decided={"accountCloseInd": "N"}
    ),
    "own amounts disagree": AccuracyCase(
        ("Y", FAIL, None), decided={"previousBalance": "99"}
    ),
    "new account": AccuracyCase(("X", FAIL, "Threshold not breached"), on_file=MONDAY),
    "already low": AccuracyCase(("Y", PASS, None), SUPPRESSED, balances=("100", "50")),
    "suppressed on own amounts": AccuracyCase(
        ("N", PASS, None), SUPPRESSED | {"previousBalance": "99"}
    ),
    "wrongly suppressed": AccuracyCase(
        ("N", FAIL, "Required Alert"), SUPPRESSED | {"previousBalance": "100"}
    ),
    "suppressed, other day": AccuracyCase(
        ("X", FAIL, "Required Alert"), SUPPRESSED, balances=("9", "150"), on_file=MONDAY
    ),
    "other activity": AccuracyCase(("N", None, None), {"activity": "AlertReplay"}),
}


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    decisions = []
    saves = []
    snapshot_rows = []
    balances = []
    for case_id, case in enumerate(CASES.values()):
        client_id = str(case_id)
        account_id = f"{case_id:012}"
        ar_id = "00000000" + account_id
        decisions.append(
            decision(case_id, clientId=client_id, accountId=account_id, **case.decided)
        )
        saves.append(
            save(case_id, clientId=client_id, accountId=account_id, **case.saved)
        )
        snapshot_rows.append(
            {
                "clnt_no": case_id,
                "ar_id": ar_id,
                "snap_dt": case.on_file,
                "dep_acct_sts": 0,
            }
            | case.warehouse
        )
        balances += [
            balance(day, amount, ar_id)
            for day, amount in zip((DAY - timedelta(40), DAY), case.balances)
        ]
    snapshots = dict.fromkeys(
        ["relation_daily", "account_daily", "deposit_daily"], snapshot_rows
    )
    data_dir = tmp_path_factory.mktemp("cases")
    return write_tables(
        data_dir,
        decision_feed=decisions,
        preference_feed=saves,
        balance_daily=balances,
        **snapshots,
    )


def test_census_returns_expected_verdicts(spark, cases_dir):
    case_names = list(CASES)
    rows = accuracy_census(spark, cases_dir).collect()
    actual = {
        case_names[row.event_id]: (row.pass_flag, row.comments, row.fail_reason)
        for row in rows
    }
    assert actual == {name: case.expected for name, case in CASES.items()}


def test_sample_verdicts_match_census(spark, cases_dir):
    sample_df = accuracy_verdicts(spark, cases_dir)
    sampled_ids = [row.event_id for row in sample_df.collect()]
    census_df = accuracy_census(spark, cases_dir)
    common_cols = [name for name in sample_df.columns if name in census_df.columns]
    assert len(sampled_ids) == 10
    assert_tables_equal(
        sample_df.select(*common_cols),
        census_df.filter(census_df.event_id.isin(sampled_ids)).select(*common_cols),
    )


def test_threshold_breach_without_alert_is_reported_as_missed(spark, cases_dir):
    case_names = list(CASES)
    actual = {
        case_names[row.clnt_no]: row.suppressions
        for row in missed_alerts(spark, cases_dir).collect()
    }
    assert actual == {
        "suppressed on own amounts": 1,
        "wrongly suppressed": 1,
        "other activity": 0,
    }
