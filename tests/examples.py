"""Helpers for tests with hand-computed expected results. All rows are synthetic."""

from datetime import date, datetime, timedelta

from tests.builders import DAY, NOON, balance, decision, message

MONDAY = date(2024, 11, 4)
EDITION = date(2024, 10, 31)
SUPPRESSED = {"activity": "AlertSuppression"}
EARLIER = {"processed": "2024-10-01T00:00:00Z"}


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def day(offset):
    return DAY + timedelta(offset)


def alerts(*specs):
    """Build the decision and inbox feeds from (delay in seconds or None if undelivered, field overrides) pairs."""
    feeds = {"decision_feed": [], "inbox_feed": []}
    for event_id, (delay, overrides) in enumerate(specs):
        feeds["decision_feed"].append(decision(event_id, **overrides))
        if delay is not None:
            delivered_ts = datetime.fromisoformat(
                overrides.get("transactionTimestamp", NOON)
            ) + timedelta(seconds=delay)
            feeds["inbox_feed"].append(
                message(event_id, f"d{event_id}", source=delivered_ts.isoformat())
            )
    return feeds


def make_account_holder(number):
    return {"clientId": str(number), "accountId": f"{number:012}"}


def warehouse(*client_account_pairs):
    """Build snapshots for (client, account) number pairs, each active and falling from 150 to 50 on ``DAY``."""
    rows = [
        {
            "clnt_no": client,
            "ar_id": f"{account:020}",
            "snap_dt": DAY,
            "reltn_typ": 1,
            "dep_acct_sts": 0,
        }
        for client, account in client_account_pairs
    ]
    balances = [
        balance(snap_dt, bal, row["ar_id"])
        for row in rows
        for snap_dt, bal in ((day(-1), 150), (DAY, 50))
    ]
    return {
        "relation_daily": rows,
        "account_daily": rows,
        "deposit_daily": rows,
        "balance_daily": balances,
    }


def make_holiday(holiday_date, holiday_type, region=None, edition=EDITION):
    return {
        "holiday_dt": holiday_date,
        "holiday_typ": holiday_type,
        "subcntry_cd": region,
        "snap_dt": edition,
    }
