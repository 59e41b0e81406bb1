"""Synthetic edge-case tables that conform to the schemas but contain deliberately corrupted text.

Values are drawn from small pools, so ties, shared ids and exact boundary values are common.
The data is skewed: one account has a third of the events, and one decision id has a tenth.
"""

import random
from datetime import UTC, date, datetime, timedelta, timezone

from tests.builders import balance, decision, message, save

DAYS = [date(2024, 10, 7) + timedelta(offset) for offset in range(31)]
CLIENTS = [f"10000000{n}" for n in range(8)]
ACCOUNTS = [f"0000{branch}555000{n}" for branch in (1, 2) for n in range(5)] + ["42"]
CLIENT_ACCOUNT_PAIRS = [(CLIENTS[n % 8], ACCOUNTS[n * 3 % 11]) for n in range(16)]
AMOUNTS = ["100", "100.00", "99.995", "50", "150.00", "$1,000.00", "1000", " -20.5 "]
UNPARSEABLE_VALUES = [None, "", "  ", "n/a"]
DELAYS = [
    -1,
    0,
    0.4,
    60,
    60,
    1799.6,
    1800,
    1801,
    1859,
    1860,
    3600,
    3601,
    90000,
    259200,
    259201,
]


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases=UNPARSEABLE_VALUES, rate=0.08):
        return self.choice(edge_cases) if self.random() < rate else default

    def moment(self) -> datetime:
        day = self.choice(DAYS + DAYS[21:30] * 2)
        hour = self.choice([0, 4, 5, 7, 8, 16])
        second = self.choice([-1, -0.25, 0, 0, 0.75, 1800, 1800.000001, 3600])
        return datetime(day.year, day.month, day.day, hour, tzinfo=UTC) + timedelta(
            seconds=second
        )

    def written(self, ts: datetime) -> str | None:
        text = ts.astimezone(
            timezone(timedelta(hours=self.choice([0, 0, -4, 5.5])))
        ).isoformat()
        return self.mostly(
            text.replace("+00:00", "Z"),
            [*UNPARSEABLE_VALUES, text[:10], text[:19]],
            0.05,
        )

    def times(self, ts: datetime) -> dict:
        return {
            "source": self.written(ts),
            "processed": self.written(ts + timedelta(seconds=self.choice([0, 0, 5]))),
            "landed": ts.date() + timedelta(self.mostly(0, [-9, 1, 8])),
        }

    def holding(self) -> tuple:
        client, account = (
            CLIENT_ACCOUNT_PAIRS[0]
            if self.random() < 1 / 3
            else self.choice(CLIENT_ACCOUNT_PAIRS)
        )
        return self.mostly(client, [None, "T123", "0" + client, "777"]), self.mostly(
            account, [None, " ", "999"]
        )

    def amount(self) -> str | None:
        return self.mostly(self.choice(AMOUNTS), [*UNPARSEABLE_VALUES, "1e3", "9" * 17])

    def delivered(self, events: list[dict]) -> list[dict]:
        for event in self.sample(events, len(events) // 15):
            key = self.choice(["eventPayload", "SourceEventHeader", None])
            if key is None:
                event["eventattributes"] = None
            else:
                text = event["eventattributes"][key]
                event["eventattributes"][key] = self.choice(
                    [None, "", "null", text[:-1], text + "}", f"[{text}]"]
                )
        return self.repeated(events)

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * 25
        self.shuffle(rows)
        return rows


def _generate_alert_feeds(rng: _EdgeCaseGenerator) -> dict:
    decisions, messages = [], []
    for event_id in range(700):
        ts, (client, account) = rng.moment(), rng.holding()
        decision_id = rng.mostly(
            f"d{rng.randrange(1500)}", [None, " ", "hot", "hot"], 0.2
        )
        shared_fields = {
            "accountId": account,
            "alertAmount": rng.amount(),
            "thresholdAmount": rng.amount(),
        }
        decisions.append(
            decision(
                event_id,
                decisionId=decision_id,
                alertType=rng.mostly(
                    "BALANCE_ALERT", [None, "CARD_BALANCE_ALERT", "BALANCE_ALERT "]
                ),
                activity=rng.mostly(
                    rng.choice(["AlertDecision"] * 2 + ["AlertSuppression"]),
                    [None, " Other "],
                ),
                clientId=client,
                transactionTimestamp=rng.written(ts),
                previousBalance=rng.amount(),
                accountStatus=rng.choice(["A", "A", "N", "D", "a", None]),
                processingCentre=rng.choice(["B", "O", "O", "b", None]),
                accountCloseInd=rng.mostly(None, [True, False, "false", "TRUE"], 0.3),
                **shared_fields,
                **rng.times(ts),
            )
        )
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            delay = rng.choice(
                DELAYS if ts.hour in (4, 5) or rng.random() < 0.15 else DELAYS[:5]
            )
            messages.append(
                message(
                    1000 + len(messages),
                    rng.mostly(decision_id, [None, f"stray{event_id}"], 0.15),
                    alertSent=rng.choice(["true", True, "false", "TRUE", None]),
                    **rng.mostly(shared_fields, [{}]),
                    **rng.times(ts + timedelta(seconds=delay)),
                )
            )
    return {
        "decision_feed": rng.delivered(decisions),
        "inbox_feed": rng.delivered(messages),
    }


def _generate_preference_feeds(rng: _EdgeCaseGenerator) -> dict:
    def generate_save_events(count: int, **overrides) -> list[dict]:
        rows = []
        for event_id in range(count):
            client, account = rng.holding()
            ts = rng.mostly(rng.moment(), [datetime(2022, 3, 24, tzinfo=UTC)], 0.3)
            preference = {
                "clientId": client,
                "account": rng.mostly(account),
                "accountId": rng.choice([account, None]),
                "threshold": rng.mostly("100", [*AMOUNTS, None], 0.5),
                "optOutDate": rng.mostly("", ["2024-01-01"], 0.2),
                "active": rng.mostly("true", ["TRUE", "true ", False, None], 0.3),
            }
            rows.append(
                save(
                    event_id,
                    **preference,
                    **rng.times(ts) | rng.mostly(overrides, [{}]),
                )
            )
        return rng.delivered(rows)

    return {
        "preference_load": generate_save_events(40, landed=date(2022, 3, 24)),
        "preference_feed": generate_save_events(150),
    }


def _generate_snapshots(rng: _EdgeCaseGenerator) -> dict:
    def sample_days(rate: float = 0.9) -> list[date]:
        return [day for day in DAYS[rng.choice([0, 0, 0, 25]) :] if rng.random() < rate]

    def to_ar_id(account: str) -> str:
        return "00000000" + account.zfill(7)

    relations = [
        {
            "clnt_no": int(client),
            "ar_id": to_ar_id(account),
            "snap_dt": day,
            "reltn_typ": rng.choice([1, 1, 2, 3, 4, None]),
            "prmry_clnt_ind": rng.choice(["Y", "N", None]),
            "clnt_typ": rng.choice([1, 2, None]),
        }
        for client, account in CLIENT_ACCOUNT_PAIRS
        + CLIENT_ACCOUNT_PAIRS[:4]
        + [(str(n), ACCOUNTS[0]) for n in range(25)]
        for day in sample_days()
    ]
    accounts = [
        {"ar_id": to_ar_id(account), "snap_dt": day, "shrt_nm": ' a,"b"\né'}
        for account in ACCOUNTS
        for day in sample_days()
    ]
    deposits = [
        {
            "ar_id": to_ar_id(account),
            "snap_dt": day,
            "dep_acct_sts": rng.mostly(0, [*range(15), None], 0.35),
            f"msg_cd{rng.randint(1, 5)}": rng.mostly(0, [51, 65], 0.2),
        }
        for account in ACCOUNTS
        for day in sample_days()
    ]
    balance_values = ["-5", "50", "99.99", "100", "100.01", "150", "2000", None]
    balances = [
        balance(day, rng.choice(balance_values), to_ar_id(account))
        for account in ACCOUNTS
        for day in sample_days(0.7)
    ]
    tables = {
        "relation": relations,
        "account": accounts,
        "deposit": deposits,
        "balance": balances,
    }
    return {f"{name}_daily": rng.repeated(rows) for name, rows in tables.items()}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _EdgeCaseGenerator(seed)
    holidays = [
        {
            "holiday_dt": rng.choice(
                [*DAYS[15:], date(2021, 10, 31), date(2024, 11, 7), date(2024, 11, 8)]
            ),
            "holiday_typ": rng.choice(["F", "P", "P", "O", None]),
            "subcntry_cd": rng.choice(["ON", "QC", "on", "BC", None]),
            "snap_dt": rng.choice([date(2024, 9, 30), date(2024, 10, 31)]),
        }
        for _ in range(40)
    ]
    return (
        _generate_alert_feeds(rng)
        | _generate_preference_feeds(rng)
        | _generate_snapshots(rng)
        | {"holidays": rng.repeated(holidays)}
    )
