"""Builders for test input rows. All ids and amounts are synthetic."""

import json
from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from alertctl.sources.tables import SCHEMAS, get_declared_columns, get_table_path

CLIENT = "123456789"
ACCOUNT = "000011234567"
AR_ID = "00000000" + ACCOUNT
DAY = date(2024, 10, 31)
NOON = "2024-10-31T16:00:00Z"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def make_envelope(
    event_id, payload, *, source=NOON, processed=NOON, activity=None, landed=DAY
) -> dict:
    attributes = {
        "ess_process_timestamp": processed,
        "ess_src_event_timestamp": source,
        "SourceEventHeader": json.dumps(
            {"eventTimestamp": source, "eventActivityName": activity}
        ),
        "eventPayload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }
    return {
        "event_id": event_id,
        "eventattributes": attributes,
        "partition_date": landed,
    }


def _make_event(event_id, payload: dict, overrides: dict) -> dict:
    envelope_kwargs = {
        name: overrides.pop(name)
        for name in ("source", "processed", "activity", "landed")
        if name in overrides
    }
    return make_envelope(event_id, payload | overrides, **envelope_kwargs)


def decision(event_id, **overrides) -> dict:
    """Build a valid alert decision event. Keyword arguments override payload or envelope fields."""
    payload = {
        "alertType": "BALANCE_ALERT",
        "decisionId": f"d{event_id}",
        "clientId": CLIENT,
        "accountId": ACCOUNT,
        "transactionTimestamp": NOON,
        "previousBalance": "150.00",
        "thresholdAmount": "100.00",
        "alertAmount": "50.00",
        "accountStatus": "A",
        "processingCentre": "O",
    }
    return _make_event(event_id, payload, {"activity": "AlertDecision"} | overrides)


def message(event_id, decision_id, **overrides) -> dict:
    payload = {
        "alertType": "BALANCE_ALERT",
        "decisionId": decision_id,
        "accountId": ACCOUNT,
        "thresholdAmount": "100.00",
        "alertAmount": "50.00",
        "alertSent": "true",
    }
    return _make_event(event_id, payload, overrides)


def save(event_id, **overrides) -> dict:
    payload = {
        "preferenceType": "BALANCE_ALERT",
        "clientId": CLIENT,
        "account": ACCOUNT[-7:],
        "active": "true",
    }
    return _make_event(
        event_id, payload, {"source": "2024-01-01T00:00:00Z"} | overrides
    )


def balance(day: date, bal, ar_id=AR_ID) -> dict:
    return {
        "ar_id": ar_id,
        "snap_dt": day,
        "bal": None if bal is None else Decimal(bal),
    }


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = [
        (column, _ARROW_TYPES[data_type])
        for column, data_type in get_declared_columns(name).items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the input tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def corrupt_files(files: Iterable[Path]) -> int:
    """Corrupt ``files`` so that a test can verify they are never read. Return the number of files."""
    return len(
        [
            file.write_text("made-up damage that would fail any reader")
            for file in list(files)
        ]
    )
