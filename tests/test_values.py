"""Unit tests for parsing and transforming feed values. The malformed documents and values are synthetic."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, lit

from alertctl.functions import dates, identifiers, values
from alertctl.functions.delivery_rules import (
    delay_label,
    delay_minutes,
    round_delay_minutes,
    build_delay_buckets,
)
from alertctl.rules import Rules
from alertctl.sources.envelopes import with_header
from alertctl.sources.feeds import typed_decisions
from alertctl.sources.tables import ENVELOPE_SCHEMA
from tests.builders import NOON, to_arrow_table, make_envelope


def assert_maps(spark, transform, expected: dict, input_type="string"):
    df = spark.createDataFrame(
        list(enumerate(expected)), f"position int, value {input_type}"
    )
    actual = (
        df.orderBy("position")
        .select(transform(col("value")))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert dict(zip(expected, actual)) == expected


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_only_blank_text_becomes_null(spark):
    assert_maps(
        spark,
        values.text,
        {"": None, "   ": None, None: None, " B ": " B ", "\t": "\t", "null": "null"},
    )


def test_timestamps_require_seconds_and_timezone(any_spark):
    malformed = [
        "2024-11-03",
        "2024-11-03T01:30:00",
        "2024-11-03T01:30Z",
        "2024-11-03 01:30:00Z",
        "n/a",
        None,
    ]
    invalid = [
        "2024-02-30T00:00:00Z",
        "2024-11-03T25:00:00Z",
        "2024-11-03T01:30:00+25:00",
        "2024-11-03T01:30:00Z\n",
    ]
    expected = {
        "2024-11-03T01:30:00Z": utc(2024, 11, 3, 1, 30),
        "2024-11-03T01:30:00.5-04:00": utc(2024, 11, 3, 5, 30, 0, 500000),
        "2024-11-03T01:30:00+0530": utc(2024, 11, 2, 20),
        "2024-11-03T01:30:00.9999999999Z": utc(2024, 11, 3, 1, 30, 0, 999999),
    }
    assert_maps(
        any_spark, values.instant, expected | dict.fromkeys(malformed + invalid)
    )


def test_amounts_are_plain_decimals_rounded_half_up(any_spark):
    valid = {
        "$1,234.50": "1234.50",
        " - 5 ": "-5",
        "$-0.005": "-0.01",
        "+.994": "0.99",
        "7.": "7",
    }
    valid |= {"9" * 16: "9" * 16, "0." + "4" * 60: "0.44"}
    invalid = [
        "1e3",
        "1E3",
        "NaN",
        "--",
        "1.2.3",
        "",
        "٣",
        "9" * 17,
        "9" * 16 + ".995",
        "9" * 50,
        None,
    ]
    expected = {text: Decimal(number) for text, number in valid.items()}
    assert_maps(any_spark, values.amount, expected | dict.fromkeys(invalid))


def test_only_complete_json_objects_are_parsed(any_spark):
    valid = {
        '{"a":"x"}': "x",
        ' {"a" : true}\n': "true",
        '{"b":{"a":"x"}}': None,
        "{}": None,
        '{"\\u0061":"é"}': "é",
    }
    truncated = ['{"a":"x"', '{"a":"x","b":"y', '{"a":"x","b":{"c":1}', '{"a":"x\\']
    trailing_content = [
        '{"a":"x"}}',
        '{"a":"x"}]',
        '{"a":"x"} y',
        '{"a":"x"}{"a":"y"}',
        '{"a":"x"},{"a":"y"}',
    ]
    trailing_content += [
        '{"a":"x"},"x":1',
        '{"a":"x"}}]junk',
        '{"a":"x"}},{"y":2',
        '{"a":"y"},"body":{"a":"x"}',
    ]
    trailing_content += [
        '{"a":"x"},{"a":"y"}]junk',
        '{"a":"x"},null',
        '{"a":"x"},{"b":[1',
    ]
    other_invalid = [
        '[{"a":"x"}]',
        "{'a':'x'}",
        '{"a":"x",}',
        '{"a":NaN}',
        "null",
        '"x"',
        "12",
        "",
        None,
    ]
    expected = {text: {"a": value} for text, value in valid.items()} | dict.fromkeys(
        truncated + trailing_content + other_invalid
    )
    assert_maps(any_spark, lambda text: values.parse_json_object(text, "a"), expected)
    is_parseable = {text: fields is not None for text, fields in expected.items()}
    assert_maps(
        any_spark, lambda text: values.parse_json_object(text).isNotNull(), is_parseable
    )


def test_unquoted_numbers_preserve_original_text(any_spark):
    numbers = [
        "1.50",
        "1.5",
        "12345678.0",
        "1e3",
        "-0",
        "-2.5E-7",
        "1234567890123456.78",
        "9" * 40,
    ]
    template = r'{"s":"\": 7,\\", "n":[1, {"m":-2.0}], "long":"%s", "a" : %s }'
    expected = {template % (r"x\n" * 20_000, number): number for number in numbers}
    expected |= dict.fromkeys(
        f'{{"a":{number}}}' for number in ["01", "1.", "+1", "1 2", "-", "1e", "1,2"]
    )
    assert_maps(
        any_spark,
        lambda text: values.parse_json_object(text, "a")["a"],
        expected | {r'{"a":"\":1,"}': '":1,'},
    )


def test_unquoted_amounts_parse_like_quoted_amounts(spark):
    payload = '{"alertType":"BALANCE_ALERT","decisionId":1.50,"alertAmount":1e3,"previousBalance":1234567890123456.78}'
    row = typed_decisions(
        spark.createDataFrame(
            to_arrow_table("decision_feed", [make_envelope(1, payload)])
        )
    ).first()
    assert (row.decision_id, row.alert_amount, row.previous_balance) == (
        "1.50",
        None,
        Decimal("1234567890123456.78"),
    )


def test_unquoted_and_escaped_fields_are_parsed(spark):
    payload = r"""{"alertType": "BALANCE\u005fALERT", "clientId": 123456789,
                   "alertAmount": 12345678.90, "thresholdAmount": "1.0E2"}"""
    row = typed_decisions(
        spark.createDataFrame(
            to_arrow_table("decision_feed", [make_envelope(1, payload)])
        )
    ).first()
    assert (row.clnt_no, row.alert_amount, row.threshold_amount) == (
        123456789,
        Decimal("12345678.90"),
        None,
    )


def test_compact_header_parsing_matches_json_parser(spark):
    template = '{"eventTimestamp":"%s","eventActivityName":"%s"}'
    headers = [
        template % pair
        for pair in product(
            [NOON, "", "n/a", '\\"'], ["AlertDecision", "", " ", "\\u0041", "é"]
        )
    ]
    headers += [
        headers[0][:-1],
        headers[0] + "}",
        headers[0] + "\n",
        "x" + headers[0],
        None,
    ]
    envelopes_df = spark.createDataFrame(
        [(0, {"SourceEventHeader": header}, None) for header in headers],
        ENVELOPE_SCHEMA,
    )
    parsed = values.parse_json_object(
        col("eventattributes.SourceEventHeader"), "eventTimestamp", "eventActivityName"
    )
    assert (
        with_header(envelopes_df).collect()
        == envelopes_df.withColumn("header", parsed).collect()
    )


def test_identifiers(any_spark):
    numbers = {"007": 7, "9" * 18: int("9" * 18)} | dict.fromkeys(
        ["1" * 19, "-1", " 1", "1\n", "T1", "１", None]
    )
    assert_maps(any_spark, identifiers.client_number, numbers)
    accounts = {
        "42": "000000000000042",
        "123456789012": "00000000123456789012",
        None: None,
    }
    assert_maps(any_spark, identifiers.warehouse_account, accounts)
    assert_maps(
        any_spark,
        identifiers.short_account,
        {"42": "42", "123456789012": "6789012", None: None},
    )
    masks = {
        "123456789": "******789",
        "1234567890": "******789",
        "1234567": "******7",
        "1": "******",
        None: "******",
    }
    assert_maps(any_spark, identifiers.masked_client, masks)


@pytest.mark.parametrize("centre, summer_offset", [("B", 7), ("b", 4), (None, 4)])
def test_local_date_handles_dst_transitions(any_spark, centre, summer_offset):
    midnights = {
        date(2024, 3, 10): utc(2024, 3, 10, summer_offset + 1),
        date(2024, 3, 11): utc(2024, 3, 11, summer_offset),
        date(2024, 11, 3): utc(2024, 11, 3, summer_offset),
        date(2024, 11, 4): utc(2024, 11, 4, summer_offset + 1),
    }
    expected = {ts: day for day, ts in midnights.items()}
    expected |= {
        ts - timedelta(microseconds=1): day - timedelta(1)
        for day, ts in midnights.items()
    }
    centre_code = lit(centre).cast("string")
    assert_maps(
        any_spark,
        lambda ts: dates.local_date(ts, centre_code, Rules()),
        expected,
        "timestamp",
    )


def test_seconds_between_counts_second_boundaries(spark):
    start = values.instant(lit("2024-11-03T00:00:00.9Z"))
    expected = {
        "2024-11-03T00:00:01.1Z": 1,
        "2024-11-03T00:00:00.1Z": 0,
        "2024-11-02T23:59:59.9Z": -1,
    }
    assert_maps(
        spark, lambda text: dates.seconds_between(start, values.instant(text)), expected
    )


def test_delay_bucket_bounds_are_inclusive(spark):
    coarse = {
        -1: "15 - L",
        0: "01 - L",
        1800: "01 - L",
        1801: "02 - G",
        3600: "02 - G",
        3601: "03-14 ",
    }
    coarse |= {259200: "03-14 ", 259201: "15 - G", None: "99 - T"}
    assert_maps(
        spark,
        lambda delay: delay_label(delay, build_delay_buckets(Rules())).substr(1, 6),
        coarse,
        "bigint",
    )
    fine = {3600: "02", 3601: "03", 7200: "03", 7201: "04", 259200: "14", 259201: "15"}
    assert_maps(
        spark,
        lambda delay: delay_label(delay, build_delay_buckets(Rules(), True)).substr(
            1, 2
        ),
        fine,
        "bigint",
    )


@pytest.mark.parametrize("level", [0, 120, 3600, 5000, 400_000])
@pytest.mark.parametrize("fine", [False, True])
def test_delay_buckets_are_contiguous_and_split_at_service_level(level, fine):
    *buckets, _ = build_delay_buckets(Rules(level), fine)
    assert buckets[0][1:] == (0, level) and buckets[-1].highest is None
    assert all(
        bucket.lowest <= bucket.highest == next_bucket.lowest - 1
        for bucket, next_bucket in pairwise(buckets)
    )


def test_delay_minutes_conversion_and_rounding(spark):
    assert_maps(
        spark,
        delay_minutes,
        {1801: Decimal("30.02"), 1802: Decimal("30.03"), None: None},
        "bigint",
    )
    assert_maps(
        spark,
        lambda delay: round_delay_minutes(delay, 2),
        {1859: 30, 1860: 32, None: None},
        "bigint",
    )
