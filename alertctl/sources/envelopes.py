"""Parsing for the envelope shared by all four feeds: a string map with two timestamps and a JSON header and payload."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, substring_index, when

from alertctl.functions.values import amount, instant, parse_json_object, text
from alertctl.operators.columns import with_column_no_pushdown

LOW_BALANCE = "BALANCE_ALERT"

_COMPACT_HEADER_PATTERN = (
    r'\A\{"eventTimestamp":"[\w:.+-]*","eventActivityName":"\w*"\}\z'
)


def _attribute(key: str) -> Column:
    return col("eventattributes")[key]


def payload_text() -> Column:
    """Return the raw payload string."""
    return _attribute("eventPayload")


def process_time() -> Column:
    """Return the time at which the event platform processed the event."""
    return instant(_attribute("ess_process_timestamp"))


def source_time() -> Column:
    """Return the event time at the source. For an inbox message, this is the delivery time."""
    return instant(_attribute("ess_src_event_timestamp"))


@cache
def _parse_json_attribute(key: str, *members: str) -> Column:
    return parse_json_object(_attribute(key), *members)


def opened(envelopes: DataFrame, members: Sequence[str]) -> DataFrame:
    """Add a ``payload`` struct with ``members`` as string fields, parsed once per row and null if malformed."""
    return with_column_no_pushdown(
        envelopes, "payload", _parse_json_attribute("eventPayload", *members)
    )


@cache
def _parse_header() -> Column:
    """Extract the header fields. The common compact form is split on quotes, which is cheaper than JSON parsing."""
    header_json = _attribute("SourceEventHeader")
    closing_quote_indexes = {"eventTimestamp": 4, "eventActivityName": 8}
    fast_path_fields = [
        substring_index(substring_index(header_json, '"', quote_index), '"', -1).alias(
            name
        )
        for name, quote_index in closing_quote_indexes.items()
    ]
    parsed_header = _parse_json_attribute("SourceEventHeader", *closing_quote_indexes)
    return when(
        header_json.rlike(_COMPACT_HEADER_PATTERN), struct(*fast_path_fields)
    ).otherwise(parsed_header)


def with_header(envelopes: DataFrame) -> DataFrame:
    """Add a ``header`` struct, null if malformed. It is parsed only for the rows and query plans that need it."""
    return envelopes.withColumn("header", _parse_header())


def is_low_balance(type_field: str) -> Column:
    """Return whether the parsed payload's ``type_field`` is the low-balance alert type."""
    return col("payload")[type_field] == LOW_BALANCE


def filter_low_balance_events(
    envelopes: DataFrame, type_field: str, members: Sequence[str]
) -> DataFrame:
    """Parse the payloads and keep the envelopes whose ``type_field`` is the low-balance alert type."""
    # JSON can only encode the type literally or with \u escapes, so other rows can be dropped before parsing.
    candidates_df = envelopes.filter(
        payload_text().contains(f'"{LOW_BALANCE}"') | payload_text().contains("\\u")
    )
    return opened(candidates_df, members).filter(is_low_balance(type_field))


def member_text(name: str) -> Column:
    """Return a field of the parsed payload as a string."""
    return text(col("payload")[name])


def member_amount(name: str) -> Column:
    """Return a field of the parsed payload as a monetary amount."""
    return amount(col("payload")[name])


def member_instant(name: str) -> Column:
    """Return a field of the parsed payload as a timestamp."""
    return instant(col("payload")[name])


def envelope_columns() -> list[Column]:
    """Return the typed columns common to all envelopes. Requires the ``header`` column."""
    return [
        col("event_id"),
        col("partition_date"),
        process_time().alias("process_ts"),
        source_time().alias("source_ts"),
        instant(col("header.eventTimestamp")).alias("event_ts"),
    ]
