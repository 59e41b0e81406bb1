"""Parse raw envelopes into typed low-balance rows. Batch and streaming inputs share the same projections."""

from collections.abc import Callable
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from alertctl.functions.dates import local_date
from alertctl.functions.identifiers import (
    client_number,
    short_account,
    warehouse_account,
)
from alertctl.functions.values import MONEY, text
from alertctl.operators.columns import with_column_no_pushdown
from alertctl.period import ALL_DAYS, DateRange
from alertctl.rules import DEFAULT_RULES, Rules
from alertctl.sources.envelopes import (
    envelope_columns,
    filter_low_balance_events,
    member_amount,
    member_instant,
    member_text,
    with_header,
)
from alertctl.sources.manifest import Manifest
from alertctl.sources.tables import (
    CATALOG_PREFIX,
    list_partition_dirs,
    read_envelopes,
    read_partition_dirs,
    get_table_path,
)

# The payload fields extracted from each feed.
DECISION_PAYLOAD_FIELDS = (
    "alertType",
    "decisionId",
    "clientId",
    "accountId",
    "transactionTimestamp",
    "thresholdAmount",
    "alertAmount",
    "previousBalance",
    "accountStatus",
    "processingCentre",
    "accountCloseInd",
    "reasonCodes",
)
MESSAGE_PAYLOAD_FIELDS = (
    "alertType",
    "decisionId",
    "accountId",
    "alertAmount",
    "thresholdAmount",
    "alertSent",
    "reasonCode",
)
PREFERENCE_PAYLOAD_FIELDS = (
    "preferenceType",
    "clientId",
    "accountId",
    "account",
    "sendAlertEligible",
    "active",
    "threshold",
    "optOutDate",
    "productType",
)

_LANDING_DATE_COLUMN = "partition_date"

# Schemas of the typed tables.
_EVENT_SCHEMA = "event_id bigint, partition_date date, process_ts timestamp, source_ts timestamp, event_ts timestamp"
TYPED_DECISION_SCHEMA = f"""
    {_EVENT_SCHEMA}, activity string, decision_id string, client_id string, account_id string, transaction_ts timestamp,
    threshold_amount {MONEY}, alert_amount {MONEY}, previous_balance {MONEY}, account_status string,
    processing_centre string, account_close_ind string, reason_codes string, transaction_date date,
    clnt_no bigint, ar_id string"""
TYPED_MESSAGE_SCHEMA = f"""
    {_EVENT_SCHEMA}, decision_id string, account_id string, alert_amount {MONEY}, threshold_amount {MONEY},
    alert_sent string, reason_code string"""
TYPED_PREFERENCE_SCHEMA = f"""
    {_EVENT_SCHEMA}, client_id string, account string, send_alert_eligible string, active string, threshold {MONEY},
    opt_out_date string, product_type string"""


# Nearly every query plan starts with one of the projections below, and each takes hundreds of JVM
# calls to build. Columns are immutable and session-independent, so they are built once and cached.


@cache
def _decision_columns() -> tuple[Column, ...]:
    client_id = member_text("clientId")
    account_id = member_text("accountId")
    processing_centre = member_text("processingCentre")
    return (
        *envelope_columns(),
        text(col("header.eventActivityName")).alias("activity"),
        member_text("decisionId").alias("decision_id"),
        client_id.alias("client_id"),
        account_id.alias("account_id"),
        col("transaction_ts"),
        member_amount("thresholdAmount").alias("threshold_amount"),
        member_amount("alertAmount").alias("alert_amount"),
        member_amount("previousBalance").alias("previous_balance"),
        member_text("accountStatus").alias("account_status"),
        processing_centre.alias("processing_centre"),
        member_text("accountCloseInd").alias("account_close_ind"),
        member_text("reasonCodes").alias("reason_codes"),
        local_date("transaction_ts", processing_centre, DEFAULT_RULES).alias(
            "transaction_date"
        ),
        client_number(client_id).alias("clnt_no"),
        warehouse_account(account_id).alias("ar_id"),
    )


@cache
def _message_columns() -> tuple[Column, ...]:
    return (
        *envelope_columns(),
        member_text("decisionId").alias("decision_id"),
        member_text("accountId").alias("account_id"),
        member_amount("alertAmount").alias("alert_amount"),
        member_amount("thresholdAmount").alias("threshold_amount"),
        member_text("alertSent").alias("alert_sent"),
        member_text("reasonCode").alias("reason_code"),
    )


@cache
def _preference_columns(*account_members: str) -> tuple[Column, ...]:
    return (
        *envelope_columns(),
        member_text("clientId").alias("client_id"),
        short_account(coalesce(*map(member_text, account_members))).alias("account"),
        member_text("sendAlertEligible").alias("send_alert_eligible"),
        member_text("active").alias("active"),
        member_amount("threshold").alias("threshold"),
        member_text("optOutDate").alias("opt_out_date"),
        member_text("productType").alias("product_type"),
    )


def select_decision_columns(parsed_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the typed decision columns and any ``extra_columns`` from envelopes with a parsed payload."""
    timestamped_df = with_column_no_pushdown(
        parsed_df, "transaction_ts", member_instant("transactionTimestamp")
    )
    return with_header(timestamped_df).select(*_decision_columns(), *extra_columns)


def typed_decisions(envelopes: DataFrame) -> DataFrame:
    """Parse each low-balance decision envelope into a typed row with its local business date and warehouse keys."""
    return select_decision_columns(
        filter_low_balance_events(envelopes, "alertType", DECISION_PAYLOAD_FIELDS)
    )


def typed_messages(envelopes: DataFrame) -> DataFrame:
    """Parse each low-balance inbox envelope into a typed row."""
    return with_header(
        filter_low_balance_events(envelopes, "alertType", MESSAGE_PAYLOAD_FIELDS)
    ).select(*_message_columns())


def typed_preferences(envelopes: DataFrame, *account_members: str) -> DataFrame:
    """Parse each low-balance preference envelope into a typed row, coalescing ``account_members`` into its account."""
    events_df = filter_low_balance_events(
        envelopes, "preferenceType", PREFERENCE_PAYLOAD_FIELDS
    )
    return with_header(events_df).select(*_preference_columns(*account_members))


class _FeedSpec(NamedTuple):
    parse: Callable[[DataFrame], DataFrame]
    typed_schema: str


_FEEDS = {
    "decision_feed": _FeedSpec(typed_decisions, TYPED_DECISION_SCHEMA),
    "inbox_feed": _FeedSpec(typed_messages, TYPED_MESSAGE_SCHEMA),
    "preference_load": _FeedSpec(
        lambda envelopes: typed_preferences(envelopes, "account"),
        TYPED_PREFERENCE_SCHEMA,
    ),
    "preference_feed": _FeedSpec(
        lambda envelopes: typed_preferences(envelopes, "accountId", "account"),
        TYPED_PREFERENCE_SCHEMA,
    ),
}


def typed_path(base_dir: str, feed: str) -> str:
    """Return the path of a feed's typed table under ``base_dir``."""
    return get_table_path(base_dir, f"{feed}_typed")


def list_valid_typed_days(
    spark: SparkSession, data_dir: str, feed: str, days: DateRange = ALL_DAYS
) -> list[date]:
    """List the landing dates in ``days`` for which the typed table exactly matches a fresh parse of the feed."""
    if data_dir.startswith(CATALOG_PREFIX):
        return []
    return Manifest(
        spark, get_table_path(data_dir, feed), typed_path(data_dir, feed)
    ).trusted_days(days=days)


def read_typed_days(
    spark: SparkSession, base_dir: str, feed: str, typed_days: list[date]
) -> DataFrame:
    """Read the ``typed_days`` partitions of a feed's typed table."""
    path = typed_path(base_dir, feed)
    date_range = DateRange(
        min(typed_days, default=date.max), max(typed_days, default=date.min)
    )
    df = read_partition_dirs(
        spark.read.schema(_FEEDS[feed].typed_schema),
        path,
        list_partition_dirs(spark, path, _LANDING_DATE_COLUMN, date_range),
    )
    return df.filter(col(_LANDING_DATE_COLUMN).isin(typed_days))


def parse_remaining_days(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    typed_days: list[date],
    days: DateRange = ALL_DAYS,
) -> DataFrame:
    """Parse a feed's envelopes that landed on ``days``, excluding ``typed_days``."""
    envelopes = read_envelopes(spark, data_dir, feed, days)
    return _FEEDS[feed].parse(
        envelopes.filter(~col(_LANDING_DATE_COLUMN).isin(typed_days))
        if typed_days
        else envelopes
    )


def read_feed(
    spark: SparkSession, data_dir: str, feed: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Read a feed's typed low-balance rows that landed on ``days``, keeping duplicates and resends.

    Dates with a valid manifest entry are read from the typed table. All others are parsed from the raw feed.
    """
    typed_days = list_valid_typed_days(spark, data_dir, feed, days)
    parsed_df = parse_remaining_days(spark, data_dir, feed, typed_days, days)
    return (
        parsed_df.unionByName(read_typed_days(spark, data_dir, feed, typed_days))
        if typed_days
        else parsed_df
    )


def localize_transaction_dates(decisions_df: DataFrame, rules: Rules) -> DataFrame:
    """Recompute ``transaction_date`` in the time zones of ``rules``. Parsed and stored decisions use the defaults."""
    if rules == DEFAULT_RULES:
        return decisions_df
    return decisions_df.withColumn(
        "transaction_date",
        local_date("transaction_ts", col("processing_centre"), rules),
    )


def read_decisions(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    days: DateRange = ALL_DAYS,
) -> DataFrame:
    """Read the decision feed with transaction dates localized by ``rules``; see ``read_feed``."""
    return localize_transaction_dates(
        read_feed(spark, data_dir, "decision_feed", days), rules
    )


def read_messages(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Read the inbox feed; see ``read_feed``."""
    return read_feed(spark, data_dir, "inbox_feed", days)


def filter_by_activity(decisions_df: DataFrame, *activities: str) -> DataFrame:
    """Filter freshly parsed decisions to the given activities without parsing their headers twice."""
    return with_column_no_pushdown(decisions_df, "activity", col("activity")).filter(
        col("activity").isin(*activities)
    )
