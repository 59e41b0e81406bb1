"""Warehouse code mappings and alert eligibility rules for clients and accounts."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    greatest,
    lit,
    when,
)

from alertctl.functions.values import MONEY, holds

DEFAULT_THRESHOLD = 100

# Warehouse codes for agent roles and for the two restraint messages that block alerts.
AGENT_ROLES = (4, 5, 6)
DECEASED_CODE = 51
CLOSED_CODE = 65
MESSAGE_SLOTS = ("msg_cd1", "msg_cd2", "msg_cd3", "msg_cd4", "msg_cd5")

# The four eligibility status columns, mapped to their (valid, invalid) labels.
ELIGIBILITY = {
    "acct_status": ("Valid Status", "Invalid Status"),
    "relationship_type": ("Valid Relationship type", "Invalid Relationship type"),
    "deceased_status": ("Valid - non-deceased", "Invalid - deceased restraint"),
    "closed_status": ("Valid - non-closed", "Invalid - Closed restraint"),
}

# Labels for the warehouse's deposit status codes.
DEPOSIT_STATUSES = {
    (0,): "Active",
    (2,): "Dormant",
    (3, 4, 5): "Opened Today",
    (6,): "Conversion Pending",
    (7, 8, 9): "Closed",
    (10,): "OATS transferred 1st day non financial",
    (11,): "OATS transferred end of 1st day after financials are processed",
    (12,): "OATS transfer complete",
    (13,): "OATS transfer non zero balance",
}

# Labels for the decision feed's one-letter status codes.
FEED_STATUSES = {("A",): "Active", ("N",): "New", ("D",): "Dormant"}


def _map_code_to_label(code: Column, labels: dict[tuple, str], default: str) -> Column:
    return coalesce(
        *[when(code.isin(*codes), label) for codes, label in labels.items()],
        lit(default)
    )


@cache
def deposit_status_label() -> Column:
    """Map a deposit row's status code to its label."""
    return _map_code_to_label(col("dep_acct_sts"), DEPOSIT_STATUSES, "Unknown")


def feed_status_label() -> Column:
    """Map the decision feed's account status to its label."""
    return _map_code_to_label(col("account_status"), FEED_STATUSES, "Other")


def is_open() -> Column:
    """Return whether a deposit row's status allows alerts: known, and neither closed nor in transfer."""
    return holds(col("dep_acct_sts").between(0, 6))


def is_agent() -> Column:
    """Return whether a relation row's client is an agent rather than an account owner."""
    return holds(col("reltn_typ").isin(*AGENT_ROLES))


@cache
def has_message(code: int) -> Column:
    """Return whether any of a deposit row's message code columns equals ``code``."""
    return holds(array_contains(array(*MESSAGE_SLOTS), code))


def eligibility_columns() -> dict[str, Column]:
    """Build the four eligibility status columns for a relation row joined to its deposit row."""
    invalid_conditions = {
        "acct_status": ~is_open(),
        "relationship_type": is_agent(),
        "deceased_status": has_message(DECEASED_CODE),
        "closed_status": has_message(CLOSED_CODE),
    }
    return {
        name: when(invalid_conditions[name], invalid).otherwise(valid)
        for name, (valid, invalid) in ELIGIBILITY.items()
    }


def is_invalid(status_col: str) -> Column:
    """Return whether the named eligibility status blocks alerts."""
    return col(status_col) == ELIGIBILITY[status_col][1]


def is_ineligible() -> Column:
    """Return whether any of the four eligibility statuses blocks alerts."""
    return greatest(*[is_invalid(status_col) for status_col in ELIGIBILITY])


def threshold_or_default(threshold: Column) -> Column:
    """Return the client's threshold, falling back to the bank's default when null."""
    return coalesce(threshold, lit(DEFAULT_THRESHOLD).cast(MONEY))
