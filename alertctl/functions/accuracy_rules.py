"""Rules for validating decisions to send or suppress an alert.

The rules evaluate a case: one decision joined to its effective preference and a warehouse snapshot. Two
thresholds are used and never coalesced. The preference threshold (``threshold``) is compared with warehouse
balances, and the decision threshold (``threshold_amount``) with the balances recorded by the engine.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from alertctl.functions.account_rules import is_ineligible, is_invalid
from alertctl.functions.values import holds
from alertctl.functions.verdicts import SEND, SUPPRESS

# Failure reason reported for each invalid eligibility status, in order of precedence.
STATUS_REASONS = {
    "acct_status": "Invalid status",
    "relationship_type": "Invalid Relationship Type",
    "deceased_status": "Deceased",
    "closed_status": "Closed account",
}


def fell_below_threshold() -> Column:
    """Return whether the closing balance crossed the preference threshold from above on the snapshot date."""
    return holds(
        (col("bal_yesterday") > col("threshold")) & (col("threshold") > col("bal"))
    )


def _opted_out() -> Column:
    return col("opt_out_date").isNotNull()


def _may_be_closing() -> Column:
    return holds(col("account_close_ind") != "false")


@cache
def pass_flag() -> Column:
    """Validate the decision against the warehouse snapshot.

    Returns Y if the snapshot confirms the decision, N if it doesn't, and X if it doesn't but is from another date.
    """
    blocked = is_ineligible() | _opted_out()
    should_send = ~blocked & fell_below_threshold() & ~_may_be_closing()
    was_low = col("bal_yesterday") <= col("threshold")
    should_suppress = blocked | was_low | (col("account_close_ind") == "true")
    activity = col("activity")
    return (
        when(
            ((activity == SEND) & should_send)
            | ((activity == SUPPRESS) & should_suppress),
            "Y",
        )
        .when(col("correct_date") == "Y", "N")
        .otherwise("X")
    )


@cache
def decided_rightly() -> Column:
    """Return whether a send or suppression was correct given ``pass_flag`` and its amounts; null for other activities."""
    before = col("previous_balance")
    threshold = col("threshold_amount")
    after = col("alert_amount")
    flag = col("pass_flag")
    valid_send = (flag == "Y") & (before >= threshold) & (threshold > after)
    justified_by_amounts = (before < threshold) | (
        (before > threshold) & (threshold > after)
    )
    valid_suppression = (flag == "Y") | ((flag == "N") & justified_by_amounts)
    activity = col("activity")
    return when(activity == SEND, holds(valid_send)).when(
        activity == SUPPRESS, holds(valid_suppression)
    )


@cache
def fail_reason() -> Column:
    """Return the first matching reason for a failed case; null if it failed only on the decision's own amounts."""
    return coalesce(
        when(col("activity") == SUPPRESS, "Required Alert"),
        when(~fell_below_threshold(), "Threshold not breached"),
        *[
            when(is_invalid(status_col), reason)
            for status_col, reason in STATUS_REASONS.items()
        ],
        when(_opted_out(), "Opted out"),
        when(_may_be_closing(), "Closing account"),
    )
