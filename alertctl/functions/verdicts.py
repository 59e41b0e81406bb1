"""Decision engine activity types, and the result codes and labels of the control tests."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# The engine's activity names for sending and suppressing an alert.
SEND = "AlertDecision"
SUPPRESS = "AlertSuppression"

# Codes and labels used in the control table.
PASS_CODE, PASS = "COM16", "Pass"
FAIL_CODE, FAIL = "COM19", "Potential Fail"
SENT_CODE, SENT = "COM25", "Alert Sent"
SUPPRESSED_CODE = "COM26"
SUPPRESSED = "Alert Suppressed"
LINE_OF_BUSINESS = "Payments & Banking"
PRODUCT = "Personal Deposit Accounts"


def _if_else(condition: Column, if_true: str, if_false: str) -> Column:
    return when(condition, if_true).when(~condition, if_false)


def verdict_columns(passed: Column) -> dict[str, Column]:
    """Build ``comment_code`` and ``comments`` for a test result; both are null when ``passed`` is null."""
    return {
        "comment_code": _if_else(passed, PASS_CODE, FAIL_CODE),
        "comments": _if_else(passed, PASS, FAIL),
    }


def sent_status_columns(alert_sent: Column) -> dict[str, Column]:
    """Build ``comment_code`` and ``comments`` for an inbox message; null unless its flag is exactly true or false."""
    sent = when(alert_sent.isin("true", "false"), alert_sent == "true")
    return {
        "comment_code": _if_else(sent, SENT_CODE, SUPPRESSED_CODE),
        "comments": _if_else(sent, SENT, SUPPRESSED),
    }
