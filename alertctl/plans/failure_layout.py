"""Output columns shared by the three failure reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from alertctl.functions.dates import month_key
from alertctl.functions.identifiers import masked_client
from alertctl.functions.verdicts import LINE_OF_BUSINESS, PRODUCT
from alertctl.period import ControlRun


def failure_columns(
    run: ControlRun, account: Column, status: Column, *extra_columns: Column | str
) -> list[Column]:
    """Return the failure report columns, with test-specific ``extra_columns`` after the transaction date.

    The client id is masked because failure reports are shared with business users.
    """
    return [
        month_key("transaction_date").alias("event_month"),
        lit(run.week_end).alias("event_week_ending"),
        lit(LINE_OF_BUSINESS).alias("lob"),
        lit(PRODUCT).alias("product"),
        account.alias("account_number"),
        status.alias("account_status"),
        col("alert_amount").alias("balance_after_transaction"),
        col("transaction_date"),
        *extra_columns,
        masked_client(col("client_id")).alias("client_mask"),
        col("threshold_amount"),
        col("decision_id"),
        lit(run.run_date).alias("reporting_date"),
    ]
