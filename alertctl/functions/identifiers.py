"""Conversions between the client and account ID formats of the feeds, the preferences and the warehouse."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    right,
    substring,
    when,
)

ACCOUNT_DIGITS = 7
_WAREHOUSE_PREFIX = "00000000"
_MASK = "******"


def client_number(client_id: Column) -> Column:
    """Return the warehouse's numeric client key; null unless the ID is 1 to 18 ASCII digits."""
    return when(client_id.rlike(r"\A[0-9]{1,18}\z"), client_id.try_cast("bigint"))


def warehouse_account(account_id: Column) -> Column:
    """Return the warehouse's account key: eight zeros followed by the ID, zero-padded but never truncated."""
    width = greatest(length(account_id), lit(ACCOUNT_DIGITS))
    return concat(lit(_WAREHOUSE_PREFIX), lpad(account_id, width, "0"))


def short_account(account_id: Column) -> Column:
    """Return the account number without its branch prefix, as used to key preferences."""
    return right(account_id, lit(ACCOUNT_DIGITS))


def masked_client(client_id: Column) -> Column:
    """Mask a client ID for reporting: six asterisks followed by characters 7 to 9, where present."""
    return concat_ws("", lit(_MASK), substring(client_id, len(_MASK) + 1, 3))
