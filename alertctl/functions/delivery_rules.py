"""Delivery outcomes and delay buckets."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, when

from alertctl.functions.dates import HOUR
from alertctl.rules import Rules

MET_TIME = "met_time"
LATE = "late"
DECISION_ONLY = "decision_only"
INBOX_ONLY = "inbox_only"
UTC_ISSUE = "utc_issue"
BUFFER = "buffer"
REMAINING = "remaining"
OUTCOMES = (MET_TIME, LATE, DECISION_ONLY, INBOX_ONLY, UTC_ISSUE, BUFFER, REMAINING)


class DelayBucket(NamedTuple):
    """A delay range in seconds with inclusive bounds; None means unbounded."""

    label: str
    lowest: int | None
    highest: int | None


# Delay labels used in the weekly report. Two of them share the prefix 15.
_OTHER_RANGE = DelayBucket("03-14 - Other range", 3601, 259200)
_OVER_THREE_DAYS = DelayBucket("15 - Greater than 3 days", 259201, None)
_NEGATIVE = DelayBucket("15 - Less than 0 seconds", None, -1)
MISSING_DELAY_LABEL = "99 - Timestamp is missing"

_FINE_EDGE_HOURS = (1, 2, 3, 4, 5, 6, 8, 12, 18, 24, 36, 48, 72)
_FINE_BUCKETS = [
    DelayBucket(
        f"{n:02} - Greater than {low} and less than or equal to {high} hours",
        low * HOUR + 1,
        high * HOUR,
    )
    for n, (low, high) in enumerate(pairwise(_FINE_EDGE_HOURS), start=3)
]


def build_delay_buckets(rules: Rules, fine: bool = False) -> list[DelayBucket]:
    """Build the delay buckets. If ``fine``, split the range from one hour to three days into twelve.

    The first bucket ends at the SLA, so no bucket mixes on-time and late alerts. Buckets it fully covers are dropped.
    """
    sla_seconds = rules.service_level_seconds
    first = DelayBucket(
        f"01 - Less than or equal to {sla_seconds / 60:g} minutes", 0, sla_seconds
    )
    second = DelayBucket(
        f"02 - Greater than {sla_seconds / 60:g} mins and less than or equal to 60 mins",
        0,
        HOUR,
    )
    late_buckets = [
        bucket._replace(lowest=max(bucket.lowest, sla_seconds + 1))
        for bucket in (
            second,
            *(_FINE_BUCKETS if fine else [_OTHER_RANGE]),
            _OVER_THREE_DAYS,
        )
        if bucket.highest is None or bucket.highest > sla_seconds
    ]
    return [first, *late_buckets, _NEGATIVE]


def delivery_outcome(has_message: Column, delay: Column, rules: Rules) -> Column:
    """Classify a decision's delivery outcome. A message with no timestamp is late, so it never passes silently."""
    return (
        when(~has_message, DECISION_ONLY)
        .when(delay <= rules.service_level_seconds, MET_TIME)
        .otherwise(LATE)
    )


def unmatched_message_outcome(inbox_date: Column, start: date, end: date) -> Column:
    """Classify a message that has no matching decision in the period.

    Messages on the first day may match the previous period, and those after the last day may match the next,
    so only messages in between count as true orphans.
    """
    return (
        when(inbox_date <= start, UTC_ISSUE)
        .when(inbox_date <= end, INBOX_ONLY)
        .when(inbox_date > end, BUFFER)
        .otherwise(REMAINING)
    )


def is_failure() -> Column:
    """Return whether a decision's ``outcome`` is late or undelivered."""
    return col("outcome") != MET_TIME


def delay_label(delay: Column, buckets: Sequence[DelayBucket]) -> Column:
    """Return the label of the bucket containing ``delay``."""
    label = when(delay.isNull(), MISSING_DELAY_LABEL)
    for bucket in buckets:
        meets_lower_bound = (
            lit(True) if bucket.lowest is None else delay >= bucket.lowest
        )
        meets_upper_bound = (
            lit(True) if bucket.highest is None else delay <= bucket.highest
        )
        label = label.when(meets_lower_bound & meets_upper_bound, bucket.label)
    return label


def delay_minutes(delay: Column) -> Column:
    """Convert seconds to minutes, rounded half up to two decimal places."""
    return (delay.cast("decimal(18,0)") / 60).cast("decimal(18,2)")


def round_delay_minutes(delay: Column, step: int) -> Column:
    """Convert seconds to minutes, rounded to the nearest multiple of ``step`` with ties rounded up."""
    return floor((delay + 30 * step) / (60 * step)) * step
