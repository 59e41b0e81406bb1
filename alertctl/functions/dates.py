"""Business date and delay expressions, based on epoch seconds and so independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    lit,
    next_day,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from alertctl.rules import Rules

HOUR = 3600
DAY = 24 * HOUR


def midnight_seconds(day: date) -> int:
    """Return the epoch seconds at 00:00 UTC on ``day``."""
    return int(datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp())


def utc_midnight(day: date) -> Column:
    """Return the timestamp at 00:00 UTC on ``day``."""
    return timestamp_seconds(lit(midnight_seconds(day)))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_seconds(ts) / HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of a ``utc_hour``."""
    return timestamp_seconds(epoch_hour * HOUR)


def _to_local_timestamp(ts: Column | str, centre: Column, rules: Rules) -> Column:
    # Literal time zones are resolved once per task; a time zone column would be looked up for every row.
    local_ts = from_utc_timestamp(ts, rules.default_zone)
    for code, zone in rules.zones.items():
        local_ts = when(centre == code, from_utc_timestamp(ts, zone)).otherwise(
            local_ts
        )
    return local_ts


def local_date(ts: Column | str, centre: Column, rules: Rules) -> Column:
    """Return the date in the processing centre's time zone, or in the default zone if the centre is unknown."""
    return utc_date(_to_local_timestamp(ts, centre, rules))


def local_hour(ts: Column | str, centre: Column, rules: Rules) -> Column:
    """Return the hour of day (0-23) in the processing centre's time zone."""
    return pmod(utc_hour(_to_local_timestamp(ts, centre, rules)), lit(24)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating both to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def reporting_monday(day: Column | str) -> Column:
    """Return the Monday on or after ``day``, which identifies its reporting week."""
    return next_day(date_sub(day, 1), "MON")


def week_anchor(day: Column | str) -> Column:
    """Return the latest Wednesday on or before ``day``."""
    return date_sub(next_day(day, "WED"), 7)


def prior_month_end(day: Column | str) -> Column:
    """Return the last day of the previous month, relative to ``day``."""
    return date_sub(trunc(day, "MM"), 1)


def month_key(day: Column | str) -> Column:
    """Format ``day`` as a yyyyMM string."""
    return date_format(day, "yyyyMM")
