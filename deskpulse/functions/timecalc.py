"""Time arithmetic on UTC instants, as column expressions.

The metrics follow a few fixed conventions, kept here in one place:

* a duration in minutes is the whole number of elapsed seconds (truncated
  toward zero) divided by 60 and rounded half away from zero;
* weeks start on Sunday 00:00 UTC, not on Monday as ``date_trunc('week')``
  would give;
* a week holds 10,080 minutes.

All expressions work on microseconds since the epoch, so they do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_MINUTES = 7 * 24 * 60
WEEK_SECONDS = WEEK_MINUTES * 60
DAY_SECONDS = 24 * 60 * 60
#: The first Sunday after the epoch, 1970-01-04, is three days after it.
_FIRST_SUNDAY_SECONDS = 3 * DAY_SECONDS


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def round_seconds_to_minutes(seconds: Column) -> Column:
    """Seconds to minutes, rounded half away from zero, as a long."""
    return F.round(seconds / F.lit(60.0)).cast("long")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end``: whole seconds / 60, rounded half up."""
    return round_seconds_to_minutes(whole_seconds_between(start, end))


def truncated_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes elapsed from ``start`` to ``end``, truncated, not rounded."""
    return F.timestamp_diff("MINUTE", col(start), col(end))


def sunday_week_start(ts: Column | str) -> Column:
    """The Sunday 00:00 UTC on or before ``ts``."""
    secs = F.unix_seconds(col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs - F.lit(_FIRST_SUNDAY_SECONDS), F.lit(WEEK_SECONDS)))


def week_offset_minutes(ts: Column | str) -> Column:
    """Minutes from the Sunday 00:00 UTC on or before ``ts`` to ``ts``, rounded half up.

    The result can be 10,080 when ``ts`` lies in the last half minute of a week.
    """
    secs = F.unix_seconds(col(ts))
    return round_seconds_to_minutes(F.pmod(secs - F.lit(_FIRST_SUNDAY_SECONDS), F.lit(WEEK_SECONDS)))


def truncate_to_minute(ts: Column | str) -> Column:
    """``ts`` with seconds and fractions dropped."""
    secs = F.unix_seconds(col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(60)))


def add_minutes(ts: Column | str, minutes: Column) -> Column:
    """``ts`` plus a whole or fractional number of minutes."""
    return F.timestamp_micros(F.unix_micros(col(ts)) + (minutes * F.lit(60_000_000)).cast("long"))


def later_of(a: Column, b: Column) -> Column:
    """The later of two instants; NULL if either is NULL (unlike ``greatest``)."""
    return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(F.greatest(a, b))


def earlier_of_open(a: Column, open_end: Column) -> Column:
    """The earlier of ``a`` and ``open_end``, where a NULL ``open_end`` means no end."""
    return F.when(open_end.isNull(), a).otherwise(F.least(a, open_end))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of ``ts``, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.to_date(col(ts))
