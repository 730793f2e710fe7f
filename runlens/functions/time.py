"""Reading times from log text and counting seconds.

Two readings exist. The landing ingest converts a time to UTC (an offset is applied)
and keeps milliseconds. The views read the wall time: every ``Z`` is removed, an offset
is dropped, and digits past microseconds are cut.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date and time: date, then ``T`` or a space, then at least hours and minutes.
_ISO_DATE_TIME = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"

# Ends before this day are placeholders for runs that have not finished.
PLACEHOLDER_END_BEFORE = "1900-01-01 00:00:00"


def read_wall_time(text: Column) -> Column:
    """Wall-clock time of an ISO text as TIMESTAMP_NTZ, ignoring any zone; NULL if unreadable."""
    cleaned = F.translate(text, "Z", "")
    return F.when(cleaned.rlike(_ISO_DATE_TIME), cleaned.try_cast("timestamp_ntz"))


def read_utc_millis(text: Column) -> Column:
    """UTC time of an ISO text, offset applied (no zone means UTC), rounded to the
    nearest millisecond, as TIMESTAMP_NTZ; NULL if unreadable."""
    ts = F.when(text.rlike(_ISO_DATE_TIME), text.try_cast("timestamp"))
    rounded = F.date_trunc("millisecond", ts + F.expr("INTERVAL 500 MICROSECONDS"))
    return rounded.cast("timestamp_ntz")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end`` (10:00:00.9 to 10:01:00.0 is 60),
    negative when ``end`` is earlier; NULL when either is NULL or the count leaves the
    32-bit range. Requires the UTC session time zone."""
    diff = F.timestamp_diff("SECOND", F.date_trunc("second", start), F.date_trunc("second", end))
    return diff.try_cast("int")


def date_key(ts: Column) -> Column:
    """yyyyMMdd integer of the calendar day of ``ts``; NULL for NULL."""
    d = F.to_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
