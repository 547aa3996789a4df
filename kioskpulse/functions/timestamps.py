"""Column functions for the kiosk's time values.

All of them are plain Spark expressions, so they run inside whole-stage
codegen, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full date-time: date, `T` or one space, clock time, optional fraction of
# 1 to 6 digits, optional zone `Z` or `+hh:mm` / `-hh:mm`. No zone means UTC.
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Parse kiosk time text into a timestamp; anything else becomes null.

    One anchored regular expression checks the full date-time shape (so a
    bare clock time is never read as today). The text is then given the `T`
    separator and, when it has no zone, a `Z`, and parsed with an explicit
    zone pattern, which also nulls impossible dates such as 30 February.
    """
    s = _col(text)
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    normalised = F.concat(F.overlay(s, F.lit("T"), 11, 1), F.when(has_zone, F.lit("")).otherwise(F.lit("Z")))
    return F.when(s.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds from start to end with microsecond precision; negatives kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Start of a timestamp's clock hour in UTC, whatever the session zone."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_seconds(hours * 3600)


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(_col(d), F.weekday(_col(d)))


def weekday_monday0(d: Column | str) -> Column:
    """Weekday number with Monday as 0 and Sunday as 6."""
    return F.weekday(_col(d)).cast("int")


def format_date(d: Column | str) -> Column:
    """Date as `yyyy-MM-dd` text."""
    return F.date_format(_col(d), "yyyy-MM-dd")
