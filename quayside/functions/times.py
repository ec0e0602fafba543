"""Timestamp, date and run stamp helpers. All use UTC, regardless of the session time zone."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MAX_LOOKBACK_DAYS = 36_500

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ](?!24)\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:[0-5]\d)"
_ISO_TIMESTAMP_RE = re.compile(rf"{_DATETIME_PATTERN}{_OFFSET_PATTERN}?", re.ASCII)
_MAX_OFFSET = timedelta(hours=18)


def is_iso_timestamp(text: str) -> bool:
    """Return whether ``to_instant`` can parse the string as a timestamp."""
    if not _ISO_TIMESTAMP_RE.fullmatch(text):
        return False
    try:
        return (
            abs(datetime.fromisoformat(text).utcoffset() or timedelta()) <= _MAX_OFFSET
        )
    except ValueError:
        return False


def to_instant(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Return null for bare years, dates and other text."""
    with_offset = F.when(
        text.rlike(rf"{_DATETIME_PATTERN}{_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return with_offset.try_cast("timestamp")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date in the years 1900 to 2999, or return null."""
    return F.when(text.rlike(r"\A(19|2\d)\d\d-\d\d-\d\d\z"), text).try_cast("date")


def _format_utc_datetime(time: Column) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch).cast("string")


def format_iso_timestamp(time: Column) -> Column:
    """A time as ISO text in UTC, such as ``2026-01-01T00:00:00Z``; the inverse of ``to_instant``."""
    return F.concat(F.translate(_format_utc_datetime(time), " ", "T"), F.lit("Z"))


def run_stamp(time: Column, separator: str = "_") -> Column:
    """Format a timestamp as ``yyyyMMdd`` and ``HHmmss`` joined by ``separator`` (at most one character)."""
    return F.translate(F.substring(_format_utc_datetime(time), 1, 19), " -:", separator)


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def day_of(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_seconds_to_date(F.unix_seconds(time))


def truncate_to_month(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(time), "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift_date(
    date: Column,
    days: Column | int = 0,
    weeks: Column | int = 0,
    months: Column | int = 0,
    years: Column | int = 0,
) -> Column:
    """Add signed days and weeks, then months and years in one step, clamping to the end of the resulting month."""
    return F.add_months(F.date_add(date, days + 7 * weeks), months + 12 * years)


def lookback_start(end: Column, days: Column) -> Column:
    """Return the date ``days`` before ``end``. A lookback of over a century is a misconfiguration and returns null."""
    return F.when(F.abs(days) <= MAX_LOOKBACK_DAYS, F.date_sub(end, days.cast("int")))


def format_date_range(start: Column, end: Column) -> Column:
    """Format two dates separated by a space, as the timeline API expects. Return null if either is null."""
    return F.concat(start.cast("string"), F.lit(" "), end.cast("string"))
