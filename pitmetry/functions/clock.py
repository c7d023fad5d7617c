"""Date and time helpers. Day and hour boundaries are in UTC."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitmetry.functions.numbers import floor_div, floor_to

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A machine counts as online for this long after a reading.
ONLINE_GAP = timedelta(minutes=2)

# Options that make Spark's JSON functions preserve microsecond precision, regardless of the session time zone.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit used by ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that supports predicate pushdown in file scans."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(dt) - EPOCH)))


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add an exact duration to ``timestamp``, unaffected by daylight saving in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def cutoff(as_of: datetime | None, lookback: timedelta) -> Column:
    """Return the start of the lookback window ending at ``as_of``, or at the current time if ``as_of`` is None."""
    return add_duration(
        F.current_timestamp() if as_of is None else timestamp_literal(as_of), -lookback
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def epoch_day_range(start: datetime, end: datetime = datetime.max) -> range:
    """Return the epoch days that overlap the closed interval from ``start`` to ``end``."""
    return range((as_utc(start) - EPOCH) // DAY, (as_utc(end) - EPOCH) // DAY + 1)


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its fixed-length period."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), to_micros(duration)))


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def time_window(
    timestamp: Column | str, duration: timedelta, slide: timedelta | None = None
) -> Column:
    """Assign ``timestamp`` to a tumbling window, or to sliding windows if ``slide`` is given."""
    return F.window(
        timestamp, to_interval_string(duration), to_interval_string(slide or duration)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def iso_date(date: Column) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return date.cast("string")


def iso_timestamp(timestamp: Column, with_offset: bool = True) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2025-01-02T03:04:05.000600+00:00``, omitting the fraction if zero."""
    timestamp_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    formatted = F.replace(
        F.date_format(timestamp_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit(".000000")
    )
    return F.concat(formatted, F.lit("+00:00")) if with_offset else formatted


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with up to six fractional digits as UTC, returning null if it is invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\z"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
