"""Timestamp arithmetic and ISO-8601 parsing and formatting. Assumes the session time zone is UTC."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_OFFSET = r"([+-])(\d{2}):(\d{2})"
ISO_DATE = r"^\d{4}-\d\d-\d\d\z"
ISO_TIME = rf"^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|{_OFFSET})?\z"

WALL_CLOCK_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
INSTANT_FORMAT = WALL_CLOCK_FORMAT + "xxx"


def strip_utc_offset(text: Column) -> Column:
    """Remove ``+00:00`` from a timestamp string, since time zone parsing is the slowest part of a cast."""
    return F.replace(text, F.lit("+00:00"), F.lit(""))


def instant(text: Column) -> Column:
    """Parse an ISO-8601 datetime string as a timestamp, returning null for any other input."""
    return F.when(text.rlike(ISO_TIME), strip_utc_offset(text).try_cast("timestamp"))


def offset_minutes(text: Column) -> Column:
    """Return an ISO-8601 timestamp's offset in minutes east of UTC, or 0 for ``Z`` or no offset."""
    suffix = F.right(text, F.lit(6))
    minutes = suffix.substr(2, 2).cast("int") * 60 + suffix.substr(5, 2).cast("int")
    sign = F.when(suffix.startswith("-"), -1).otherwise(1)
    return F.when(suffix.rlike(_OFFSET), sign * minutes).otherwise(0)


def format_iso_timestamp(timestamp: Column, *, zoned: bool = True) -> Column:
    """Format a timestamp as ISO-8601 with six fractional digits, omitting them for whole seconds."""
    text = F.date_format(timestamp, INSTANT_FORMAT if zoned else WALL_CLOCK_FORMAT)
    return F.replace(text, F.lit(".000000"), F.lit(""))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Collecting raw timestamps would use Python's local zone."""
    return EPOCH + timedelta(microseconds=epoch_micros)
