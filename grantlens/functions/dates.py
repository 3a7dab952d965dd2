"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[01][0-9]-[0-3][0-9]\z"
_SECONDS_PER_DAY = 86_400


def parse_iso_date(column: str) -> Column:
    """Strictly parse a valid ``yyyy-MM-dd`` date, returning null for anything else.

    A plain cast would also accept ``2026``, ``2025-4-7``, surrounding whitespace and a time component.
    """
    text = F.col(column)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def is_malformed_date(column: str) -> Column:
    """Check whether the value is non-null but not a valid ISO date."""
    return F.col(column).isNotNull() & parse_iso_date(column).isNull()


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from `start` to `end`, negative if `end` is earlier."""
    return F.datediff(end, start).cast("bigint")


def month_label(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.col(date_col).cast("string").substr(1, 7)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the timestamp at which `day` starts in UTC."""
    return F.lit(datetime.combine(day, time.min, timezone.utc))


def time_bucket_start(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Round a timestamp down to the start of its `bucket_size` bucket, aligned to the Unix epoch."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, int(bucket_size.total_seconds()))
    )


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval would be affected by daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )
