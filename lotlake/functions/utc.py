"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SECONDS_PER_DAY = 86_400


def duration_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def ensure_timezone(dt: datetime) -> datetime:
    """Return a timezone-aware datetime, assuming UTC if ``dt`` is naive."""
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to microseconds since the Unix epoch."""
    return duration_micros(ensure_timezone(dt) - _EPOCH)


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Collecting timestamps directly would use the local time zone."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def assume_utc(naive_time: Column) -> Column:
    """Convert a date or ``timestamp_ntz`` column to a timestamp, interpreting it as UTC."""
    # Spark's timestamp arithmetic uses the session time zone, which may have daylight saving time gaps.
    return F.concat(naive_time.cast("timestamp_ntz").cast("string"), F.lit("Z")).cast(
        "timestamp"
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month of ``timestamp``."""
    return F.trunc(utc_date(timestamp), "month")
