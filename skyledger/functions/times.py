"""Date and time arithmetic in UTC, independent of the session time zone.

Live readings use instants (`timestamp`); the warehouse uses wall-clock times (`timestamp_ntz`).
"""

from datetime import UTC, datetime, timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    month,
    pmod,
    timestamp_add,
    timestamp_micros,
    to_date,
    try_subtract,
    unix_date,
    unix_micros,
    unix_seconds,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Timestamps are stored as 64-bit microseconds, which limits them to this many seconds before or after the epoch.
MAX_EPOCH_SECONDS = (2**63 - 1) // 10**6

# Meteorological seasons of the northern hemisphere, starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def bucket_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a UTC minute, hour or day boundary. Returns null on underflow."""
    micros = unix_micros(timestamp)
    return timestamp_micros(try_subtract(micros, pmod(micros, interval // MICROSECOND)))


def bucket_end(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the first UTC minute, hour or day boundary at or after a timestamp."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros + pmod(-micros, interval // MICROSECOND))


def floor_timestamp(timestamp: datetime, interval: timedelta) -> datetime:
    """Round a Python datetime down to an interval boundary, like `bucket_start`."""
    return EPOCH + (timestamp - EPOCH) // interval * interval


def to_epoch_day(day: datetime | str) -> int:
    """Convert a datetime, or a Spark-formatted date string of any year, to UTC days since the Unix epoch."""
    return (
        (day - EPOCH) // DAY
        if isinstance(day, datetime)
        else int(np.datetime64(day, "D").astype(np.int64))
    )


def timestamp_ntz_from_epoch(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a `timestamp_ntz` in UTC."""
    return timestamp_add("SECOND", epoch_seconds, timestamp_ntz_literal("1970-01-01"))


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Convert a `timestamp_ntz` to whole hours since the Unix epoch."""
    return unix_date(to_date(timestamp)).cast("bigint") * 24 + hour(timestamp)


def utc_date_sql(timestamp: str) -> str:
    """Build a SQL expression for the UTC date of a timestamp, for use in table partitioning."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(utc_date_sql(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp."""
    return (pmod(unix_seconds(timestamp), 86400) / 3600).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from `start` to `end` in fractional seconds; negative if `end` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def season(day: Column | str) -> Column:
    """Return the meteorological season of a date."""
    return lit(list(SEASONS))[(month(day) % 12 / 3).cast("int")]


def next_monotonic_timestamp(previous: str | None) -> str:
    """Return the current UTC time as a string, advanced if necessary to be later than `previous`.

    Incremental loads select rows with timestamps strictly after their last run, so timestamps must increase
    even if the system clock moves backwards.
    """
    now = datetime.now(UTC).replace(tzinfo=None)
    return str(
        max(now, datetime.fromisoformat(previous) + MICROSECOND) if previous else now
    )
