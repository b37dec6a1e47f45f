"""UTC time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MICROS_PER_SECOND = 1_000_000
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_utc(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd HH:mm:ss` string as a UTC timestamp, or return null if invalid."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned interval of `seconds`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * _MICROS_PER_SECOND)))


def utc_date(timestamp: Column) -> Column:
    """Return the calendar date of `timestamp` in UTC."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of `date`."""
    return timestamp_seconds(unix_date(date).cast("bigint") * DAY)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from `start` to `end`, negative if `end` precedes `start`."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND
