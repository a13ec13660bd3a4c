"""UTC timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# The feeds' event time format, yyyy-MM-dd HH:mm:ss. Year 0000 is invalid.
_EVENT_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_event_time(text: Column) -> Column:
    """Parse a UTC timestamp in the exact feed format, returning null if it is invalid."""
    return when(
        text.rlike(_EVENT_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def parse_unix_seconds(text: Column) -> Column:
    """Parse epoch seconds as a timestamp, returning null unless the text is exactly ten ASCII digits."""
    return when(
        text.rlike(r"\A[0-9]{10}\z"), timestamp_seconds(text.try_cast("bigint"))
    )


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index since the epoch of the tumbling window of length `seconds` containing the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate the timestamp to the start of its UTC minute, hour or other fixed-length period."""
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add the given number of seconds to the timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)
