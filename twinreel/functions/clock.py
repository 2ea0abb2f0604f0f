"""Date and time expressions for timezone-naive timestamps.

Event times have no time zone. Most Spark time functions convert such values through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Five 400-year cycles of the Gregorian calendar, after which dates and weekdays repeat.
_TWO_THOUSAND_YEARS = 5 * 146_097 * DAY


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    # The cast truncates toward zero, so measure from an origin that precedes all events.
    return (timestamp - (_epoch() - interval(_TWO_THOUSAND_YEARS))).cast(
        "bigint"
    ) - _TWO_THOUSAND_YEARS


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return (seconds_between(_epoch(), timestamp) * 1_000_000).cast("bigint")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``. Indexes increase with time."""
    return F.floor(epoch_seconds(timestamp) / seconds)


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return F.trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return F.trunc(timestamp.cast("date"), "month")


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def to_stream_time(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to a whole-second instant for use in watermarks and windows.

    The initial watermark is the Unix epoch, so events from devices with a reset clock would be late before any data
    was read. Stream time is therefore offset by exactly 2,000 years; progress reports show 2024 as 4024.
    """
    return F.timestamp_seconds(epoch_seconds(timestamp) + _TWO_THOUSAND_YEARS)


def from_stream_time(stream_time: Column) -> Column:
    """Convert stream time back to a timezone-naive timestamp. Inverse of :func:`to_stream_time`."""
    return _epoch() + (F.unix_seconds(stream_time) - _TWO_THOUSAND_YEARS) * interval(1)


def interval(seconds: int) -> Column:
    """Return an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL {seconds:d} SECONDS")


def _epoch() -> Column:
    return midnight(date(1970, 1, 1))
