"""Strict parsers for the string fields of CSV lines and messages.

Spark casts also accept values such as ``NaN``, ``7f`` or a date without a time. Each parser validates the format
first and returns null on a mismatch, so a malformed field neither fails the job nor is accepted as valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinreel.functions.events import finite_or_null

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def read_integer(
    text: Column, data_type: str = "bigint", padded: bool = False
) -> Column:
    """Parse an optionally signed ASCII integer that fits ``data_type``. ``padded`` allows surrounding spaces."""
    return _match_or_null(text, _INTEGER_PATTERN, padded).try_cast(data_type)


def read_float(text: Column) -> Column:
    """Parse a decimal number as a finite float, allowing surrounding spaces."""
    return finite_or_null(
        _match_or_null(text, _DECIMAL_PATTERN, padded=True).try_cast("float")
    )


def read_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return _match_or_null(text, _TIMESTAMP_PATTERN, padded=False).try_cast(
        "timestamp_ntz"
    )


def _match_or_null(text: Column, pattern: str, padded: bool) -> Column:
    padding = " *+" if padded else ""
    return F.when(text.rlike(rf"\A{padding}{pattern}{padding}\z"), text)
