"""Encoding and decoding for the two event text formats: topic messages and CSV lines.

Both contain comma-separated user, movie, type, payload and time fields. Missing, empty and unparseable fields become
null, and extra fields are ignored. The formats differ as follows:

* Messages are UTF-8 without quoting. The payload is an integer, and numeric fields may be padded with spaces.
* CSV lines may quote fields. The payload is a decimal number and is the only field that may be padded with spaces.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.functions.clock import format_time
from twinreel.functions.events import (
    has_ids,
    has_unknown_type,
    has_timestamp,
    is_out_of_range,
)
from twinreel.functions.fields import read_float, read_integer, read_time
from twinreel.functions.numbers import round_to_int32
from twinreel.functions.text import empty_to_null
from twinreel.schemas import EVENT_COLUMNS

_FieldReader = Callable[[Column], Column]
_FieldReaders = Mapping[str, _FieldReader]
_MESSAGE_READERS: _FieldReaders = {
    "user_id": partial(read_integer, padded=True),
    "movie_id": partial(read_integer, padded=True),
    "event_type": empty_to_null,
    "event_payload": partial(read_integer, data_type="int", padded=True),
    "event_time": read_time,
}
_CSV_READERS: _FieldReaders = {
    "user_id": read_integer,
    "movie_id": read_integer,
    "event_type": empty_to_null,
    "event_payload": read_float,
    "event_time": read_time,
}
# Matches a comma and the following field: either a fully quoted value or everything up to the next comma.
_CSV_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the five event columns parsed from ``msg_value``. All five are null for null or non-UTF-8 values."""
    return _parse_messages(messages).select(*messages.columns, *EVENT_COLUMNS)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``reason``: the first validation error, or null if the message is valid."""
    reason = (
        F.when(message_size() == 0, "empty")
        .when(F.col("fields").isNull(), "encoding")
        .otherwise(_first_validation_error())
    )
    return _parse_messages(messages).select(
        *messages.columns, *EVENT_COLUMNS, reason.alias("reason")
    )


def with_csv_event(lines: DataFrame) -> DataFrame:
    """Add the five event columns parsed from ``line_text``."""
    return _parse_lines(lines).select(*lines.columns, *EVENT_COLUMNS)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Add the five event columns parsed from ``line_text``, skipping file headers and blank lines."""
    return with_csv_event(_drop_header_and_blank_lines(lines))


def validate_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines and add ``reason``: the first validation error, or null if the line is valid."""
    return _parse_lines(_drop_header_and_blank_lines(lines)).select(
        *lines.columns, *EVENT_COLUMNS, _first_validation_error().alias("reason")
    )


def is_blank_line() -> Column:
    """Return whether ``line_text`` is empty or contains only spaces."""
    return F.trim("line_text") == ""


def encode_message() -> Column:
    """Encode an event as message text. Nulls and payloads that don't round to a 32-bit integer become empty fields."""
    fields = [
        F.col("user_id"),
        F.col("movie_id"),
        F.col("event_type"),
        round_to_int32(F.col("event_payload")),
        format_time(F.col("event_time")),
    ]
    return F.concat_ws(
        ",", *[F.coalesce(field.cast("string"), F.lit("")) for field in fields]
    )


def is_encodable() -> Column:
    """Return false if ``event_type`` contains a comma, which would shift the subsequent fields."""
    return F.col("event_type").isNull() | ~F.col("event_type").contains(",")


def message_size() -> Column:
    """Return the size of ``msg_value`` in bytes, or 0 if it is null."""
    return F.coalesce(F.length("msg_value"), F.lit(0))


def _parse_messages(messages: DataFrame) -> DataFrame:
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    return _with_event_columns(
        messages.withColumn("fields", _split_fields(text)), _MESSAGE_READERS
    )


def _drop_header_and_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") != 1) & ~is_blank_line())


def _parse_lines(lines: DataFrame) -> DataFrame:
    line = F.col("line_text")
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD)
    )
    with_fields = lines.withColumn(
        "fields",
        F.when(line.contains('"'), quote_aware_fields).otherwise(_split_fields(line)),
    )
    return _with_event_columns(with_fields, _CSV_READERS, _unquote)


def _split_fields(text: Column) -> Column:
    """Split ``text`` on commas into the five event fields, with any remainder as a sixth element."""
    return F.split(text, ",", len(EVENT_COLUMNS) + 1)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    unquoted = F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unquoted).otherwise(field)


def _with_event_columns(
    df: DataFrame,
    readers: _FieldReaders,
    preprocess: _FieldReader = lambda field: field,
) -> DataFrame:
    """Parse ``fields`` into typed event columns, keeping the source text of each as ``<column>_text``."""
    text_columns = {
        f"{name}_text": preprocess(F.get("fields", i)) for i, name in enumerate(readers)
    }
    typed_columns = {
        name: reader(F.col(f"{name}_text")) for name, reader in readers.items()
    }
    return df.withColumns(text_columns).select("*", _evaluate_once(typed_columns))


def _evaluate_once(columns: Mapping[str, Column]) -> Column:
    """Wrap the columns in a one-row generator so Catalyst doesn't duplicate the parsing in downstream filters."""
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def _first_validation_error() -> Column:
    parse_failures = [
        (F.col(f"{name}_text") != "") & F.col(name).isNull() for name in EVENT_COLUMNS
    ]
    return (
        F.when(F.size("fields") != len(EVENT_COLUMNS), "field_count")
        .when(reduce(operator.or_, parse_failures), "unreadable")
        .when(~has_ids(), "missing_id")
        .when(~has_timestamp(), "missing_time")
        .when(has_unknown_type(), "unknown_type")
        .when(is_out_of_range(), "out_of_range")
    )
