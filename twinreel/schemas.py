"""Column names and schemas for the inputs and the seven tables shared by the batch and streaming pipelines."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

EVENT_COLUMNS = ("user_id", "movie_id", "event_type", "event_payload", "event_time")
POSITION_COLUMNS = ("partition_id", "msg_offset")
# Sort key for message arrival order across all topic partitions.
ARRIVAL_COLUMNS = ("arrived_at", *POSITION_COLUMNS)
MOVIE_DETAIL_COLUMNS = ("movie_name", "movie_year", "movie_score")
MOVIE_VALUE_COLUMNS = (*MOVIE_DETAIL_COLUMNS, "movie_language")

EVENT_SCHEMA = "user_id bigint, movie_id bigint, event_type string, event_payload float, event_time timestamp_ntz"
STREAM_EVENT_SCHEMA = "user_id bigint, movie_id bigint, event_type string, event_payload int, event_time timestamp_ntz"
POSITION_SCHEMA = "partition_id bigint, msg_offset bigint"
MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, arrived_at timestamp_ntz, msg_value binary"
LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
MOVIE_DETAILS_SCHEMA = "movie_name string, movie_year int, movie_score float"
MOVIE_SCHEMA = f"movie_id bigint, {MOVIE_DETAILS_SCHEMA}, movie_language string"
FEED_SCHEMA = (
    f"change_id bigint, {MOVIE_SCHEMA}, withdrawn boolean, changed_at timestamp_ntz"
)
ERASURE_SCHEMA = "request_id bigint, user_id bigint, requested_at timestamp_ntz"

_VARCHAR = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True)
class TableSpec:
    """A table name and an ordered mapping of column names to Spark SQL types."""

    name: str
    columns: Mapping[str, str]

    def with_columns(self, **column_types: str) -> TableSpec:
        """Return a copy of the spec with the given columns added or their types overridden."""
        return TableSpec(self.name, {**self.columns, **column_types})

    @property
    def declaration(self) -> str:
        """The column definitions for a ``CREATE TABLE`` statement."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def schema(self) -> str:
        """The DataFrame schema as a DDL string, with ``varchar(n)`` replaced by ``string``."""
        return _VARCHAR.sub("string", self.declaration)

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length of each ``varchar`` column, in characters."""
        matches = {
            name: _VARCHAR.fullmatch(dtype) for name, dtype in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    @property
    def payloads(self) -> list[str]:
        """The integer columns that store a payload or an average payload."""
        return [
            name
            for name, dtype in self.columns.items()
            if name.endswith("_payload") and dtype.endswith("int")
        ]

    @property
    def rejects(self) -> TableSpec:
        """The spec of the table for rejected rows: the same columns with widened types, plus ``reason``."""
        widened_columns = {
            name: "double" if name in self.payloads else _VARCHAR.sub("string", dtype)
            for name, dtype in self.columns.items()
        }
        return TableSpec(
            f"{self.name}_rejects", {**widened_columns, "reason": "string"}
        )


_EVENT_TYPE_FIELD = {"event_type": "varchar(6)"}
_EVENT_TIME_FIELD = {"event_time": "timestamp_ntz"}
_MOVIE_DETAIL_FIELDS = {
    "movie_name": "varchar(64)",
    "movie_year": "int",
    "movie_score": "float",
}
_JOINED_EVENT_FIELDS = {
    "user_id": "bigint",
    **_MOVIE_DETAIL_FIELDS,
    **_EVENT_TYPE_FIELD,
    "event_payload": "int",
    **_EVENT_TIME_FIELD,
}
_USER_MEAN_FIELDS = {"user_id": "bigint", **_EVENT_TYPE_FIELD, "avg_payload": "int"}
_MOVIE_MEAN_FIELDS = {**_MOVIE_DETAIL_FIELDS, **_EVENT_TYPE_FIELD, "avg_payload": "int"}

MOVIES = TableSpec(
    "movies",
    {"movie_id": "bigint", **_MOVIE_DETAIL_FIELDS, "movie_language": "varchar(32)"},
)
MOVIE_FEED = TableSpec(
    "movie_feed",
    {
        "change_id": "bigint",
        **MOVIES.columns,
        "withdrawn": "boolean",
        "changed_at": "timestamp_ntz",
    },
)
PUBLISHED_EVENTS = TableSpec(
    "published_events",
    {
        "user_id": "bigint",
        "movie_id": "bigint",
        "event_type": "string",
        "event_payload": "int",
        **_EVENT_TIME_FIELD,
    },
)
ALLJOINED_BATCH = TableSpec("alljoined_batch", _JOINED_EVENT_FIELDS)
USERGROUPED_BATCH = TableSpec("usergrouped_batch", _USER_MEAN_FIELDS)
MOVIEGROUPED_BATCH = TableSpec("moviegrouped_batch", _MOVIE_MEAN_FIELDS)
ALLJOINED_STREAM = TableSpec("alljoined_stream", _JOINED_EVENT_FIELDS)
USERGROUPED_STREAM = TableSpec(
    "usergrouped_stream", {**_USER_MEAN_FIELDS, **_EVENT_TIME_FIELD}
)
MOVIEGROUPED_STREAM = TableSpec(
    "moviegrouped_stream", {**_MOVIE_MEAN_FIELDS, **_EVENT_TIME_FIELD}
)

BATCH_TABLES = (ALLJOINED_BATCH, USERGROUPED_BATCH, MOVIEGROUPED_BATCH)
STREAM_TABLES = (ALLJOINED_STREAM, USERGROUPED_STREAM, MOVIEGROUPED_STREAM)
RESULT_TABLES = BATCH_TABLES + STREAM_TABLES
