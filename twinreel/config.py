"""JSON configuration shared by all jobs. See ``conf/`` for examples."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from twinreel.schemas import MOVIES, RESULT_TABLES
from twinreel.sources.database import Database
from twinreel.sources.topic import (
    MAX_MESSAGES_PER_SEGMENT,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from twinreel.storage.stores import DatabaseStore, FolderStore, TableStore

TRIGGER_SECONDS = 10
MAX_MESSAGES_PER_TRIGGER = 20
WATERMARK_SECONDS = 20
JOIN_SALTS = 4


class ConfigError(ValueError):
    """Raised when the configuration is incomplete or contains an invalid or unknown entry."""


@dataclass(frozen=True)
class StoreOptions:
    """Options for a table store backed by the folder at ``path`` or the database at the JDBC ``url``.

    ``password_env`` names the environment variable that holds the database password, keeping it out of config files.
    ``tables`` overrides table names, and ``columns`` overrides column names per table for an existing database.
    Catalog reads are split into ``slices`` partitions on ``slice_column``, which defaults to the movie ID. With
    ``direct``, tasks append straight to the target table, bypassing the staging table that ensures exactly-once writes.
    """

    path: str | None = None
    url: str | None = None
    user: str | None = None
    password_env: str | None = None
    slices: int = 4
    slice_column: str | None = None
    direct: bool = False
    options: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (self.path is None) == (self.url is None):
            raise ConfigError("store needs either a path or a url")
        if self.slices < 1:
            raise ConfigError("store.slices must be at least 1")
        if self.slice_column not in (None, "movie_id", "movie_year"):
            raise ConfigError(
                "store.slice_column must be a whole-number column of the catalog"
            )
        if self.columns and self.url is None:
            raise ConfigError("store.columns applies to databases only")
        if unknown_tables := {*self.tables, *self.columns} - {
            table.name for table in (MOVIES, *RESULT_TABLES)
        }:
            raise ConfigError(
                f"store names unknown tables: {', '.join(sorted(unknown_tables))}"
            )

    def open(self, spark: SparkSession) -> TableStore:
        """Return the configured table store."""
        if self.path is not None:
            return FolderStore(
                spark, self.path, self.tables, self.slice_column, self.slices
            )
        return DatabaseStore(
            self.database(spark),
            self.tables,
            self.columns,
            self.slice_column,
            self.direct,
        )

    def database(self, spark: SparkSession) -> Database:
        """Return a ``Database`` for ``url`` with the configured credentials."""
        options = dict(self.options)
        if self.user is not None:
            options["user"] = self.user
        if self.password_env is not None:
            if self.password_env not in os.environ:
                raise ConfigError(
                    f"the environment variable {self.password_env} is not set"
                )
            options["password"] = os.environ[self.password_env]
        return Database(spark, self.url, options, self.slices)


@dataclass(frozen=True)
class TopicOptions:
    """Options for the topic ``name``, backed by Kafka ``brokers`` or a subfolder of ``path``."""

    name: str
    brokers: str | None = None
    path: str | None = None
    segment_messages: int = MAX_MESSAGES_PER_SEGMENT
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (self.path is None) == (self.brokers is None):
            raise ConfigError("topic needs either brokers or a path")

    def open(self, spark: SparkSession, name: str | None = None) -> Topic:
        """Return the configured topic, optionally overriding its name with ``name``."""
        if self.brokers is not None:
            return KafkaTopic(spark, self.brokers, name or self.name, self.options)
        return FolderTopic(
            spark, f"{self.path}/{name or self.name}", self.segment_messages
        )


@dataclass(frozen=True)
class BatchOptions:
    """Options for a batch run that reads CSV files at ``csv_path`` or the message archive at ``archive_path``.

    Writes are idempotent per ``run_id``, which defaults to a fingerprint of the input files. Set it explicitly if files
    may arrive between a failure and the retry. ``drop_repeats`` deduplicates events that differ only in timestamp.
    """

    csv_path: str | None = None
    archive_path: str | None = None
    run_id: str | None = None
    drop_repeats: bool = False

    def __post_init__(self) -> None:
        if (self.csv_path is None) == (self.archive_path is None):
            raise ConfigError("batch needs either a csv_path or an archive_path")


@dataclass(frozen=True)
class StreamOptions:
    """Options for a streaming job.

    Each query stores its offsets and state in a subfolder of ``checkpoint``. The job reads at most ``intake_limit``
    messages every ``trigger_seconds``. With ``until_caught_up``, it processes the available messages and stops,
    ignoring the trigger interval unless ``keep_pace`` is set. Stream-stream joins salt each key across ``join_salts``
    tasks; like the number of partitions, this value cannot change once a checkpoint exists.

    A single future-dated event advances the watermark and makes subsequent events late. If ``max_clock_ahead_seconds``
    is set, an event time that exceeds the arrival time by more than that many seconds is treated as null.
    """

    checkpoint: str
    trigger_seconds: float = TRIGGER_SECONDS
    intake_limit: int | None = None
    watermark_seconds: int = WATERMARK_SECONDS
    until_caught_up: bool = False
    keep_pace: bool = False
    max_clock_ahead_seconds: int | None = None
    join_salts: int = JOIN_SALTS

    def __post_init__(self) -> None:
        if (
            min(
                self.trigger_seconds,
                self.watermark_seconds,
                self.max_clock_ahead_seconds or 0,
            )
            < 0
        ):
            raise ConfigError("no number of seconds in stream can be negative")
        if self.intake_limit is not None and self.intake_limit < 1:
            raise ConfigError("stream.intake_limit must be at least 1")
        if self.join_salts < 1:
            raise ConfigError("stream.join_salts must be at least 1")


@dataclass(frozen=True)
class JobConfig:
    """Job configuration. Sections are parsed on access, so a job only requires the ones it uses."""

    sections: Mapping[str, Any]

    def __post_init__(self) -> None:
        if unknown_sections := set(self.sections) - {
            "spark",
            "store",
            "topic",
            "batch",
            "stream",
        }:
            raise ConfigError(
                f"unknown sections: {', '.join(sorted(unknown_sections))}"
            )

    @classmethod
    def load(cls, path: str) -> JobConfig:
        """Read a configuration file."""
        try:
            return cls(json.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, json.JSONDecodeError) as error:
            raise ConfigError(f"can't read {path}: {error}") from error

    def with_tables_at(self, location: str) -> JobConfig:
        """Return a copy of the configuration with the store location set to the given folder or JDBC URL."""
        overrides = (
            {"path": None, "url": location}
            if location.startswith("jdbc:")
            else {"path": location, "url": None}
        )
        return JobConfig(
            {**self.sections, "store": {**self.sections.get("store", {}), **overrides}}
        )

    @property
    def spark(self) -> dict[str, str]:
        """Settings for the Spark session."""
        return dict(self.sections.get("spark", {}))

    @property
    def store(self) -> StoreOptions:
        """Options for the table store."""
        return self._section("store", StoreOptions)

    @property
    def topic(self) -> TopicOptions:
        """Options for the message topic."""
        return self._section("topic", TopicOptions)

    @property
    def batch(self) -> BatchOptions:
        """Options for the batch job."""
        return self._section("batch", BatchOptions)

    @property
    def stream(self) -> StreamOptions:
        """Options for streaming jobs."""
        return self._section("stream", StreamOptions)

    def _section(self, name: str, options_cls: type) -> Any:
        if name not in self.sections:
            raise ConfigError(f"this job needs a section {name!r}")
        try:
            return options_cls(**self.sections[name])
        except TypeError as error:
            raise ConfigError(f"section {name!r}: {error}") from error
