"""Helpers for declaring subcommands and their arguments, and for reading common inputs."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from twinreel.config import JobConfig
from twinreel.operators.cleaning import with_finite_payload
from twinreel.schemas import EVENT_SCHEMA, FEED_SCHEMA

Action = Callable[[SparkSession, JobConfig, Namespace], None]
# A flag and its keyword arguments for ``ArgumentParser.add_argument``.
Argument = tuple[str, dict[str, Any]]


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler's name and docstring."""

    name: str
    purpose: str
    arguments: Sequence[Argument]
    run: Action


def command(*arguments: Argument) -> Callable[[Action], Command]:
    """Turn the decorated function into a subcommand with the given arguments."""
    return lambda handler: Command(
        handler.__name__.replace("_", "-"), handler.__doc__, arguments, handler
    )


def argument(flag: str, help_text: str, **kwargs: Any) -> Argument:
    """Define an optional flag or a positional argument."""
    return flag, {"help": help_text, **kwargs}


def required_argument(flag: str, help_text: str, **kwargs: Any) -> Argument:
    """Define a required flag."""
    return argument(flag, help_text, required=True, **kwargs)


EVENTS_ARG = required_argument("--events", "Parquet table of events")


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """Read events from a Parquet table, replacing non-finite payloads with null."""
    return with_finite_payload(spark.read.schema(EVENT_SCHEMA).parquet(path))


def read_change_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of movies or movie changes using the change feed schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)
