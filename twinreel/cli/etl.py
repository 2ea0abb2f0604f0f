"""Commands for running the batch and streaming ETL pipelines, and for ingesting and exporting events."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from twinreel.cli.command import (
    EVENTS_ARG,
    argument,
    read_change_table,
    command,
    read_event_table,
    required_argument,
)
from twinreel.config import JobConfig
from twinreel.jobs.audit import count_rejects, run_audit
from twinreel.jobs.batch_etl import run_batch_etl
from twinreel.jobs.csv_intake import FileLoader, LineQuarantine
from twinreel.jobs.publish import run_publish
from twinreel.jobs.setup import run_setup
from twinreel.jobs.stream_etl import run_stream_etl
from twinreel.schemas import LINE_SCHEMA
from twinreel.sources.csv_files import append_event_files
from twinreel.streaming.events import logging_drops


@command(
    required_argument("--delivery", "Parquet table of movies or of changes to them")
)
def setup(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Create any missing result tables and overwrite the movie catalog from a snapshot or change feed."""
    run_setup(config.store.open(spark), read_change_table(spark, args.delivery))


@command()
def batch(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Clean CSV or archived events and append the results to the three batch tables."""
    run_batch_etl(config.store.open(spark), config.batch)


@command()
def stream(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Consume the topic and append the results to the three streaming tables."""
    with logging_drops(spark):
        run_stream_etl(
            config.topic.open(spark), config.store.open(spark), config.stream
        )


@command(EVENTS_ARG, argument("--topic", "in place of the configured name"))
def publish(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Publish stored events to a topic."""
    run_publish(
        read_event_table(spark, args.events),
        config.topic.open(spark, args.topic),
        config.store.open(spark),
    )


@command(
    argument(
        "--rejects",
        "count the rows that the tables turned away instead",
        action="store_true",
    )
)
def audit(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Show row counts for the movie catalog and the six result tables."""
    build_report = count_rejects if args.rejects else run_audit
    build_report(config.store.open(spark)).show(truncate=False)


@command(EVENTS_ARG, required_argument("--output", "CSV folder"))
def export(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Append stored events to a folder of CSV files."""
    append_event_files(read_event_table(spark, args.events), args.output)


@command(
    required_argument("--landing", "folder of CSV files"),
    required_argument("--output", "folder of the loader's tables"),
    required_argument("--run-no", "noted with each loaded file", type=int),
)
def load(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Incrementally load new CSV files from a landing folder."""
    FileLoader(spark, args.landing, args.output).load_new_files(args.run_no)


@command(
    required_argument("--lines", "Parquet table of CSV lines"),
    required_argument("--delivery-id", "a delivery with a known id is ignored"),
    required_argument("--output", "folder of the accepted and the quarantined lines"),
)
def validate(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Store valid CSV lines as events and quarantine invalid lines with a rejection reason."""
    LineQuarantine(spark, args.output).sort(
        spark.read.schema(LINE_SCHEMA).parquet(args.lines), args.delivery_id
    )


COMMANDS = (setup, batch, stream, publish, audit, export, load, validate)
