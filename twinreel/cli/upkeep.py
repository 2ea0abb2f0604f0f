"""Commands for incremental table maintenance. All of them are idempotent."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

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
from twinreel.functions.events import happened_before
from twinreel.jobs.catalog_upkeep import MergedCatalog, run_catalog_merge
from twinreel.jobs.erasure import ErasableHistory
from twinreel.jobs.history_upkeep import (
    DailyMovieMeans,
    EventHistory,
    IncrementalUserMeans,
)
from twinreel.jobs.serving import ServedMovieMeans
from twinreel.schemas import ERASURE_SCHEMA, MOVIES
from twinreel.sources.csv_files import read_event_files
from twinreel.streaming.archive import MessageArchive
from twinreel.streaming.events import read_events
from twinreel.streaming.lateness import AuditedMeans
from twinreel.streaming.retention import RecentEvents
from twinreel.streaming.runner import await_queries

_ARCHIVE_ARG = required_argument("--archive", "folder that 'follow archive' writes to")
_CSV_ARG = required_argument("--csv", "CSV file or folder")
_START_FROM_ARG = argument(
    "--start-from", "Parquet table of past events, for the first run"
)


@command(
    required_argument("--delivery", "Parquet table of changes to movies"),
    required_argument("--delivery-id", "noted with the delivery's rejected changes"),
    required_argument("--output", "folder that keeps each movie's latest change"),
)
def merge_catalog(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Apply inserts, updates and deletes to the movie catalog that jobs join against."""
    catalog = MergedCatalog(spark, args.output)
    run_catalog_merge(
        config.store.open(spark),
        catalog,
        read_change_table(spark, args.delivery),
        args.delivery_id,
    )


@command(
    _CSV_ARG, required_argument("--output", "folder of the history"), _START_FROM_ARG
)
def merge_history(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Insert CSV events that are not already in the event history."""
    history = EventHistory(spark, args.output)
    if args.start_from:
        history.start_from(read_event_table(spark, args.start_from))
    history.merge(read_event_files(spark, args.csv), origin="csv")


@command(
    _CSV_ARG,
    required_argument(
        "--delivery-no", "from 1; a delivery with a known number is ignored", type=int
    ),
    required_argument("--output", "folder of the means"),
    _START_FROM_ARG,
)
def update_user_means(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Incrementally update the stored per-user means with a batch of CSV events."""
    user_means = IncrementalUserMeans(spark, args.output)
    if args.start_from:
        user_means.add(read_event_table(spark, args.start_from), delivery_no=0)
    user_means.add(read_event_files(spark, args.csv), args.delivery_no)


@command(
    _ARCHIVE_ARG,
    required_argument(
        "--history-end",
        "first day that the past events don't cover",
        type=date.fromisoformat,
    ),
    required_argument("--output", "folder of the daily means"),
    _START_FROM_ARG,
)
def backfill(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Backfill daily movie means with archived events that arrived too late for the event history."""
    daily_means = DailyMovieMeans(spark, args.output)
    if args.start_from and daily_means.is_empty():
        daily_means.start_from(
            read_event_table(spark, args.start_from).filter(
                happened_before(args.history_end)
            )
        )
    daily_means.backfill(MessageArchive(spark, args.archive).late_for(args.history_end))


@command(required_argument("--means", "folder that 'follow late_events' writes to"))
def restate(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Update the stream's per-second means to include late events."""
    AuditedMeans(spark, args.means).restate()


@command(
    EVENTS_ARG,
    required_argument(
        "--cutoff", "first day that the stream answers for", type=date.fromisoformat
    ),
    required_argument("--output", "folder of the two views"),
)
def serve(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Maintain per-movie means using stored events before the cutoff date and the topic from that date on."""
    movies_df = config.store.open(spark).read(MOVIES)
    movie_means = ServedMovieMeans(spark, args.output, args.cutoff)
    movie_means.build_batch_view(read_event_table(spark, args.events))
    events_df = read_events(config.topic.open(spark), config.stream)
    await_queries(
        [movie_means.start_stream_view(events_df, config.stream)], config.stream
    )
    movie_means.read(movies_df).show(truncate=False)


@command(_ARCHIVE_ARG)
def compact(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Compact new small files in the message archive."""
    MessageArchive(spark, args.archive).compact(config.stream)


@command(
    required_argument("--output", "folder of the events and totals"),
    required_argument("--days", "days to keep", type=int),
)
def retain(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Stream the topic into a table with a retention period, rolling expired events up into per-movie totals."""
    recent_events = RecentEvents(spark, args.output, args.days)
    await_queries(
        [recent_events.start(config.topic.open(spark), config.stream)], config.stream
    )


@command(
    required_argument("--history", "folder of the erasable history"),
    required_argument("--means", "folder of its means"),
    required_argument("--requests", "Parquet table of erasure requests"),
    _START_FROM_ARG,
)
def erase(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Delete all events for users who requested erasure and recompute the affected means."""
    history = ErasableHistory(spark, args.history, args.means)
    movies_df = config.store.open(spark).read(MOVIES)
    if args.start_from:
        history.start_from(read_event_table(spark, args.start_from), movies_df)
    for folder in history.erase(
        spark.read.schema(ERASURE_SCHEMA).parquet(args.requests), movies_df
    ):
        print(f"remove to complete the erasure: {folder}")


COMMANDS = (
    merge_catalog,
    merge_history,
    update_user_means,
    backfill,
    restate,
    serve,
    compact,
    retain,
    erase,
)
