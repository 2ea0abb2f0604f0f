"""End-to-end runs of each job against a recorded dataset.

Each function takes a Spark session and the dataset directory, runs the job against new tables in the cluster's shared
directory, and returns the output read back from them. Incremental jobs receive the data in multiple batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinreel.config import (
    MAX_MESSAGES_PER_TRIGGER,
    BatchOptions,
    JobConfig,
    StoreOptions,
)
from twinreel.functions.clock import midnight, month_start
from twinreel.functions.events import event_date, happened_before, has_timestamp
from twinreel.functions.numbers import round_to_int32
from twinreel.jobs.audit import count_rejects, run_audit
from twinreel.jobs.batch_etl import run_batch_etl
from twinreel.jobs.catalog_upkeep import MergedCatalog
from twinreel.jobs.csv_intake import FileLoader, LineQuarantine
from twinreel.jobs.erasure import ErasableHistory
from twinreel.jobs.history_upkeep import (
    DailyMovieMeans,
    EventHistory,
    IncrementalUserMeans,
)
from twinreel.jobs.publish import run_publish
from twinreel.jobs.serving import ServedMovieMeans
from twinreel.jobs.setup import run_setup
from twinreel.operators.catalog import build_version_history
from twinreel.operators.cleaning import drop_without_ids
from twinreel.operators.codec import decode_messages, parse_csv_lines
from twinreel.operators.lookup import join_catalog
from twinreel.operators.means import compute_filled_means
from twinreel.replay import Replay, split_by_arrival
from twinreel.schemas import (
    BATCH_TABLES,
    EVENT_COLUMNS,
    MOVIE_DETAIL_COLUMNS,
    MOVIES,
    STREAM_TABLES,
    TableSpec,
)
from twinreel.session import run_concurrently
from twinreel.sources.csv_files import (
    append_event_files,
    read_event_files,
    restore_files,
    extract_restored_file_id,
)
from twinreel.sources.dataset import Dataset
from twinreel.sources.topic import FolderTopic
from twinreel.storage.tables import conform_to_schema, rebuild_view
from twinreel.streaming.archive import MessageArchive
from twinreel.streaming.events import read_events

# Exclusive end date of the recorded history.
HISTORY_END = date(2024, 4, 1)
# Config for runs against existing tables. It specifies no store, so a new directory is used instead of a database.
REHEARSAL_PATH = str(Path(__file__).with_name("rehearsal.json"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV files into typed events, each with its source file ID."""
    replay = Replay(spark, data_dir, "csv-scan")
    restore_files(replay.data.csv_lines(), replay.path("landing"))
    events = read_event_files(spark, replay.path("landing"))
    return events.select(
        extract_restored_file_id(F.col("source_file")).alias("file_id"), *EVENT_COLUMNS
    )


def csv_export_job(
    spark: SparkSession, data_dir: str, first_run_until: date = date(2024, 3, 1)
) -> DataFrame:
    """Export the history to one CSV directory in two runs and return the events as the batch job would read them."""
    replay = Replay(spark, data_dir, "csv-export")
    in_first_run = has_timestamp() & happened_before(first_run_until)
    for run_filter in (in_first_run, ~in_first_run):
        append_event_files(
            replay.data.history().filter(run_filter), replay.path("export")
        )
    return read_event_files(spark, replay.path("export")).select(*EVENT_COLUMNS)


def batch_load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the CSV files in two batches, rerun with no new files, and return per-file load statistics."""
    replay = Replay(spark, data_dir, "file-load")
    loader = FileLoader(spark, replay.path("landing"), replay.path("tables"))
    batches = _split_into_deliveries(replay.data.csv_lines(), "file_id")
    for run_no, lines in batches.items():
        restore_files(lines, replay.path("landing"))
        loader.load_new_files(run_no)
    loader.load_new_files(len(batches) + 1)
    by_file = loader.report().groupBy(
        extract_restored_file_id(F.col("source_file")).alias("file_id")
    )
    return by_file.agg(
        F.min("run_no").alias("wave"),
        F.sum("rows_read").alias("rows_read"),
        F.sum("rows_stored").alias("rows_stored"),
    )


def csv_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid CSV lines as events, quarantine invalid ones, and return the quarantined lines."""
    replay = Replay(spark, data_dir, "csv-quarantine")
    tables = LineQuarantine(spark, replay.path("tables"))
    tables.sort(replay.data.csv_lines(), delivery_id="recording")
    return tables.quarantined.read()


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the catalog in two batches, replay the first, and return the catalog."""
    replay = Replay(spark, data_dir, "catalog-upsert")
    catalog = MergedCatalog(spark, replay.path("catalog"))
    catalog.start_from(replay.data.movies())
    batches = _split_into_deliveries(replay.data.movie_feed(), "change_id")
    for delivery_no in (1, 2, 1):
        catalog.merge(batches[delivery_no], f"delivery-{delivery_no}")
    return catalog.read()


def catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each movie with its validity period (SCD Type 2)."""
    replay = Replay(spark, data_dir, "catalog-versions")
    return rebuild_view(
        build_version_history(replay.data.movies(), replay.data.movie_feed()),
        replay.path("movie_versions"),
    )


def enrich_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich historical events of known users and movies with name, year and score; store by month and return them."""
    replay = Replay(spark, data_dir, "enriched-history")
    events = join_catalog(drop_without_ids(replay.data.history()), replay.data.movies())
    month = month_start(F.col("event_time")).alias("event_month")
    df = events.select(
        "user_id",
        "movie_id",
        *MOVIE_DETAIL_COLUMNS,
        "event_type",
        "event_payload",
        "event_time",
        month,
    )
    return rebuild_view(
        df, replay.path("events"), partition_by=["event_month"], cluster_by=event_date()
    )


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return each user's mean watch percentage and mean rating from the cleaned history."""
    replay = Replay(spark, data_dir, "user-means")
    return rebuild_view(
        compute_filled_means(replay.data.history(), "user_id"),
        replay.path("user_means"),
    )


def movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return each catalog movie's mean watch percentage and mean rating from the cleaned history."""
    replay = Replay(spark, data_dir, "movie-means")
    means = join_catalog(
        compute_filled_means(replay.data.history(), "movie_id"), replay.data.movies()
    )
    df = means.select(
        "movie_id", "event_type", *MOVIE_DETAIL_COLUMNS, "n_events", "avg_payload"
    )
    return rebuild_view(df, replay.path("movie_means"))


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV events into the stored history twice and return the history."""
    replay = Replay(spark, data_dir, "history-merge")
    history = EventHistory(spark, replay.path("history"))
    history.start_from(replay.data.history())
    for _ in range(2):
        history.merge(parse_csv_lines(replay.data.csv_lines()), origin="csv")
    return history.read()


def user_means_upsert(
    spark: SparkSession, data_dir: str, history_end: date = HISTORY_END
) -> DataFrame:
    """Return user means after loading the history, upserting two batches of newer CSV events and replaying the last."""
    replay = Replay(spark, data_dir, "user-means-upsert")
    means = IncrementalUserMeans(spark, replay.path("user_means"))
    means.add(replay.data.history().filter(happened_before(history_end)), delivery_no=0)
    batches = _split_into_deliveries(replay.data.csv_lines(), "file_id")
    for delivery_no in (1, 2, 2):
        means.add(
            parse_csv_lines(batches[delivery_no]).filter(~happened_before(history_end)),
            delivery_no,
        )
    return means.read()


def late_event_backfill(
    spark: SparkSession, data_dir: str, history_end: date = HISTORY_END
) -> DataFrame:
    """Store daily movie means, backfill late events that arrived after the history cutoff, and return the means."""
    replay = Replay(spark, data_dir, "backfill")
    daily_means = DailyMovieMeans(spark, replay.path("daily_movie_means"))
    daily_means.start_from(replay.data.history().filter(happened_before(history_end)))
    _, messages_after_cutoff = split_by_arrival(replay.data.messages(), history_end)
    daily_means.backfill(
        decode_messages(messages_after_cutoff).filter(happened_before(history_end))
    )
    return daily_means.read()


def serving_movie_means(
    spark: SparkSession, data_dir: str, history_end: date = HISTORY_END
) -> DataFrame:
    """Return one mean per movie and type from a batch view of the history and a streaming view of newer events."""
    replay = Replay(spark, data_dir, "serving")
    serving_layer = ServedMovieMeans(spark, replay.path("views"), history_end)
    options = replay.catching_up()
    query = serving_layer.start_stream_view(
        read_events(replay.data.topic(), options), options
    )
    run_concurrently(
        spark,
        [
            query.awaitTermination,
            partial(serving_layer.build_batch_view, replay.data.history()),
        ],
    )
    return serving_layer.read(replay.data.movies())


def user_erasure(
    spark: SparkSession, data_dir: str, second_delivery: date = date(2024, 4, 4)
) -> DataFrame:
    """Store the history and its means, apply user erasure requests in two batches, and return the means."""
    replay = Replay(spark, data_dir, "erasure")
    history = ErasableHistory(spark, replay.path("history"), replay.path("means"))
    requests = replay.data.erasures()
    history.start_from(replay.data.history(), replay.data.movies())
    for batch in (
        requests.filter(F.col("requested_at") < midnight(second_delivery)),
        requests,
    ):
        history.erase(batch, replay.data.movies())
    return history.means.read()


def _with_int32_user_ids(table: TableSpec) -> TableSpec:
    """Return the table spec with ``user_id``, if present, as the 32-bit integer used by legacy databases."""
    return table.with_columns(user_id="int") if "user_id" in table.columns else table


def _split_into_deliveries(df: DataFrame, id_column: str) -> dict[int, DataFrame]:
    """Split rows into batch 1 (odd IDs) and batch 2 (even IDs) so that the batches interleave in time."""
    is_odd = F.pmod(id_column, F.lit(2)) == 1
    return {1: df.filter(is_odd), 2: df.filter(~is_odd)}
