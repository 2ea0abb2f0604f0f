"""Batch ETL job: load CSV event files or the stream archive into the three batch result tables."""

from __future__ import annotations

from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import DataFrame, SparkSession

from twinreel.config import BatchOptions
from twinreel.jobs.results import append_all, create_result_tables, current_catalog
from twinreel.operators.cleaning import (
    FILL_SCHEMA,
    drop_repeats,
    drop_without_ids,
    fill_payloads,
    fill_values,
)
from twinreel.operators.lookup import join_catalog
from twinreel.operators.means import compute_filled_means
from twinreel.schemas import BATCH_TABLES, EVENT_COLUMNS
from twinreel.session import create_literal_df
from twinreel.sources.csv_files import fingerprint_files, reading_event_files
from twinreel.storage.stores import TableStore
from twinreel.storage.workspace import cached, staged_briefly
from twinreel.streaming.archive import MessageArchive


def run_batch_etl(store: TableStore, options: BatchOptions) -> None:
    """Clean the events, then append the catalog-enriched events, per-user means and per-movie means.

    Files are parsed once into a Parquet staging table, so later steps read only the columns they need. Events are
    shuffled only if deduplication is enabled or the catalog is too large to broadcast. An interrupted run is safe to
    retry because committed writes are skipped.
    """
    spark = store.spark
    input_path = options.csv_path or MessageArchive(spark, options.archive_path).days
    run_id = options.run_id or fingerprint_files(spark, input_path)
    events_table, user_means_table, movie_means_table = create_result_tables(
        store, BATCH_TABLES
    )

    with ExitStack() as stack:
        movies = stack.enter_context(current_catalog(store))
        events = stack.enter_context(_snapshot_raw_events(spark, options)).select(
            *EVENT_COLUMNS
        )
        if options.drop_repeats:
            events = stack.enter_context(
                staged_briefly(
                    drop_repeats(events).select(*EVENT_COLUMNS), "batch-events"
                )
            )
        fill_values_df = create_literal_df(
            spark, fill_values(events).collect(), FILL_SCHEMA
        )
        user_means = stack.enter_context(
            cached(compute_filled_means(events, "user_id", fill_values_df))
        )
        movie_means = stack.enter_context(
            cached(compute_filled_means(events, "movie_id", fill_values_df))
        )
        writes = [
            *events_table.sorted_by_fit(
                join_catalog(
                    fill_payloads(drop_without_ids(events), fill_values_df), movies
                )
            ),
            *user_means_table.sorted_by_fit(user_means),
            *movie_means_table.sorted_by_fit(join_catalog(movie_means, movies)),
        ]
        append_all(store, writes, run_id)


def _snapshot_raw_events(
    spark: SparkSession, options: BatchOptions
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields an immutable snapshot of the raw events."""
    if options.csv_path is not None:
        return reading_event_files(spark, options.csv_path)
    return staged_briefly(
        MessageArchive(spark, options.archive_path).read().select(*EVENT_COLUMNS),
        "archived-events",
    )
