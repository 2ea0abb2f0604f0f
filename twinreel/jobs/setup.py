"""Setup job: initialize a table store for the batch and streaming pipelines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from twinreel.jobs.results import create_result_tables
from twinreel.operators.catalog import (
    validate_changes,
    get_latest_changes,
    changes_to_catalog,
)
from twinreel.schemas import MOVIE_FEED, MOVIES, RESULT_TABLES
from twinreel.session import run_concurrently
from twinreel.storage.stores import TableStore


def run_setup(store: TableStore, changes: DataFrame) -> None:
    """Create any missing result tables and overwrite the catalog from a batch of change records.

    The latest valid change per movie is applied. Changes with no id, or with values too wide for the stored catalog,
    are written to ``movie_feed_rejects``. Existing result rows are preserved, so the job is safe to run at any time.
    """
    create_result_tables(store, RESULT_TABLES)
    accepted, rejected = validate_changes(changes, store.definition(MOVIES))
    replacements = [
        (MOVIES, changes_to_catalog(get_latest_changes(accepted))),
        (MOVIE_FEED.rejects, rejected),
    ]
    run_concurrently(
        store.spark, [partial(store.replace, table, df) for table, df in replacements]
    )
