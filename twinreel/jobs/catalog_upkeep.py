"""Maintain the movie catalog from a change data capture (CDC) feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from twinreel.operators.catalog import (
    catalog_to_changes,
    validate_changes,
    get_latest_changes,
    changes_to_catalog,
)
from twinreel.schemas import MOVIE_FEED, MOVIES
from twinreel.session import run_concurrently
from twinreel.storage.stores import TableStore
from twinreel.storage.tables import AppendTable, SnapshotTable


class MergedCatalog:
    """A catalog that stores the latest change for each movie under ``path``.

    Deletes are retained as tombstones, so an older change that arrives late cannot restore a deleted movie.
    Merges are therefore idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.latest = SnapshotTable(spark, f"{path}/latest_changes", MOVIE_FEED.schema)
        self.rejects = AppendTable(spark, f"{path}/rejects", MOVIE_FEED.rejects.schema)

    def start_from(self, movies: DataFrame) -> None:
        """Initialize the catalog from ``movies``, overwriting any existing contents."""
        self.latest.replace(catalog_to_changes(movies))

    def merge(self, changes: DataFrame, delivery_id: str) -> None:
        """Apply inserts, updates and deletes. The previous snapshot stays readable until the new one is committed."""
        accepted, rejected = validate_changes(changes)
        merged = get_latest_changes(self.latest.read().unionByName(accepted))
        writes = [
            partial(self.latest.replace, merged),
            partial(self.rejects.append, rejected, delivery_id),
        ]
        run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        """Return the active movies, each with the ``change_id`` of its latest change, if any."""
        return changes_to_catalog(self.latest.read())


def run_catalog_merge(
    store: TableStore, catalog: MergedCatalog, changes: DataFrame, delivery_id: str
) -> None:
    """Merge a batch of changes and overwrite the store's catalog. The first merge bootstraps from that catalog."""
    if catalog.latest.version() == 0:
        catalog.start_from(store.read(MOVIES))
    catalog.merge(changes, delivery_id)
    store.replace(MOVIES, catalog.read())
