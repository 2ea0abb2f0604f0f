"""Helpers for materialising per-document results in narrow tables and joining them back to the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinreel.operators.lookup import fits_broadcast
from twinreel.session import settings
from twinreel.storage.workspace import staged


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` in the shared workspace and immediately clean up the shuffle files to free disk space."""
    with settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return staged(rows, purpose)


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` lowest-hash rows from distinct ``rows``. Only about twice as many reach the final task."""
    hash_fraction = F.xxhash64(*rows.columns) / 2.0**64 + 0.5
    return (
        rows.filter(hash_fraction * rows.count() <= 2 * max_rows + 100)
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def row_key() -> Column:
    """Build the ``row_key`` join key from ``doc_id`` and a text hash, to distinguish rows with duplicate or null ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def join_on_row_key(rows: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Hash join ``results`` (unique per ``row_key``) to avoid sorting the texts, broadcasting them if they fit."""
    build_side = (
        F.broadcast(results)
        if fits_broadcast(results)
        else results.hint("shuffle_hash")
    )
    return rows.join(build_side, "row_key", how)
