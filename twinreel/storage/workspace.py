"""Intermediate results stored in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from twinreel.session import static_plan_settings
from twinreel.storage.folders import Folder

_APPLICATION_FOLDERS: dict[str, Folder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary one for the life of the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="twinreel-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path under this application's subfolder of the shared folder.

    Lazy DataFrames may read from it at any later time, so it is only cleaned up by :func:`removing_workspaces`.
    """
    folder = _get_application_folder(spark)
    return folder.child(folder.new_name(purpose))


@contextmanager
def removing_workspaces() -> Iterator[None]:
    """On exit, remove the workspaces created by any thread during the block. Results must be written out by then."""
    existing_names = {
        path: folder.own_names for path, folder in _APPLICATION_FOLDERS.items()
    }
    try:
        yield
    finally:
        for path, folder in list(_APPLICATION_FOLDERS.items()):
            for name in folder.own_names.difference(existing_names.get(path, ())):
                folder.withdraw(name)


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, giving downstream steps size statistics and column pruning."""
    path = new_workspace_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`staged`, but remove the table when the block exits."""
    folder = _get_application_folder(rows.sparkSession)
    name = folder.new_name(purpose)
    try:
        rows.write.parquet(folder.child(name))
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.child(name))
    finally:
        folder.withdraw(name)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate the lineage, which iterative algorithms must do every few iterations."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def clustered(rows: DataFrame, keys: Sequence[str], partitions: int) -> DataFrame:
    """Checkpoint ``rows`` partitioned and sorted by ``keys`` to avoid reshuffling them in each iteration."""
    # A checkpoint preserves partitioning and sort order only with a static query plan.
    with static_plan_settings(rows.sparkSession, partitions):
        return checkpointed(
            rows.repartition(partitions, *keys).sortWithinPartitions(*keys)
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across the actions in a block. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_application_folder(spark: SparkSession) -> Folder:
    path = f"{get_shared_folder(spark)}/twinreel/{spark.sparkContext.applicationId}"
    return _APPLICATION_FOLDERS.get(path) or _APPLICATION_FOLDERS.setdefault(
        path, Folder(spark, path)
    )
