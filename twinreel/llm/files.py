"""Task-side file I/O on shared storage, for formats that Spark has no writer for."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from twinreel.llm.tasks import map_partitions
from twinreel.storage.folders import Folder
from twinreel.storage.workspace import staged

FileWriter = Callable[[str, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_BUFFER_BYTES = 1 << 20


def publish_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a staging folder, then publish it atomically as ``path``, which must not already exist."""
    target = Folder(spark, path)
    if target.exists():
        raise FileExistsError(f"{path} already exists")

    def write_staging(staging_path: str) -> None:
        Folder(spark, staging_path).create()
        write(staging_path)

    parent, name = posixpath.split(target.uri)
    Folder(spark, parent).publish(name, write_staging)


def write_partitions(
    df: DataFrame, folder: str, write: FileWriter, schema: str
) -> DataFrame:
    """Write every partition of ``df`` to files in ``folder`` and return one metadata row per file.

    ``write(attempt_path, batches)`` writes a partition's files to ``attempt_path`` and yields one ``schema`` row per
    file, including its ``name``. A retried or speculative task may receive rows in a different order and split them
    into different files, so each attempt gets its own folder. Only files from the attempt whose output Spark accepted
    are moved to ``folder``.
    """
    target = Folder(df.sparkSession, folder)
    attempts = target.new_name("_attempts")
    written = map_partitions(
        df,
        partial(_write_task_attempt, write, target.child(attempts)),
        f"{schema}, place string",
    )
    manifest = staged(written, "written-files")
    map_partitions(manifest, partial(_move_files, folder), "name string").write.format(
        "noop"
    ).mode("append").save()
    target.withdraw(attempts)
    return manifest.drop("place")


def part_file_name(file_index: int, suffix: str) -> str:
    """Return the current task's part file name for ``file_index``. Names sort by partition."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}{suffix}"


def open_output_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent folder if needed."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _write_task_attempt(
    write: FileWriter, attempts: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    attempt_path = f"{attempts}/{uuid.uuid4().hex}"
    for metadata in write(attempt_path, batches):
        yield metadata.append_column("place", pa.repeat(attempt_path, len(metadata)))


def _move_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move task attempt files into ``folder``. Idempotent: files already at the destination are skipped."""
    filesystem, target = _resolve_filesystem(folder)
    for batch in batches:
        for attempt_path, name in zip(
            batch["place"].to_pylist(), batch["name"].to_pylist()
        ):
            if not filesystem.get_file_info(f"{target}/{name}").is_file:
                filesystem.move(
                    f"{target}{attempt_path.removeprefix(folder)}/{name}",
                    f"{target}/{name}",
                )
        yield batch.select(["name"])


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))
