"""Parquet tables with atomic writes that are safe to retry after a crash.

Each write is a standard ``DataFrameWriter`` call to a new subdirectory, committed by a single rename. Nothing is
overwritten, so a failed job leaves the table unchanged. A table supports one writer at a time, which deletes only the
directories it wrote. A read that overlaps such a deletion fails and must be retried.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinreel.storage.folders import Folder

# Compaction threshold for keyed tables, which caps the number of versions merged on read.
COMPACT_AT_VERSIONS = 30
# Number of a stream's directories to compact into one, unless they are already large enough.
MERGE_AT_FOLDERS = 10
_MAX_MERGE_BYTES = 1 << 30
_TRIGGER_FOLDER_PATTERN = re.compile(r"write_id=(.+)\.trigger-(\d+)(?:-(\d+))?")


def format_trigger_id(stream: str, trigger_no: int) -> str:
    """Build the write ID for a stream's trigger."""
    return f"{stream}.trigger-{trigger_no}"


def parse_trigger_no(write_id: str) -> int:
    """Extract the trigger number from a write ID built by :func:`format_trigger_id`."""
    return int(write_id.rpartition("-")[2])


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the schema's columns from ``df`` in order, casting each to its declared type."""
    casts = [
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in _to_struct_type(schema)
    ]
    return df.selectExpr(*casts)


def rebuild_view(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Column | None = None,
) -> DataFrame:
    """Replace the snapshot table at ``path`` with ``df`` and read it back. Rerunning does not duplicate rows."""
    view = SnapshotTable(df.sparkSession, path, df.schema, partition_by, cluster_by)
    view.replace(df)
    return view.read()


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class _ParquetTable:
    """Base class for tables partitioned by ``partition_by`` and clustered by ``cluster_by`` within each partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        cluster_by: Column | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = _to_struct_type(schema)
        self.partition_by = list(partition_by)
        self.cluster_by = F.lit(0) if cluster_by is None else cluster_by

    def _publish(self, name: str, df: DataFrame) -> None:
        self.folder.publish(name, lambda path: self._write(df, path))

    def _write(self, df: DataFrame, path: str) -> None:
        df = conform_to_schema(df, self.schema)
        if self.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            clustered_df = df.withColumn("cluster", self.cluster_by)
            df = clustered_df.hint("rebalance", *self.partition_by, "cluster").drop(
                "cluster"
            )
        df.write.partitionBy(*self.partition_by).parquet(path)

    def _scan(self, names: Sequence[str]) -> DataFrame:
        """Read the given subdirectories, with a partition column for each ``name=value`` path segment."""
        if not names:
            return self.spark.range(0).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema]
            )
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.folder.path, ignoreCorruptFiles=False
        )
        return reader.parquet(*map(self.folder.child, names))

    def _next_version(self, label: str = "") -> str:
        return f"version={self._newest_version() + 1:010d}{label}"

    def _newest_version(self) -> int:
        names = self.folder.names()
        return int(names[-1].removeprefix("version=")[:10]) if names else 0


class _TriggerRange(NamedTuple):
    """The inclusive range of a stream's triggers stored in one directory."""

    stream: str
    first: int
    last: int

    @classmethod
    def of(cls, name: str) -> _TriggerRange | None:
        match = _TRIGGER_FOLDER_PATTERN.fullmatch(name)
        return match and cls(match[1], int(match[2]), int(match[3] or match[2]))

    def include(self, other: _TriggerRange) -> bool:
        return (
            self.stream == other.stream
            and self.first <= other.first
            and other.last <= self.last
        )


class AppendTable(_ParquetTable):
    """An append-only table whose writes are idempotent per write ID.

    Streaming writes are compacted in tiers, ten directories into one at each level, so the directory count grows with
    the table's size rather than its age. A compacted directory is named after its trigger range. Superseded directories
    are deleted after ``grace_seconds`` so that long-running reads can finish. Any Parquet reader can read the table as
    long as it has no such :meth:`leftovers`. With no grace period, they only remain after a crash during compaction.
    """

    def __init__(self, *args, grace_seconds: float = 0, **kwargs):
        super().__init__(*args, **kwargs)
        self._grace_seconds = grace_seconds
        self._removal_times: dict[str, float] = {}
        # This instance's compaction candidates as (directory name, compaction level), oldest first.
        self._mergeable: list[tuple[str, int]] = []

    def holds(self, write_id: str) -> bool:
        """Return whether the write has been committed."""
        name = self._name(write_id)
        return self.folder.exists(name) or name in _merged([name, *self.folder.names()])

    def append(self, df: DataFrame, write_id: str) -> None:
        """Append ``df`` unless this write ID has already been committed."""
        if not self.holds(write_id):
            self._publish(self._name(write_id), df)
            self._merge_after(self._name(write_id))
        for name in [
            name
            for name, expires_at in self._removal_times.items()
            if expires_at <= time.monotonic()
        ]:
            self.folder.withdraw(name)
            del self._removal_times[name]

    def read(self) -> DataFrame:
        """Read all rows."""
        names = self.folder.names()
        return self._scan(sorted({*names} - _merged(names))).select(*self.schema.names)

    def leftovers(self) -> list[str]:
        """Return the directories superseded by compaction. They can be deleted at any time."""
        return sorted(map(self.folder.child, _merged(self.folder.names())))

    def _merge_after(self, name: str, level: int = 0) -> None:
        latest = _TriggerRange.of(name)
        if latest is None:
            return
        self._mergeable = [
            entry
            for entry in self._mergeable
            if _TriggerRange.of(entry[0]).stream == latest.stream
        ]
        self._mergeable.append((name, level))
        candidates = [
            dir_name for dir_name, dir_level in self._mergeable if dir_level == level
        ]
        if len(candidates) < MERGE_AT_FOLDERS:
            return
        if sum(map(self.folder.size, candidates)) > _MAX_MERGE_BYTES:
            self._mergeable.clear()
            return
        target = f"write_id={format_trigger_id(latest.stream, _TriggerRange.of(candidates[0]).first)}-{latest.last}"
        self._publish(target, self._scan(candidates).hint("rebalance"))
        del self._mergeable[-len(candidates) :]
        self._removal_times.update(
            dict.fromkeys(candidates, time.monotonic() + self._grace_seconds)
        )
        self._merge_after(target, level + 1)

    @staticmethod
    def _name(write_id: str) -> str:
        return f"write_id={quote(write_id, safe='')}"


def _merged(names: Iterable[str]) -> set[str]:
    """Return the directory names whose trigger range is covered by another directory."""
    ranges = {
        name: trigger_range
        for name in names
        if (trigger_range := _TriggerRange.of(name))
    }
    superseded, covering_range = set(), None
    for name in sorted(
        ranges,
        key=lambda name: (ranges[name].stream, ranges[name].first, -ranges[name].last),
    ):
        if covering_range and covering_range.include(ranges[name]):
            superseded.add(name)
        else:
            covering_range = ranges[name]
    return superseded


class SnapshotTable(_ParquetTable):
    """A table that is fully replaced on each write. Versions are numbered from 1."""

    def version(self) -> int:
        """Return the current version number, or 0 before the first write."""
        return self._newest_version()

    def label(self) -> str:
        """Return the label of the current version."""
        return unquote("".join(self.folder.names()[-1:]).partition("+")[2])

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Atomically commit ``df`` and ``label`` as the next version. ``df`` may be derived from the current one."""
        self._publish(self._next_version(label and f"+{quote(label, safe='')}"), df)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the current one by default."""
        names = self.folder.names()
        if version is not None:
            version_prefix = f"version={version:010d}"
            names = [name for name in names if name.startswith(version_prefix)] or [
                version_prefix
            ]
        return self._scan(names[-1:]).select(*self.schema.names)

    def prune(self) -> list[str]:
        """Delete old versions written by this instance and return the paths of the remaining old versions."""
        for name in self.folder.names()[:-1]:
            self.folder.withdraw(name)
        return [self.folder.child(name) for name in self.folder.names()[:-1]]


class PartitionedTable(_ParquetTable):
    """A table with partition-level overwrites. All partitions in a write are committed atomically."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ):
        super().__init__(spark, path, schema, [partition_column])

    def version(self) -> int:
        """Return the latest version number, or 0 before the first write."""
        return self._newest_version()

    def replace_partitions(
        self, df: DataFrame, including: Iterable[object] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, plus those in ``including`` even if they have no new rows."""

        def write_partitions(path: str) -> None:
            self._write(df, path)
            for partition in self._parts(including):
                Folder(self.spark, f"{path}/{partition}").create()

        self.folder.publish(self._next_version(), write_partitions)
        self.prune()

    def read(self, only: Iterable[object] | None = None) -> DataFrame:
        """Read the latest version of each partition, optionally limited to the date or numeric values in ``only``."""
        latest_versions = dict(self._copies())
        partitions = (
            latest_versions.keys()
            if only is None
            else latest_versions.keys() & self._parts(only)
        )
        return self._scan(
            [f"{latest_versions[part]}/{part}" for part in sorted(partitions)]
        ).select(*self.schema.names)

    def prune(self) -> list[str]:
        """Delete superseded partitions written by this instance and return the paths of those from other writers."""
        partition_versions = self._copies()
        owned_versions = self.folder.own_names
        latest = dict(partition_versions)
        stale = [
            (version, f"{version}/{part}")
            for part, version in partition_versions
            if version != latest[part]
        ]
        for version, path in stale:
            self.folder.withdraw(path if version in latest.values() else version)
        return [
            self.folder.child(path)
            for version, path in stale
            if version not in owned_versions
        ]

    def _copies(self) -> list[tuple[str, str]]:
        """Return all stored (partition, version) pairs, oldest first."""
        return [
            (partition, version)
            for version in self.folder.names()
            for partition in self.folder.names(version)
        ]

    def _parts(self, keys: Iterable[object]) -> set[str]:
        return {f"{self.partition_by[0]}={key}" for key in keys}


class KeyedTable(_ParquetTable):
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, so its cost is independent of the table size. Reads select the latest row
    per key, and :meth:`compact` merges the changes into a full snapshot to keep reads cheap.
    """

    _FULL = ".full"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{schema}, removed boolean")
        self.keys = list(keys)

    def holds(self, write_id: str) -> bool:
        """Return whether the write has been committed."""
        return any(name.endswith(self._label(write_id)) for name in self.folder.names())

    def upsert(self, df: DataFrame, write_id: str) -> None:
        """Upsert one row per key, idempotently per write ID. A row with ``removed`` set to true deletes its key."""
        if "removed" not in df.columns:
            df = df.withColumn("removed", F.lit(False))
        if not self.holds(write_id):
            self._publish(self._next_version(self._label(write_id)), df)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``among`` on the key columns it contains."""
        live_versions = self._live_versions()
        df = self._scan(live_versions)
        if among is not None:
            df = df.join(
                among,
                [name for name in self.keys if name in among.columns],
                "left_semi",
            )
        if len(live_versions) > 1:
            latest_first_window = Window.partitionBy(*self.keys).orderBy(
                F.desc("version")
            )
            df = df.withColumn("age", F.row_number().over(latest_first_window)).filter(
                F.col("age") == 1
            )
        return df.filter(~F.col("removed")).select(*self.schema.names).drop("removed")

    def compact(self, min_versions: int = 2, prune: bool = True) -> None:
        """Write a full snapshot if reads have to merge at least ``min_versions`` versions.

        ``prune`` deletes the versions this instance wrote before the previous full snapshot, so their write IDs are no
        longer deduplicated. This is safe for a stream, which only retries its last write.
        """
        live_versions = self._live_versions()
        if len(live_versions) < min_versions:
            return
        self._publish(
            self._next_version(self._FULL),
            self.read().withColumn("removed", F.lit(False)),
        )
        for name in self.folder.names():
            if prune and name < live_versions[0]:
                self.folder.withdraw(name)

    def _live_versions(self) -> list[str]:
        names = self.folder.names()
        return names[
            max(
                (
                    index
                    for index, name in enumerate(names)
                    if name.endswith(self._FULL)
                ),
                default=0,
            ) :
        ]

    @staticmethod
    def _label(write_id: str) -> str:
        return f"+{quote(write_id, safe='')}.changes"
