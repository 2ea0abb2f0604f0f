"""File system operations that Spark's readers and writers don't provide, for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory whose children are published atomically.

    Requires atomic directory renames, as provided by HDFS, hierarchical object stores and local file systems.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    @property
    def is_local(self) -> bool:
        """Whether the directory is on a local or mounted disk."""
        return self._files.getUri().getScheme() == "file"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def own_names(self) -> frozenset[str]:
        """The names of the children created by this instance, which are the only ones it deletes."""
        return frozenset(self._own)

    def child(self, name: str) -> str:
        """Return the path of the named child."""
        return f"{self.path}/{name}"

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named child, exists."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def has_match(self, pattern: str) -> bool:
        """Return whether any child matches the glob pattern."""
        return (
            len(self._files.globStatus(self._hadoop_path(self.child(pattern))) or ())
            > 0
        )

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names in the directory or in ``subdir``, excluding hidden entries that Spark ignores."""
        if not self.exists(subdir):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path(self.child(subdir)))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def write_note(self, name: str, content: str | bytes) -> None:
        """Write a small new file, creating the directory if needed."""
        with closing(
            self._files.create(self._hadoop_path(self.child(name)), False)
        ) as output_stream:
            output_stream.write(
                content.encode() if isinstance(content, str) else content
            )

    def read_note(self, name: str) -> str:
        """Read a small file as text."""
        with closing(
            self._files.open(self._hadoop_path(self.child(name)))
        ) as input_stream:
            return bytes(input_stream.readAllBytes()).decode()

    def pinned(self, name: str, initial_value: int) -> int:
        """Return a persisted setting that the stored data depends on, saving ``initial_value`` on first use."""
        if not self.exists(name):
            self.write_note(name, str(initial_value))
        return int(self.read_note(name))

    def size(self, name: str) -> int:
        """Return the total size of a child's files, in bytes."""
        return self._files.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def new_name(self, prefix: str) -> str:
        """Generate a unique child name and register it as owned by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Run ``write_fn`` on a hidden staging directory, then rename it to ``name``. Failed writes expose no data."""
        staging_path = self.child(f"_draft-{uuid.uuid4().hex}")
        try:
            write_fn(staging_path)
            if self.exists(name):
                raise FileExistsError(
                    f"another writer has published {self.child(name)}"
                )
            if not self._files.rename(
                self._hadoop_path(staging_path), self._hadoop_path(self.child(name))
            ):
                raise OSError(f"could not rename {staging_path} to {self.child(name)}")
        except BaseException:
            self._files.delete(self._hadoop_path(staging_path), True)
            raise
        self._own.add(name)

    def withdraw(self, name: str) -> None:
        """Delete a child owned by this instance, or a ``child/part`` path within one. Other paths are ignored."""
        if name.partition("/")[0] in self._own:
            self._files.delete(self._hadoop_path(self.child(name)), True)
            self._own.discard(name)

    def stamp(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time, which the file stream source uses to order its input."""
        self._files.setTimes(self._hadoop_path(self.child(name)), epoch_millis, -1)
