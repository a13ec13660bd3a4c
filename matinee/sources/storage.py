"""Marker files and directory listings on any file system Spark supports (HDFS, object stores, local).

PySpark has no file system API, so this is the only module that calls the JVM directly.

Readers never see a partially written marker. Concurrent writes to the same marker are detected
reliably only where rename does not overwrite, as on HDFS. On an object store both writes may
succeed, so the scheduler must ensure that each table has a single writer at a time.
"""

from __future__ import annotations

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_PATH_SENTINEL = "//\n"


class Folder:
    """A folder on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return (
            self._fs.makeQualified(self._location).toUri().toASCIIString().rstrip("/")
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding the hidden entries that Spark also ignores."""
        if not self._fs.exists(self._location):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._location)
        )
        # Fetch the listing as one string; a Py4J call per entry would take minutes for a large output.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString(
            _PATH_SENTINEL
        )
        names = (path.rpartition("/")[2] for path in listing.split(_PATH_SENTINEL))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files in the folder, recursively."""
        return self._fs.getContentSummary(self._location).getLength()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._fs.exists(self._child(name))

    def holds(self, other: Folder) -> bool:
        """Return whether `other` is this folder or one of its descendants."""
        return other._full_name().startswith(self._full_name())

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a small file atomically. The file must not already exist."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)

    def _full_name(self) -> str:
        return self._fs.makeQualified(self._location).toString().rstrip("/") + "/"


class TemporaryFolder(Folder):
    """A newly created, uniquely named folder. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/matinee-{uuid.uuid4().hex}")
        self.create()

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the folder, or only the entry `name` if given."""
        self._fs.delete(self._location if name is None else self._child(name), True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._fs.deleteOnExit(self._location)


def resolve_task_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a folder's `uri` to a PyArrow file system and path, for Python tasks, which have no JVM access."""
    # Arrow uses the s3 scheme instead of Hadoop's s3a and s3n.
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
