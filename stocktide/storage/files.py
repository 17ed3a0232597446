"""Helpers for small metadata files on the file systems configured for the Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        context = spark.sparkContext
        self._path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            context._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, for readers other than Spark."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path in the format Spark uses."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def partition_folders(self, path: str, depth: int) -> list[str]:
        """List the ``column=value`` partition folders ``depth`` levels below ``path``."""
        folders = [self.qualified(path)]
        for _ in range(depth):
            entries = (
                entry
                for f in folders
                for entry in self._hadoop.listStatus(self._path(f))
            )
            paths = (entry.getPath().toString() for entry in entries)
            folders = sorted(path for path in paths if "=" in path.rpartition("/")[2])
        return folders

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Write a new binary file, failing if it already exists."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(content)

    def rename(self, source: str, target: str) -> None:
        """Attempt a rename. File systems report failure differently, so verify the target."""
        self._hadoop.rename(self._path(source), self._path(target))

    def create_scratch_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the Spark application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._hadoop.mkdirs(self._path(path))
        self._hadoop.deleteOnExit(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder under ``parent`` and delete it when the context exits."""
        path = f"{parent}/{uuid4().hex}"
        self.create_scratch_folder(path)
        try:
            yield path
        finally:
            self._hadoop.delete(self._path(path), True)
