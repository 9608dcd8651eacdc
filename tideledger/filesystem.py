"""File system operations that Spark's readers and writers don't provide.

All operations use the session's Hadoop configuration, so they support any URI that Spark can read
and run with the caller's credentials.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which resolves identically in any process."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of the direct children of ``folder``, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{path} was created by another writer")

    def move(self, path: str, new_path: str) -> None:
        """Rename a file or directory that the library wrote earlier in this run. ``new_path`` must not exist."""
        if self.exists(new_path) or not self._fs.rename(
            self._path(path), self._path(new_path)
        ):
            raise OSError(f"can't move {path} to {new_path}")

    def set_modified(self, path: str, mtime_ms: int) -> None:
        self._fs.setTimes(self._path(path), mtime_ms, -1)

    def discard(self, path: str) -> None:
        """Recursively delete ``path``. Use only on paths that the library wrote earlier in this run."""
        self._fs.delete(self._path(path), True)
