"""Directory and small metadata file operations on any file system configured in Spark."""

import ctypes
import os
import sys
import uuid

from pyspark.sql import SparkSession

# Linux renameat2 arguments: resolve paths against the working directory, and swap atomically.
_AT_FDCWD = -100
_RENAME_EXCHANGE = 2


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves identically in other applications."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def extent(self, path: str) -> tuple[int, int]:
        """Return the file count and total size in bytes at or under a path."""
        summary = self._system.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return self._streams.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def exchange(self, first: str, second: str) -> bool:
        """Swap two directories atomically. Return False and change nothing if that fails."""
        uris = [
            self._system.makeQualified(self._path(path)).toUri()
            for path in (first, second)
        ]
        if sys.platform != "linux" or uris[0].getScheme() != "file":
            return False
        renameat2 = getattr(ctypes.CDLL(None), "renameat2", None)
        path_a, path_b = (os.fsencode(uri.getPath()) for uri in uris)
        return (
            bool(renameat2)
            and renameat2(_AT_FDCWD, path_a, _AT_FDCWD, path_b, _RENAME_EXCHANGE) == 0
        )

    def link_data(self, source: str, target: str) -> bool:
        """Hard-link the data files of `source` into `target` instead of copying them.

        Return False if hard links are unsupported or one fails; earlier links are left in place.
        """
        uris = [
            self._system.makeQualified(self._path(path)).toUri()
            for path in (source, target)
        ]
        if uris[0].getScheme() != "file":
            return False
        self.make_folder(target)
        source_dir, target_dir = (uri.getPath() for uri in uris)
        try:
            for name in os.listdir(source_dir):
                if not name.startswith(("_", "._")):
                    os.link(f"{source_dir}/{name}", f"{target_dir}/{name}")
        except OSError:
            return False
        return True

    def remove(self, owned_dir: str) -> None:
        """Recursively delete a directory created by this application."""
        self._system.delete(self._path(owned_dir), True)

    def remove_on_exit(self, owned_dir: str) -> None:
        """Mark a directory created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path(owned_dir))
