"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileVersion(NamedTuple):
    """Metadata that distinguishes versions of a file at the same path."""

    path: str
    size: int
    modified: int


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def full_name(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def remove_at_exit(self, path: str) -> None:
        """Mark a directory created by this run for deletion when the application exits."""
        self._system.deleteOnExit(self._path(path))

    def data_files(self, path: str) -> list[FileVersion]:
        """Recursively list the files at `path`, sorted, skipping the hidden ones Spark ignores."""
        files = []
        for status in self._system.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            if entry_path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                files += self.data_files(entry_path)
            else:
                files.append(
                    FileVersion(
                        entry_path, status.getLen(), status.getModificationTime()
                    )
                )
        return sorted(files)
