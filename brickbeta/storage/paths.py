"""Helpers for marker files, listings and sizes on any file system the Spark session can access."""

from __future__ import annotations

import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

INVALIDATED_MARKER = "_WITHDRAWN"


def get_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path, for Python tasks, which have no Hadoop client."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class HadoopPath:
    """A Hadoop path wrapper for lightweight file operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def is_complete(self) -> bool:
        """Return whether this folder has a ``_SUCCESS`` marker and has not been invalidated."""
        return (self / "_SUCCESS").exists() and not (self / INVALIDATED_MARKER).exists()

    def withdraw(self) -> None:
        """Invalidate completed output so that readers reject it. The files remain until overwritten."""
        if self.is_complete():
            self._file_system.createNewFile((self / INVALIDATED_MARKER)._path)

    def child_names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def count_children(self, glob: str = "*") -> int:
        """Count the entries that match a glob, using a single listing call regardless of folder size."""
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(glob)
        return (
            len(self._file_system.listStatus(self._path, glob_filter))
            if self.exists()
            else 0
        )

    def size_in_bytes(self) -> int:
        return self._file_system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(f"Could not create {self}")


class ManagedFolder(HadoopPath):
    """A new, uniquely named folder. Only these support deletion, since they cannot contain unrelated data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
