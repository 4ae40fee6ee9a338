"""Path utilities for any file system Spark is configured for: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A file or folder path. Use it only for metadata and small marker files; read and write data with Spark."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def glob(self, pattern: str) -> list[StoragePath]:
        """Return the entries matching ``pattern``, sorted by name, or an empty list if this folder does not exist."""
        fs, path = (self / pattern)._resolve()
        return [
            StoragePath(self.spark, status.getPath().toString())
            for status in fs.globStatus(path) or ()
        ]

    def any_file(self) -> StoragePath | None:
        """Return an arbitrary file under this folder without a full listing, or ``None`` if there are no files."""
        fs, path = self._resolve()
        files = fs.listFiles(path, True)
        return (
            StoragePath(self.spark, files.next().getPath().toString())
            if files.hasNext()
            else None
        )

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, in the form Spark reports for files under this path."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def empty_files(self) -> Iterator[tuple[str, int]]:
        """Yield the URI and modification time, in milliseconds, of each zero-byte file under this folder."""
        fs, path = self._resolve()
        files = fs.listFiles(path, True)
        while files.hasNext():
            if not (status := files.next()).getLen():
                yield status.getPath().toString(), status.getModificationTime()

    def footprint(self) -> tuple[int, int]:
        """Return the file count and total bytes under this folder, or ``(0, 0)`` if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return 0, 0
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self) -> str:
        """Return this file's text, or an empty string if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return ""
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class TemporaryFolder:
    """A uniquely named folder created on initialization. This is the only kind of folder this library deletes.

    It is deleted when :meth:`remove` is called or the application exits.
    """

    def __init__(self, parent: StoragePath, label: str):
        self.location = parent / f"{label}-{uuid.uuid4().hex}"
        self._system, self._path = self.location._resolve()
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
