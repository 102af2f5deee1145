"""Directory listing and marker file helpers for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Directories created by this process. Nothing else is ever deleted.
_CREATED_PATHS: set[str] = set()


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def has_matches(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches anything."""
        return bool(self._files.globStatus(self._handle))

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        return sorted(self.names_backwards())

    def names_backwards(self) -> Iterator[str]:
        """Iterate over entry names in reverse order, fetching each lazily from the JVM."""
        entries = self._files.globStatus(self._handle.suffix("/*"))
        return (entry.getPath().getName() for entry in reversed(entries))

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def new_folder(self, prefix: str) -> Location:
        """Return a unique subdirectory path and register it as deletable by this process."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        _CREATED_PATHS.add(folder.path)
        return folder

    def publish(self, folder_name: str, file_name: str, text: str) -> bool:
        """Atomically create a directory containing one small file.

        Return False if another writer created it first.
        """
        staging_dir = self.new_folder("_draft")
        target = self / folder_name
        (staging_dir / file_name).create_file(text)
        renamed = not target.exists() and self._files.rename(
            staging_dir._handle, target._handle
        )
        staging_dir.remove_if_made_here()
        if published := renamed and (target / file_name).read_text() == text:
            _CREATED_PATHS.add(target.path)
        return published

    def remove_if_made_here(self, pattern: str | None = None) -> None:
        """If this process created the directory, delete it or just the matches for ``pattern``."""
        if self.path not in _CREATED_PATHS:
            return
        if pattern is None:
            self._files.delete(self._handle, True)
            _CREATED_PATHS.discard(self.path)
            return
        for entry in self._files.globStatus(self._handle.suffix(f"/{pattern}")) or ():
            self._files.delete(entry.getPath(), True)

    def move_to(self, target: Location) -> None:
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def create_file(self, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._handle, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
