"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import SparkSession

# Spark's default codec does not compress hex keys and has a worse compression ratio on free text.
PARQUET_CODEC = "zstd"

# Matches the names of files created by Spark's writers and this library.
_OUTPUT_FILE_PATTERN = re.compile(
    r"part-\d{5,}-[0-9a-f-]{36}[.\w-]*|_SUCCESS|_manifest\.json(\.\w+\.pending)?"
)

# Directories created by this process. Deletion is restricted to these.
_own_folders: set[str] = set()


class StorageUsage(NamedTuple):
    files: int
    bytes: int


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )

    def usage(self, directory: str) -> StorageUsage:
        """Return the recursive file count and total size of a directory."""
        summary = self._system.getContentSummary(self._path(directory))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def claim(self, directory: str) -> None:
        """Register a directory this process is about to create, allowing :meth:`release` to delete it."""
        if self.exists(directory):
            raise FileExistsError(directory)
        _own_folders.add(self.absolute(directory))

    def release(self, directory: str, exclude: Collection[str] = ()) -> None:
        """Delete the output under a directory claimed by this process, skipping subdirectories in ``exclude``.

        Unclaimed directories and files not recognized as job output are left untouched.
        """
        if self.absolute(directory) in _own_folders and (
            not self.exists(directory) or self._clear(directory, exclude)
        ):
            _own_folders.discard(self.absolute(directory))

    def _clear(self, directory: str, exclude: Collection[str]) -> bool:
        """Delete output files, then recurse into subdirectories. Return whether the directory was removed."""
        is_empty = True
        for entry in sorted(
            self._system.listStatus(self._path(directory)),
            key=lambda entry: entry.isDirectory(),
        ):
            name = entry.getPath().getName()
            if entry.isDirectory():
                subdir = f"{directory}/{name}"
                is_empty &= subdir not in exclude and self._clear(subdir, exclude)
            else:
                is_empty &= bool(
                    _OUTPUT_FILE_PATTERN.fullmatch(name)
                ) and self._system.delete(entry.getPath(), False)
        return is_empty and self._system.delete(self._path(directory), False)
