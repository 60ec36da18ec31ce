"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessible to Spark. No method deletes or moves files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers treat it literally."""
        return re.sub(r"([\\\[\]{}*?])", r"\\\1", self.path)

    def qualified(self) -> str:
        """Return the fully qualified path, since a catalog resolves relative paths its own way."""
        fs, path = self._resolve(self.path)
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve(self.path)
        return fs.exists(path)

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes at or under this path."""
        fs, path = self._resolve(self.path)
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        fs, path = self._resolve(f"{self.pattern}/{pattern}")
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
        return sorted("/".join(name.split("/")[-depth:]) for name in matches)

    def write_text(self, text: str) -> None:
        fs, path = self._resolve(self.path)
        stream = fs.create(path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def _resolve(self, path_str: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path_str)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
