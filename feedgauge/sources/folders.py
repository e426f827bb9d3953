"""Directory utilities for the cluster's configured file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so it resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toString()

    def qualified(self) -> str:
        """Return the fully qualified path without URI encoding, as Spark's readers and catalog expect."""
        return self._files.makeQualified(self._path).toString()

    def put(self, name: str, content: bytes) -> str:
        """Write a small new file to the directory and return its URI."""
        stream = self._files.create(self._path.suffix(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.uri()}/{name}"

    def get(self, name: str) -> bytes:
        """Read the contents of a small file in the directory."""
        stream = self._files.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def last_matching(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or ``None`` if nothing matches."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def holds_data(self, besides: str | None = None) -> bool:
        """Check for any entry, other than ``besides``, that a Spark reader would not skip as hidden."""
        return any(
            name != besides and not name.startswith(("_", "."))
            for name in self._names()
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the values of the top-level ``column=value`` partition directories, sorted lexicographically."""
        prefix = f"{column}="
        return sorted(
            name.removeprefix(prefix)
            for name in self._names()
            if name.startswith(prefix)
        )

    def _names(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]


class ScratchFolder(Folder):
    """A uniquely named temporary directory under ``parent``. Only scratch folders can be renamed or removed."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def rename(self, target: Folder) -> None:
        """Rename this directory to ``target``. If ``target`` already exists, its files are not overwritten."""
        self._files.rename(self._path, target._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
