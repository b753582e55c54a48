"""File operations that the DataFrame API doesn't provide, for any file system that Spark can access."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from starsift.errors import JobError


class HadoopPath:
    """A path on a Hadoop file system (HDFS, an object store or local disk)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(self._path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(self._to_path(self._path, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def temporary_child(self, prefix: str) -> str:
        """Create a unique subdirectory that is deleted when the Spark application exits."""
        temp_dir = f"{self.path}/{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._to_path(temp_dir))
        self._fs.deleteOnExit(self._to_path(temp_dir))
        return temp_dir

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._to_path(self._path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, content: Any) -> None:
        """Write a small JSON file atomically. An existing file is never overwritten."""
        temp_path = self._to_path(self._path, f".{uuid4().hex}")
        target_path = self._to_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise JobError(f"another job wrote {self.path}/{name} at the same time")


class SnapshotPointer:
    """A versioned manifest that records which subdirectories make up a directory's current snapshot.

    Spark can't overwrite a directory atomically, so output goes to a new subdirectory and a new manifest is
    committed once the write completes. The manifest with the highest version is the current one.
    """

    _PREFIX = "_current-"

    def __init__(self, directory: HadoopPath):
        self._folder = directory

    def get(self) -> Any:
        """Return the latest manifest, or None if there isn't one."""
        version = self._latest()
        return self._folder.read_json(self._name(version)) if version else None

    def set(self, manifest: Any) -> None:
        self._folder.add_json(self._name(self._latest() + 1), manifest)

    def _latest(self) -> int:
        filename = self._folder.last_name(f"{self._PREFIX}*.json")
        return (
            int(filename.removeprefix(self._PREFIX).removesuffix(".json"))
            if filename
            else 0
        )

    def _name(self, version: int) -> str:
        return f"{self._PREFIX}{version:010d}.json"
