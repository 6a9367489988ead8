"""Path utilities for any Hadoop-compatible file system. No delete operations are exposed."""

from __future__ import annotations

import os
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class StoragePath:
    """File or directory path for listings and small metadata files. Table data I/O always goes through Spark."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._location}/{name}")

    def absolute(self) -> StoragePath:
        """Return the fully qualified path, including the scheme, as required by the catalog."""
        return StoragePath(
            self.spark, self._system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def draft(self) -> StoragePath:
        """Return a unique staging path in this directory that Spark readers ignore."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def drafts(self) -> list[StoragePath]:
        """List the staging paths in this directory, whether in progress or left by an interrupted job."""
        return [StoragePath(self.spark, location) for location in self.glob("_draft-*")]

    def glob(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a Hadoop glob pattern."""
        statuses = self._system.globStatus((self / pattern)._path)
        if not statuses:
            return []
        # Join the paths in the JVM: a Py4J call per path would take seconds for a year of hourly versions.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )

    def numbered_children(self, prefix: str) -> list[int]:
        """Return N for each child named `prefix=N`, in ascending order."""
        return sorted(
            int(location.rpartition("=")[2]) for location in self.glob(f"{prefix}=*")
        )

    def move_to(self, target: StoragePath) -> bool:
        """Rename this directory to `target` unless it already exists. Return whether the rename succeeded."""
        if target.exists():
            return False
        if not self._system.rename(self._path, target._path):
            if target.exists():
                return False
            raise OSError(f"Could not rename {self} to {target}")
        # If a concurrent writer created the target first, Hadoop has moved this directory inside it.
        return not (target / self._path.getName()).exists()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._system.getFileStatus(self._path).getModificationTime() / 1000

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._system.create(self._path)) as stream:
            stream.write(text.encode())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


Location = str | os.PathLike | StoragePath
