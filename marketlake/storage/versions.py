"""Versioned directories with atomic commits.

Plain Parquet has no transactions, so each result is written to a hidden staging directory and then renamed to
`version=N`. An interrupted job leaves no partial output visible. Using the load or batch ID as N makes reruns
idempotent. Like Spark's own streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from marketlake.storage.paths import Location, StoragePath

_METADATA_FILE = "_note.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer published the same version first."""


class VersionedFolder:
    """Directory of immutable versions, each with a small JSON metadata file."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.folder = StoragePath(spark, location)

    def versions(self, before: int | None = None) -> list[int]:
        """List published versions in ascending order, optionally only those lower than `before`."""
        return [
            version
            for version in self.folder.numbered_children("version")
            if before is None or version < before
        ]

    def latest(self, before: int | None = None) -> int | None:
        """Return the highest version in `versions(before)`, or None if there are none."""
        return max(self.versions(before), default=None)

    def path(self, version: int) -> StoragePath:
        """Return a version's directory, whether or not it has been published."""
        return self.folder / f"version={version}"

    def note(self, version: int) -> dict:
        """Read the metadata published with a version."""
        return json.loads((self.path(version) / _METADATA_FILE).read_text())

    def latest_note(self, before: int | None = None) -> dict:
        """Return the metadata of the `latest` version, or an empty dict if there is none."""
        version = self.latest(before)
        return {} if version is None else self.note(version)

    def obsolete(self) -> list[StoragePath]:
        """List directories that new readers don't need, assuming no write is in progress. Nothing is deleted."""
        return self.folder.drafts()

    def publish(
        self,
        version: int | None = None,
        write: Callable[[StoragePath], None] | None = None,
        note: dict | None = None,
    ) -> int:
        """Stage data with `write` and commit it as `version` (default: the next). No-op if that version exists."""
        if version is None:
            version = (self.latest() or 0) + 1
        elif self.path(version).exists():
            return version
        staging_dir = self.folder.draft()
        if write:
            write(staging_dir)
        (staging_dir / _METADATA_FILE).write_text(json.dumps(note or {}))
        if not staging_dir.move_to(self.path(version)):
            raise ConcurrentWriteError(f"Another writer published {self.path(version)}")
        return version
