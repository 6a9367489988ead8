"""Versioned Parquet tables with append or overwrite semantics."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.session import literal_frame, union_all
from marketlake.storage.paths import Location, StoragePath
from marketlake.storage.scratch import TABLE_CODEC
from marketlake.storage.versions import VersionedFolder


class ParquetTable(VersionedFolder):
    """Versioned Parquet table with a declared schema. A table with no versions is empty.

    If `partitioned_by` is set, each version is partitioned by that column, which enables partition pruning.
    The snapshot preceding the latest version is never obsolete, because a retried batch reads from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: str | StructType,
        partitioned_by: str | None = None,
    ):
        super().__init__(spark, location)
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.partitioned_by = partitioned_by

    def _write(
        self,
        df: DataFrame,
        version: int | None,
        metadata: dict | None,
        sorted_by: Sequence[str] = (),
    ) -> int:
        if self.partitioned_by:
            # Rebalance so a small partition produces one file while a large one is still written by many tasks.
            df = df.hint("rebalance", self.partitioned_by)
        if sorted_by:
            df = df.sortWithinPartitions(*sorted_by)
        writer = df.write.option("compression", TABLE_CODEC)
        return self.publish(
            version,
            lambda path: writer.parquet(str(path), partitionBy=self.partitioned_by),
            metadata,
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema. Missing columns or incompatible types raise an error."""
        return df.select(*self.schema.names).to(self.schema)

    def _scan(self, locations: Sequence, schema: StructType | None = None) -> DataFrame:
        schema = schema or self.schema
        if not locations:
            return literal_frame(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        if self.partitioned_by:
            return union_all(
                reader.parquet(str(location)).select(*schema.names)
                for location in locations
            )
        return reader.parquet(*map(str, locations), recursiveFileLookup=True)


class AppendTable(ParquetTable):
    """Append-only table whose contents are the union of all versions."""

    def append(
        self, df: DataFrame, version: int | None = None, metadata: dict | None = None
    ) -> int:
        """Append rows, unless the version already exists."""
        return self._write(self._conform(df), version, metadata)

    def read(self) -> DataFrame:
        """Read all appended rows."""
        return self._scan([self.folder] if self.folder.exists() else [])

    def location(self) -> StoragePath:
        """Return the table's root directory."""
        return self.folder


class ReplaceTable(ParquetTable):
    """Table where each version is a full snapshot. Overwrites don't affect queries reading an older version."""

    def replace(
        self, df: DataFrame, version: int | None = None, metadata: dict | None = None
    ) -> int:
        """Overwrite the table with `df`, unless the version already exists."""
        return self._write(self._conform(df), version, metadata)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`."""
        return self._scan(
            [self.path(version) for version in self.versions(before)[-1:]]
        )

    def location(self) -> StoragePath:
        """Return the latest version's directory, or an empty placeholder path if there are no versions."""
        version = self.latest()
        return self.folder / "empty" if version is None else self.path(version)

    def obsolete(self) -> list[StoragePath]:
        return [*super().obsolete(), *map(self.path, self.versions()[:-2])]


class LogTable(VersionedFolder):
    """Log with a few records per run, stored as JSON Lines so that appending doesn't need a Spark job."""

    def __init__(self, spark: SparkSession, location: Location, schema: str):
        super().__init__(spark, location)
        self.schema = schema

    def record(
        self,
        records: Sequence[dict],
        version: int | None = None,
        metadata: dict | None = None,
    ) -> int:
        """Append records, unless the version already exists."""
        json_lines = "\n".join(map(json.dumps, records))
        return self.publish(
            version, lambda path: (path / "rows.json").write_text(json_lines), metadata
        )

    def read(self) -> DataFrame:
        """Read the records from all versions."""
        self.folder.make_folder()
        return self.spark.read.json(
            str(self.folder), self.schema, recursiveFileLookup=True
        )
