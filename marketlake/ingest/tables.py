"""Bronze tables for feeds. Each load is one version, with its checkpoint stored in the version metadata."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id
from pyspark.sql.types import StructType

from marketlake.ingest.evolution import StoredColumn, describe_fields, widen_columns
from marketlake.session import literal_frame
from marketlake.sources.feeds import Feed
from marketlake.storage import catalog
from marketlake.storage.paths import StoragePath
from marketlake.storage.scratch import TABLE_CODEC
from marketlake.storage.tables import AppendTable, ParquetTable, ReplaceTable
from marketlake.storage.versions import VersionedFolder

CURSOR_DATE = "cursor_date"

# Spark's partition directory name for null partition values.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LoadCheckpoint(NamedTuple):
    """A table's row count and cursor watermark as of a version. Stored in that version to keep the two consistent."""

    table_rows: int = 0
    newest_cursor: str | None = None

    def advanced(self, rows: int, newest_cursor: str | None) -> LoadCheckpoint:
        """Return the checkpoint after appending rows. The cursor never decreases."""
        return LoadCheckpoint(
            self.table_rows + rows,
            max(filter(None, [self.newest_cursor, newest_cursor]), default=None),
        )


class FeedTable(ParquetTable, ABC):
    """A feed's table of declared and inferred columns. `read` returns only the declared columns."""

    def __init__(self, spark: SparkSession, bronze: StoragePath, feed: Feed):
        super().__init__(spark, bronze / feed.name, feed.bronze_schema)
        self.feed = feed

    @abstractmethod
    def live_folders(self) -> list[StoragePath]:
        """Return the directories containing the table's active data files."""

    @abstractmethod
    def location(self) -> StoragePath:
        """Return the table location to register in the catalog."""

    def position(self, before: int | None = None) -> LoadCheckpoint:
        """Return the current checkpoint, or the one before a given load. Reads only one version's metadata."""
        return LoadCheckpoint(
            **{
                name: value
                for name, value in self.latest_note(before).items()
                if name in LoadCheckpoint._fields
            }
        )

    def inferred_columns(self, before: int | None = None) -> list[StoredColumn]:
        """Return the columns inferred beyond the declared schema, currently or before a given load."""
        return [
            StoredColumn(*column)
            for column in self.latest_note(before).get("columns", [])
        ]

    def stored_schema(self) -> StructType:
        """Return the schema of declared and inferred columns. Columns missing from older files read as null."""
        inferred_ddl = (
            f"`{column.name}` {column.data_type}" for column in self.inferred_columns()
        )
        return StructType.fromDDL(", ".join([self.feed.bronze_schema, *inferred_ddl]))

    def read_widened(self) -> DataFrame:
        """Read all rows with the evolved schema: one column for every field ever ingested."""
        return widen_columns(
            self._scan(self.live_folders(), self.stored_schema()),
            self.feed,
            self.inferred_columns(),
        )

    def describe(self) -> DataFrame:
        """Return one row per column of `read_widened`, with its type, origin and non-null count."""
        stored_df = self._scan(self.live_folders(), self.stored_schema())
        return describe_fields(stored_df, self.feed, self.inferred_columns())

    def store(
        self,
        rows: DataFrame,
        load_id: int,
        position: LoadCheckpoint,
        columns: list[StoredColumn],
        **metadata,
    ) -> None:
        """Write a load with the declared and the given inferred columns. Extra `metadata` is saved with the version."""
        self._write(
            rows, load_id, {**position._asdict(), "columns": columns, **metadata}
        )

    def name_as(self, name: str) -> None:
        """Register the table in the catalog with its current location and schema, including inferred columns."""
        self.location().make_folder()
        catalog.set_table_location(
            self.spark,
            name,
            self.location(),
            self.stored_schema(),
            self.feed.description,
        )


class ExtractTable(ReplaceTable, FeedTable):
    """A full-extract table. Earlier versions stay readable for snapshots that have not processed them yet."""

    def live_folders(self) -> list[StoragePath]:
        return [self.path(version) for version in self.versions()[-1:]]


class IncrementalTable(AppendTable, FeedTable):
    """An append-only table, partitioned by load and cursor date until `compact` merges the loads of each date.

    Compacted files are stored outside the table directory, so a stream reading that directory sees each row once.
    """

    def __init__(self, spark: SparkSession, bronze: StoragePath, feed: Feed):
        super().__init__(spark, bronze, feed)
        self._compactions = VersionedFolder(spark, bronze / "compacted" / feed.name)

    def read(self) -> DataFrame:
        return self._scan(self.live_folders())

    def read_date(self, day: date | str) -> DataFrame:
        """Read the rows whose cursor falls on the given UTC date, pruning the partitions of other dates."""
        folders = [
            folder
            for (partition_date, _), folder in self._segments().items()
            if partition_date in (str(day), None)
        ]
        return self._scan(folders).filter(
            col(self.feed.cursor_column).startswith(str(day))
        )

    def live_folders(self) -> list[StoragePath]:
        if self._compactions.latest() is None:
            return [self.folder] if self.folder.exists() else []
        return [
            *self._compacted_folders().values(),
            *map(self.path, self._uncompacted()),
        ]

    def take_over(self, history_df: DataFrame, folder_per_load: bool = False) -> None:
        """Backfill rows that already have load IDs, skipping loads up to and including the latest version.

        Rows are partitioned by date, or by load if `folder_per_load` is set, mimicking a loader without date partitions.
        """
        if folder_per_load and self._compactions.latest() is not None:
            raise ValueError(
                "A table that has been compacted keeps all of its rows by date"
            )
        if (latest_version := self.latest()) is not None:
            history_df = history_df.filter(col("load_id") > latest_version)
        row_count, max_cursor, max_load_id = history_df.agg(
            count("*"), F.max(self.feed.cursor_column), F.max("load_id")
        ).first()
        metadata = self.position().advanced(row_count, max_cursor)._asdict()
        if row_count and folder_per_load:
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            repartitioned_df = self._conform(history_df).repartitionByRange(
                num_partitions, "load_id", self.feed.id_column
            )
            self._write_in_folders(
                repartitioned_df.withColumn("load", col("load_id")),
                "load",
                max_load_id,
                metadata,
            )
        elif row_count:
            self.append(history_df, max_load_id, metadata)

    def compact(self, rows_per_file: int = 5_000_000) -> list[str]:
        """Compact each date partition that has new loads into as few files as possible, and return those dates.

        Row contents are unchanged. The new files become visible only once all of them are published; the files
        they replace are then listed by `obsolete`.
        """
        if not (load_ids := self._uncompacted()):
            return []
        new_df = self._scan(
            [self.path(load_id) for load_id in load_ids], self.stored_schema()
        )
        manifest = self._compacted_days()
        new_row_counts = dict(
            self._dated(new_df).groupBy(CURSOR_DATE).count().collect()
        )
        existing_folders = [
            folder
            for day, folder in self._compacted_folders().items()
            if day in new_row_counts
        ]
        for day, row_count in new_row_counts.items():
            manifest[day] = {
                "version": load_ids[-1],
                "rows": row_count + manifest.get(day, {"rows": 0})["rows"],
            }

        file_counts = {
            day: math.ceil(manifest[day]["rows"] / rows_per_file)
            for day in new_row_counts
        }
        writer = (
            self._dated(
                new_df.union(self._scan(existing_folders, self.stored_schema()))
            )
            .withColumn("_serial", monotonically_increasing_id())
            .join(
                literal_frame(
                    self.spark,
                    list(file_counts.items()),
                    f"{CURSOR_DATE} string, _files int",
                ),
                CURSOR_DATE,
            )
            .repartition(
                max(1, sum(file_counts.values())),
                CURSOR_DATE,
                expr("pmod(hash(_serial), _files)"),
            )
            .drop("_serial", "_files")
            .sortWithinPartitions(CURSOR_DATE, self.feed.cursor_column)
            .write.option("compression", TABLE_CODEC)
            .partitionBy(CURSOR_DATE)
        )
        self._compactions.publish(
            load_ids[-1],
            lambda staging_path: writer.parquet(str(staging_path)),
            manifest,
        )
        return sorted(new_row_counts)

    def name_as(self, name: str) -> None:
        """Register the table in the catalog. Once compacted, it is partitioned by `cursor_date` and `segment`."""
        if self._compactions.latest() is None:
            super().name_as(name)
            return
        folder = self._compactions.folder
        schema = self.stored_schema()
        partition_columns = {CURSOR_DATE: "date", "segment": "string"}
        catalog.sync_partitions(
            self.spark,
            name,
            folder,
            schema,
            self.feed.description,
            partition_columns,
            self._segments(),
        )

    def obsolete(self) -> list[StoragePath]:
        # Retain the last two loads: their metadata holds the watermarks that a rerun starts from.
        active_paths = {
            *map(str, self._compacted_folders().values()),
            *(str(self.path(load_id)) for load_id in self._uncompacted()),
        }
        candidate_paths = [
            *map(self.path, self.versions()[:-2]),
            *self._compactions.folder.glob(f"version=*/{CURSOR_DATE}=*"),
        ]
        superseded_paths = [
            StoragePath(self.spark, folder)
            for folder in candidate_paths
            if str(folder) not in active_paths
        ]
        return [*super().obsolete(), *self._compactions.obsolete(), *superseded_paths]

    def _write(
        self, rows: DataFrame, version: int | None, metadata: dict | None
    ) -> int:
        rebalanced_df = self._dated(rows).hint("rebalance", CURSOR_DATE)
        return self._write_in_folders(
            rebalanced_df, CURSOR_DATE, version, metadata or {}
        )

    def _write_in_folders(
        self,
        rows: DataFrame,
        partition_column: str,
        version: int | None,
        metadata: dict,
    ) -> int:
        writer = rows.write.option("compression", TABLE_CODEC).partitionBy(
            partition_column
        )
        return self.publish(
            version,
            lambda staging_path: writer.parquet(str(staging_path)),
            self.latest_note(version) | metadata,
        )

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            CURSOR_DATE,
            expr(f"nvl(left({self.feed.cursor_column}, 10), '{_NULL_DATE_PARTITION}')"),
        )

    def _uncompacted(self) -> list[int]:
        last_compacted = self._compactions.latest()
        return [
            version
            for version in self.versions()
            if last_compacted is None or version > last_compacted
        ]

    def _compacted_days(self) -> dict[str, dict]:
        """Return the compaction manifest, which maps each date to its `version` and row count (`rows`)."""
        return self._compactions.latest_note()

    def _compacted_folders(self) -> dict[str, StoragePath]:
        manifest = self._compacted_days()
        return {
            day: self._compactions.path(manifest[day]["version"])
            / f"{CURSOR_DATE}={day}"
            for day in manifest
        }

    def _segments(self) -> dict[tuple[str | None, str], str]:
        """Return the active directories, keyed by date (or None) and the load or compaction that wrote them."""
        manifest = self._compacted_days()
        load_ids = set(self._uncompacted())
        segments = {
            (day, f"compacted-{manifest[day]['version']}"): str(folder)
            for day, folder in self._compacted_folders().items()
        }
        for folder in self.folder.glob("version=*/*=*"):
            (_, load_id), (column, value) = (
                part.split("=") for part in folder.split("/")[-2:]
            )
            if int(load_id) in load_ids:
                segments[
                    (
                        (value, f"load-{load_id}")
                        if column == CURSOR_DATE
                        else (None, f"load-{value}")
                    )
                ] = folder
        return segments
