"""Slowly changing dimension (SCD) Type 2 history built from successive full extracts."""

from __future__ import annotations

import re
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, struct
from pyspark.sql.types import StructField, StructType, TimestampType

from marketlake.functions.times import from_micros, to_micros, utc
from marketlake.operators.joins import screen
from marketlake.session import literal_frame, union_all
from marketlake.storage.paths import Location, StoragePath
from marketlake.storage.versions import VersionedFolder

OPEN = "open"
SUPERSEDED = "superseded"
DELETED = "deleted"

# Some validation errors can only be raised inside the running job. This extracts their message from the Spark error.
_REJECTED_EXTRACT_PATTERN = re.compile(
    r"\[USER_RAISED_EXCEPTION] (The extract holds .*?) SQLSTATE", re.DOTALL
)


class RejectedExtractError(ValueError):
    """Raised when an extract is not applied because it would corrupt the history."""


class SnapshotMergeStats(NamedTuple):
    """Merge counts for one extract: its `keys`, the rows `inserted`, `changed` and `closed`, and post-merge totals."""

    keys: int = 0
    inserted: int = 0
    changed: int = 0
    closed: int = 0
    open_rows: int = 0
    history_rows: int = 0


def snapshot_changes(
    open_rows: DataFrame,
    deleted_rows: DataFrame,
    extract: DataFrame,
    key: str,
    updated_at: str,
    extracted_at: datetime,
    close_missing: bool = True,
) -> DataFrame:
    """Return the rows that are open after merging an extract and the rows it closes, labelled by `row_state`.

    `in_extract` indicates whether the row's key is present in the extract.

    - A key without an open row gets one, valid from its `updated_at` or its last deletion, whichever is later.
    - A newer `updated_at` supersedes the open row at that time, but no earlier than the row's `valid_from`.
    - An equal or older `updated_at` is ignored, even if other columns differ.
    - With `close_missing`, an open row whose key is absent is marked as deleted at `extracted_at`.

    The three inputs are combined in one aggregation, so there is a single shuffle with map-side deduplication.
    That aggregation also fails the job on conflicting rows for a key, or on a null key or `updated_at`.
    """
    extract_time = lit(utc(extracted_at))
    combined = union_all(
        [
            extract.select(
                key, struct("*", extract_time.alias("extracted_at")).alias("seen")
            ),
            open_rows.select(
                key,
                struct(*extract.columns, "extracted_at").alias("held"),
                "valid_from",
            ),
            deleted_rows.selectExpr(key, "valid_to AS deleted_at"),
        ]
    )
    validated_record_sql = f"""
        CASE WHEN count(seen) > count(if({key} IS NULL, NULL, seen.{updated_at}))
                 THEN raise_error('The extract holds a row without a key or a time of change')
             WHEN NOT min(seen) <=> max(seen)
                 THEN raise_error(concat('The extract holds differing rows for the key ', {key}))
             ELSE min(seen) END
    """
    compared = (
        combined.groupBy(key)
        .agg(
            expr(validated_record_sql).alias("seen"),
            expr("max(held) AS held"),
            expr("max(valid_from) AS held_from"),
            expr("max(deleted_at) AS deleted_at"),
            extract_time.alias("now"),
        )
        .selectExpr(
            "*",
            f"greatest(seen.{updated_at}, coalesce(held_from, deleted_at)) AS seen_from",
            f"""CASE WHEN seen.{updated_at} > held.{updated_at} THEN '{SUPERSEDED}'
                     WHEN seen IS NULL AND {close_missing} THEN '{DELETED}'
                     ELSE '{OPEN}' END AS held_state""",
        )
    )
    valid_to_sql = f"CASE held_state WHEN '{SUPERSEDED}' THEN seen_from WHEN '{DELETED}' THEN now END"
    new_record_sql = f"if(held IS NULL OR held_state = '{SUPERSEDED}', seen, NULL)"
    output_rows_sql = f"""array(
        struct(held AS record, held_from AS valid_from, {valid_to_sql} AS valid_to, held_state AS row_state),
        struct({new_record_sql} AS record, seen_from AS valid_from, NULL AS valid_to, '{OPEN}' AS row_state)
    )"""
    return (
        compared.selectExpr(
            f"inline({output_rows_sql})", "seen IS NOT NULL AS in_extract"
        )
        .filter("record IS NOT NULL")
        .select("record.*", "valid_from", "valid_to", "row_state", "in_extract")
    )


class SnapshotTable(VersionedFolder):
    """An SCD Type 2 table with one version per extract.

    Each version contains all open rows and the rows closed by its extract. Closed rows are never rewritten.
    The only closed rows that a merge looks up are the deletions of keys it is about to insert.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        record_schema: StructType,
        key: str,
        updated_at: str,
    ):
        super().__init__(spark, location)
        self.key = key
        self.updated_at = updated_at
        self.record = record_schema
        timestamp_fields = [
            StructField(name, TimestampType())
            for name in ("extracted_at", "valid_from", "valid_to")
        ]
        self.schema = StructType([*record_schema, *timestamp_fields]).toNullable()

    def apply(
        self, extract: DataFrame, extracted_at: datetime, close_missing: bool = True
    ) -> SnapshotMergeStats:
        """Merge an extract using `snapshot_changes`, unless one with the same `extracted_at` was already applied.

        Raises `RejectedExtractError` if the extract is empty (it would close every row), contains conflicting
        rows for a key, or is older than the last applied extract.
        """
        version = to_micros(extracted_at)
        applied_versions = self.versions()
        if version in applied_versions:
            return SnapshotMergeStats(**self.note(version))
        if applied_versions and version < applied_versions[-1]:
            raise RejectedExtractError(
                f"The history already reaches to {from_micros(applied_versions[-1])}"
            )
        if extract.isEmpty():
            raise RejectedExtractError("The extract is empty")

        extract = extract.select(*self.record.names)
        open_rows = self.read(OPEN)
        deleted = self.read(DELETED)
        if self.segments(DELETED):
            deleted = screen(
                deleted, extract.select(self.key).join(open_rows, self.key, "left_anti")
            )
        changes = snapshot_changes(
            open_rows,
            deleted,
            extract,
            self.key,
            self.updated_at,
            extracted_at,
            close_missing,
        )
        stats = {}
        try:
            self.publish(
                version,
                lambda staging_dir: stats.update(
                    self._write(changes, staging_dir)._asdict()
                ),
                stats,
            )
        except Exception as error:
            if match := _REJECTED_EXTRACT_PATTERN.search(str(error)):
                raise RejectedExtractError(match[1]) from error
            raise
        return SnapshotMergeStats(**stats)

    def last_fold(self) -> SnapshotMergeStats:
        """Return the merge statistics of the latest extract."""
        latest_version = self.latest()
        return (
            SnapshotMergeStats()
            if latest_version is None
            else SnapshotMergeStats(**self.note(latest_version))
        )

    def segments(self, *states: str) -> dict[str, str]:
        """Return segment paths by name, optionally filtered by row state. Only the `open` path ever changes."""
        latest_version = self.latest()
        paths = {}
        for location in (
            self.folder.glob("version=*/row_state=*")
            if latest_version is not None
            else []
        ):
            version, state = (
                part.partition("=")[2] for part in location.split("/")[-2:]
            )
            is_live = int(version) == latest_version or (
                int(version) < latest_version and state != OPEN
            )
            if is_live and (not states or state in states):
                paths[OPEN if state == OPEN else f"{state}-{version}"] = location
        return paths

    def obsolete(self) -> list[StoragePath]:
        stale_open_paths = [
            self.path(version) / f"row_state={OPEN}" for version in self.versions()[:-1]
        ]
        return [*super().obsolete(), *filter(StoragePath.exists, stale_open_paths)]

    def read(self, *states: str) -> DataFrame:
        """Read the full history, or only the rows in the given states."""
        locations = self.segments(*states).values()
        if not locations:
            return literal_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*locations)

    def _write(
        self, changes: DataFrame, staging_dir: StoragePath
    ) -> SnapshotMergeStats:
        metrics = Observation()
        previous = self.last_fold()
        counts = [
            count_if(col("row_state") == state).alias(state)
            for state in (OPEN, SUPERSEDED, DELETED)
        ]
        observed = changes.observe(
            metrics,
            expr(f"count_if(in_extract AND row_state = '{OPEN}') AS keys"),
            *counts,
        )
        observed.drop("in_extract").write.parquet(
            str(staging_dir), partitionBy="row_state"
        )
        keys, open_rows, changed, closed = (
            metrics.get[name] for name in ("keys", OPEN, SUPERSEDED, DELETED)
        )
        inserted = open_rows - previous.open_rows + closed
        return SnapshotMergeStats(
            keys,
            inserted,
            changed,
            closed,
            open_rows,
            previous.history_rows + inserted + changed,
        )
