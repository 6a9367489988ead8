"""Merge-on-read Parquet table with upsert support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, LongType, StructField, StructType

from marketlake.operators.joins import filter_by_keys
from marketlake.operators.latest import latest_by
from marketlake.storage.paths import Location, StoragePath
from marketlake.storage.tables import ParquetTable


class KeyedTable(ParquetTable):
    """Table that keeps the latest row by `order` for each non-null key. Ties go to the most recent write.

    Each upsert writes only its own rows as a new version, so its cost is proportional to its input. To limit read
    amplification, versions are compacted in tiers: every `fold`-th version of a tier is merged with the others in
    that tier. After n upserts, a row has been rewritten about log(n) times (base `fold`).

    Files are sorted by key. If the first key column is a date, the table is partitioned by it, so lookups benefit
    from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: str | StructType,
        key: Sequence[str],
        order: Sequence[str] = (),
        fold: int = 16,
    ):
        if fold < 2:
            raise ValueError("Versions are folded at least two at a time")
        super().__init__(spark, location, schema)
        if isinstance(self.schema[key[0]].dataType, DateType):
            self.partitioned_by = key[0]
        self.key = list(key)
        self.order = [*order, "_version"]
        self.fold = fold
        self._stored_schema = StructType(
            [*self.schema, StructField("_version", LongType())]
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> int:
        """Upsert rows, unless the version already exists. Without an `order`, input keys must be unique."""
        metadata = self._note_before(version)
        live = metadata["live"]
        upsert_count = metadata["upserts"] + 1
        if version is None:
            version = max(live, default=0) + 1

        cutoff, tier_size = len(live), self.fold
        while upsert_count % tier_size == 0:
            cutoff = max(0, cutoff - (self.fold - 1))
            tier_size = tier_size * self.fold
        df = self._conform(df).withColumn("_version", lit(version).cast("bigint"))
        if live[cutoff:]:
            df = self._resolve(
                self._stored(live[cutoff:]).unionByName(df)
            ).repartitionByRange(*self.key)
        elif len(self.order) > 1:
            df = self._resolve(df)
        return self._write(
            df,
            version,
            {"live": [*live[:cutoff], version], "upserts": upsert_count},
            sorted_by=self.key[:2],
        )

    def read(
        self, before: int | None = None, around: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`.

        If `around`, a DataFrame of key columns, is given, return only the rows that match it.
        """
        if around is not None and not set(around.columns) <= set(self.key):
            raise ValueError(
                f"Rows are looked up by {self.key}, not by {around.columns}"
            )
        stored_df = self.copies(before, around)
        return (
            self._resolve(stored_df)
            if len(self.live_versions(before)) > 1
            else stored_df
        ).drop("_version")

    def copies(
        self, before: int | None = None, around: DataFrame | None = None
    ) -> DataFrame:
        """Return stored rows with their `_version`, without deduplicating. A key may have a few superseded rows.

        If `around`, a DataFrame of any table columns, is given, return only the rows that match it.
        """
        live = self.live_versions(before)
        return (
            filter_by_keys(self._stored(live), around)
            if live and around is not None
            else self._stored(live)
        )

    def written(self, version: int) -> DataFrame:
        """Return the rows added by a single upsert, with their `_version`."""
        return self._stored([version]).filter(col("_version") == version)

    def live_versions(self, before: int | None = None) -> list[int]:
        """Return the versions that make up the snapshot, oldest first."""
        return self._note_before(before)["live"]

    def obsolete(self) -> list[StoragePath]:
        retained = {*self.live_versions(), *self.live_versions(before=self.latest())}
        return [
            *super().obsolete(),
            *(
                self.path(version)
                for version in self.versions()
                if version not in retained
            ),
        ]

    def _note_before(self, version: int | None) -> dict:
        return self.latest_note(version) or {"live": [], "upserts": 0}

    def _stored(self, versions: Sequence[int]) -> DataFrame:
        return self._scan(
            [self.path(version) for version in versions], self._stored_schema
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        return latest_by(df, self.key, self.order)
