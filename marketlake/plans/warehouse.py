"""Storage layout and catalog naming for a warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Set
from contextlib import AbstractContextManager
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlake.ingest.bronze import Bronze
from marketlake.metrics.store import MetricStore
from marketlake.models.gold import GOLD_TABLES
from marketlake.models.lazy import Models
from marketlake.models.silver import SILVER_VIEWS, STG_LISTINGS_FULL
from marketlake.operators.snapshot import SnapshotTable
from marketlake.session import configure, literal_frame
from marketlake.sources.feeds import FEEDS, LISTINGS_FULL, Feed
from marketlake.storage import catalog
from marketlake.storage.keyed import KeyedTable
from marketlake.storage.paths import Location, StoragePath
from marketlake.storage.tables import LogTable, ReplaceTable
from marketlake.storage.versions import VersionedFolder

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

SNAPSHOT = "listings_scd2"

MODEL_LAYERS = {
    **dict.fromkeys([*SILVER_VIEWS, SNAPSHOT], SILVER),
    **dict.fromkeys(GOLD_TABLES, GOLD),
}

_OUTCOME_SCHEMA = "run_at timestamp, model string, column_name string, rule string, failures bigint, status string"
_EXTRACT_OUTCOME_SCHEMA = (
    "load_id bigint, extracted_at timestamp, outcome string, listings bigint, inserted bigint, changed bigint, "
    "closed bigint, open_rows bigint, history_rows bigint, reason string"
)

# Schemas depend only on the model definitions, so each is resolved once and cached.
_SCHEMAS: dict[str, StructType] = {}


class Warehouse:
    """A directory of stored tables, with the catalog namespaces `bronze`, `silver` and `gold`.

    `prefix` is prepended to each namespace, so that several warehouses can share a catalog. `namespaces` overrides
    the namespace of individual layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        prefix: str = "",
        namespaces: Mapping[str, str] | None = None,
    ):
        self.spark = configure(spark)
        self.folder = StoragePath(spark, location).absolute()
        self.namespaces = {
            layer: prefix + layer for layer in (BRONZE, SILVER, GOLD)
        } | dict(namespaces or {})
        for layer, namespace in self.namespaces.items():
            # Dropping a namespace deletes its directory, so each gets an empty one, separate from the data.
            subdir = f"namespaces/{namespace}"
            owner, is_warehouse, _ = catalog.ensure_namespace(
                spark, namespace, self.folder / subdir
            ).rpartition(subdir)
            if (
                is_warehouse
                and owner != f"{self.folder}/"
                and layer not in (namespaces or {})
            ):
                raise ValueError(
                    f"The namespace {namespace} belongs to the warehouse at {owner}; use another prefix"
                )

    @classmethod
    def existing(
        cls, spark: SparkSession, location: Location, prefix: str = ""
    ) -> Warehouse:
        """Open a previously loaded warehouse or raise, so that a mistyped location is not treated as an empty one."""
        if not (StoragePath(spark, location) / BRONZE).exists():
            raise FileNotFoundError(f"There is no warehouse at {location}")
        return cls(spark, location, prefix)

    def name(self, layer: str, table: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self.namespaces[layer]}.{table}"

    def model(self, name: str, needed: Set[str] | None = None) -> DataFrame:
        """Read a silver or gold model from the catalog. `needed` is ignored because Spark handles column pruning."""
        df = self.spark.table(self.name(MODEL_LAYERS[name], name))
        # Restore the declared column order, as the catalog puts the partition column last.
        return df.select(*self.schema_of(name).names) if name in GOLD_TABLES else df

    def schema_of(self, name: str) -> StructType:
        """Return the schema of a silver view or gold table, whether or not it has been built."""
        if name not in _SCHEMAS:
            _SCHEMAS[name] = (
                Models(lambda feed: literal_frame(self.spark, [], feed.bronze_schema))
                .model(name)
                .schema
            )
        return _SCHEMAS[name]

    def over_bronze(self, through_load: int | None = None) -> Models:
        """Return models computed from the registered bronze tables, optionally up to and including `through_load`.

        Each table is resolved only once, so a concurrent load can safely update its catalog entry.
        """

        @cache
        def read_bronze(feed: Feed) -> DataFrame:
            df = self.spark.table(self.name(BRONZE, feed.name))
            return (
                df.filter(f"load_id <= {through_load}")
                if feed.incremental and through_load is not None
                else df
            )

        return Models(read_bronze)

    def gold_table(self, name: str, folder: StoragePath | None = None) -> ReplaceTable:
        """Return a versioned gold table from the warehouse, or from the release in `folder`."""
        location = (folder or self.folder) / GOLD / name
        return ReplaceTable(
            self.spark, location, self.schema_of(name), GOLD_TABLES[name].partitioned_by
        )

    def waiting_extracts(self) -> list[int]:
        """Return the load IDs of full extracts not yet applied to the snapshot or rejected, oldest first."""
        watermark = self.extract_outcomes.latest_note().get("load_id")
        return [
            load
            for load in self.bronze.table(LISTINGS_FULL).versions()
            if watermark is None or load > watermark
        ]

    def obsolete(self) -> list[StoragePath]:
        """List superseded versions and abandoned writes for a retention job to delete. Call while holding the lock."""
        tables = [
            *map(self.bronze.table, FEEDS),
            self.bronze.quarantine,
            self.snapshot,
            *map(self.gold_table, GOLD_TABLES),
            self.assertion_outcomes,
            self.releases,
        ]
        folders = [folder for table in tables for folder in table.obsolete()]
        folders += map(self.releases.path, self.releases.versions()[:-2])
        pending_paths = {
            str(self.bronze.table(LISTINGS_FULL).path(load))
            for load in self.waiting_extracts()
        }
        return [folder for folder in folders if str(folder) not in pending_paths]

    def exclusively(self) -> AbstractContextManager[None]:
        """Return a context manager that holds the warehouse's exclusive write lock."""
        return self.bronze.exclusively()

    @cached_property
    def bronze(self) -> Bronze:
        """The warehouse's own bronze tables."""
        return Bronze(self.spark, self.folder / BRONZE)

    @cached_property
    def snapshot(self) -> SnapshotTable:
        """The SCD Type 2 listing history built from the full extracts."""
        schema = self.schema_of(STG_LISTINGS_FULL.name)
        return SnapshotTable(
            self.spark,
            self.folder / SILVER / SNAPSHOT,
            schema,
            "listing_id",
            "updated_at",
        )

    @cached_property
    def assertion_outcomes(self) -> KeyedTable:
        """The result of every assertion in every build."""
        key_columns = ["run_at", "model", "column_name", "rule"]
        return KeyedTable(
            self.spark, self.folder / "assertion_outcomes", _OUTCOME_SCHEMA, key_columns
        )

    @cached_property
    def metrics(self) -> MetricStore:
        """The published metric views, computed from the gold tables."""
        return MetricStore(self.spark, self.folder / "metric_views", self)

    @cached_property
    def extract_outcomes(self) -> LogTable:
        """The outcome of each full extract processed for the snapshot."""
        return LogTable(
            self.spark, self.folder / "extract_outcomes", _EXTRACT_OUTCOME_SCHEMA
        )

    @cached_property
    def releases(self) -> VersionedFolder:
        """The audited releases, each with its own silver, gold and quarantine data."""
        return VersionedFolder(self.spark, self.folder / "releases")
