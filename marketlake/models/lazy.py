"""Silver and gold models computed lazily from bronze, for queries that do not need a materialized warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence, Set
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from marketlake.models.gold import GOLD_TABLES
from marketlake.models.silver import SILVER_VIEWS
from marketlake.session import run_concurrently
from marketlake.sources.feeds import Feed
from marketlake.sources.raw import RawTables
from marketlake.storage.scratch import TABLE_CODEC, materialize_at, scratch_location


class ModelSource(Protocol):
    """Interface for resolving models by name. `Models` computes them; a `Warehouse` reads them from storage."""

    def model(self, name: str, required_columns: Set[str] | None = None) -> DataFrame:
        """Return the named model. Columns not in `required_columns` may be pruned."""


class Models:
    """Lazy model DataFrames derived from the feeds that `bronze` reads and any prebuilt models in `overrides`."""

    def __init__(
        self,
        bronze: Callable[[Feed], DataFrame],
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self._bronze = bronze
        self._built = dict(overrides or {})
        self._frames = dict(self._built)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Models:
        """Create models over a directory of raw tables."""
        return cls(RawTables(spark, data_dir).feed)

    def model(self, name: str, required_columns: Set[str] | None = None) -> DataFrame:
        """Return the named model. A gold table skips its join if the join adds none of `required_columns`.

        Spark cannot eliminate the join itself, because it does not know that the join never fans out.
        """
        if name not in self._frames:
            self._frames[name] = self._define(name)
        full_df = self._frames[name]
        table = GOLD_TABLES.get(name)
        if (
            required_columns is None
            or name in self._built
            or table is None
            or table.own_columns is None
        ):
            return full_df
        base_df = table.own_columns(self.model(table.reads[0]))
        return (
            base_df
            if required_columns.isdisjoint(set(full_df.columns) - set(base_df.columns))
            else full_df
        )

    def using(self, overrides: Mapping[str, DataFrame]) -> Models:
        """Return a copy with the given models overridden. Downstream models read from the overrides."""
        return Models(self._bronze, self._built | dict(overrides))

    def storing(self, names: Sequence[str], path: str | None = None) -> Models:
        """Eagerly materialize the named models under `path` (default: scratch space) and return models using them."""
        if not names:
            return self
        spark = self.model(names[0]).sparkSession
        path = path or scratch_location(spark, "models")
        writes = [
            lambda name=name: materialize_at(
                self.model(name), f"{path}/{name}", TABLE_CODEC
            )
            for name in names
        ]
        return self.using(dict(zip(names, run_concurrently(spark, writes))))

    def _define(self, name: str) -> DataFrame:
        if table := GOLD_TABLES.get(name):
            return table.build(*map(self.model, table.reads))
        if view := SILVER_VIEWS.get(name):
            source = view.source
            return view.over(
                self._bronze(source)
                if isinstance(source, Feed)
                else self.model(source.name)
            )
        raise KeyError(
            f"Unknown model {name!r}; choose from {[*SILVER_VIEWS, *GOLD_TABLES]}"
        )
