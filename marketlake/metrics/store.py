"""Registry of published metric views. Consumers query by name against the latest published definitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlake.metrics.view import Filters, MetricView, require_known
from marketlake.models.lazy import ModelSource
from marketlake.session import union_all
from marketlake.storage.paths import Location
from marketlake.storage.versions import VersionedFolder


class MetricStore:
    """Metric view definitions stored as JSON at `location` and evaluated against `models`."""

    def __init__(self, spark: SparkSession, location: Location, models: ModelSource):
        self._definitions = VersionedFolder(spark, location)
        self._models = models

    def publish(self, views: Iterable[MetricView]) -> None:
        """Atomically replace all definitions. Abort if any view fails to resolve against the models."""
        views_by_name = {view.name: view for view in views}
        for view in views_by_name.values():
            view.query(self._models, list(view.dimensions))
        if views_by_name != self.views():
            self._definitions.publish(
                note={name: view.to_dict() for name, view in views_by_name.items()}
            )

    def views(self) -> dict[str, MetricView]:
        """Return the published views, keyed by name."""
        return {
            name: MetricView.from_dict(definition)
            for name, definition in self._definitions.latest_note().items()
        }

    def query(
        self,
        view: str,
        dimensions: Sequence[str] = (),
        measures: Sequence[str] = (),
        where: Filters | None = None,
    ) -> DataFrame:
        """Run `MetricView.query` on the published view named `view`."""
        views = self.views()
        require_known("published metric view", [view], views)
        return views[view].query(self._models, dimensions, measures, where)

    def totals(self) -> DataFrame:
        """Return the grand total of every published measure as (`metric_view`, `measure`, `value`) rows."""
        return union_all(
            view.query(self._models)
            .selectExpr(
                *(f"double({measure}) AS {measure}" for measure in view.measures)
            )
            .unpivot(
                lit(name).alias("metric_view"), list(view.measures), "measure", "value"
            )
            for name, view in self.views().items()
        )
