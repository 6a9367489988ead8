"""Metric views: measures are defined once and evaluated at the grain each query requests."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from marketlake.models.lazy import ModelSource
from marketlake.operators.grains import aggregate_grains
from marketlake.operators.joins import lookup_join

Filters = Mapping[str, object]


class UnknownNameError(ValueError):
    """Raised when a query references an undefined view, dimension or measure."""


@dataclass(frozen=True)
class Join:
    """A many-to-one join from the view's source. Expressions reference the joined columns as `name.column`."""

    name: str
    model: str
    foreign_key: str
    primary_key: str


@dataclass(frozen=True)
class MetricView:
    """Named Spark SQL expressions over a source model: row-level dimensions and aggregate measures.

    Measures are always computed from source rows, because ratios, medians and distinct counts are non-additive.
    Unqualified columns always resolve to the source, and unreferenced joins are skipped.
    """

    name: str
    source: str
    dimensions: Mapping[str, str]
    measures: Mapping[str, str]
    joins: tuple[Join, ...] = ()

    def query(
        self,
        models: ModelSource,
        dimensions: Sequence[str] = (),
        measures: Sequence[str] = (),
        where: Filters | None = None,
    ) -> DataFrame:
        """Aggregate `measures` (default: all) by `dimensions`. With no dimensions, return one grand total row.

        `where` maps a dimension to a value, a list of values (which may include null), or a function that builds
        a predicate from the dimension's column, such as `lambda day: day >= "2026-09-01"`.
        """
        measures = measures or list(self.measures)
        df = self._rows(models, dimensions, measures, where)
        agg_df = df.groupBy(*map(_dimension_alias, dimensions)).agg(
            *(expr(self.measures[name]) for name in measures)
        )
        return agg_df.toDF(*dimensions, *measures)

    def query_grains(
        self,
        models: ModelSource,
        grains: Mapping[str, Sequence[str]],
        measures: Sequence[str] = (),
        where: Filters | None = None,
    ) -> DataFrame:
        """Aggregate like `query`, but at several named grains in a single scan of the source.

        The `grain` column identifies each row's grain. Dimensions outside that grain are null.
        """
        measures = measures or list(self.measures)
        dimensions = list(
            dict.fromkeys(name for grain in grains.values() for name in grain)
        )
        df = self._rows(models, dimensions, measures, where)
        grouping_sets = {
            name: [_dimension_alias(dimension) for dimension in grain]
            for name, grain in grains.items()
        }
        aggregates = {name: self.measures[name] for name in measures}
        return aggregate_grains(df, grouping_sets, aggregates).toDF(
            "grain", *dimensions, *measures
        )

    def standard_grains(self) -> dict[str, list[str]]:
        """Return grains for the grand total, each individual dimension, and all dimensions combined."""
        return {
            "total": [],
            **{name: [name] for name in self.dimensions},
            "all": list(self.dimensions),
        }

    def to_dict(self) -> dict:
        """Return the definition as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, definition: Mapping) -> MetricView:
        """Deserialize a view from the output of `to_dict`."""
        return cls(
            **{
                **definition,
                "joins": tuple(Join(**join) for join in definition["joins"]),
            }
        )

    def _rows(
        self,
        models: ModelSource,
        dimensions: Sequence[str],
        measures: Sequence[str],
        where: Filters | None,
    ) -> DataFrame:
        where = where or {}
        require_known(
            f"dimension of {self.name}", [*dimensions, *where], self.dimensions
        )
        require_known(f"measure of {self.name}", measures, self.measures)
        expressions = [
            *(self.dimensions[name] for name in [*dimensions, *where]),
            *map(self.measures.get, measures),
        ]
        identifiers = extract_identifiers(expressions)
        joins = [join for join in self.joins if join.name.lower() in identifiers]

        df = models.model(
            self.source, identifiers | {join.foreign_key for join in joins}
        )
        for join in joins:
            model_df = models.model(join.model, identifiers | {join.primary_key})
            attributes = struct(
                *(
                    column
                    for column in model_df.columns
                    if column.lower() in identifiers
                )
            )
            lookup_df = model_df.select(
                col(join.primary_key).alias(join.foreign_key),
                attributes.alias(join.name),
            )
            df = lookup_join(df, lookup_df, [join.foreign_key])
        for name, filter_spec in where.items():
            df = df.filter(
                _build_filter_condition(expr(self.dimensions[name]), filter_spec)
            )
        return df.selectExpr(
            "*",
            *(
                f"{self.dimensions[name]} AS {_dimension_alias(name)}"
                for name in dimensions
            ),
        )


def extract_identifiers(expressions: Iterable[str]) -> set[str]:
    """Return lowercased candidate column names from SQL expressions. A false positive costs at most an extra join."""
    return set(re.findall(r"\w+", " ".join(expressions).lower()))


def require_known(
    kind: str, names: Collection[str], valid_names: Collection[str]
) -> None:
    """Raise `UnknownNameError` for the first of `names` that is not in `valid_names`."""
    for name in names:
        if name not in valid_names:
            raise UnknownNameError(
                f"{name!r} is no {kind}; choose from {', '.join(valid_names)}"
            )


def _dimension_alias(dimension: str) -> str:
    """Return an internal alias so a dimension cannot shadow a source column used by a measure."""
    return f"_by_{dimension}"


def _build_filter_condition(dimension: Column, filter_spec: object) -> Column:
    if callable(filter_spec):
        return filter_spec(dimension)
    values = (
        list(filter_spec)
        if isinstance(filter_spec, list | tuple | set | frozenset)
        else [filter_spec]
    )
    condition = dimension.isin([value for value in values if value is not None])
    return condition | dimension.isNull() if None in values else condition
