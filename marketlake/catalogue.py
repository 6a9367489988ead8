"""Registry of built-in queries and the DuckDB reference SQL that defines their expected results.

Reference SQL is stored in the `sql` directory next to each query's module. It favors readability over performance
and is only run by tests. It may reference the shared CTEs in `sources/sql` by file name.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = (
    "ingest",
    "models",
    "plans",
    "metrics",
    "quality",
    "serving",
    "analytics",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all `queries` modules. Each takes a SparkSession and a raw table directory."""
    modules = [import_module(f"marketlake.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return self-contained reference SQL over the raw tables, or None if the query is approximate."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}.sql"
    )
    return prepend_ctes(sql_file.read_text()) if sql_file.is_file() else None


def prepend_ctes(statement: str) -> str:
    """Prepend the definitions of the shared CTEs that a statement references."""
    ctes = _resolve_ctes(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _resolve_ctes(statement: str) -> dict[str, str]:
    """Recursively collect the shared CTEs that a statement references, in dependency order."""
    ctes: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        sql_file = resources.files("marketlake.sources") / "sql" / f"{name}.sql"
        if name not in ctes and sql_file.is_file():
            body = sql_file.read_text()
            ctes |= _resolve_ctes(body) | {name: body}
    return ctes
