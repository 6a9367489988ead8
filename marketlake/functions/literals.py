"""SQL literal formatting."""

from __future__ import annotations


def sql_text(value: object) -> str:
    """Return an escaped SQL string literal. `$` is escaped because Spark substitutes `${...}` even inside quotes."""
    return (
        "'"
        + str(value).replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
