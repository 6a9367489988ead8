"""Column-level diff between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def diff_columns(df: DataFrame) -> DataFrame:
    """Compare the `old` and `new` struct columns in a single pass and return one row of counts per field.

    A struct is null where the row is absent from that version. `rows_added`, `rows_removed` and `rows_kept` are
    table-level counts. For kept rows, `filled` counts null to non-null, `cleared` counts non-null to null, and
    `changed` counts differing non-null values.
    """
    counters_sql = ", ".join(f"""struct(
            '{column}' AS column_name,
            count_if(old IS NOT NULL AND old.{column} IS NULL AND new.{column} IS NOT NULL) AS filled,
            count_if(new IS NOT NULL AND new.{column} IS NULL AND old.{column} IS NOT NULL) AS cleared,
            count_if(old.{column} <> new.{column}) AS changed
        )""" for column in df.schema["new"].dataType.names)
    totals = df.selectExpr(
        f"array({counters_sql}) AS counters",
        "count_if(old IS NULL) AS rows_added",
        "count_if(new IS NULL) AS rows_removed",
        "count_if(old IS NOT NULL AND new IS NOT NULL) AS rows_kept",
    )
    return totals.selectExpr("inline(counters)", "* EXCEPT (counters)")
