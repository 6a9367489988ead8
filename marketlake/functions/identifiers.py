"""Derived marketplace identifiers. An id is a one-letter type prefix followed by digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, lit, substr


def _replace_id_prefix(prefix: str, identifier: Column | str) -> Column:
    return concat(lit(prefix), substr(identifier, lit(2)))


def sale_id(listing_id: Column | str) -> Column:
    """Derive the sale id from a listing id: `l00000042` becomes `t00000042`."""
    return _replace_id_prefix("t", listing_id)


def session_key(user_id: Column | str, timestamp: Column | str) -> Column:
    """Build a session key from the user id and clock hour, e.g. `s0000007-2026081510`. Null if the user id is null."""
    return concat(
        _replace_id_prefix("s", user_id), date_format(timestamp, "-yyyyMMddHH")
    )
