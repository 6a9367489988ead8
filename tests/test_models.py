"""Tests for the silver and gold models, using a dataset small enough to verify by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marketlake.models.lazy import Models
from marketlake.sources.feeds import LISTINGS
from tests.comparing import assert_rows
from tests.made_up import at, make_df, listing


@pytest.fixture(scope="module")
def models(spark, small_tables):
    return Models.open(spark, small_tables)


def test_correction_replaces_its_version_and_preserves_history(models):
    assert_rows(
        models.model("listing_price_history")
        .filter("listing_id = 'l1'")
        .drop("listing_id"),
        [
            (Decimal("100.50"), "active", at("10:59"), at("11:01")),
            (Decimal("89.50"), "active", at("11:01"), at("13:58")),
            (Decimal("89.50"), "sold", at("13:58"), None),
        ],
    )


@pytest.mark.parametrize(
    "fields, complaint",
    [
        ({"created_at": "last week"}, "CAST_INVALID_INPUT"),
        ({"price_eur": 1e8}, "NUMERIC_VALUE_OUT_OF_RANGE"),
        ({"price_eur": float("nan")}, "not a finite amount"),
        ({"price_eur": float("-inf")}, "not a finite amount"),
    ],
)
def test_invalid_timestamp_or_amount_raises(spark, fields, complaint):
    bronze_df = make_df(
        spark, [listing("l1", "10:00", **fields)], LISTINGS.bronze_schema
    )
    with pytest.raises(Exception, match=complaint):
        Models(lambda feed: bronze_df).model("listings_current").collect()


def test_unknown_model_is_rejected(models):
    with pytest.raises(KeyError, match="dim_products"):
        models.model("dim_products")
