from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from marketlake.metrics import dashboard
from marketlake.metrics.definitions import LISTING_INVENTORY, METRIC_VIEWS, SALES
from marketlake.metrics.store import MetricStore
from marketlake.metrics.view import UnknownNameError
from marketlake.models.lazy import Models
from marketlake.operators.grains import aggregate_grains
from marketlake.sources.feeds import LISTINGS
from tests.comparing import assert_rows
from tests.made_up import make_df, listing


@pytest.fixture(scope="module")
def models(spark, small_tables):
    return Models.open(spark, small_tables)


def test_headline_kpis(models):
    assert_rows(
        dashboard.compute_headline_kpis(models),
        [(Decimal("139.50"), 2, Decimal("1.79"), 2.0, 100 / 3)],
    )


def test_unknown_seller_counts_as_not_verified(models):
    expected = [("verified", Decimal("89.50")), ("not verified", Decimal("50.00"))]
    assert_rows(dashboard.sales_by_verification(models), expected)


def test_unqualified_column_resolves_to_source_table(models):
    view = replace(
        SALES,
        dimensions={
            **SALES.dimensions,
            "home": "seller.city",
            "trade": "seller.lifetime_sales",
        },
    )
    result = view.query(models, ["city", "home", "trade"], ["sales_count"])
    assert_rows(result, [("Veldermond", "Elders", 1, 1), (None, None, None, 1)])


def test_dimension_does_not_shadow_source_column(models):
    view = replace(LISTING_INVENTORY, dimensions={"status": "upper(status)"})
    assert_rows(
        view.query(models, ["status"], ["active_listings"]),
        [("ACTIVE", 1), ("SOLD", 0), ("REMOVED", 0)],
    )


@pytest.mark.parametrize(
    "where, sales",
    [
        ({"category": "Cycling"}, 1),
        ({"category": "cycling"}, 0),
        ({"category": None}, 1),
        ({"category": ["Cycling", None]}, 2),
        ({"category": []}, 0),
        ({"seller_kyc": True, "city": "Veldermond"}, 1),
        ({"seller_kyc": "true", "sold_date": "2026-09-01"}, 1),
        ({"sold_date": lambda day: day > "2026-08-31"}, 2),
    ],
)
def test_any_dimension_can_be_filtered(models, where, sales):
    assert_rows(SALES.query(models, measures=["sales_count"], where=where), [(sales,)])


@pytest.mark.parametrize(
    "question",
    [
        {"dimensions": ["colour"]},
        {"measures": ["category"]},
        {"where": {"amount_eur": 1}},
        {"dimensions": ["gmv_eur"]},
    ],
)
def test_unknown_dimensions_and_measures_are_rejected(models, question):
    with pytest.raises(UnknownNameError, match="choose from"):
        SALES.query(models, **question)


@pytest.mark.parametrize(
    "dimension, tables",
    [
        ("sold_date", {"transaction_feed"}),
        ("category", {"transaction_feed", "listing_feed"}),
        ("seller_kyc", {"transaction_feed", "user_feed"}),
    ],
)
def test_query_reads_only_required_tables(models, dimension, tables):
    files = SALES.query(models, [dimension], ["gmv_eur"]).inputFiles()
    assert {
        file.rpartition("/")[2].removesuffix(".parquet") for file in files
    } == tables


def test_conversion_is_rounded_half_up(spark):
    # 3 of 2000 is 0.15%, whose nearest double lies just below the rounding midpoint.
    rows = [
        listing(f"l{index}", "10:00", status="sold" if index < 3 else None)
        for index in range(2000)
    ]
    models = Models(lambda feed: make_df(spark, rows, LISTINGS.bronze_schema))
    assert_rows(
        dashboard.conversion_by_category(models), [("Cycling", Decimal("0.2"), 2000)]
    )


def test_publish_overwrites_stored_definitions(spark, tmp_path, models):
    MetricStore(spark, tmp_path, models).publish(METRIC_VIEWS)
    consumer = MetricStore(spark, tmp_path, models)
    assert tuple(consumer.views().values()) == METRIC_VIEWS
    assert_rows(
        consumer.query("sales", ["seller_kyc"], ["sales_count"]), [(True, 1), (None, 1)]
    )

    MetricStore(spark, tmp_path, models).publish(
        [replace(SALES, measures={"largest": "max(amount_eur)"})]
    )
    assert_rows(consumer.totals(), [("sales", "largest", 89.5)])
    for view, measures in [("listings", []), ("sales", ["sales_count"])]:
        with pytest.raises(UnknownNameError):
            consumer.query(view, measures=measures)


def test_invalid_definition_aborts_publish(spark, tmp_path, models):
    store = MetricStore(spark, tmp_path, models)
    with pytest.raises(AnalysisException):
        store.publish(
            [LISTING_INVENTORY, replace(SALES, measures={"tax": "sum(tax_eur)"})]
        )
    assert store.views() == {}


def test_distinct_counts_use_bounded_memory(memory_growth):
    def check_user_counts(ids, row_count):
        events = ids.selectExpr("string(id DIV 2) AS user_id", "id % 2 AS kind")
        measures = {"events": "count(*)", "users": "count(DISTINCT user_id)"}
        half = row_count // 2
        expected = [
            ("total", None, row_count, half),
            ("kind", 0, half, half),
            ("kind", 1, half, half),
        ]
        assert_rows(
            aggregate_grains(events, {"total": [], "kind": ["kind"]}, measures),
            expected,
        )

    assert memory_growth(check_user_counts) < 2
