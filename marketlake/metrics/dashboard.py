"""Datasets for the KPI dashboard. Every value comes from a metric view measure."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.metrics.definitions import ENGAGEMENT, LISTING_INVENTORY, SALES
from marketlake.metrics.view import MetricView
from marketlake.models.lazy import ModelSource
from marketlake.session import union_all

# KYC status is binary on the dashboard: unmatched sellers and null flags count as not verified.
_KYC_STATUS = f"if({SALES.dimensions['seller_kyc']}, 'verified', 'not verified')"
_SALES = replace(SALES, dimensions={**SALES.dimensions, "kyc_status": _KYC_STATUS})

_ONE_DECIMAL = "decimal(4,1)"


@dataclass(frozen=True)
class Tile:
    """A measure displayed as a single value or charted by a dimension, rounded by casting to `shown_as`."""

    name: str
    view: MetricView
    measure: str
    dimension: str | None = None
    shown_as: str = "double"


TILES = (
    Tile("total_gmv", _SALES, "gmv_eur"),
    Tile("sales", _SALES, "sales_count"),
    Tile("conversion", LISTING_INVENTORY, "conversion_pct"),
    Tile("median_hours", _SALES, "median_hours_to_sell"),
    Tile("gmv_by_day", _SALES, "gmv_eur", "sold_date"),
    Tile("gmv_by_category", _SALES, "gmv_eur", "category"),
    Tile(
        "conversion_by_category",
        LISTING_INVENTORY,
        "conversion_pct",
        "category",
        _ONE_DECIMAL,
    ),
    Tile("engagement", ENGAGEMENT, "event_count", "event_type"),
    Tile("gmv_by_kyc", _SALES, "gmv_eur", "kyc_status"),
)


def compute_tile_data(models: ModelSource, tiles: Sequence[Tile] = TILES) -> DataFrame:
    """Return (`tile`, `label`, `value`) rows. Tiles that share a view are computed in a single scan of its source."""
    tiles_by_view: dict[str, list[Tile]] = {}
    for tile in tiles:
        tiles_by_view.setdefault(tile.view.name, []).append(tile)
    return union_all(
        _compute_view_tiles(models, group) for group in tiles_by_view.values()
    )


def _compute_view_tiles(models: ModelSource, tiles: Sequence[Tile]) -> DataFrame:
    grains = {tile.name: [tile.dimension] if tile.dimension else [] for tile in tiles}
    measures = list(dict.fromkeys(tile.measure for tile in tiles))
    labels = " ".join(
        f"WHEN '{tile.name}' THEN string({tile.dimension or 'NULL'})" for tile in tiles
    )
    values = " ".join(
        f"WHEN '{tile.name}' THEN double(CAST({tile.measure} AS {tile.shown_as}))"
        for tile in tiles
    )
    agg_df = tiles[0].view.query_grains(models, grains, measures)
    return agg_df.selectExpr(
        "grain AS tile",
        f"CASE grain {labels} END AS label",
        f"CASE grain {values} END AS value",
    )


def compute_headline_kpis(models: ModelSource) -> DataFrame:
    """Return one row with GMV, sales count, fee revenue, median hours to sell and conversion rate."""
    sales = SALES.query(
        models,
        measures=["gmv_eur", "sales_count", "fee_revenue_eur", "median_hours_to_sell"],
    )
    kpis_df = union_all(
        [sales, LISTING_INVENTORY.query(models, measures=["conversion_pct"])]
    )
    return kpis_df.selectExpr(
        *(f"max({measure}) AS {measure}" for measure in kpis_df.columns)
    )


def sales_by(models: ModelSource, dimension: str) -> DataFrame:
    """Return GMV and sales count grouped by the given sales dimension."""
    return SALES.query(models, [dimension], ["gmv_eur", "sales_count"])


def conversion_by_category(models: ModelSource) -> DataFrame:
    """Return the percentage of listings sold, rounded to one decimal, and the listing count per category."""
    unrounded_df = LISTING_INVENTORY.query(
        models, ["category"], ["conversion_pct", "listing_count"]
    )
    return unrounded_df.withColumn(
        "conversion_pct", col("conversion_pct").cast(_ONE_DECIMAL)
    )


def events_by_type(models: ModelSource) -> DataFrame:
    """Count events by event type."""
    return ENGAGEMENT.query(models, ["event_type"], ["event_count"])


def sales_by_verification(models: ModelSource) -> DataFrame:
    """Return GMV for KYC-verified sellers versus all other sellers."""
    return _SALES.query(models, ["kyc_status"], ["gmv_eur"])
