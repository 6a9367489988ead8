"""Temporary warehouses over a directory of raw tables."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from marketlake.models.silver import SILVER_VIEWS
from marketlake.plans.register import (
    publish_silver,
    register_bronze,
    require_registered,
)
from marketlake.plans.warehouse import Warehouse
from marketlake.sources.raw import RawTables
from marketlake.storage.scratch import scratch_location


def create_scratch_warehouse(raw: RawTables, views: Collection[str] = ()) -> Warehouse:
    """Create a warehouse in scratch space with unique namespaces, and publish the given silver views.

    The raw feed tables that those views depend on are registered in place as bronze.
    """
    warehouse = Warehouse(
        raw.spark,
        scratch_location(raw.spark, "warehouse"),
        f"scratch_{uuid.uuid4().hex[:12]}_",
    )
    feeds = {SILVER_VIEWS[name].lineage()[0].source for name in views}
    require_registered(
        register_bronze(warehouse, {feed: raw.location(feed) for feed in feeds})
    )
    publish_silver(warehouse, views)
    return warehouse
