"""Register a warehouse's tables and views in the catalog. No table data is read or written here."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from marketlake.metrics.definitions import METRIC_VIEWS
from marketlake.metrics.sql_views import publish_sql_views
from marketlake.models.descriptions import describe_columns
from marketlake.models.gold import GOLD_TABLES
from marketlake.models.silver import SILVER_VIEWS, SilverView
from marketlake.operators.snapshot import OPEN
from marketlake.plans.warehouse import BRONZE, GOLD, SILVER, SNAPSHOT, Warehouse
from marketlake.session import run_concurrently
from marketlake.sources.feeds import FEEDS, Feed
from marketlake.storage import catalog
from marketlake.storage.paths import Location, StoragePath

REGISTERED = "registered"
ALREADY_REGISTERED = "already registered"
FAILED = "failed"


class Registration(NamedTuple):
    """The result of registering a bronze table; `detail` is its location or the failure reason."""

    table: str
    status: str
    detail: str


def register_bronze(
    warehouse: Warehouse, locations: Mapping[Feed, Location] | None = None
) -> list[Registration]:
    """Register bronze directories as external tables, defaulting to the warehouse's own five.

    The warehouse's own tables pick up later loads without being registered again. Tables that are already
    registered are left unchanged, and one table's failure does not stop the others.
    """
    locations = dict.fromkeys(FEEDS) if locations is None else locations
    return [
        _register_feed(warehouse, feed, location)
        for feed, location in locations.items()
    ]


def _register_feed(
    warehouse: Warehouse, feed: Feed, location: Location | None
) -> Registration:
    spark = warehouse.spark
    name = warehouse.name(BRONZE, feed.name)
    table = warehouse.bronze.table(feed)
    try:
        if spark.catalog.tableExists(name):
            return Registration(
                feed.name, ALREADY_REGISTERED, catalog.table_location(spark, name)
            )
        folder = (
            table.location()
            if location is None
            else StoragePath(spark, location).absolute()
        )
        if str(folder) == str(table.location()):
            warehouse.bronze.name(feed, name)
        elif folder.exists():
            catalog.register_table(spark, name, folder, table.schema, feed.description)
        else:
            return Registration(feed.name, FAILED, f"{folder} does not exist")
    except (PySparkException, Py4JJavaError) as error:
        return Registration(feed.name, FAILED, str(error))
    return Registration(feed.name, REGISTERED, str(folder))


def require_registered(registrations: Iterable[Registration]) -> None:
    """Raise if any of the registrations failed."""
    if failures := [
        f"{table}: {detail}"
        for table, status, detail in registrations
        if status == FAILED
    ]:
        raise RuntimeError(f"Could not register {'; '.join(failures)}")


def sync_bronze(warehouse: Warehouse, feeds: Iterable[Feed] = FEEDS) -> None:
    """Sync the bronze catalog tables with the latest loads from any session. A feed with no loads reads as empty.

    A table registered outside the warehouse keeps its location until the warehouse has its own data for that feed.
    """

    def sync_feed(feed: Feed) -> None:
        name = warehouse.name(BRONZE, feed.name)
        if warehouse.bronze.table(
            feed
        ).latest() is None and warehouse.spark.catalog.tableExists(name):
            warehouse.spark.catalog.refreshTable(name)
        else:
            warehouse.bronze.name(feed, name)

    run_concurrently(warehouse.spark, [partial(sync_feed, feed) for feed in feeds])


def publish_silver(warehouse: Warehouse, names: Iterable[str] = SILVER_VIEWS) -> None:
    """Create or replace the given silver views and their upstream views, in dependency order."""
    for view in dict.fromkeys(
        view for name in names for view in SILVER_VIEWS[name].lineage()
    ):
        source = warehouse.name(
            SILVER if isinstance(view.source, SilverView) else BRONZE, view.source.name
        )
        name, columns = warehouse.name(SILVER, view.name), describe_columns(
            view.columns
        )
        catalog.create_view(
            warehouse.spark, name, view.select(source), view.description, columns
        )


def publish_stored_silver(warehouse: Warehouse, name: str, folder: StoragePath) -> None:
    """Point a silver view at the rows that a trial build materialized under `folder`, instead of recomputing them."""
    spark = warehouse.spark
    view = SILVER_VIEWS[name]
    table = warehouse.name(SILVER, f"stored_{name}")
    columns = describe_columns(view.columns)
    catalog.set_table_location(
        spark,
        table,
        folder / SILVER / name,
        warehouse.schema_of(name),
        view.description,
        columns,
    )
    catalog.create_view(
        spark,
        warehouse.name(SILVER, name),
        f"SELECT * FROM {table}",
        view.description,
        columns,
    )


def publish_snapshot(warehouse: Warehouse) -> None:
    """Register the SCD2 snapshot table and sync it with the currently stored segments."""
    snapshot = warehouse.snapshot
    name = warehouse.name(SILVER, SNAPSHOT)
    description = "Each stretch of time in which a version of a listing was on offer, going by the full extracts."
    columns = describe_columns(snapshot.schema.names)
    snapshot.folder.make_folder()
    catalog.register_segmented_table(
        warehouse.spark, name, snapshot.folder, snapshot.schema, description, columns
    )
    catalog.sync_segments(warehouse.spark, name, snapshot.segments(), moving=OPEN)


def publish_gold(
    warehouse: Warehouse, name: str, folder: StoragePath | None = None
) -> None:
    """Point a gold catalog table at its latest stored version, or at the release in `folder`."""
    table = warehouse.gold_table(name, folder)
    description = GOLD_TABLES[name].description
    schema = StructType(
        sorted(table.schema, key=lambda field: field.name == table.partitioned_by)
    )
    full_name = warehouse.name(GOLD, name)
    columns = describe_columns(schema.names)
    by_date = bool(table.partitioned_by)
    catalog.set_table_location(
        warehouse.spark,
        full_name,
        table.location(),
        schema,
        description,
        columns,
        by_date,
    )


def publish_metrics(warehouse: Warehouse) -> None:
    """Store the metric view definitions, and publish them and the dashboard datasets as views in the gold namespace."""
    warehouse.metrics.publish(METRIC_VIEWS)
    publish_sql_views(warehouse.spark, warehouse.namespaces[GOLD])


def publish_release(warehouse: Warehouse, version: int) -> None:
    """Point the silver views and gold tables at an audited release."""
    folder = warehouse.releases.path(version)
    for name in warehouse.releases.note(version)[SILVER]:
        publish_stored_silver(warehouse, name, folder)
    for name in GOLD_TABLES:
        publish_gold(warehouse, name, folder)


def current_release(warehouse: Warehouse) -> int | None:
    """Return the latest audited release version, or None if there is none or a regular build has superseded it."""
    version = warehouse.releases.latest()
    if version is None or warehouse.releases.note(version)[
        "after_builds"
    ] != gold_versions(warehouse):
        return None
    return version


def gold_versions(warehouse: Warehouse) -> dict[str, int | None]:
    """Return the latest version of each gold table written by regular builds."""
    return {name: warehouse.gold_table(name).latest() for name in GOLD_TABLES}


def attach(warehouse: Warehouse) -> Warehouse:
    """Register all stored tables and their views, for a session without a persistent catalog."""
    sync_bronze(warehouse)
    publish_silver(warehouse)
    publish_snapshot(warehouse)
    for name, version in gold_versions(warehouse).items():
        if version is not None:
            publish_gold(warehouse, name)
    if (release_version := current_release(warehouse)) is not None:
        publish_release(warehouse, release_version)
    if warehouse.metrics.views():
        publish_sql_views(warehouse.spark, warehouse.namespaces[GOLD])
    return warehouse
