"""Publish the warehouse as ``raw.*``, ``stg.*`` and ``mart.*`` views in the Spark catalog.

Each view is pinned to one table version, so republish after writing to the table.
"""

from pyspark.sql import DataFrame

from defectlens.plans.staging import staging_sql
from defectlens.schemas import Feed
from defectlens.sinks import catalog
from defectlens.sinks.table import Table
from defectlens.sources.tables import raw_table_sql
from defectlens.warehouse import Warehouse

NAMESPACES = ("raw", "stg", "mart")


def create_namespaces(warehouse: Warehouse) -> None:
    for name in NAMESPACES:
        location = f"{warehouse.root}/{name}"
        catalog.create_namespace(
            warehouse.spark, warehouse.catalog_prefix + name, location
        )


def publish_raw(warehouse: Warehouse, feed: Feed, data_dir: str | None = None) -> str:
    """Publish the feed's raw table, from ``data_dir`` if given, and return its catalog name."""
    query = raw_table_sql(warehouse.spark, data_dir or warehouse.root, feed)
    return _publish(warehouse, "raw", feed.name, query)


def publish_staging(
    warehouse: Warehouse, feed: Feed, data_dir: str | None = None
) -> DataFrame:
    """Publish the feed's raw table and staging view, and return the staging view."""
    has_versions = not Warehouse.exists_at(warehouse.spark, data_dir or warehouse.root)
    query = staging_sql(publish_raw(warehouse, feed, data_dir), feed, has_versions)
    return warehouse.spark.table(_publish(warehouse, "stg", feed.staging_model, query))


def publish_model(
    warehouse: Warehouse, name: str, table: Table, version: int
) -> DataFrame:
    """Publish one version of a stored model and return its rows."""
    model_df = table.read(version)
    _publish(
        warehouse,
        "mart",
        name,
        catalog.current_rows_sql(table, model_df.columns, version),
    )
    return model_df


def _publish(warehouse: Warehouse, namespace: str, name: str, query: str) -> str:
    return catalog.create_view(
        warehouse.spark, warehouse.catalog_prefix + namespace, name, query
    )
