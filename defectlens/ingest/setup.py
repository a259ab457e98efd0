"""Initialize a warehouse and import existing raw rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.plans import publishing
from defectlens.schemas import FEEDS, Feed
from defectlens.session import map_concurrently
from defectlens.sinks.raw_table import RawTable
from defectlens.sources.tables import read_table
from defectlens.warehouse import Warehouse


def initialize(
    warehouse: Warehouse, existing: Mapping[Feed, DataFrame] | None = None
) -> None:
    """Create any missing namespaces and raw tables, and import the ``existing`` rows.

    Idempotent: rows already in a table are preserved.
    """

    def initialize_feed(feed: Feed) -> None:
        if existing and feed in existing:
            warehouse.raw(feed).adopt(existing[feed])
        warehouse.raw(feed).create()
        publishing.publish_raw(warehouse, feed)

    publishing.create_namespaces(warehouse)
    map_concurrently(initialize_feed, FEEDS)


def create_scratch_copy(spark: SparkSession, data_dir: str, *feeds: Feed) -> Warehouse:
    """Create a scratch warehouse with the latest rows of each feed's raw table in ``data_dir``."""
    warehouse = Warehouse.scratch(spark)
    map_concurrently(
        lambda feed: warehouse.raw(feed).adopt(
            read_table(spark, data_dir, feed.raw_table)
        ),
        feeds,
    )
    return warehouse


def describe_raw_table(table: RawTable) -> DataFrame:
    """Return one row per schema column with its row and null counts, computed in a single scan."""
    row_count = F.count("*")
    column_stats = [
        F.struct(
            F.lit(table.feed.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(name in table.feed.required).alias("required"),
            row_count.alias("row_count"),
            (row_count - F.count(name)).alias("null_count"),
        )
        for position, name in enumerate(table.feed.schema.names, start=1)
    ]
    return (
        table.records()
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )
