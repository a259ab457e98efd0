"""Batch and streaming readers for the input tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from defectlens.schemas import FEEDS, INPUT_SCHEMAS, Feed
from defectlens.sinks import catalog
from defectlens.sinks.files import Folder
from defectlens.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, or the named table if ``data_dir`` is a warehouse."""
    if Warehouse.exists_at(spark, data_dir):
        return Warehouse(spark, data_dir).input_table(name)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_landed(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read each feed's landing table."""
    return {feed: read_table(spark, data_dir, feed.landing_table) for feed in FEEDS}


def raw_table_sql(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Return the SQL equivalent of :func:`read_table` on a feed's raw table, for use in a view."""
    if Warehouse.exists_at(spark, data_dir):
        return catalog.current_rows_sql(
            Warehouse(spark, data_dir).raw(feed), feed.schema.names
        )
    path = Folder(spark, f"{data_dir}/{feed.raw_table}.parquet").absolute_path()
    return catalog.files_sql(path, feed.schema)


def read_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, using the named table's schema."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFileAge", "36500d")
    return reader.parquet(folder, recursiveFileLookup=True)
