"""Parquet directories bucketed by key to avoid a shuffle when joining on that key.

Spark reads bucketing metadata only from its catalog, so each directory is registered as an
external table. Any session can register the table again from the directory alone.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

NAMESPACE = "defectlens_files"

_BUCKET_BYTES = 256 * 1024**2


def shuffle_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count that avoids reshuffling data already shuffled by key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_bucket_count(df: DataFrame) -> int:
    """Derive a bucket count from Spark's size estimate, capped at the shuffle partition count."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return min(size_bytes // _BUCKET_BYTES + 1, shuffle_bucket_count(df.sparkSession))


def write_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    key_columns: Sequence[str],
    buckets: int,
) -> None:
    writer.bucketBy(buckets, *key_columns).saveAsTable(
        _table_name_for_folder(spark, folder), "parquet", path=folder
    )


def register_bucketed_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key_columns: Sequence[str],
    buckets: int,
    partition_column: str | None,
) -> str:
    """Register ``folder`` as an external table if needed and return the qualified table name."""
    table_name = _table_name_for_folder(spark, folder)
    partition_clause = (
        f"PARTITIONED BY ({partition_column} STRING)" if partition_column else ""
    )
    escaped_location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet {partition_clause} "
        f"CLUSTERED BY ({', '.join(key_columns)}) INTO {buckets} BUCKETS LOCATION '{escaped_location}'"
    )
    if partition_column:
        spark.catalog.recoverPartitions(table_name)
    return table_name


def _table_name_for_folder(spark: SparkSession, folder: str) -> str:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {NAMESPACE}")
    return f"{NAMESPACE}.files_{hashlib.sha256(folder.encode()).hexdigest()[:32]}"
