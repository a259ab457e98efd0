"""Expose stored tables to SQL users through the Spark catalog."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from defectlens.sinks.table import PRESENT, VERSION, BucketedTable, Table


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(name)} LOCATION '{escaped_location}'"
    )


def create_view(spark: SparkSession, namespace: str, name: str, query: str) -> str:
    """Create or replace a view in a single statement and return its qualified name."""
    qualified_name = f"{_quote_identifier(namespace)}.{_quote_identifier(name)}"
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {query}")
    return qualified_name


def files_sql(path: str, schema: StructType) -> str:
    """Build a query that reads the Parquet files at ``path`` and casts them to ``schema``."""
    select_list = ", ".join(
        f"CAST({_quote_identifier(field.name)} AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
        for field in schema
    )
    return f"SELECT {select_list} FROM parquet.{_quote_identifier(path)}"


def current_rows_sql(
    table: Table, column_names: Sequence[str], version: int | None = None
) -> str:
    """Build the SQL equivalent of ``table.read(version)``; the columns must include the key."""
    select_list = ", ".join(map(_quote_identifier, column_names))
    base_source, *upsert_sources = map(table.sql_source, table.live_commits(version))
    if not upsert_sources:
        return f"SELECT {select_list} FROM {base_source}"
    changes_sql = " UNION ALL ".join(
        f"SELECT {select_list}, {VERSION}, {PRESENT} FROM {source}"
        for source in upsert_sources
    )
    # Bucketed joins require plain equality; null-safe equality can't use the bucketing.
    equality_op = "=" if isinstance(table, BucketedTable) else "<=>"
    join_condition = " AND ".join(
        f"base.{key} {equality_op} changes.{key}"
        for key in map(_quote_identifier, table.key)
    )
    latest_sql = latest_rows_sql("changes", table.key, [VERSION, PRESENT])
    # Use a CTE because Spark runs a schema inference job for every reference to a directory.
    return (
        f"WITH changes AS ({changes_sql}) "
        f"SELECT {select_list} FROM {base_source} AS base ANTI JOIN changes ON {join_condition} "
        f"UNION ALL SELECT {select_list} FROM ({latest_sql}) WHERE {PRESENT}"
    )


def latest_rows_sql(
    source: str, key_columns: Sequence[str], order_columns: Sequence[str]
) -> str:
    """Build the SQL equivalent of ``latest_per_key`` for use in a view definition."""
    order_by = ", ".join(f"{_quote_identifier(name)} DESC" for name in order_columns)
    window = f"PARTITION BY {', '.join(map(_quote_identifier, key_columns))} ORDER BY {order_by}"
    ranked_sql = f"SELECT *, row_number() OVER ({window}) AS _rank FROM {source}"
    return f"SELECT * EXCEPT (_rank) FROM ({ranked_sql}) WHERE _rank = 1"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
