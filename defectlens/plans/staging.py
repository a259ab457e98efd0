"""Staging layer: deduplicate records to their latest version and clean the text columns.

The cleaning is written as SQL expressions because it also defines the catalog's staging views.
"""

from pyspark.sql import DataFrame, SparkSession

from defectlens.operators.latest import latest_per_key
from defectlens.schemas import FEEDS, Feed
from defectlens.sinks.catalog import latest_rows_sql
from defectlens.sources.tables import read_table

_TRIMMED_COLUMNS = ("odi_number", "make", "model", "state")
_UTC_TIMESTAMP_SQL = (
    "timestampadd(MICROSECOND, unix_micros({}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
)


def clean(raw_df: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Project raw rows to the staging schema, followed by any ``extra_columns``.

    Descriptive text is trimmed, and empty strings become null. ``component_norm`` is the
    lowercased component with whitespace collapsed; a list of components isn't split.
    """
    return raw_df.selectExpr(*_staged_columns(feed), *extra_columns)


def stage(raw_df: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Return the most recently ingested row per key, cleaned, even if it has no event date."""
    return clean(
        latest_per_key(raw_df, [feed.key], ["ingested_at"]), feed, *extra_columns
    )


def read_staged(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's raw table from ``data_dir`` and apply :func:`stage`."""
    return stage(read_table(spark, data_dir, feed.raw_table), feed)


def read_all_staged(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Return the result of :func:`read_staged` for each feed."""
    return {feed: read_staged(spark, data_dir, feed) for feed in FEEDS}


def staging_sql(raw_view: str, feed: Feed, has_versions: bool) -> str:
    """Return SQL for :func:`stage` over a catalog view, or :func:`clean` if its keys are unique."""
    latest_sql = f"({latest_rows_sql(raw_view, [feed.key], ['ingested_at'])})"
    return f"SELECT {', '.join(_staged_columns(feed))} FROM {latest_sql if has_versions else raw_view}"


def _staged_columns(feed: Feed) -> list[str]:
    def trim_to_null(name: str) -> str:
        return f"nullif(trim({name}), '')"

    component_expr = trim_to_null("component")
    exprs_by_column = {
        **{name: [f"{trim_to_null(name)} AS {name}"] for name in _TRIMMED_COLUMNS},
        "component": [
            f"{component_expr} AS component_raw",
            rf"lower(regexp_replace({component_expr}, r'\s+', ' ')) AS component_norm",
        ],
        "source_updated_at": [],
        "ingested_at": [f"{_UTC_TIMESTAMP_SQL.format('ingested_at')} AS ingested_at"],
    }
    return [
        expr for name in feed.schema.names for expr in exprs_by_column.get(name, [name])
    ]
