"""Compact raw tables to one row per key, partitioned and sorted for fast reads by date and make."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.operators.joins import union_all
from defectlens.operators.latest import latest_per_key
from defectlens.schemas import Feed
from defectlens.sinks.raw_table import RawTable
from defectlens.sinks.table import COMPACT, REPLACE, PartitionLayout

UNDATED = "undated"


def month_column(feed: Feed) -> str:
    """Return the partition column name: ``received_month`` or ``report_month``."""
    return feed.event_date.replace("_date", "_month")


def compact(table: RawTable, versions: DataFrame | None = None) -> None:
    """Rewrite the table partitioned by month and sorted by date and make within each partition.

    If ``versions`` is given, overwrite the table with its latest record per key. Otherwise merge
    the table's existing upserts.
    """
    feed = table.feed
    if versions is None:
        df, commit_kind = table.read(), COMPACT
    else:
        df = latest_per_key(versions, table.key, ["ingested_at"])
        commit_kind = REPLACE
    layout = PartitionLayout(
        month_column(feed), _month_partition(feed), [feed.event_date, "make"]
    )
    table.commit(table.prepare(df, commit_kind, layout=layout))


def build_compaction_report(input_df: DataFrame, table: RawTable) -> DataFrame:
    """Report row counts before and after compaction, and distinct makes stored, per month."""
    combined = union_all(
        [
            input_df.select(_month_partition(table.feed), F.lit(False).alias("stored")),
            table.records().select(
                _month_partition(table.feed), F.lit(True).alias("stored"), "make"
            ),
        ]
    )
    rows_before = F.count_if(~F.col("stored"))
    rows_after = F.count_if("stored")
    return combined.groupBy(month_column(table.feed)).agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("rows_dropped"),
        F.count_distinct("make").alias("makes"),
    )


def _month_partition(feed: Feed) -> Column:
    year_month = F.substring_index(F.col(feed.event_date).cast("string"), "-", 2)
    return F.coalesce(year_month, F.lit(UNDATED)).alias(month_column(feed))
