"""The star schema: one fact table per feed, and the vehicle, component and date dimensions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.functions.keys import component_id, vehicle_id
from defectlens.operators.joins import union_all
from defectlens.plans.staging import read_all_staged
from defectlens.schemas import COMPLAINTS, RECALLS, VEHICLE_COLUMNS, Feed
from defectlens.sinks.scratch import materialize

COUNT_COLUMNS = ("recall_count", "complaint_count")
DAY_KEY = (*VEHICLE_COLUMNS, "component_norm", "date_id")

_FACT_DETAIL_COLUMNS = {RECALLS: (), COMPLAINTS: ("odi_number", "state")}
_FACT_LINEAGE_COLUMNS = (
    "source",
    "source_id",
    "component_raw",
    "component_norm",
    "ingested_at",
)


def fact(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Build a fact table of dated records, deriving dimension keys from each row to avoid joins."""
    return staged_df.where(F.col(feed.event_date).isNotNull()).select(
        feed.key,
        vehicle_id(),
        component_id(),
        F.col(feed.event_date).alias("date_id"),
        *_FACT_DETAIL_COLUMNS[feed],
        *_FACT_LINEAGE_COLUMNS,
    )


def build_events(staged_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one event per staged record, including undated ones, with its feed's count set to 1."""
    return union_all(
        df.select(
            *VEHICLE_COLUMNS,
            "component_norm",
            F.col(feed.event_date).alias("date_id"),
            F.lit(int(feed == RECALLS)).alias("recall_count"),
            F.lit(int(feed == COMPLAINTS)).alias("complaint_count"),
        )
        for feed, df in staged_dfs.items()
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw tables in ``data_dir`` and apply :func:`build_events`."""
    return build_events(read_all_staged(spark, data_dir))


def count_events(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``recall_count`` and ``complaint_count`` by ``keys``."""
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))


def daily_events(rows: DataFrame) -> DataFrame:
    """Aggregate events by vehicle, component and day, the grain the dimensions and mart need."""
    return count_events(rows, *DAY_KEY)


def materialize_daily_events(staged_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Materialize :func:`daily_events` for the staged rows so multiple consumers can reuse it."""
    return materialize(daily_events(build_events(staged_dfs)), "daily-events")


def dim_vehicle(rows: DataFrame) -> DataFrame:
    """Return the distinct vehicles with a non-null make, including those from undated events."""
    vehicles_df = (
        rows.where(F.col("make").isNotNull()).select(*VEHICLE_COLUMNS).distinct()
    )
    return vehicles_df.select(vehicle_id(), *VEHICLE_COLUMNS)


def dim_component(rows: DataFrame) -> DataFrame:
    """Return the distinct normalized components, including those from undated events."""
    components_df = rows.select("component_norm").dropna().distinct()
    return components_df.select(
        component_id(), F.col("component_norm").alias("component_name")
    )


def dim_date(rows: DataFrame) -> DataFrame:
    """Return one row per date from the earliest event to the latest."""
    date_range_df = rows.agg(
        F.sequence(F.min("date_id"), F.max("date_id")).alias("days")
    )
    return date_range_df.select(F.explode("days").alias("date_id"))


DIMENSIONS = {
    "dim_vehicle": dim_vehicle,
    "dim_component": dim_component,
    "dim_date": dim_date,
}
DIMENSION_KEYS = {
    "dim_vehicle": "vehicle_id",
    "dim_component": "component_id",
    "dim_date": "date_id",
}
