"""Entry points that build warehouse models from a SparkSession and a directory of input tables.

Models that are materialized as tables are written to a new scratch warehouse and read back.
"""

from pyspark.sql import DataFrame, SparkSession
from defectlens.ingest.setup import create_scratch_copy
from defectlens.plans import kpis, star
from defectlens.plans.build import describe_models, rebuild_from_dir, write_models
from defectlens.plans.nightly import run_nightly
from defectlens.plans.refresh import refresh_mart
from defectlens.plans.staging import read_staged
from defectlens.schemas import COMPLAINTS, FEEDS, RECALLS, Feed
from defectlens.session import map_concurrently
from defectlens.sources.tables import read_landed
from defectlens.warehouse import Warehouse


def stg_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned latest version of each recall as the temp view ``stg_recalls``."""
    return _staging_view(spark, data_dir, RECALLS)


def stg_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned latest version of each complaint as the temp view ``stg_complaints``."""
    return _staging_view(spark, data_dir, COMPLAINTS)


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of vehicles referenced by any recall or complaint."""
    return _stored_model(spark, data_dir, "dim_vehicle")


def dim_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of components referenced by any recall or complaint."""
    return _stored_model(spark, data_dir, "dim_component")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension that spans both fact tables."""
    return _stored_model(spark, data_dir, "dim_date")


def fact_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of dated recalls, with vehicle, component and date keys."""
    return _stored_model(spark, data_dir, RECALLS.fact_model, feeds=(RECALLS,))


def fact_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of dated complaints, with vehicle, component and date keys."""
    return _stored_model(spark, data_dir, COMPLAINTS.fact_model, feeds=(COMPLAINTS,))


def daily_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of daily counts, rolling complaint sums and growth by vehicle and component."""
    return _stored_model(spark, data_dir, kpis.MART)


def calendar_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's measures over windows of 7 and 30 calendar days."""
    return kpis.calendar_quality_kpis(star.read_events(spark, data_dir))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all eight models, and return a summary of them."""
    return describe_models(rebuild_from_dir(Warehouse.scratch(spark), data_dir))


def feeds_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on both feeds and return the updated mart."""
    warehouse = create_scratch_copy(spark, data_dir, *FEEDS)
    return run_nightly(warehouse, read_landed(spark, data_dir)).models[kpis.MART]


def _staging_view(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    read_staged(spark, data_dir, feed).createOrReplaceTempView(feed.staging_model)
    return spark.table(feed.staging_model)


def _stored_model(
    spark: SparkSession, data_dir: str, name: str, feeds: tuple[Feed, ...] = FEEDS
) -> DataFrame:
    staged_dfs = {feed: read_staged(spark, data_dir, feed) for feed in feeds}
    return write_models(Warehouse.scratch(spark), staged_dfs, [name])[name]
