"""Entry points for the streaming jobs, each taking a SparkSession and an input directory.

Each replays its inputs as streams into a new scratch warehouse and returns the stored output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.ingest.setup import create_scratch_copy
from defectlens.ingest.uploads import FILE_ORDER
from defectlens.operators.joins import union_all
from defectlens.plans.build import get_model_table
from defectlens.plans.kpis import MART
from defectlens.plans.staging import read_staged
from defectlens.schemas import COMPLAINTS, FEEDS, RECALLS, Feed
from defectlens.session import restoring
from defectlens.sources.tables import read_table
from defectlens.streaming import loads, monitors
from defectlens.streaming.replay import replay_tables
from defectlens.warehouse import Warehouse


def stream_load_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed recalls and return the resulting raw table."""
    return _stream_load(spark, data_dir, RECALLS)


def stream_load_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed complaints and return the resulting raw table."""
    return _stream_load(spark, data_dir, COMPLAINTS)


def stream_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploaded files into empty tables and return the latest record per key."""
    warehouse = Warehouse.scratch(spark)
    replay_tables(
        _tables(spark, data_dir, "upload_files"),
        partial(loads.load_file_stream, warehouse),
    )

    def read_latest_records(feed: Feed) -> DataFrame:
        raw_df = warehouse.raw(feed).read()
        return raw_df.select(
            F.lit(feed.name).alias("kind"),
            F.col(feed.key).alias("row_key"),
            *FILE_ORDER,
            "make",
            "component",
            F.col(feed.event_date).alias("event_date"),
            "ingested_at",
        )

    return union_all(map(read_latest_records, FEEDS))


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both raw tables and return the daily KPI mart."""
    warehouse = Warehouse.scratch(spark)
    replay_tables(
        _tables(spark, data_dir, *(feed.raw_table for feed in FEEDS)),
        lambda *streams: loads.maintain_mart(warehouse, dict(zip(FEEDS, streams))),
    )
    return get_model_table(warehouse, MART).read()


def stream_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw complaints and return daily counts with tenfold spikes flagged."""
    warehouse = Warehouse.scratch(spark)
    complaints_df = read_table(spark, data_dir, COMPLAINTS.raw_table).select(
        *monitors.VOLUME_COLUMNS
    )
    replay_tables(
        {COMPLAINTS.raw_table: complaints_df},
        partial(monitors.monitor_volume, warehouse),
    )
    return monitors.get_volume_table(warehouse).read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly record counts per feed: total, malformed, missing an ID and missing a date."""
    warehouse = Warehouse.scratch(spark)
    replay_tables(
        _tables(spark, data_dir, *(feed.landing_table for feed in FEEDS)),
        lambda *streams: monitors.monitor_feed_health(
            warehouse, dict(zip(FEEDS, streams))
        ),
    )
    return monitors.feed_health_table(warehouse).read()


def stream_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaints delivered more than once, whether as exact duplicates or updates."""
    warehouse = Warehouse.scratch(spark)
    with restoring(spark, monitors.ROCKSDB_STATE_CONF):
        replay_tables(
            _tables(spark, data_dir, COMPLAINTS.landing_table),
            partial(monitors.monitor_redeliveries, warehouse),
        )
    return monitors.redeliveries(warehouse)


def stream_recall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed complaints whose brand and component were recalled in the preceding year."""
    warehouse = Warehouse.scratch(spark)
    makers_df = read_table(spark, data_dir, "maker_names")
    recalls_df = read_staged(spark, data_dir, RECALLS)
    periods_df = monitors.store_recall_periods(warehouse, recalls_df, makers_df)
    replay_tables(
        _tables(spark, data_dir, COMPLAINTS.landing_table),
        lambda df: monitors.monitor_recalled_complaints(
            warehouse, df, periods_df, makers_df
        ),
    )
    return spark.read.parquet(monitors.get_alerts_path(warehouse))


def _stream_load(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = create_scratch_copy(spark, data_dir, feed)
    job = partial(loads.load_feed_stream, warehouse, feed)
    replay_tables(_tables(spark, data_dir, feed.landing_table), job)
    return warehouse.raw(feed).records()


def _tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
