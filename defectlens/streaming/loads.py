"""Streaming jobs that keep the raw tables and the mart up to date.

Each function returns a writer with its checkpoint set; choose a trigger and start it. There are no
watermarks, because corrections must be applied however late they arrive. The tables are the only
state and micro-batch writes are idempotent, so a restart neither loses nor duplicates rows.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from defectlens.ingest import uploads
from defectlens.ingest.load import load_feed
from defectlens.operators.joins import union_all
from defectlens.plans.refresh import refresh_mart
from defectlens.schemas import FEEDS, Feed
from defectlens.session import map_concurrently
from defectlens.sinks.scratch import cached, temporary_scratch
from defectlens.warehouse import Warehouse


def foreach_batch_writer(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` per micro-batch; ``name`` identifies its checkpoint."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_scratch(warehouse.spark):
            handler(batch_df)

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .foreachBatch(process_batch)
    )


def load_feed_stream(
    warehouse: Warehouse, feed: Feed, records: DataFrame
) -> DataStreamWriter:
    """Upsert landed records, keeping the highest ``record_id`` per key in any arrival order."""

    def load_batch(batch_df: DataFrame) -> None:
        load_feed(warehouse, feed, batch_df, out_of_order=True)

    return foreach_batch_writer(warehouse, f"load_{feed.name}", records, load_batch)


def load_file_stream(warehouse: Warehouse, files: DataFrame) -> DataStreamWriter:
    """Route uploaded files into both raw tables, keeping the last record per key in file order."""

    def load_batch(batch_df: DataFrame) -> None:
        routed = uploads.route_files(warehouse, batch_df)

        def upsert_feed(feed: Feed) -> None:
            with cached(uploads.get_feed_records(routed, feed)) as feed_df:
                warehouse.raw(feed).upsert_newer(feed_df, uploads.FILE_ORDER)

        map_concurrently(upsert_feed, FEEDS)

    return foreach_batch_writer(warehouse, "load_files", files, load_batch)


def maintain_mart(
    warehouse: Warehouse, streams: Mapping[Feed, DataFrame]
) -> DataStreamWriter:
    """Upsert streamed raw rows, keeping the latest by ``ingested_at``, and refresh the mart."""

    def upsert_and_refresh(batch_df: DataFrame) -> None:
        def upsert_feed(feed: Feed) -> None:
            feed_df = batch_df.where(F.col("feed") == feed.name)
            warehouse.raw(feed).upsert_newer(feed_df, ["ingested_at"])

        with cached(batch_df):
            map_concurrently(upsert_feed, FEEDS)
        refresh_mart(warehouse)

    # Union both feeds into one query so the mart has a single writer.
    combined_df = union_all(
        df.withColumn("feed", F.lit(feed.name)) for feed, df in streams.items()
    )
    return foreach_batch_writer(
        warehouse, "daily_kpis", combined_df, upsert_and_refresh
    )
