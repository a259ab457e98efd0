"""Registry of streaming jobs that read from a monitored input directory."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from defectlens.plans.staging import read_staged
from defectlens.schemas import COMPLAINTS, FEEDS, RECALLS, Feed
from defectlens.sinks.files import Folder
from defectlens.sources.tables import read_stream
from defectlens.streaming import loads, monitors
from defectlens.warehouse import Warehouse


class FileStreamJobs:
    """Streaming jobs that ingest Parquet files from ``<inbox>/<table name>`` into a warehouse."""

    def __init__(self, warehouse: Warehouse, inbox: str):
        self._warehouse, self._inbox = warehouse, inbox

    def recalls(self) -> DataStreamWriter:
        return self._load(RECALLS)

    def complaints(self) -> DataStreamWriter:
        return self._load(COMPLAINTS)

    def files(self) -> DataStreamWriter:
        return loads.load_file_stream(self._warehouse, self._stream("upload_files"))

    def mart(self) -> DataStreamWriter:
        return loads.maintain_mart(
            self._warehouse, self._per_feed(feed.raw_table for feed in FEEDS)
        )

    def feed_health(self) -> DataStreamWriter:
        landing_streams = self._per_feed(feed.landing_table for feed in FEEDS)
        return monitors.monitor_feed_health(self._warehouse, landing_streams)

    def redeliveries(self) -> DataStreamWriter:
        complaints_df = self._stream(COMPLAINTS.landing_table)
        return monitors.monitor_redeliveries(self._warehouse, complaints_df)

    def volume(self) -> DataStreamWriter:
        return monitors.monitor_volume(
            self._warehouse, self._stream(COMPLAINTS.raw_table)
        )

    def recall_alerts(self) -> DataStreamWriter:
        """Alert on complaints that match a snapshot of the recalls taken at job startup."""
        warehouse = self._warehouse
        makers_df = self._warehouse.input_table("maker_names")
        recalls_df = read_staged(warehouse.spark, warehouse.root, RECALLS)
        recall_periods = monitors.store_recall_periods(warehouse, recalls_df, makers_df)
        complaints_df = self._stream(COMPLAINTS.landing_table)
        return monitors.monitor_recalled_complaints(
            warehouse, complaints_df, recall_periods, makers_df
        )

    def _load(self, feed: Feed) -> DataStreamWriter:
        return loads.load_feed_stream(
            self._warehouse, feed, self._stream(feed.landing_table)
        )

    def _per_feed(self, table_names: Iterable[str]) -> dict[Feed, DataFrame]:
        return dict(zip(FEEDS, map(self._stream, table_names)))

    def _stream(self, table_name: str) -> DataFrame:
        folder = Folder(self._warehouse.spark, f"{self._inbox}/{table_name}")
        folder.create()
        return read_stream(self._warehouse.spark, folder.path, table_name)


STREAMING_JOBS: dict[str, Callable[[FileStreamJobs], DataStreamWriter]] = {
    "recalls": FileStreamJobs.recalls,
    "complaints": FileStreamJobs.complaints,
    "files": FileStreamJobs.files,
    "mart": FileStreamJobs.mart,
    "feed-health": FileStreamJobs.feed_health,
    "redeliveries": FileStreamJobs.redeliveries,
    "volume": FileStreamJobs.volume,
    "recall-alerts": FileStreamJobs.recall_alerts,
}
