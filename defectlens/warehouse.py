"""Warehouse directory layout and table accessors."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from defectlens.schemas import FEEDS, Feed
from defectlens.sinks.files import Folder
from defectlens.sinks.raw_table import RawTable
from defectlens.sinks.scratch import scratch_path
from defectlens.sinks.table import PartitionLayout, Table

logger = logging.getLogger(__name__)


class Warehouse:
    """A set of tables on shared storage, with all state stored under one root directory.

    ``landing`` holds fetched or uploaded data, ``raw`` the loaded records, ``mart`` the models,
    ``audit`` quarantined records and audit logs, and ``streams`` the streaming checkpoints.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root).absolute_path()
        self.catalog_prefix = catalog_prefix
        # Reuse table handles: they cache commits and schemas, which avoids repeated lookups.
        self._raw_tables: dict[Feed, RawTable] = {}
        self._tables: dict[tuple, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the checkpoint directory, with a unique catalog prefix."""
        root = scratch_path(spark, "warehouse")
        logger.info("this job's tables go to %s", root)
        return cls(spark, root, catalog_prefix=f"scratch_{root[-12:]}_")

    @staticmethod
    def exists_at(spark: SparkSession, root: str) -> bool:
        """Return whether ``root`` is a warehouse with at least one raw table."""
        return any(
            Folder(spark, f"{root}/raw/{feed.name}/_commits").exists() for feed in FEEDS
        )

    def raw(self, feed: Feed) -> RawTable:
        if feed not in self._raw_tables:
            self._raw_tables[feed] = RawTable(
                self.spark, f"{self.root}/raw/{feed.name}", feed
            )
        return self._raw_tables[feed]

    def landing(self, name: str) -> Table:
        return self._table("landing", name, ())

    def mart(
        self, name: str, key: Sequence[str] = (), layout: PartitionLayout | None = None
    ) -> Table:
        return self._table("mart", name, key, layout)

    def audit(self, name: str, key: Sequence[str] = ()) -> Table:
        return self._table("audit", name, key)

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def input_table(self, name: str) -> DataFrame:
        """Read the raw or landing table that backs the named report input in this warehouse."""
        feeds = {feed.raw_table: feed for feed in FEEDS}
        return (
            self.raw(feeds[name]).records()
            if name in feeds
            else self.landing(name).read()
        )

    def _table(
        self,
        layer: str,
        name: str,
        key: Sequence[str],
        layout: PartitionLayout | None = None,
    ) -> Table:
        cache_key = (layer, name, layout and layout.name, *key)
        path = f"{self.root}/{layer}/{name}"
        if cache_key not in self._tables:
            self._tables[cache_key] = Table(self.spark, path, key, layout=layout)
        return self._tables[cache_key]
