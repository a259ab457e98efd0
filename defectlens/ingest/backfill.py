"""Backfill a large feed in multiple commits, so that a restart loads only the remaining batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.ingest.load import load_mapped
from defectlens.ingest.records import map_records
from defectlens.operators.joins import lookup_join
from defectlens.schemas import Feed
from defectlens.sinks.scratch import cached
from defectlens.warehouse import Warehouse

_MAX_BATCH_ID = 2**63 - 1


class Backfill:
    """A resumable load of one feed that checkpoints progress in a ledger of committed batches.

    Records are committed before their batches are written to the ledger. If a run stops between
    the two writes, a restart reloads those batches, which is safe because the load is idempotent.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self._warehouse, self._feed = warehouse, feed
        self._ledger = warehouse.audit(f"backfill_{feed.name}", ["batch_id"])

    def run(
        self, records: DataFrame, commits: int, stop_after: int | None = None
    ) -> None:
        """Load the batches not yet in the ledger, split into ``commits`` roughly equal commits.

        ``stop_after`` limits the number of commits, for example to fit a maintenance window.
        """
        if self._ledger.version():
            committed_batches = self._ledger.read().select("batch_id")
            records = lookup_join(records, committed_batches, ["batch_id"], "left_anti")
        for upper_bound in _compute_range_bounds(records, commits)[:stop_after]:
            self._commit(records.where(F.col("batch_id") <= upper_bound))
            records = records.where(F.col("batch_id") > upper_bound)

    def ledger(self) -> DataFrame:
        """Return one row per committed batch; ``rows_current`` counts its rows in the raw table."""
        current_rows = (
            self._warehouse.raw(self._feed).read().where(F.col("batch_id").isNotNull())
        )
        current_counts = current_rows.groupBy("batch_id").agg(
            F.count("*").alias("rows_current")
        )
        return (
            self._ledger.read()
            .join(current_counts, "batch_id", "left")
            .fillna(0, "rows_current")
        )

    def _commit(self, records: DataFrame) -> None:
        key = F.col(self._feed.key)
        with cached(map_records(records, self._feed, keep_unreadable=True)) as mapped:
            load_mapped(self._warehouse, self._feed, mapped, out_of_order=True)
            self._ledger.upsert(
                mapped.groupBy("batch_id").agg(
                    F.count("*").alias("records"),
                    F.count_if(key.isNull()).alias("rejected"),
                    F.count(key).alias("loaded"),
                    F.count_distinct(key).alias("distinct_keys"),
                )
            )


def _compute_range_bounds(records: DataFrame, num_ranges: int) -> list[int]:
    """Return ascending upper bounds of roughly equal batch ID ranges; the last is open-ended."""
    if num_ranges == 1:
        return [_MAX_BATCH_ID]
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = records.agg(F.percentile_approx("batch_id", quantiles)).first()[0]
    return sorted({*(bounds or ()), _MAX_BATCH_ID})
