"""Load a make's full recall history, treating blank date settings as unbounded."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.ingest.pages import MISSING_PAGE, PageScan, has_succeeded
from defectlens.ingest.records import map_records
from defectlens.ingest.settings import resolve_settings
from defectlens.operators.latest import latest_per_key
from defectlens.schemas import RECALLS
from defectlens.sinks.scratch import cached, materialize
from defectlens.warehouse import Warehouse


class HistoryResult(NamedTuple):
    """One row per loaded recall in ``gains``, and one per failed run in ``failed_scans``."""

    gains: DataFrame
    failed_scans: DataFrame


def load_recall_history(
    warehouse: Warehouse, runs: DataFrame, pages: DataFrame
) -> HistoryResult:
    """Upsert the recalls requested by ``runs`` from recorded ``pages`` in a single commit.

    A run with neither date bound also loads undated recalls. Each row of ``gains`` describes the
    stored recall, its source run, the record count for its key before deduplication
    (``deliveries``) and whether the key was newly inserted (``is_new``).
    """
    table = warehouse.raw(RECALLS)
    scan = PageScan(pages).with_stored_outcomes()
    outcomes = runs.select("run_id").join(scan.outcomes(), "run_id", "left")
    failed = outcomes.where(~has_succeeded()).fillna(
        {"outcome": MISSING_PAGE, "stop_offset": 0}
    )
    extracted = scan.extract(resolve_settings(runs, open_ended=True))

    table.create()
    prev_version = table.version()
    with cached(map_records(extracted, RECALLS, ingested_at="requested_at")) as mapped:
        latest = latest_per_key(
            mapped, table.key, ["run_id", "page_offset", "record_no"]
        )
        upserted = table.read_commit(table.upsert(latest.select(*RECALLS.schema.names)))
        counts = mapped.groupBy(RECALLS.key).agg(
            F.max("run_id").alias("run_id"), F.count("*").alias("deliveries")
        )
        counts = materialize(counts, "deliveries")
    existing_keys = table.read_keys(counts, prev_version).select(
        RECALLS.key, F.lit(True).alias("was_stored")
    )
    loaded = upserted.join(counts, RECALLS.key)
    report = loaded.join(existing_keys, RECALLS.key, "left").select(
        RECALLS.key,
        "run_id",
        "make",
        "component",
        "report_date",
        "ingested_at",
        "deliveries",
        F.col("was_stored").isNull().alias("is_new"),
    )
    return HistoryResult(report, warehouse.audit("failed_scans").replace(failed))
