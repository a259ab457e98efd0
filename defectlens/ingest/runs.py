"""Ingest recalls for a make and date window, then complaints for a given vehicle.

All requested runs are processed in one batch, with the same result as running them sequentially in
``run_id`` order. A failed run doesn't affect the others.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.ingest.failures import CAUSE_COLUMNS, IngestResult, with_failure_causes
from defectlens.ingest.pages import PAGE_LIMIT, PageScan, has_succeeded
from defectlens.ingest.records import map_records
from defectlens.ingest.responses import look_up_vehicles, filter_records
from defectlens.ingest.settings import resolve_settings
from defectlens.operators.joins import lookup_join
from defectlens.operators.latest import latest_per_key
from defectlens.schemas import COMPLAINTS, RECALLS, VEHICLE_COLUMNS, Feed
from defectlens.sinks.table import Table
from defectlens.sources.services import ServiceConfig
from defectlens.warehouse import Warehouse

# Columns stored in a report in addition to the run's settings, counts and failed step.
REPORT_DETAILS = ("recalls_cut_off", *CAUSE_COLUMNS, "started_at", "finished_at")


def get_run_reports_table(warehouse: Warehouse) -> Table:
    """Return the audit table holding the latest report for each run."""
    return warehouse.audit("ingest_runs", ["run_id"])


def ingest(
    warehouse: Warehouse,
    runs: DataFrame,
    pages: DataFrame,
    responses: DataFrame,
    *,
    max_pages: int | None = None,
    open_ended: bool = False,
    probed: DataFrame | None = None,
    other_fields: Sequence[str] = (),
    services: ServiceConfig = ServiceConfig(),
    started_at: datetime | None = None,
) -> IngestResult:
    """Load the data requested by ``runs`` from recall ``pages`` and complaint ``responses``.

    Recalls are committed first and aren't rolled back if the complaint step fails. See
    :func:`resolve_settings` for ``open_ended``, and :meth:`PageScan.extract` for ``probed`` and
    ``other_fields``.
    """
    started_at = started_at or datetime.now(UTC)
    settings = resolve_settings(runs, open_ended)
    scan = PageScan(pages, max_pages).with_stored_outcomes()
    recall_counts = _ingest_recalls(
        warehouse, scan.extract(settings, probed, other_fields)
    )
    outcomes = settings.join(scan.outcomes(), "run_id", "left")
    complaint_counts = _ingest_complaints(
        warehouse, outcomes.where(has_succeeded()), responses
    )

    run_stats = lookup_join(
        outcomes.join(recall_counts, "run_id", "left"),
        complaint_counts,
        VEHICLE_COLUMNS,
    )
    run_stats = run_stats.withColumn("answered", F.col("complaints").isNotNull())
    report = _build_report(
        with_failure_causes(run_stats, pages, responses, services)
    ).withColumns(
        {"started_at": F.lit(started_at), "finished_at": F.lit(datetime.now(UTC))}
    )
    table = get_run_reports_table(warehouse)
    return IngestResult(table.read_commit(table.upsert(report)).select(*report.columns))


def _ingest_recalls(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Load the extracted records and return the ``recalls`` count per run."""
    extracted = warehouse.landing("extracted_recalls").replace(records)
    _upsert(warehouse, RECALLS, extracted, ["run_id", "page_offset", "record_no"])
    return extracted.groupBy("run_id").agg(F.count("*").alias("recalls"))


def _ingest_complaints(
    warehouse: Warehouse, settings: DataFrame, responses: DataFrame
) -> DataFrame:
    """Load the complaints and return the count for each vehicle whose lookup succeeded."""
    # Keep the latest run per vehicle: earlier runs would load the same records and be overwritten.
    requests = settings.dropna(subset="model_year").select(
        *VEHICLE_COLUMNS, "run_id", "requested_at"
    )
    latest_runs = latest_per_key(requests, VEHICLE_COLUMNS, ["run_id"])
    lookup_results = warehouse.landing("extracted_complaints").replace(
        look_up_vehicles(latest_runs, responses)
    )
    _upsert(
        warehouse,
        COMPLAINTS,
        filter_records(lookup_results).drop(*VEHICLE_COLUMNS),
        ["run_id", "record_no"],
    )
    successful = lookup_results.where(~F.col("failed"))
    return successful.groupBy(*VEHICLE_COLUMNS).agg(
        F.count("payload").alias("complaints")
    )


def _upsert(
    warehouse: Warehouse, feed: Feed, records: DataFrame, order_by: list[str]
) -> None:
    mapped = map_records(records, feed, ingested_at="requested_at")
    warehouse.raw(feed).upsert(
        latest_per_key(mapped, [feed.key], order_by).select(*feed.schema.names)
    )


def _build_report(run_stats: DataFrame) -> DataFrame:
    recall_count = F.coalesce("recalls", F.lit(0))
    complaint_count = F.coalesce(F.when(has_succeeded(), F.col("complaints")), F.lit(0))
    return run_stats.select(
        "run_id",
        "make",
        "start_date",
        "end_date",
        recall_count.alias("recalls_extracted"),
        recall_count.alias("recalls_loaded"),
        complaint_count.alias("complaints_extracted"),
        complaint_count.alias("complaints_loaded"),
        "complaints_skipped",
        "failed_step",
        F.col("outcome").eqNullSafe(PAGE_LIMIT).alias("recalls_cut_off"),
        *CAUSE_COLUMNS,
    )
