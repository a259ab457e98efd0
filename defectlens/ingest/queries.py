"""Ingest job entry points, each taking a Spark session and a directory of input tables.

The inputs are never modified: jobs write to a new scratch warehouse.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.functions import json_text
from defectlens.ingest import uploads
from defectlens.ingest.backfill import Backfill
from defectlens.ingest.compaction import compact, build_compaction_report
from defectlens.ingest.failures import explain_failures
from defectlens.ingest.history import load_recall_history
from defectlens.ingest.pages import PageScan, probe_fields
from defectlens.ingest.records import key_records, map_records
from defectlens.ingest.responses import (
    look_up_vehicles,
    filter_records,
    split_responses,
)
from defectlens.ingest.runs import REPORT_DETAILS, ingest
from defectlens.ingest.settings import get_requested_vehicles, resolve_settings
from defectlens.ingest.setup import describe_raw_table, initialize, create_scratch_copy
from defectlens.operators.joins import union_all
from defectlens.operators.latest import latest_per_key
from defectlens.schemas import COMPLAINTS, FEEDS, RECALLS, VEHICLE_COLUMNS, Feed
from defectlens.sinks.database import (
    URL_CONF_KEY,
    embedded_database_url,
    raw_database_table,
)
from defectlens.sinks.scratch import scratch_path
from defectlens.sources.tables import read_table
from defectlens.warehouse import Warehouse


def run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and load every requested run, and report its counts and failed step, if any."""
    result = ingest(
        create_scratch_copy(spark, data_dir, *FEEDS),
        *_read_recorded_inputs(spark, data_dir)
    )
    result.log_failures()
    return result.report.drop(*REPORT_DETAILS)


def explain_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cause of each failed run: the failing request, its status and the response."""
    result = explain_failures(
        Warehouse.scratch(spark), *_read_recorded_inputs(spark, data_dir)
    )
    result.log_failures()
    return result.report.drop("request")


def backfill_recall_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run's recalls, treating blank dates as unbounded, and report the upserted rows."""
    runs, pages, _ = _read_recorded_inputs(spark, data_dir)
    return load_recall_history(
        create_scratch_copy(spark, data_dir, RECALLS), runs, pages
    ).gains


def scan_recall_pages(
    spark: SparkSession, data_dir: str, max_pages: int | None = None
) -> DataFrame:
    """Return the records of all successful scans. Failed scans go to an audit table."""
    scan = PageScan(
        read_table(spark, data_dir, "recall_pages"), max_pages
    ).with_stored_outcomes()
    Warehouse.scratch(spark).audit("failed_scans").replace(scan.failures())
    return scan.records().select("run_id", "page_offset", *_record_columns())


def probe_recall_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the make and date field names from each run's first page."""
    return probe_fields(read_table(spark, data_dir, "recall_pages"))


def extract_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recalls matching each run's make prefix and date window to the landing area."""
    settings = resolve_settings(read_table(spark, data_dir, "ingest_runs"))
    extracted = PageScan(read_table(spark, data_dir, "recall_pages")).extract(settings)
    landed = Warehouse.scratch(spark).landing("extracted_recalls").replace(extracted)
    return landed.drop("requested_at")


def unwrap_complaint_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all recorded complaint responses into one row per record."""
    exploded = split_responses(read_table(spark, data_dir, "complaint_responses"))
    return filter_records(exploded).select("response_id", *_record_columns())


def extract_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each requested vehicle's complaints to the landing area and audit failed lookups."""
    warehouse = Warehouse.scratch(spark)
    vehicles = get_requested_vehicles(
        resolve_settings(read_table(spark, data_dir, "ingest_runs"))
    )
    lookup_results = warehouse.landing("extracted_complaints").replace(
        look_up_vehicles(vehicles, read_table(spark, data_dir, "complaint_responses"))
    )
    failed = lookup_results.where("failed").select(*VEHICLE_COLUMNS, "response_id")
    warehouse.audit("failed_lookups").replace(failed)
    return filter_records(lookup_results).select(
        *VEHICLE_COLUMNS, "response_id", *_record_columns()
    )


def route_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the uploaded files, with each file's target feed."""
    files = read_table(spark, data_dir, "upload_files")
    routed = uploads.route_files(Warehouse.scratch(spark), files)
    record_no, *payload_columns = _record_columns()
    return routed.where(record_no.isNotNull()).select(
        "file_id", record_no, F.col("outcome").alias("kind"), *payload_columns
    )


def load_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files into copies of the raw tables and return a per-file report."""
    warehouse = create_scratch_copy(spark, data_dir, *FEEDS)
    return uploads.load_files(warehouse, read_table(spark, data_dir, "upload_files"))


def key_recall_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed recall's key: its campaign number, or a content fingerprint if absent."""
    return _read_record_keys(spark, data_dir, RECALLS)


def key_complaint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed complaint's key: its number, or a content fingerprint if absent."""
    return _read_record_keys(spark, data_dir, COMPLAINTS)


def map_recall_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the landed recalls to the raw table's schema."""
    return _read_mapped_records(spark, data_dir, RECALLS)


def map_complaint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the landed complaints to the raw table's schema."""
    return _read_mapped_records(spark, data_dir, COMPLAINTS)


def init_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse, import the existing raw rows and return per-column statistics."""
    warehouse = Warehouse.scratch(spark)
    initialize(
        warehouse, {feed: read_table(spark, data_dir, feed.raw_table) for feed in FEEDS}
    )
    return union_all(describe_raw_table(warehouse.raw(feed)) for feed in FEEDS)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a complaint backfill halfway, resume it from stored state and return its ledger."""
    records = read_table(spark, data_dir, COMPLAINTS.landing_table)
    warehouse = create_scratch_copy(spark, data_dir, COMPLAINTS)
    Backfill(warehouse, COMPLAINTS).run(records, commits=2, stop_after=1)
    restarted = Backfill(Warehouse(spark, warehouse.root), COMPLAINTS)
    restarted.run(records, commits=1)
    return restarted.ledger()


def compact_raw_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest version of each raw complaint by month and report rows removed per month."""
    versions = read_table(spark, data_dir, COMPLAINTS.raw_table)
    table = Warehouse.scratch(spark).raw(COMPLAINTS)
    compact(table, versions)
    return build_compaction_report(versions, table)


def _read_recorded_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("ingest_runs", "recall_pages", "complaint_responses")
    return [read_table(spark, data_dir, name) for name in table_names]


def _record_columns() -> list[Column]:
    payload = F.col("payload")
    return [
        F.col("record_no"),
        json_text.field_count(payload).alias("field_count"),
        payload,
    ]


def _read_record_keys(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    records = read_table(spark, data_dir, feed.landing_table)
    return key_records(records, feed).select("record_id", feed.key)


def _read_mapped_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    records = read_table(spark, data_dir, feed.landing_table)
    return map_records(records, feed).select("record_id", *feed.schema.names)
