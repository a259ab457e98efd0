"""Ingest files that each contain a JSON array of recalls or complaints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions import json_text
from defectlens.functions.text import strip
from defectlens.ingest.records import map_records
from defectlens.operators.joins import lookup_join, union_all
from defectlens.operators.latest import latest_per_key
from defectlens.schemas import COMPLAINTS, FEEDS, RECALLS, Feed
from defectlens.session import map_concurrently
from defectlens.sinks.raw_table import RawTable
from defectlens.sinks.scratch import cached, materialize
from defectlens.sinks.table import Table
from defectlens.sources.json_files import read_json_folder
from defectlens.warehouse import Warehouse

# A file is routed to the recalls feed if its first record has one of these fields.
RECALL_MARKER_FIELDS = ("nhtsa_id", "manufacturer")

BLANK, REJECTED = "blank", "rejected"
FILE_ORDER = ("file_id", "record_no")


def split_files(files: DataFrame, kind: Feed | None = None) -> DataFrame:
    """Explode files into one row per record, keeping a single row for files with nothing to load.

    ``outcome`` is "blank", "rejected", or the name of the feed the whole file is routed to. A
    non-blank file is rejected unless it is a single non-empty array containing only objects. The
    feed is inferred from the first record unless ``kind`` is given.
    """
    tokens = F.col("tokens")
    is_recall = F.arrays_overlap(
        F.json_object_keys(F.get(tokens, 0)), F.lit(list(RECALL_MARKER_FIELDS))
    )
    outcome = (
        F.when(F.col("text").isNull() | (F.col("text") == ""), BLANK)
        .when(~json_text.all_objects(tokens) | (F.size(tokens) == 0), REJECTED)
        .when(F.lit(kind == RECALLS) if kind else is_recall, RECALLS.name)
        .otherwise(COMPLAINTS.name)
    )
    records = F.posexplode_outer(F.when(F.col("outcome") != REJECTED, tokens))
    return (
        files.withColumn("text", strip(F.col("file_text")))
        .withColumn("tokens", json_text.tokenize_array(F.col("text")))
        .withColumn("outcome", outcome)
        .select(
            "file_id", "arrived_at", "outcome", records.alias("record_no", "payload")
        )
    )


def get_rejected_files_table(warehouse: Warehouse) -> Table:
    """Return the audit table of rejected files and their text. Folder loads have a path, no id."""
    return warehouse.audit("rejected_files", ["file_id", "file_name"])


def get_file_reports_table(warehouse: Warehouse) -> Table:
    """Return the audit table with the latest load report per file in a folder, keyed by path."""
    return warehouse.audit("file_reports", ["file_name"])


def route_files(
    warehouse: Warehouse,
    files: DataFrame,
    kind: Feed | None = None,
    lasting_ids: bool = True,
) -> DataFrame:
    """Split the files once, quarantine rejected files and return the materialized records."""
    records = materialize(split_files(files, kind), "files")
    rejected = files.join(
        records.where(F.col("outcome") == REJECTED), "file_id", "left_semi"
    )
    file_id = F.when(F.lit(lasting_ids), F.col("file_id"))
    get_rejected_files_table(warehouse).upsert(rejected.withColumn("file_id", file_id))
    return records


def get_feed_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the records routed to ``feed``, mapped to its raw schema."""
    return map_records(
        records.where(F.col("outcome") == feed.name), feed, ingested_at="arrived_at"
    )


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    kind: Feed | None = None,
    lasting_ids: bool = True,
) -> DataFrame:
    """Upsert a table like ``upload_files`` into both raw tables and return a per-file report.

    For each key, the last record of the last file overwrites any existing row.
    """
    records = route_files(warehouse, files, kind, lasting_ids)

    def load_feed(feed: Feed) -> DataFrame:
        table = warehouse.raw(feed)
        table.create()
        previous_version = table.version()
        with cached(get_feed_records(records, feed)) as mapped:
            table.upsert(latest_per_key(mapped, table.key, FILE_ORDER))
            file_keys = materialize(
                mapped.select(feed.key, "file_id").distinct(), "file-keys"
            )
        return _count_keys_per_file(file_keys, table, previous_version)

    key_counts = union_all(map_concurrently(load_feed, FEEDS))
    outcomes = records.groupBy("file_id", "outcome").agg(
        F.count("record_no").alias("records_loaded")
    )
    return outcomes.join(key_counts, "file_id", "left").fillna(0)


def load_folder(
    warehouse: Warehouse, folder: str, pattern: str = "*.json", kind: Feed | None = None
) -> DataFrame:
    """Run :func:`load_files` on the files under a folder, in path order.

    The report is also persisted. Its ``file_id`` is a position in this listing, not a stable id.
    """
    files = read_json_folder(warehouse.spark, folder, pattern)
    load_stats = load_files(warehouse, files, kind, lasting_ids=False)
    report = files.select("file_id", "file_name").join(load_stats, "file_id")
    reports_table = get_file_reports_table(warehouse)
    return reports_table.read_commit(reports_table.upsert(report)).select(
        *report.columns
    )


def _count_keys_per_file(
    file_keys: DataFrame, table: RawTable, previous_version: int
) -> DataFrame:
    """Count the keys each file inserted, updated, and supplied the current row for."""
    key = table.feed.key
    file_ranges = file_keys.groupBy(key).agg(
        F.min("file_id").alias("first_file"), F.max("file_id").alias("last_file")
    )
    existing_keys = table.read_keys(file_ranges, previous_version).select(
        key, F.lit(True).alias("was_stored")
    )
    file_ranges = file_ranges.join(existing_keys, key, "left")
    is_insert = F.col("was_stored").isNull() & (F.col("file_id") == F.col("first_file"))
    return (
        lookup_join(file_keys, file_ranges, [key])
        .groupBy("file_id")
        .agg(
            F.count_if(is_insert).alias("keys_inserted"),
            F.count_if(~is_insert).alias("keys_updated"),
            F.count_if(F.col("file_id") == F.col("last_file")).alias("rows_current"),
        )
    )
