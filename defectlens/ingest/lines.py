"""Load JSON Lines dumps of any size into the raw table of a given feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.ingest.records import map_records
from defectlens.operators.joins import lookup_join
from defectlens.operators.latest import latest_per_key
from defectlens.schemas import Feed
from defectlens.sinks.files import Folder
from defectlens.sinks.scratch import cached
from defectlens.sinks.table import Table
from defectlens.sources.json_files import read_lines
from defectlens.warehouse import Warehouse


def get_rejected_lines_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the audit table of rejected lines and their raw text."""
    return warehouse.audit(f"rejected_{feed.name}_lines", ["dump", "line_no"])


def get_line_outcomes_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the audit table of per-line outcomes from each dump's latest load."""
    return warehouse.audit(f"{feed.name}_lines", ["dump", "line_no"])


def load_lines(warehouse: Warehouse, folder: str, feed: Feed) -> DataFrame:
    """Upsert a dump in one commit, keeping the last line per key, and return a per-line report.

    The outcome is "blank", "rejected" (not a JSON object), "superseded" (by a later line),
    "inserted" or "updated". Inserted and updated lines also report their make, component and date.
    """
    table = warehouse.raw(feed)
    dump_path = F.lit(Folder(warehouse.spark, folder).absolute_path())
    lines = read_lines(warehouse.spark, folder).select(
        dump_path.alias("dump"),
        "line_no",
        F.col("line").alias("payload"),
        F.col("line").rlike(r"\A[ \t]*+\z").alias("is_blank"),
        F.lit(datetime.now(UTC)).alias("loaded_at"),
    )
    table.create()
    prev_version = table.version()
    is_record = F.col(feed.key).isNotNull()
    with cached(map_records(lines, feed, "loaded_at", keep_unreadable=True)) as mapped:
        rejected = mapped.where(~is_record & ~F.col("is_blank"))
        get_rejected_lines_table(warehouse, feed).upsert(
            rejected.select("dump", "line_no", F.col("raw_payload").alias("line"))
        )
        table.upsert(latest_per_key(mapped.where(is_record), table.key, ["line_no"]))

        latest = (
            mapped.where(is_record)
            .groupBy(feed.key)
            .agg(F.max("line_no").alias("winner"))
        )
        existing_keys = table.read_keys(latest, prev_version).select(
            feed.key, F.lit(True).alias("was_stored")
        )
        enriched = lookup_join(
            mapped, latest.join(existing_keys, feed.key, "left"), table.key
        )
        report = _build_report(enriched, feed)
        outcomes = get_line_outcomes_table(warehouse, feed)
        return (
            outcomes.read_commit(outcomes.upsert(report))
            .select(*report.columns)
            .drop("dump")
        )


def _build_report(lines: DataFrame, feed: Feed) -> DataFrame:
    is_latest = F.col("line_no") == F.col("winner")
    outcome = (
        F.when(F.col("is_blank"), "blank")
        .when(F.col(feed.key).isNull(), "rejected")
        .when(~is_latest, "superseded")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    detail_columns = {
        "make": "make",
        "component": "component",
        "event_date": feed.event_date,
    }
    return lines.select(
        "dump",
        F.lit(feed.name).alias("kind"),
        "line_no",
        outcome.alias("outcome"),
        F.col(feed.key).alias("row_key"),
        *(
            F.when(is_latest, F.col(source)).alias(name)
            for name, source in detail_columns.items()
        ),
    )
