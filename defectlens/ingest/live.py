"""Run ingestion against the live services."""

from dataclasses import astuple, dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.ingest.failures import IngestResult
from defectlens.ingest.pages import probe_fields
from defectlens.ingest.runs import ingest
from defectlens.ingest.settings import (
    get_requested_vehicles,
    resolve_settings,
    create_single_run,
)
from defectlens.operators.joins import union_all
from defectlens.schemas import VEHICLE_COLUMNS
from defectlens.sources.services import (
    ServiceConfig,
    fetch_complaints,
    fetch_recall_pages,
)
from defectlens.warehouse import Warehouse


@dataclass(frozen=True)
class FieldNames:
    """Optional overrides for the recall make and date field names detected by the probe."""

    make: str | None = None
    date: str | None = None

    def __post_init__(self):
        if not all(map(str.isidentifier, self.given())):
            raise ValueError(f"not field names: {self}")

    def given(self) -> list[str]:
        return [name for name in astuple(self) if name is not None]


class FetchResult(NamedTuple):
    """The stored responses of each step, plus the field names and ``filter`` used by each scan."""

    probes: DataFrame
    pages: DataFrame
    responses: DataFrame
    scans: DataFrame


def fetch_sources(
    warehouse: Warehouse,
    runs: DataFrame,
    services: ServiceConfig = ServiceConfig(),
    max_pages: int | None = None,
    stripes: int | None = None,
    open_ended: bool = False,
    fields: FieldNames = FieldNames(),
) -> FetchResult:
    """Download the data requested by ``runs`` (``ingest_runs`` schema) into the landing area.

    Each run first probes one unfiltered page to detect the service's field names, then scans with a
    filter on those fields, using one stripe per worker by default. No pages are fetched for a run
    whose probe fails.
    """
    settings = resolve_settings(runs, open_ended)
    unfiltered = settings.withColumn("filter", F.lit(None).cast("string"))
    probes = warehouse.landing("recall_probes").replace(
        fetch_recall_pages(unfiltered, services, max_pages=1)
    )
    scan_fields = probe_fields(probes).select(
        "run_id",
        F.coalesce(F.lit(fields.make), "make_field").alias("make_field"),
        F.coalesce(F.lit(fields.date), "date_field").alias("date_field"),
    )
    scans = warehouse.landing("recall_scans").replace(
        settings.join(scan_fields, "run_id").select(
            *scan_fields.columns, build_service_filter().alias("filter")
        )
    )
    pages = warehouse.landing("recall_pages").replace(
        fetch_recall_pages(
            scans, services, max_pages, stripes or services.policy.workers
        )
    )
    responses = warehouse.landing("complaint_responses").replace(
        fetch_complaints(get_requested_vehicles(settings), services)
    )
    return FetchResult(probes, pages, responses, scans)


def build_fetch_log(fetched: FetchResult) -> DataFrame:
    """Return one row per request attempt, with its ``step``, parameters, status and body size."""
    steps = {
        "probes": fetched.probes,
        "pages": fetched.pages,
        "responses": fetched.responses,
    }
    return union_all(
        df.withColumn("step", F.lit(step)) for step, df in steps.items()
    ).select(
        "step",
        "response_id",
        "run_id",
        "page_offset",
        *VEHICLE_COLUMNS,
        "http_status",
        F.octet_length("body").alias("body_bytes"),
    )


def build_service_filter() -> Column:
    """Build a run's make prefix and date window filter in the recall service's query language.

    Field names come from the probe's fixed lists, and settings are quoted as literals.
    """

    def quote(text: Column) -> Column:
        return F.concat(
            F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'")
        )

    make_filter = F.format_string(
        "starts_with(upper(%s), %s)", "make_field", quote(F.upper("make"))
    )
    start = quote(F.col("start_date"))
    end = quote(F.col("end_date"))
    date_filter = F.coalesce(
        F.concat("date_field", F.lit(" between "), start, F.lit(" and "), end),
        F.concat("date_field", F.lit(" >= "), start),
        F.concat("date_field", F.lit(" <= "), end),
    )
    return F.concat_ws(" AND ", make_filter, date_filter)


def ingest_live(
    warehouse: Warehouse,
    make: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    model: str | None = None,
    model_year: str | int | None = None,
    *,
    services: ServiceConfig = ServiceConfig(),
    max_pages: int | None = None,
    open_ended: bool = False,
    fields: FieldNames = FieldNames(),
) -> IngestResult:
    """Fetch and load one make's recalls and, given a model and year, that vehicle's complaints.

    A missing date uses its default, or is unbounded if ``open_ended`` is set. An open-ended run
    with neither date loads the make's full history, including undated recalls.
    """
    started_at = datetime.now(UTC)
    run = warehouse.landing("ingest_runs").replace(
        create_single_run(
            warehouse.spark, make, start_date, end_date, model, model_year
        )
    )
    fetched = fetch_sources(
        warehouse, run, services, max_pages, None, open_ended, fields
    )
    # Treat a failed probe as the first page so the report can show the cause of the failure.
    failed_probes = fetched.probes.join(fetched.scans, "run_id", "anti")
    return ingest(
        warehouse,
        run.join(fetched.scans.select("run_id", "filter"), "run_id", "left"),
        fetched.pages.unionByName(failed_probes),
        fetched.responses,
        max_pages=max_pages,
        open_ended=open_ended,
        probed=fetched.scans,
        other_fields=fields.given(),
        services=services,
        started_at=started_at,
    )
