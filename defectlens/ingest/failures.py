"""Diagnose failed ingest runs by identifying each failing request and its response."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.ingest.pages import PageScan, has_succeeded
from defectlens.ingest.responses import is_successful_response
from defectlens.ingest.settings import resolve_settings
from defectlens.operators.joins import lookup_join
from defectlens.operators.latest import latest_per_key
from defectlens.schemas import COMPLAINTS, RECALLS, VEHICLE_COLUMNS
from defectlens.sources.services import MIN_ERROR_STATUS, PAGE_SIZE, ServiceConfig
from defectlens.warehouse import Warehouse

logger = logging.getLogger(__name__)

CAUSE_COLUMNS = (
    "cause",
    "request",
    "page_offset",
    "response_id",
    "http_status",
    "body_start",
)

_MAX_BODY_CHARS = 500
_MAX_RUNS_IN_MESSAGE = 5


class IngestError(RuntimeError):
    """Raised when one or more runs fail. Data loaded by the other runs remains committed."""


@dataclass(frozen=True)
class IngestResult:
    """A persisted run report in which each failed run has a ``failed_step`` and a cause."""

    report: DataFrame

    @property
    def failures(self) -> DataFrame:
        return self.report.where(F.col("failed_step").isNotNull())

    def raise_for_failures(self) -> None:
        if summary := self._summary():
            raise IngestError(summary)

    def log_failures(self) -> None:
        if summary := self._summary():
            logger.warning(summary)

    def _summary(self) -> str:
        """Format the first few failures as a message; the report contains the full list."""
        details = "".join(
            f"\n  run {run.run_id}: {run.cause} at {run.request}, "
            f"status {run.http_status}, body {run.body_start!r}"
            for run in self.failures.orderBy("run_id").take(_MAX_RUNS_IN_MESSAGE)
        )
        return details and f"{self.failures.count()} ingest runs failed:{details}"


def explain_failures(
    warehouse: Warehouse, runs: DataFrame, pages: DataFrame, responses: DataFrame
) -> IngestResult:
    """Write one audit row per failed run, based on the recorded responses. No data is loaded."""
    latest_responses = latest_per_key(responses, VEHICLE_COLUMNS, ["response_id"])
    progress = lookup_join(
        resolve_settings(runs).join(PageScan(pages).outcomes(), "run_id", "left"),
        latest_responses.select(
            *VEHICLE_COLUMNS, is_successful_response().alias("answered")
        ),
        VEHICLE_COLUMNS,
    )
    lookup_failed = F.col("failed_step") == COMPLAINTS.name
    runs_with_causes = with_failure_causes(progress, pages, responses)
    failures = runs_with_causes.dropna(subset="failed_step").select(
        "run_id",
        "failed_step",
        "cause",
        "make",
        F.when(lookup_failed, F.col("model")).alias("model"),
        F.when(lookup_failed, F.col("typed_year")).alias("model_year"),
        *CAUSE_COLUMNS[1:],
    )
    return IngestResult(warehouse.audit("failed_runs").replace(failures))


def with_failure_causes(
    progress: DataFrame,
    pages: DataFrame,
    responses: DataFrame,
    services: ServiceConfig = ServiceConfig(),
) -> DataFrame:
    """Add ``failed_step`` and the :data:`CAUSE_COLUMNS`, which are all null for successful runs.

    ``progress`` contains each run's settings, its page scan outcome and an ``answered`` flag
    indicating whether its complaint lookup succeeded.
    """

    def get_latest_responses(
        df: DataFrame, request_keys: list[str], alias: str
    ) -> DataFrame:
        body_start = F.left("body", F.lit(_MAX_BODY_CHARS)).alias("body_start")
        return df.groupBy(request_keys).agg(
            F.max(F.struct("response_id", "http_status", body_start)).alias(alias)
        )

    scan_failed = ~has_succeeded()
    lookup_failed = (
        ~scan_failed
        & ~F.col("complaints_skipped")
        & ~F.col("answered").eqNullSafe(True)
    )
    page_keys = ["run_id", "page_offset"]
    runs_with_offset = progress.withColumn(
        "page_offset", F.when(scan_failed, F.ifnull("stop_offset", F.lit(0)))
    )
    joined = lookup_join(
        runs_with_offset.join(
            get_latest_responses(pages, page_keys, "page"), page_keys, "left"
        ),
        get_latest_responses(responses, list(VEHICLE_COLUMNS), "lookup"),
        VEHICLE_COLUMNS,
    )
    response = F.when(scan_failed, F.col("page")).when(lookup_failed, F.col("lookup"))
    cause = (
        F.when(lookup_failed & F.col("model_year").isNull(), "unusable_year")
        .when(response.isNull(), "no_response")
        .when(response["http_status"].isNull(), "timeout")
        .when(response["http_status"] >= MIN_ERROR_STATUS, "http_error")
        .otherwise("bad_body")
    )
    filter_params = {"$where": F.col("filter")} if "filter" in progress.columns else {}
    page_params = {
        "$limit": F.lit(PAGE_SIZE),
        "$offset": F.col("page_offset"),
        **filter_params,
    }
    vehicle_params = {
        "make": F.col("make"),
        "model": F.col("model"),
        "modelYear": F.col("typed_year"),
    }
    return joined.withColumns(
        {
            "failed_step": F.when(scan_failed, RECALLS.name).when(
                lookup_failed, COMPLAINTS.name
            ),
            "cause": F.when(scan_failed | lookup_failed, cause),
            "request": F.when(
                scan_failed, _build_request_url(services.recalls_url, page_params)
            ).when(
                lookup_failed,
                _build_request_url(services.complaints_url, vehicle_params),
            ),
            **{
                name: response[name]
                for name in ("response_id", "http_status", "body_start")
            },
        }
    ).drop("page", "lookup")


def _build_request_url(url: str, params: dict[str, Column]) -> Column:
    pairs = (
        F.concat(F.lit(f"{name}="), F.url_encode(value))
        for name, value in params.items()
    )
    return F.concat(F.lit(f"{url}?"), F.concat_ws("&", *pairs))
