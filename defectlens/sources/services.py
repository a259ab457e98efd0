"""Fetch data from the recall and complaint APIs on the executors.

Both functions map a DataFrame of requests to a DataFrame of responses, including failed attempts.
Every action on the result calls the API again, so materialize it before use.
"""

import itertools
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from defectlens.schemas import INPUT_SCHEMAS, VEHICLE_COLUMNS
from defectlens.sources import http
from defectlens.sources.http import HttpClient, HttpPolicy

# Pickle these modules by value so executors can run them without the package installed.
cloudpickle.register_pickle_by_value(http)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SIZE = 1000
MIN_ERROR_STATUS = 400

_STARTS_WITH_A_RECORD = re.compile(r"\s*\[\s*\{")


@dataclass(frozen=True)
class ServiceConfig:
    """Public API endpoints and an optional app token for the recall API."""

    recalls_url: str = "https://data.transportation.gov/resource/6axg-epim.json"
    complaints_url: str = "https://api.nhtsa.gov/complaints/complaintsByVehicle"
    app_token: str | None = field(default=None, repr=False)
    policy: HttpPolicy = HttpPolicy()


def offset_limit(max_pages: int | None) -> int | None:
    """Return the exclusive offset bound for ``max_pages``. A limit of 0 still allows one page."""
    return None if max_pages is None else max(max_pages, 1) * PAGE_SIZE


def fetch_recall_pages(
    scans_df: DataFrame,
    config: ServiceConfig,
    max_pages: int | None = None,
    num_stripes: int = 1,
) -> DataFrame:
    """Paginate through the recalls for each ``run_id`` and its optional ``filter`` expression.

    The page count isn't known in advance, so each scan is parallelized by striping: stripe i reads
    pages i, i + num_stripes, ... until a page has no records. The result has the ``recall_pages``
    schema.
    """
    end_offset = offset_limit(max_pages)
    auth_headers = {"X-App-Token": config.app_token} if config.app_token else {}

    def fetch_stripe(client: HttpClient, scan: dict) -> Iterator[dict]:
        headers = {**auth_headers, "X-Correlation-Id": str(scan["run_id"])}
        filter_params = {"$where": scan["filter"]} if scan["filter"] else {}
        for offset in itertools.count(
            scan["stripe"] * PAGE_SIZE, num_stripes * PAGE_SIZE
        ):
            if end_offset is not None and offset >= end_offset:
                return
            # Without a stable order, pages could overlap or skip records.
            params = {
                "$limit": PAGE_SIZE,
                "$offset": offset,
                "$order": ":id",
                **filter_params,
            }
            for attempt in client.get(config.recalls_url, params, headers):
                yield {
                    "run_id": scan["run_id"],
                    "page_offset": offset,
                    **attempt._asdict(),
                }
            failed = (
                attempt.http_status is None or attempt.http_status >= MIN_ERROR_STATUS
            )
            if failed or not _STARTS_WITH_A_RECORD.match(attempt.body or ""):
                return

    stripe = F.explode(F.sequence(F.lit(0), F.lit(num_stripes - 1))).alias("stripe")
    requests_df = scans_df.select("run_id", "filter", stripe)
    return _fetch(
        requests_df, fetch_stripe, config.policy, INPUT_SCHEMAS["recall_pages"]
    )


def fetch_complaints(vehicles_df: DataFrame, config: ServiceConfig) -> DataFrame:
    """Fetch complaints per distinct vehicle. The result has the ``complaint_responses`` schema."""

    def fetch_for_vehicle(client: HttpClient, vehicle: dict) -> Iterator[dict]:
        params = dict(
            zip(("make", "model", "modelYear"), map(vehicle.get, VEHICLE_COLUMNS))
        )
        for attempt in client.get(config.complaints_url, params, {}):
            yield {**vehicle, **attempt._asdict()}

    requests_df = vehicles_df.select(*VEHICLE_COLUMNS).distinct()
    return _fetch(
        requests_df,
        fetch_for_vehicle,
        config.policy,
        INPUT_SCHEMAS["complaint_responses"],
    )


def _fetch(
    requests_df: DataFrame,
    handle_request: Callable[[HttpClient, dict], Iterator[dict]],
    policy: HttpPolicy,
    schema: StructType,
) -> DataFrame:
    schema_without_id = StructType(
        [column for column in schema if column.name != "response_id"]
    )
    arrow_schema = to_arrow_schema(schema_without_id)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = HttpClient(policy)
        for batch in batches:
            for request in batch.to_pylist():
                for response in handle_request(client, request):
                    yield pa.RecordBatch.from_pylist([response], arrow_schema)

    # A request's attempts stay in order within one task, so a retry gets a higher response_id.
    return (
        requests_df.repartition(policy.workers)
        .mapInArrow(fetch_partition, schema_without_id)
        .select(F.monotonically_increasing_id().alias("response_id"), "*")
    )
