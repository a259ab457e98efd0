"""Test live ingestion with fake HTTP transports; no test accesses the network."""

import io
import json
import math
import urllib.error
from unittest.mock import Mock
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql import functions as F

from defectlens.ingest.failures import IngestError
from defectlens.ingest.live import (
    FieldNames,
    build_fetch_log,
    fetch_sources,
    ingest_live,
    build_service_filter,
)
from defectlens.ingest.runs import get_run_reports_table
from defectlens.ingest.settings import create_single_run
from defectlens.schemas import COMPLAINTS, RECALLS
from defectlens.sources import http
from defectlens.sources.http import HttpClient, HttpPolicy
from defectlens.sources.services import ServiceConfig
from tests.support import collect_sorted_rows

# Dummy token used only in tests.
TOKEN = "not-a-real-token"


def make_fake_services(token=TOKEN):
    """Build fake services with 2,500 token-protected recalls; the second page times out once."""
    expected_token, timed_out_urls = TOKEN, set()

    def transport(url, headers, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        if "modelYear" in query:
            assert "X-App-Token" not in headers
            return 200, json.dumps(
                {"results": [{"ODINumber": 1, "Model": query["model"]}]}
            )
        if headers.get("X-App-Token") != expected_token:
            return 403, "Forbidden"
        offset = int(query["$offset"])
        if offset == 1000 and url not in timed_out_urls:
            timed_out_urls.add(url)
            return None, None
        record_ids = range(offset, min(offset + int(query["$limit"]), 2500))
        page = [
            {"nhtsa_id": f"n{n}", "make": "ACME", "date": "2024-05-05"}
            for n in record_ids
        ]
        return 200, json.dumps(page)

    policy = HttpPolicy(
        2, requests_per_second=math.inf, backoff_seconds=0, transport=transport
    )
    return ServiceConfig(app_token=token, policy=policy)


@pytest.mark.parametrize(("max_pages", "recalls"), [(None, 2500), (2, 2000)])
def test_live_ingest_loads_recalls_and_complaints(warehouse, max_pages, recalls):
    result = ingest_live(
        warehouse,
        "acme",
        model="R & T",
        model_year=2024,
        services=make_fake_services(),
        max_pages=max_pages,
    )
    result.raise_for_failures()
    assert collect_sorted_rows(
        result.report, "recalls_loaded", "complaints_loaded"
    ) == [(recalls, 1)]
    assert collect_sorted_rows(result.report, "recalls_cut_off") == [
        (max_pages is not None,)
    ]
    assert warehouse.raw(RECALLS).read().count() == recalls
    assert collect_sorted_rows(warehouse.raw(COMPLAINTS).read(), "model") == [
        ("R & T",)
    ]


def test_splits_pages_across_stripes_and_logs_retries(spark, warehouse):
    fetched = fetch_sources(
        warehouse, create_single_run(spark), make_fake_services(), stripes=2
    )
    assert collect_sorted_rows(
        build_fetch_log(fetched), "step", "page_offset", "http_status"
    ) == [
        ("pages", 0, 200),
        ("pages", 1000, None),
        *(("pages", offset, 200) for offset in (1000, 2000, 3000, 4000)),
        ("probes", 0, 200),
    ]


def test_forbidden_probe_aborts_scan(spark, warehouse):
    fetched = fetch_sources(
        warehouse, create_single_run(spark), make_fake_services(token=None)
    )
    assert collect_sorted_rows(build_fetch_log(fetched), "step", "http_status") == [
        ("probes", 403)
    ]


def test_http_error_appears_in_run_report_and_exception(warehouse):
    result = ingest_live(warehouse, services=make_fake_services(token=None))

    report_df = (
        get_run_reports_table(warehouse)
        .read()
        .select("cause", "http_status", "body_start")
    )
    assert collect_sorted_rows(report_df) == [("http_error", 403, "Forbidden")]
    with pytest.raises(
        IngestError, match=r"https://.*\$offset=0, status 403, body 'Forbidden'"
    ):
        result.raise_for_failures()


def make_filtering_services(
    probe_record: dict, expected_filter: str, matches: list[dict]
) -> ServiceConfig:
    def transport(url, headers, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        records = {None: [probe_record], expected_filter: matches}[query.get("$where")]
        return 200, json.dumps(records if query["$offset"] == "0" else [])

    return ServiceConfig(
        policy=HttpPolicy(2, requests_per_second=math.inf, transport=transport)
    )


def test_probes_fields_once_before_filtering(warehouse):
    matches = [
        {"nhtsa_id": n, "manufacturer": "Acme, Inc.", "make": "OTHER"}
        for n in (1, 2, 3)
    ]
    probe_record = {"manufacturer": "Bolt", "date": "2020-01-01"}
    service = make_filtering_services(
        probe_record, "starts_with(upper(manufacturer), 'ACME')", matches
    )

    result = ingest_live(warehouse, "acme", services=service, open_ended=True)

    assert collect_sorted_rows(result.report, "recalls_loaded", "failed_step") == [
        (3, None)
    ]


def test_supports_custom_field_names_and_open_ended_date_range(warehouse):
    matches = [{"brand": "ACME", "issued": "2030-01-01"}, {"brand": "ACME"}]
    expected_filter = "starts_with(upper(brand), 'ACME') AND issued >= '2020-01-01'"
    options = dict(open_ended=True, fields=FieldNames("brand", "issued"))
    service = make_filtering_services({"make": "Bolt"}, expected_filter, matches)

    result = ingest_live(warehouse, "acme", "2020-01-01", services=service, **options)

    assert collect_sorted_rows(result.report, "recalls_loaded") == [(1,)]
    with pytest.raises(ValueError, match="not field names"):
        FieldNames("make) or true")


def test_service_filter_escapes_string_literals(spark):
    scans_df = create_single_run(spark, "l'a%", "2024-01-01", "x' or '1").withColumns(
        {"make_field": F.lit("make"), "date_field": F.explode(F.lit(["date", None]))}
    )
    assert collect_sorted_rows(scans_df.select(build_service_filter())) == [
        ("starts_with(upper(make), 'L''A%')",),
        (
            "starts_with(upper(make), 'L''A%') AND date between '2024-01-01' and 'x'' or ''1'",
        ),
    ]


class FakeClock:
    now = 100.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def test_client_rate_limits_and_retries_with_backoff(monkeypatch):
    clock, request_times = FakeClock(), []
    statuses = iter([200, 404, 429, None, 503, 500])
    monkeypatch.setattr(http, "time", clock)

    def transport(url, headers, timeout):
        assert (url, timeout) == ("service?q=a+b", 30.0)
        request_times.append(clock.now - 100)
        return next(statuses), ""

    client = HttpClient(
        HttpPolicy(workers=2, requests_per_second=4, transport=transport)
    )
    attempt_statuses = [
        [attempt.http_status for attempt in client.get("service", {"q": "a b"}, {})]
        for _ in range(3)
    ]

    assert attempt_statuses == [[200], [404], [429, None, 503, 500]]
    assert request_times == [0, 0.5, 1, 2, 4, 8]


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (
            urllib.error.HTTPError("url", 503, "", {}, io.BytesIO(b"busy")),
            (503, "busy"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_send_converts_network_errors_to_responses(monkeypatch, error, answer):
    monkeypatch.setattr(http.urllib.request, "urlopen", Mock(side_effect=error))
    assert http.send("https://service.example", {}, 1.0) == answer
