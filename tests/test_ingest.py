"""Tests for page scans, ingest runs, feeds, backfills and file loads.

All records are synthetic, and some are deliberately corrupted.
"""

import json

import pytest

from defectlens.ingest import uploads
from defectlens.ingest.failures import IngestError, explain_failures
from defectlens.ingest.history import load_recall_history
from defectlens.ingest.lines import (
    get_line_outcomes_table,
    load_lines,
    get_rejected_lines_table,
)
from defectlens.ingest.pages import PageScan, probe_fields
from defectlens.ingest.responses import split_responses
from defectlens.ingest.runs import ingest, get_run_reports_table
from defectlens.ingest.settings import resolve_settings
from defectlens.schemas import COMPLAINTS, RECALLS
from defectlens.sources.json_files import read_json_folder, read_lines
from tests.support import (
    make_response_rows,
    assert_same_rows,
    at,
    make_complaint,
    create_df,
    pages,
    make_recall,
    collect_sorted_rows,
)


def make_recall_payload(
    nhtsa_id, make="Acme, Inc.", reported="2024-06-01", **extra_fields
):
    return {
        "nhtsa_id": str(nhtsa_id),
        "manufacturer": make,
        "report_received_date": reported,
        **extra_fields,
    }


def run(run_id, **settings):
    return {"run_id": run_id, "requested_at": at(-run_id), "make": "ACME", **settings}


def test_scan_stops_at_first_empty_missing_or_failed_page():
    responses = pages(
        *[
            (1, 0, 503, None),
            (1, 0, 200, [{}]),
            (1, 1000, 200, [{}, {}]),
            (1, 2000, 200, []),
        ],
        *[(1, 3000, 200, [{}]), (1, 500, 200, [{}]), (1, -1000, 200, [{}])],
        *[(2, 0, 200, [{}]), (2, 2000, 200, [])],
        *[(3, 0, 200, [{}]), (3, 1000, 200, []), (3, 1000, None, [])],
        *[(4, 0, 200, [{}, None]), (4, 1000, 200, [])],
        (5, 1000, 200, []),
    )
    scan = PageScan(create_df("recall_pages", responses))
    assert collect_sorted_rows(scan.outcomes()) == [
        (1, "complete", 2000),
        (2, "missing_page", 1000),
        (3, "http_error", 1000),
        (4, "bad_body", 0),
        (5, "missing_page", 0),
    ]
    assert collect_sorted_rows(scan.failures(), "run_id") == [(2,), (3,), (4,), (5,)]
    assert collect_sorted_rows(scan.records()) == [
        (1, 0, 0, "{}"),
        (1, 1000, 0, "{}"),
        (1, 1000, 1, "{}"),
    ]


@pytest.mark.parametrize(
    ("max_pages", "records"), [(0, 1000), (1, 1000), (2, 1500), (3, 0)]
)
def test_page_limit_stops_scan_before_later_failures(max_pages, records):
    responses = pages(
        (1, 0, 200, [{}] * 1000), (1, 1000, 200, [{}] * 500), (1, 2000, 500, "")
    )
    assert (
        PageScan(create_df("recall_pages", responses), max_pages).records().count()
        == records
    )


def test_infers_field_names_from_first_record():
    responses = pages(
        (
            1,
            0,
            200,
            [{"date": "x", "manufacturer": "A", "recall_date": None}, {"make": "B"}],
        ),
        (2, 0, 200, [{"manufacturer": "A", "make": None, "Date": "x"}]),
        (3, 0, 200, []),
        (4, 0, 404, []),
    )
    assert collect_sorted_rows(probe_fields(create_df("recall_pages", responses))) == [
        (1, 2, "manufacturer", "recall_date"),
        (2, 1, "make", None),
        (3, 0, "make", None),
    ]


def test_extract_matches_make_literally_and_ends_date_range_at_midnight():
    records = [
        make_recall_payload("first day", "a_c motors", "2024-01-01"),
        make_recall_payload("midnight", "A_C", "2024-12-31T00:00:00.000"),
        make_recall_payload("too late", "A_C", "2024-12-31T00:00:01.000"),
        make_recall_payload("wildcard", "ABC"),
        make_recall_payload("padded", " A_C"),
        make_recall_payload("number", "A_C", 2024.5),
    ]
    scan = PageScan(
        create_df("recall_pages", pages((1, 0, 200, records), (1, 1000, 200, [])))
    )
    settings_df = resolve_settings(
        create_df("ingest_runs", [run(1, make="a_c", end_date="\t")])
    )
    assert collect_sorted_rows(scan.extract(settings_df), "record_no") == [(0,), (1,)]


def test_split_responses_uses_first_non_empty_results_field_and_flags_failures():
    responses = make_response_rows(
        ("R", 200, {"results": [], "Results": [None, {"a": 1}]}),
        ("R", 200, {"results": "none", "Results": [{"a": 1}]}),
        ("R", 200, [{"a": 1}]),
        ("R", None, {"results": [{"a": 1}]}),
    )
    records_df = split_responses(create_df("complaint_responses", responses))
    assert collect_sorted_rows(
        records_df, "response_id", "failed", "record_no", "payload"
    ) == [
        (1, False, 0, None),
        (1, False, 1, '{"a": 1}'),
        (2, False, None, None),
        (3, True, None, None),
        (4, True, None, None),
    ]


@pytest.fixture
def recorded():
    runs = [
        run(1, model="R", model_year="2024"),
        run(2, model="R", model_year=" 2024 "),
        run(3, model="R", model_year="2024"),
        run(4, model="DOWN", model_year="2024"),
        run(5, model="R", model_year="MY24"),
        run(6, model=" ", model_year="2024"),
    ]
    first_pages = {
        1: [
            make_recall_payload(1, component="from run 1"),
            make_recall_payload(9, "Bolt"),
        ],
        2: [
            make_recall_payload(1, component="early"),
            make_recall_payload(1, component="last of run 2"),
        ],
        4: [make_recall_payload(4)],
        5: [],
        6: [],
    }
    recall_responses = [
        (run_id, offset, 200, body if offset == 0 else [])
        for run_id, body in first_pages.items()
        for offset in (0, 1000)
    ]
    complaint_responses = make_response_rows(
        ("DOWN", 200, {"results": [{"ODINumber": 5}]}),
        ("DOWN", 503, ""),
        (
            "R",
            200,
            {
                "results": [
                    {"ODINumber": 1, "State": "CA"},
                    {"ODINumber": 1, "State": "TX"},
                ]
            },
        ),
    )
    return (
        create_df("ingest_runs", runs),
        create_df("recall_pages", pages(*recall_responses)),
        create_df("complaint_responses", complaint_responses),
    )


def test_runs_upsert_in_order_and_failures_are_isolated(warehouse, recorded):
    warehouse.raw(COMPLAINTS).adopt(
        create_df("raw_complaints", [make_complaint(1), make_complaint(2)])
    )

    for _ in range(2):
        result = ingest(warehouse, *recorded)
        assert collect_sorted_rows(
            warehouse.raw(RECALLS).read(), "recall_pk", "component", "ingested_at"
        ) == [
            ("nhtsa:1", "last of run 2", at(-2)),
            ("nhtsa:4", None, at(-4)),
        ]
        complaints_df = warehouse.raw(COMPLAINTS).read()
        assert collect_sorted_rows(
            complaints_df, "complaint_pk", "state", "ingested_at"
        ) == [
            ("odi:1", "TX", at(-2)),
            ("odi:2", None, at(0)),
        ]

    report_columns = ("run_id", "recalls_loaded", "complaints_loaded", "failed_step")
    assert collect_sorted_rows(result.report, *report_columns) == [
        (1, 1, 2, None),
        (2, 2, 2, None),
        (3, 0, 0, "recalls"),
        (4, 1, 0, "complaints"),
        (5, 0, 0, "complaints"),
        (6, 0, 0, None),
    ]
    assert_same_rows(get_run_reports_table(warehouse).read(), result.report)
    assert result.report.where("started_at < finished_at").count() == 6
    with pytest.raises(IngestError, match="3 ingest runs"):
        result.raise_for_failures()


def test_recalls_stay_committed_when_complaints_commit_fails(
    warehouse, recorded, crash_on_commit
):
    with crash_on_commit(warehouse.raw(COMPLAINTS)):
        ingest(warehouse, *recorded)
    assert warehouse.raw(RECALLS).read().count() == 2


def test_load_folder_processes_files_in_path_order(warehouse, tmp_path):
    file_contents = {
        "b/second file.json": json.dumps([{"ODINumber": 1, "State": "TX"}], indent=2),
        "a.json": json.dumps(
            [{"ODINumber": 1, "State": "CA"}, {"ODINumber": 2}, make_recall_payload(5)]
        ),
        "c.json": json.dumps([{"odiNumber": 1, "manufacturer": None}]),
        "d.json": '[{"ODINumber": 3}, {"ODI',
        "e.json": " \n",
        "notes.txt": json.dumps([{"ODINumber": 4}]),
    }
    for name, text in file_contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)

    first_report_df = uploads.load_folder(warehouse, str(tmp_path / "in"))
    rerun_report_df = uploads.load_folder(warehouse, str(tmp_path / "in"))

    assert [row[2:] for row in collect_sorted_rows(first_report_df)] == [
        ("complaints", 3, 3, 0, 2),
        ("complaints", 1, 0, 1, 1),
        ("recalls", 1, 1, 0, 1),
        ("rejected", 0, 0, 0, 0),
        ("blank", 0, 0, 0, 0),
    ]
    assert set(collect_sorted_rows(rerun_report_df, "keys_inserted")) == {(0,)}
    assert collect_sorted_rows(
        warehouse.raw(COMPLAINTS).read(), "odi_number", "state"
    ) == [
        (None, None),
        ("1", "TX"),
        ("2", None),
    ]
    assert collect_sorted_rows(
        uploads.get_rejected_files_table(warehouse).read(), "file_text"
    ) == [(file_contents["d.json"],)]


def test_load_folder_records_every_outcome_and_deduplicates_rejected_files(
    warehouse, tmp_path
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name, text in {
        "_c.json": '[{"ODINumber": 1}]',
        "empty.json": "",
        "bad.json": "[",
    }.items():
        (input_dir / name).write_text(text)
    uploads.load_folder(warehouse, str(input_dir))
    (input_dir / ".first.json").write_text('[{"ODINumber": 2}]')
    uploads.load_folder(warehouse, str(input_dir))

    reports = collect_sorted_rows(
        uploads.get_file_reports_table(warehouse).read(), "file_name", "outcome"
    )
    assert [(name.rpartition("/")[2], outcome) for name, outcome in reports] == [
        (".first.json", "complaints"),
        ("_c.json", "complaints"),
        ("bad.json", "rejected"),
        ("empty.json", "blank"),
    ]
    assert uploads.get_rejected_files_table(warehouse).read().count() == 1
    with pytest.raises(ValueError, match="JSON Lines"):
        read_json_folder(warehouse.spark, str(input_dir), max_bytes=5)


def test_explicit_kind_overrides_inferred_kind(warehouse, tmp_path):
    (tmp_path / "a.json").write_text('[{"NHTSA_ID": "7", "make": "ACME"}]')
    uploads.load_folder(warehouse, str(tmp_path), kind=RECALLS)
    assert collect_sorted_rows(warehouse.raw(RECALLS).read(), "recall_pk") == [
        ("nhtsa:7",)
    ]


def test_load_lines_records_outcome_for_every_line(warehouse, tmp_path):
    input_dir = tmp_path / "in"
    table = warehouse.raw(RECALLS)
    input_dir.mkdir()
    (input_dir / "a.jsonl").write_text(
        '{"NHTSA_ID":"1","make":"OLD"}\n \t\n[1]\n{"NHTSA_ID":"2"}'
    )
    (input_dir / "b.jsonl").write_text('\n{"NHTSA_ID":"1","make":"NEW"}\n')
    table.adopt(create_df("raw_recalls", [make_recall(2)]))

    report_df = load_lines(warehouse, str(input_dir), RECALLS)
    load_lines(warehouse, str(input_dir), RECALLS)

    assert collect_sorted_rows(report_df, "line_no", "outcome", "row_key", "make") == [
        (1, "superseded", "nhtsa:1", None),
        (2, "blank", None, None),
        (3, "rejected", None, None),
        (4, "updated", "nhtsa:2", None),
        (5, "blank", None, None),
        (6, "inserted", "nhtsa:1", "NEW"),
    ]
    assert collect_sorted_rows(table.read(), "recall_pk", "make") == [
        ("nhtsa:1", "NEW"),
        ("nhtsa:2", None),
    ]
    assert collect_sorted_rows(
        get_rejected_lines_table(warehouse, RECALLS).read(), "line_no", "line"
    ) == [(3, "[1]")]
    assert get_line_outcomes_table(warehouse, RECALLS).read().count() == 6


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {"a": range(1, 3000), "b": range(3000, 3005), "c": range(3005, 9000)}
    for name, line_numbers in files.items():
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in line_numbers)
        )
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == [
        (n, str(n)) for n in range(1, 9000)
    ]

    (tmp_path / "_d.jsonl").write_text("{}")
    with pytest.raises(ValueError, match="_d.jsonl"):
        read_lines(spark, str(tmp_path))


def test_reports_cause_of_each_failed_run(warehouse, recorded):
    result = explain_failures(warehouse, *recorded)

    report_columns = ("run_id", "cause", "model_year", "page_offset", "http_status")
    assert collect_sorted_rows(result.report, *report_columns) == [
        (3, "no_response", None, 0, None),
        (4, "http_error", "2024", None, 503),
        (5, "unusable_year", "MY24", None, None),
    ]
    with pytest.raises(
        IngestError, match=r"\?make=ACME&model=DOWN&modelYear=2024, status 503"
    ):
        result.raise_for_failures()


def test_backfill_supports_open_ended_date_ranges_and_undated_recalls(warehouse):
    page = [
        make_recall_payload(1, reported="1999-01-01"),
        make_recall_payload(2),
        make_recall_payload(3, reported=None),
    ]
    runs = [
        run(1, end_date=" "),
        run(2, start_date="2000"),
        run(3, end_date="1999-01-01"),
        run(4),
    ]
    responses = [
        (run_id, offset, 200, body)
        for run_id in (1, 2, 3)
        for offset, body in ((0, page), (1000, []))
    ]
    warehouse.raw(RECALLS).adopt(create_df("raw_recalls", [make_recall(2)]))

    result = load_recall_history(
        warehouse,
        create_df("ingest_runs", runs),
        create_df("recall_pages", pages(*responses)),
    )

    assert collect_sorted_rows(
        result.gains, "recall_pk", "run_id", "deliveries", "is_new"
    ) == [
        ("nhtsa:1", 3, 2, True),
        ("nhtsa:2", 2, 2, False),
        ("nhtsa:3", 1, 1, True),
    ]
    assert collect_sorted_rows(result.failed_scans) == [(4, "missing_page", 0)]
