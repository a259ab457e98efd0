"""End-to-end CLI tests, from warehouse initialization to data quality checks on the mart."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from defectlens.cli import main
from defectlens.jobs import JOBS
from defectlens.schemas import RECALLS
from defectlens.sinks.database import embedded_database_url
from defectlens.streaming import monitors
from defectlens.streaming.watch import STREAMING_JOBS
from tests.support import (
    create_arrow_table,
    make_complaint,
    create_df,
    make_feed_rows,
    make_recall,
    collect_sorted_rows,
    make_upload_rows,
)


def test_warehouse_lifecycle(spark, tables, tmp_path, capsys):
    complaint_payload = {"ODINumber": 2, "Make": "ACME", "DateReceived": "2024-01-02"}
    data_args = [
        "--data",
        tables(
            raw_complaints=[make_complaint(1)],
            complaint_feed=make_feed_rows(complaint_payload),
        ),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text(
        json.dumps([{**complaint_payload, "ODINumber": 3, "Make": None}])
    )

    def run_cli(command, *options):
        return main([command, "--warehouse", str(tmp_path / "warehouse"), *options])

    assert run_cli("init", *data_args) == 0
    assert run_cli("nightly", *data_args) == 0
    assert run_cli("load", *data_args, "--commits", "1") == 0
    assert run_cli("load-files", "--folder", str(tmp_path / "in")) == 0
    assert run_cli("compact") == 0
    assert run_cli("refresh") == 0
    assert run_cli("compact") == 0
    assert spark.table("mart.daily_quality_kpis").count() == 3
    assert run_cli("build") == 0
    assert run_cli("check") == 1
    assert "relationships on fact_complaints.vehicle_id (1)" in capsys.readouterr().err


def test_lists_jobs_and_runs_job_by_name(spark, tables, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)

    data_dir = tables(raw_recalls=[make_recall(1)])
    output_dir = str(tmp_path / "out")
    assert (
        main(["run", "dim_component", "--data", data_dir, "--output", output_dir]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir), "component_name") == [
        ("steering",)
    ]


def test_job_reporting_failures_exits_with_code_1(tables):
    valid_dir = tables(raw_complaints=[make_complaint(1)])
    invalid_dir = tables(
        raw_complaints=[make_complaint(1, make=None)], ingest_runs=[{"run_id": 1}]
    )
    assert main(["run", "check_suite", "--data", valid_dir]) == 0
    assert main(["run", "check_suite", "--data", invalid_dir]) == 1
    assert main(["run", "run_ingest", "--data", invalid_dir]) == 1


def test_reports_include_loaded_jsonl_and_sales_data(spark, tables, tmp_path):
    vehicle = {"make": "ACME", "model": "R", "model_year": 2024}
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.jsonl").write_text(json.dumps(vehicle))
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    output_dir = str(tmp_path / "out")
    jsonl_dir = str(tmp_path / "in")
    job_name = "complaint_rates_per_vehicle_sold"
    sales_dir = tables(vehicle_sales=[{**vehicle, "units": 500}])

    assert (
        main(
            [
                "load-lines",
                *warehouse_args,
                "--folder",
                jsonl_dir,
                "--kind",
                "complaints",
            ]
        )
        == 0
    )
    assert main(["load-sales", *warehouse_args, "--data", sales_dir]) == 0
    assert (
        main(["run", job_name, "--data", warehouse_args[1], "--output", output_dir])
        == 0
    )

    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [
        ("ACME", "R", 2024, 1, 500, 20.0)
    ]


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_database_rows_load_into_warehouse_and_appear_in_reports(
    spark, tables, tmp_path
):
    recall_payload = {
        "nhtsa_id": "1",
        "manufacturer": "Acme, Inc.",
        "report_date": "2024-01-02",
    }
    makers = [{"maker_name": "ACME, INC.", "brand": "ACME"}]
    data_args = [
        "--data",
        tables(recall_feed=make_feed_rows(recall_payload), maker_names=makers),
    ]
    database_args = [
        "--database",
        embedded_database_url(spark, str(tmp_path / "database")),
    ]
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "out")

    assert main(["load-database", *database_args, *data_args]) == 0
    assert main(["init", "--warehouse", warehouse_dir, *database_args]) == 0
    assert main(["load-makers", "--warehouse", warehouse_dir, *data_args]) == 0
    assert (
        main(
            [
                "run",
                "recall_exposure_by_brand",
                "--data",
                warehouse_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )

    assert collect_sorted_rows(spark.read.parquet(output_dir), "brand", "recalls") == [
        ("ACME", 1)
    ]


def test_builds_models_from_external_raw_tables(spark, tables, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    data_args = [
        "--data",
        tables(raw_complaints=[make_complaint(1), make_complaint(1)]),
    ]

    assert main(["build", *warehouse_args]) == 1
    assert "no table has been written" in capsys.readouterr().err
    assert (
        main(["build", *warehouse_args, *data_args])
        == main(["check", *warehouse_args, *data_args])
        == 0
    )

    assert [
        spark.table(table_name).count()
        for table_name in ("raw.complaints", "stg.stg_complaints")
    ] == [2, 1]


# Maps each streaming job to its output reader and the expected row count for the test input.
EXPECTED_STREAM_RESULTS = {
    "recalls": (lambda warehouse: warehouse.input_table("raw_recalls"), 2),
    "complaints": (lambda warehouse: warehouse.input_table("raw_complaints"), 1),
    "files": (lambda warehouse: warehouse.input_table("raw_complaints"), 1),
    "mart": (lambda warehouse: warehouse.mart("daily_quality_kpis").read(), 2),
    "feed-health": (lambda warehouse: monitors.feed_health_table(warehouse).read(), 2),
    "redeliveries": (monitors.redeliveries, 1),
    "volume": (lambda warehouse: monitors.get_volume_table(warehouse).read(), 1),
    "recall-alerts": (
        lambda warehouse: warehouse.spark.read.parquet(
            monitors.get_alerts_path(warehouse)
        ),
        2,
    ),
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_job_processes_available_input(warehouse, tmp_path, name):
    warehouse.raw(RECALLS).adopt(create_df("raw_recalls", [make_recall(1)]))
    warehouse.landing("maker_names").replace(create_df("maker_names", []))
    complaint_payload = {
        "Make": "ACME",
        "Component": "STEERING",
        "DateReceived": "2024-01-02",
    }
    inbox = tmp_path / "inbox"
    for table_name, rows in {
        "recall_feed": make_feed_rows({"nhtsa_id": "2"}),
        "complaint_feed": make_feed_rows(complaint_payload, complaint_payload),
        "upload_files": make_upload_rows([complaint_payload]),
        "raw_complaints": [make_complaint(1)],
    }.items():
        (inbox / table_name).mkdir(parents=True)
        pq.write_table(
            create_arrow_table(table_name, rows), inbox / table_name / "1.parquet"
        )

    assert (
        main(["stream", name, "--warehouse", warehouse.root, "--inbox", str(inbox)])
        == 0
    )

    read_output, rows = EXPECTED_STREAM_RESULTS[name]
    assert read_output(warehouse).count() == rows
