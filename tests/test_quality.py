"""Tests that data quality checks pass on valid models and detect injected violations."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from defectlens.plans.build import rebuild
from defectlens.quality import assertions, queries
from defectlens.quality.assertions import TargetColumn
from defectlens.quality.history import build_change_log, build_version_history
from defectlens.quality.suite import DataQualityError, run_suite
from defectlens.schemas import COMPLAINTS, RECALLS
from tests.messy_data import MessyDataGenerator
from tests.support import (
    assert_same_rows,
    at,
    make_complaint,
    run_sql_definition,
    create_df,
    make_feed_rows,
    make_recall,
    collect_sorted_rows,
)

CHILD = TargetColumn("child", "make")
PARENT = TargetColumn("parent", "make")
ROW_KEYS = {"child": "recall_pk"}


@pytest.fixture
def models():
    makes = ["a", "a", "z", "z", "z", "b", None, None]
    return {
        "child": create_df(
            "raw_recalls", [make_recall(n, make=make) for n, make in enumerate(makes)]
        ),
        "parent": create_df(
            "raw_recalls", [make_recall(0, make=make) for make in ("a", "a", "b", None)]
        ),
    }


def test_violations_are_listed(models):
    nulls_df = assertions.find_null_violations(models, [CHILD], ROW_KEYS)
    duplicates_df = assertions.find_unique_violations(models, [CHILD])
    orphans_df = assertions.find_relationship_violations(
        models, {CHILD: PARENT}, ROW_KEYS
    )
    assert collect_sorted_rows(nulls_df) == [
        ("child", "make", "nhtsa:6"),
        ("child", "make", "nhtsa:7"),
    ]
    assert collect_sorted_rows(duplicates_df) == [
        ("child", "make", "a", 2),
        ("child", "make", "z", 3),
    ]
    assert collect_sorted_rows(orphans_df) == [
        ("child", "make", f"nhtsa:{n}", "z") for n in (2, 3, 4)
    ]


def test_violations_are_counted(models):
    counts_df = assertions.count_failures(
        models, [CHILD], [CHILD, PARENT], {CHILD: PARENT}
    )
    assert collect_sorted_rows(counts_df, "model_name", "check_name", "failures") == [
        ("child", "not_null", 2),
        ("child", "relationships", 3),
        ("child", "unique", 2),
        ("parent", "unique", 1),
    ]


def test_volume_spike_requires_more_than_tenfold_increase(spark, tables):
    volumes = {
        "2024-01-01": 1,
        "2024-01-02": 10,
        "2024-01-05": 101,
        "2024-01-06": 1,
        None: 500,
    }
    rows = [
        make_complaint(f"{day}/{n}", day)
        for day, count in volumes.items()
        for n in range(count)
    ]
    spikes_df = queries.check_volume_spike(spark, tables(raw_complaints=rows))
    assert collect_sorted_rows(spikes_df) == [(date(2024, 1, 5), 101, 10)]


def test_suite_passes_valid_models_and_reports_all_failures_in_invalid_models(
    warehouse,
):
    warehouse.raw(RECALLS).adopt(
        create_df("raw_recalls", [make_recall(1, "2024-01-03")])
    )
    warehouse.raw(COMPLAINTS).adopt(create_df("raw_complaints", [make_complaint(1)]))
    built_models = rebuild(warehouse)
    passing_result = run_suite(warehouse, built_models)
    passing_result.raise_for_failures()
    assert passing_result.passed and passing_result.report.where("passed").count() == 23

    built_models["dim_date"] = built_models["dim_date"].limit(0)
    built_models["dim_component"] = built_models["dim_component"].union(
        built_models["dim_component"]
    )
    built_models["fact_recalls"] = built_models["fact_recalls"].withColumn(
        "vehicle_id", F.lit(None)
    )
    failing_result = run_suite(warehouse, built_models)

    assert failing_result.failed == [
        "not_null on fact_recalls.vehicle_id (1)",
        "relationships on fact_complaints.date_id (1)",
        "relationships on fact_recalls.date_id (1)",
        "unique on dim_component.component_id (1)",
    ]
    with pytest.raises(DataQualityError):
        failing_result.raise_for_failures()


def test_change_log_compares_each_record_with_previous_version(spark, tables):
    payload = {
        "ODINumber": 1,
        "Make": "ACME",
        "Model": "COUPE",
        "Component": "STEERING",
    }
    data_dir = tables(
        raw_complaints=[make_complaint(1, odi_number="1")],
        complaint_feed=make_feed_rows(payload, {"ODINumber": 2})
        + make_feed_rows(payload, first_id=10**12),
    )
    assert collect_sorted_rows(queries.load_change_log(spark, data_dir)) == [
        (1, "odi:1", "update", "model,model_year,received_date", 2),
        (2, "odi:2", "insert", "", 0),
        (10**12, "odi:1", "unchanged", "", 0),
    ]


def test_history_and_change_log_match_sql_for_skewed_keys(tables, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows_by_table = MessyDataGenerator(seed=8).tables()
    raw_df, feed_df = (
        create_df(name, rows_by_table[name])
        for name in ("raw_complaints", "complaint_feed")
    )
    data_dir = tables(**rows_by_table)
    assert_same_rows(
        build_change_log(feed_df, raw_df, max_sorted=2),
        run_sql_definition("load_change_log", data_dir),
    )
    assert_same_rows(
        build_version_history(raw_df, 2),
        run_sql_definition("complaint_version_history", data_dir),
    )


def test_recovers_missing_values_from_parseable_payload_fields(spark, tables):
    def make_undated_complaint(key, **payload):
        return make_complaint(key, None, payload=payload)

    alternate_payload = {
        "modelYear": 2020.0,
        "components": " SEATS",
        "incidentOn": "1/2/2024",
    }
    rows = [
        make_undated_complaint(
            "month first", DateReceived="soon", filedOn="02/29/2024"
        ),
        make_undated_complaint("digits", date_received=20240305, filedOn="01/01/2000"),
        make_undated_complaint("unpadded", DateReceived=" 2024-3-6T08:00"),
        make_undated_complaint(
            "hopeless",
            DateReceived="2024-02-30",
            date_received="2024",
            filedOn="13/01/2024",
        ),
        make_undated_complaint("corrected", filedOn="01/01/2000"),
        make_complaint(
            "corrected", ingested_at=at(1), payload={"filedOn": "01/01/2000"}
        ),
        make_complaint(
            "sender", model_year=None, component=" ", payload=alternate_payload
        ),
        # This truncated payload is synthetic.
        make_complaint("broken", None, raw_payload='{"filedOn": "01/01/2000"'),
    ]
    recall = make_recall(1, None, payload={"recall_date": "2023-04-05T00:00:00.000"})
    data_dir = tables(raw_complaints=rows, raw_recalls=[recall])

    assert collect_sorted_rows(
        queries.recoverable_values(spark, data_dir).drop("feed")
    ) == [
        ("nhtsa:1", "report_date", "recall_date", "2023-04-05"),
        ("odi:digits", "received_date", "date_received", "2024-03-05"),
        ("odi:month first", "received_date", "filedOn", "2024-02-29"),
        ("odi:sender", "component", "components", "SEATS"),
        ("odi:sender", "incident_date", "incidentOn", "2024-01-02"),
        ("odi:sender", "model_year", "modelYear", "2020"),
        ("odi:unpadded", "received_date", "DateReceived", "2024-03-06"),
    ]
    repaired_df = queries.repaired_quality_kpis(spark, data_dir)
    assert collect_sorted_rows(
        repaired_df.groupBy().sum("recall_count", "complaint_count")
    ) == [(1, 5)]


@pytest.mark.parametrize("max_sorted", [1, 100])
def test_reverting_to_earlier_values_creates_new_version(max_sorted):
    states = {0: "CA", 1: "CA", 500: None, 501: "CA", 9000: "CA"}
    rows = [
        make_complaint(1, state=state, ingested_at=at(minute))
        for minute, state in states.items()
    ]
    history_df = build_version_history(
        create_df("raw_complaints", [*rows, *rows, make_complaint(2)]), max_sorted
    )
    assert collect_sorted_rows(
        history_df, "version_no", "state", "valid_from", "valid_to"
    ) == [
        (1, None, at(0), None),
        (1, "CA", at(0), at(500)),
        (2, None, at(500), at(501)),
        (3, "CA", at(501), None),
    ]
