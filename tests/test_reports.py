"""Tests for reports against hand-computed results, covering both sides of each boundary."""

import math
from datetime import UTC, date, datetime, timedelta

from pytest import approx

from defectlens.analytics import queries
from defectlens.quality.queries import reconcile_source_to_raw
from tests.support import (
    make_response_rows,
    make_complaint,
    make_recall,
    collect_sorted_rows,
)

MONDAY = date(2024, 1, 1)


def date_at_offset(days: int) -> str:
    return (MONDAY + timedelta(days)).isoformat()


def make_complaints_on_days(day_offsets: list[int], **overrides) -> list[dict]:
    """Create one complaint for each day offset from ``MONDAY``."""
    return [
        make_complaint(f"{overrides}/{n}", date_at_offset(day), **overrides)
        for n, day in enumerate(day_offsets)
    ]


def test_recall_effectiveness_requires_baseline_complaints(spark, tables):
    data_dir = tables(
        raw_recalls=[
            make_recall(1, date_at_offset(0)),
            make_recall(2, date_at_offset(2), make="OLD"),
            make_recall(3, date_at_offset(1), make="NEW"),
        ],
        raw_complaints=make_complaints_on_days([-91, -90, -1, -1, 0, 90])
        + make_complaints_on_days([-5, 5, 89], make="BOLT"),
    )
    result_df = queries.recall_effectiveness(spark, data_dir)

    assert collect_sorted_rows(
        result_df, "recall_pk", "rate_ratio", "is_cut_short"
    ) == [
        ("nhtsa:1", approx((1.5 / 3.5) / (2.5 / 1.5)), False),
        ("nhtsa:2", None, True),
        ("nhtsa:3", None, False),
    ]


def test_repeat_failures_count_distinct_incident_dates_per_vin(spark, tables):
    incidents = [
        ("a", 0),
        ("a", 10),
        ("a", 40),
        ("b", 3),
        ("b", 3),
        ("c", 5),
        ("c", 51),
    ]
    rows = [
        make_complaint(
            n,
            date_at_offset(50),
            incident_date=MONDAY + timedelta(day),
            payload={"vin": vin},
        )
        for n, (vin, day) in enumerate(incidents)
    ]
    assert collect_sorted_rows(
        queries.repeat_failures(spark, tables(raw_complaints=rows))
    ) == [("ACME", "ROADSTER", 2024, "steering", 3, 1, approx(1 / 3), 20.0)]


def test_unmatched_maker_suggestion_is_whole_word_match_with_most_complaints(
    spark, tables
):
    names = ["ACME", "Listed, Inc.", "Acmeville", "Acme Bolt Works", "acme bolt works"]
    data_dir = tables(
        raw_recalls=[make_recall(n, make=name) for n, name in enumerate(names)],
        raw_complaints=make_complaints_on_days([0])
        + make_complaints_on_days([0, 1], make="Bolt"),
        maker_names=[{"maker_name": "LISTED, INC.", "brand": "ACME"}],
    )
    assert collect_sorted_rows(queries.unmatched_recall_makers(spark, data_dir)) == [
        ("ACME BOLT WORKS", 2, "BOLT", 2),
        ("ACMEVILLE", 1, None, None),
    ]


def test_time_to_recall_curve_includes_censored_cases_in_risk_set(spark, tables):
    # 2024 ends on day 365, so case E is right-censored after 10 days and case F after 9.
    complaint_days = {"A": 0, "B": 0, "C": 5, "E": 355, "F": 356}
    recall_days = {"A": 0, "B": 10, "C": 4, "E": 366}
    data_dir = tables(
        raw_complaints=[
            make_complaint(make, date_at_offset(day), make=make)
            for make, day in complaint_days.items()
        ],
        raw_recalls=[
            make_recall(make, date_at_offset(day), make=make)
            for make, day in recall_days.items()
        ],
    )
    assert collect_sorted_rows(queries.time_to_recall_curve(spark, data_dir)) == [
        ("steering", 0, 5, 1, approx(4 / 5)),
        ("steering", 10, 3, 1, approx(4 / 5 * 2 / 3)),
    ]


def test_age_adjusted_rates_rank_by_complaints_at_equal_age(spark, tables):
    older_model_complaints = make_complaints_on_days(
        [-1, 0, 0, 0, 366, -366], model_year=2023
    )
    data_dir = tables(
        raw_complaints=older_model_complaints + make_complaints_on_days([0, 365])
    )
    result_df = queries.age_adjusted_complaint_rates(spark, data_dir)

    row_2023, row_2024 = collect_sorted_rows(
        result_df, "model_year", "years_observed", "complaints", "adjusted_rate"
    )
    assert (row_2023[:3], row_2024[:3]) == ((2023, 2, 4), (2024, 1, 2))
    assert row_2024[3] == approx(2 * row_2023[3], rel=1e-4)


def test_weekly_anomaly_requires_twelve_week_baseline_including_empty_weeks(
    spark, tables
):
    rows = make_complaints_on_days([0, 6, 6, 83, 83, 83]) + make_complaints_on_days(
        [84, 84, 90, 90], make="acme"
    )
    stddev = math.sqrt((2 * 2.5**2 + 10 * 0.5**2) / 11)
    assert collect_sorted_rows(
        queries.weekly_make_anomalies(spark, tables(raw_complaints=rows))
    ) == [("ACME", date(2024, 3, 25), 4, 0.5, approx(stddev), approx(3.5 / stddev))]


def test_burst_ends_when_gap_exceeds_seven_days(spark, tables):
    result_df = queries.complaint_bursts(
        spark, tables(raw_complaints=make_complaints_on_days([0, 7, 7, 14, 14, 22, 23]))
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (MONDAY, date(2024, 1, 15), 5, 3, date(2024, 1, 8))
    ]


def test_reporting_lag_percentiles_are_not_interpolated(spark, tables):
    first_ingested_at = datetime(2024, 1, 3, 23, 59, tzinfo=UTC)
    rows = [
        make_complaint(
            lag,
            incident_date=MONDAY - timedelta(lag),
            ingested_at=first_ingested_at + timedelta(offset_days),
        )
        for lag in range(-1, 10)
        for offset_days in (0, 30)
    ]
    assert collect_sorted_rows(
        queries.reporting_lag_by_make(spark, tables(raw_complaints=rows))
    ) == [
        ("ACME", "filing", 10, 4, 8, 9),
        ("ACME", "loading", 11, 2, 2, 2),
    ]


def test_reconciliation_uses_latest_successful_response(spark, tables):
    def make_response_body(*odi_numbers: int) -> dict:
        return {"results": [{"ODINumber": odi_number} for odi_number in odi_numbers]}

    data_dir = tables(
        complaint_responses=make_response_rows(
            ("ROADSTER", 200, make_response_body(9)),
            ("ROADSTER", 200, make_response_body(1, 2, 3, 3)),
            ("ROADSTER", 400, {}),
        ),
        raw_complaints=[
            make_complaint(1),
            make_complaint(2, model_year=2023),
            make_complaint(4, None),
        ],
    )
    result_df = reconcile_source_to_raw(spark, data_dir)
    assert collect_sorted_rows(result_df, "response_id", "complaint_pk", "finding") == [
        (2, "odi:2", "other_vehicle"),
        (2, "odi:3", "not_loaded"),
        (2, "odi:4", "not_listed"),
    ]


def test_complaint_rates_require_positive_sales(spark, tables):
    def make_sales_rows(model: str, *units: int | None) -> list[dict]:
        return [
            {"make": " acme", "model": model, "model_year": 2024, "units": n}
            for n in units
        ]

    data_dir = tables(
        raw_complaints=make_complaints_on_days([0, 1])
        + make_complaints_on_days([0], model="UNSOLD"),
        vehicle_sales=make_sales_rows("Roadster", 300, 300, -100, None)
        + make_sales_rows("VAN", 5, -5)
        + make_sales_rows(" ", 9),
    )
    result_df = queries.complaint_rates_per_vehicle_sold(spark, data_dir).drop(
        "make", "model_year"
    )
    assert collect_sorted_rows(result_df) == [
        ("ROADSTER", 2, 500, 40.0),
        ("UNSOLD", 1, None, None),
        ("VAN", 0, 0, None),
    ]


def test_lower_threshold_predicts_more_recalls_and_alerts_earlier(spark, tables):
    # One complaint per day gives a growth of 6 on day 7. Three extra on day 8 raise it to 8.
    data_dir = tables(
        raw_complaints=make_complaints_on_days([*range(9), 8, 8, 8]),
        raw_recalls=[
            make_recall(day, date_at_offset(day)) for day in (7, 8, 187, 188, 189)
        ],
    )
    assert collect_sorted_rows(queries.backtest_growth_alerts(spark, data_dir)) == [
        (6, 2, 2, 3, 0.6, approx((1 + 180 + 180) / 3)),
        (8, 1, 1, 2, 0.4, 179.5),
    ]
