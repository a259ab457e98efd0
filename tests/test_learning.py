"""Test the ML models for row coverage, holdout accuracy and temporal data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from defectlens.jobs import JOBS
from defectlens.learning import queries
from tests.messy_data import MessyDataGenerator
from tests.support import (
    make_complaint,
    run_sql_definition,
    make_recall,
    collect_sorted_rows,
    write_tables,
)

ML_JOB_NAMES = [
    name for name, job in JOBS.items() if job.__module__ == queries.__name__
]
VEHICLE_COLUMNS = ["make", "model", "model_year"]
NEW_YEAR = date(2024, 1, 1)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def messy_rows():
    return MessyDataGenerator(seed=3).tables()


@pytest.fixture(scope="module", params=["sample", "messy"])
def data_dir(request, sample, messy_rows, tmp_path_factory):
    if request.param == "sample":
        return sample
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_rows)


def run(job, spark, data_dir) -> pd.DataFrame:
    return job(spark, data_dir).toArrow().to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank()
    is_positive = labels.astype(bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def is_single_component(components: pd.Series) -> pd.Series:
    return components.map(lambda name: name is not None and "," not in name)


@pytest.mark.parametrize("name", ML_JOB_NAMES)
def test_empty_input_returns_no_rows(spark, tables, name):
    assert JOBS[name](spark, tables()).collect() == []


def test_component_predictions(spark, data_dir, sample):
    complaints = (
        run_sql_definition("complaint_details", data_dir)
        .to_pandas()
        .dropna(subset="narrative")
    )
    labelled = complaints[is_single_component(complaints.component_norm)].dropna(
        subset="received_date"
    )
    train_set = labelled[labelled.received_date < NEW_YEAR]
    eligible_keys = {
        *labelled.complaint_pk,
        *complaints[complaints.component_norm.isna()].complaint_pk,
    }

    predictions = run(queries.predict_missing_component, spark, data_dir)

    assert sorted(predictions.complaint_pk) == sorted(
        eligible_keys - set(train_set.complaint_pk)
    )
    assert set(predictions.predicted_component) <= set(train_set.component_norm)
    assert predictions.confidence.between(0, 1).all()
    by_narrative = predictions.merge(complaints).groupby("narrative")[
        ["predicted_component", "confidence"]
    ]
    assert (by_narrative.nunique() == 1).all(axis=None)
    if data_dir == sample:
        test_set = predictions.dropna(subset="actual_component")
        accuracy = (test_set.predicted_component == test_set.actual_component).mean()
        baseline_accuracy = (
            test_set.actual_component == train_set.component_norm.mode()[0]
        ).mean()
        assert accuracy >= baseline_accuracy + 0.3


def test_models_return_defaults_without_training_data(spark, tables):
    data_dir = tables(
        raw_complaints=[
            make_complaint(1, payload={"Summary": "It stalled.", "fire": "Y"})
        ]
    )
    assert collect_sorted_rows(queries.predict_missing_component(spark, data_dir)) == [
        ("odi:1", "steering", None, None)
    ]
    assert collect_sorted_rows(queries.score_complaint_harm(spark, data_dir)) == [
        ("odi:1", True, 0.5)
    ]
    assert collect_sorted_rows(queries.predict_recall_risk(spark, data_dir)) == [
        ("ACME", "steering", 1, False, 0.5)
    ]


def test_long_narratives_are_not_truncated(spark, tables):
    def make_narrative_complaint(key, received_date, component, text):
        return make_complaint(
            key, received_date, component=component, payload={"Summary": text}
        )

    brake_rows = [
        make_narrative_complaint(f"b{n}", "2023-01-01", "BRAKES", "The pedal sank")
        for n in range(20)
    ]
    seat_rows = [
        make_narrative_complaint(f"s{n}", "2023-01-01", "SEATS", "The cushion tore")
        for n in range(60)
    ]
    unlabelled_rows = [
        make_narrative_complaint("long", None, None, "Well. " * 5000 + "pedal sank"),
        make_narrative_complaint("mute", None, None, "?"),
    ]

    predictions_df = queries.predict_missing_component(
        spark, tables(raw_complaints=brake_rows + seat_rows + unlabelled_rows)
    )

    assert collect_sorted_rows(
        predictions_df, "complaint_pk", "predicted_component"
    ) == [
        ("odi:long", "brakes"),
        ("odi:mute", "seats"),
    ]


def test_harm_scores(spark, data_dir, sample):
    complaints = run_sql_definition("complaint_details", data_dir).to_pandas()
    complaints = complaints.dropna(subset=["narrative", "received_date"])

    predictions = run(queries.score_complaint_harm, spark, data_dir).merge(complaints)

    assert sorted(predictions.complaint_pk) == sorted(
        complaints[complaints.received_date >= NEW_YEAR].complaint_pk
    )
    assert list(predictions.harmful) == [
        None if crash is None and fire is None else bool(crash or fire)
        for crash, fire in zip(predictions.crash, predictions.fire)
    ]
    assert predictions.score.between(0, 1).all()
    assert (
        predictions.groupby(
            ["narrative", "component_norm"], dropna=False
        ).score.nunique()
        == 1
    ).all()
    if data_dir == sample:
        labelled = predictions.dropna(subset="harmful")
        assert compute_roc_auc(labelled.score, labelled.harmful) >= 0.75


def test_recall_risk(spark, data_dir, sample):
    key_columns = ["brand", "component"]
    as_of = date(2024, 7, 1)
    complaints = run_sql_definition("complaint_cases", data_dir).to_pandas()
    past_counts = (
        complaints[
            is_single_component(complaints.component)
            & (complaints.received_date < as_of)
        ]
        .groupby(key_columns)
        .size()
    )
    recalls = run_sql_definition("recall_cases", data_dir).to_pandas()
    recalled_keys = set(
        recalls[recalls.report_date.between(as_of, date(2024, 12, 31))]
        .set_index(key_columns)
        .index
    )

    predictions = run(queries.predict_recall_risk, spark, data_dir).set_index(
        key_columns, verify_integrity=True
    )

    assert predictions.past_complaints.to_dict() == past_counts.to_dict()
    assert list(predictions.recalled) == [
        key in recalled_keys for key in predictions.index
    ]
    assert predictions.risk.between(0, 1).all()
    if data_dir == sample:
        assert compute_roc_auc(predictions.risk, predictions.recalled) >= 0.65


def test_forecast(spark, data_dir, sample):
    origin = date(2024, 9, 30)
    complaints = (
        run_sql_definition("stg_complaints", data_dir)
        .to_pandas()
        .dropna(subset=["make", "received_date"])
    )
    complaints["make"] = complaints["make"].str.upper()
    complaints["week_start"] = [
        day - timedelta(days=day.weekday()) for day in complaints.received_date
    ]
    weekly_counts = complaints.groupby(["make", "week_start"]).size()
    past_counts = complaints[complaints.received_date < origin].groupby("make").size()

    forecasts = run(queries.forecast_weekly_complaints, spark, data_dir)

    horizon = [origin + timedelta(weeks=offset) for offset in range(13)]
    assert sorted(zip(forecasts["make"], forecasts.week_start, forecasts.actual)) == [
        (make, week, weekly_counts.get((make, week), 0))
        for make in past_counts.index
        for week in horizon
    ]
    assert np.isfinite(forecasts.forecast).all() and (forecasts.forecast >= 0).all()
    if data_dir == sample:
        naive_forecast = [
            weekly_counts.get((make, origin - timedelta(weeks=1)), 0)
            for make in forecasts["make"]
        ]
        error_reduction = (forecasts.actual - naive_forecast) ** 2 - (
            forecasts.actual - forecasts.forecast
        ) ** 2
        beats_baseline = (
            error_reduction.groupby(forecasts["make"]).sum()[past_counts >= 50] > 0
        )
        assert len(beats_baseline) >= 15 and beats_baseline.mean() > 0.5


@pytest.mark.parametrize(
    ("job", "first_unknown_day", "outcome"),
    [
        (queries.predict_recall_risk, "2024-07-01", "recalled"),
        (queries.forecast_weekly_complaints, "2024-09-30", "actual"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, tables, messy_rows, job, first_unknown_day, outcome
):
    future_rows = {
        "raw_complaints": [
            make_complaint(f"x{n}", first_unknown_day, component="BRAKES")
            for n in range(50)
        ],
        "raw_recalls": [
            make_recall("x", first_unknown_day, component="NEVER RECALLED")
        ],
    }
    extended_rows = {
        name: rows + future_rows.get(name, []) for name, rows in messy_rows.items()
    }
    before_df = job(spark, tables(**messy_rows))
    after_df = job(spark, tables(**extended_rows))
    assert collect_sorted_rows(before_df.drop(outcome)) == collect_sorted_rows(
        after_df.drop(outcome)
    )
    assert collect_sorted_rows(before_df) != collect_sorted_rows(after_df)


def check_clusters(
    assignments: pd.DataFrame, data_dir: str
) -> tuple[pd.DataFrame, np.ndarray]:
    """Check counts and distances; return the profiles and their distances to every centroid."""
    complaints = (
        run_sql_definition("stg_complaints", data_dir)
        .to_pandas()
        .dropna(subset=VEHICLE_COLUMNS)
    )
    counts = (
        complaints[is_single_component(complaints.component_norm)]
        .groupby([*VEHICLE_COLUMNS, "component_norm"])
        .size()
    )
    counts = counts.unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 10]
    assignments = assignments.set_index(VEHICLE_COLUMNS, verify_integrity=True)
    assert assignments.complaints.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0).loc[assignments.index]
    centroids = profiles.groupby(assignments.cluster_no.to_numpy()).mean()
    expected_distances = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[assignments.cluster_no].to_numpy(), axis=1
    )
    np.testing.assert_allclose(assignments.distance, expected_distances, atol=1e-9)
    return profiles, np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )


def test_clusters(spark, data_dir):
    assignments = run(queries.cluster_vehicle_profiles, spark, data_dir)

    profiles, distances = check_clusters(assignments, data_dir)

    assert set(assignments.cluster_no) <= set(range(8))
    assert (assignments.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    if len(profiles.drop_duplicates()) >= 50:
        assert assignments.cluster_no.nunique() == 8
        total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
        assert (assignments.distance**2).sum() <= 0.8 * total_sum_of_squares


def test_clustering_uses_all_components_at_high_cardinality(spark, tables):
    rows = [
        make_complaint(f"{vehicle}/{n}", model=f"M{vehicle}", component=component)
        for vehicle in range(120)
        for n, component in enumerate(
            [f"SHARED {vehicle % 8}"] * 8 + [f"{vehicle}/{n}" for n in range(10)]
        )
    ]
    data_dir = tables(raw_complaints=rows)
    assignments = run(queries.cluster_vehicle_profiles, spark, data_dir)

    profiles, distances = check_clusters(assignments, data_dir)

    assert profiles.shape[1] > 1200
    assert (assignments.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_single_vehicle_forms_one_cluster(spark, tables):
    data_dir = tables(raw_complaints=[make_complaint(n) for n in range(10)])
    assert collect_sorted_rows(queries.cluster_vehicle_profiles(spark, data_dir)) == [
        ("ACME", "ROADSTER", 2024, 10, 0, 0.0)
    ]


def make_baseline_complaints() -> list[dict]:
    """Build two years of constant-rate synthetic complaints with one narrative per component."""
    phrase_by_component = {
        "BRAKES": "the brake hose burst",
        "SEATS": "the seat rail cracked",
        "ENGINE": "the timing chain stalled",
        "WHEELS": "the lug stud wobbled",
    }
    return [
        make_complaint(
            f"{component}{month}",
            f"{2022 + month // 12}-{month % 12 + 1:02d}-15",
            component=component,
            payload={"Summary": f"At 30 mph {phrase}. The dealer found nothing."},
        )
        for component, phrase in phrase_by_component.items()
        for month in range(24)
    ]


def test_injected_spike_is_the_only_emerging_topic(spark, tables):
    spike_rows = [
        make_complaint(
            n,
            "2023-11-01",
            make="acme",
            component=None,
            payload={"summary": "BRAKE HOSE BURST!"},
        )
        for n in range(12)
    ]
    invalid_rows = [
        make_complaint("undated", None, payload={"Summary": "The brake hose burst."}),
        make_complaint("broken", raw_payload='{"Summary": "The brake hose burst.'),
        make_complaint("wordless", payload={"Summary": "123 ..."}),
    ]

    topics_df = queries.emerging_defect_topics(
        spark,
        tables(raw_complaints=make_baseline_complaints() + spike_rows + invalid_rows),
    )

    assert set(collect_sorted_rows(topics_df, "topic", "component")) == {
        ("brake hose burst", "brakes"),
        ("seat rail cracked", "seats"),
        ("timing chain stalled", "engine"),
        ("lug stud wobbled", "wheels"),
    }
    emerging = collect_sorted_rows(
        topics_df.where("is_emerging"),
        "topic",
        "quarter_start",
        "complaints",
        "expected",
    )
    assert emerging == [("brake hose burst", date(2023, 10, 1), 15, 24 * (13 / 50))]


def test_uniform_volume_increase_produces_no_emerging_topics(spark, tables):
    last_month = [
        row
        for row in make_baseline_complaints()
        if row["received_date"] == date(2023, 12, 15)
    ]
    extra_rows = [
        {**row, "complaint_pk": f"odi:{n}"} for n, row in enumerate(last_month * 20)
    ]
    topics_df = queries.emerging_defect_topics(
        spark, tables(raw_complaints=make_baseline_complaints() + extra_rows)
    )
    assert (
        topics_df.where("complaints = 23").count() == 4
        and topics_df.where("is_emerging").isEmpty()
    )


def test_topics_are_more_granular_than_components(spark, sample):
    topics = run(queries.emerging_defect_topics, spark, sample)
    assert topics.topic.nunique() > 5 * topics.component.nunique()
    assert not topics.duplicated(["topic", *VEHICLE_COLUMNS, "quarter_start"]).any()
    assert 0 < topics.is_emerging.mean() < 0.05
    assert not topics.topic.str.contains("parked van|guard rail|car ran").any()


def test_matching_ranks_by_phrase_then_vehicle_then_date(spark, tables):
    def make_brake_recall(key, report_date, text, make="Acme, Inc."):
        return make_recall(
            key,
            report_date,
            make=make,
            component="BRAKES",
            payload={"defect_summary": text},
        )

    def make_narrative_complaint(key, received_date, text, **overrides):
        return make_complaint(
            key,
            received_date,
            **{"component": None, **overrides},
            payload={"Summary": text},
        )

    recalls = [
        make_brake_recall(
            "early", "2022-03-01", "On some 2019 Coupe vehicles the brake hose burst."
        ),
        make_brake_recall(
            "late", "2023-03-01", "On some 2019 Coupe vehicles the brake hose burst."
        ),
        make_brake_recall(
            "van", "2021-01-01", "On some 2020 Model 3 vehicles the brake hose burst."
        ),
        make_brake_recall(
            "part",
            "2023-05-30",
            "On some 2024 Roadster vehicles the brake hose chafed.",
        ),
        make_brake_recall("rival", "2023-05-31", "The seat rail cracked.", make="BOLT"),
    ]
    complaints = [
        make_narrative_complaint(
            "after", "2023-06-01", "My brake hose burst.", component="BRAKES"
        ),
        make_narrative_complaint(
            "between", "2022-06-01", "My brake hose burst.", component="SEATS"
        ),
        make_narrative_complaint("before", "2020-06-01", "My brake hose burst."),
        make_narrative_complaint(
            "own",
            "2023-06-01",
            "My brake hose burst.",
            model="MODEL 3",
            model_year=2020,
        ),
        make_narrative_complaint(
            "sibling",
            "2023-06-01",
            "My brake hose burst.",
            model="MODEL Y",
            model_year=2020,
        ),
        make_narrative_complaint("other part", "2023-06-01", "The timing chain burst."),
        make_narrative_complaint("vague", "2023-06-01", "The brake hose is odd."),
        make_narrative_complaint(
            "none", "2023-06-01", "The seat rail cracked. The dealer found nothing."
        ),
        make_narrative_complaint("undated", None, "My brake hose burst."),
    ]
    data_dir = tables(
        raw_complaints=[{**row, "make": "OTHER"} for row in make_baseline_complaints()]
        + complaints,
        raw_recalls=recalls,
        maker_names=[{"maker_name": "ACME, INC.", "brand": "ACME"}],
    )

    matches_df = queries.match_complaints_to_recalls(spark, data_dir)

    assert collect_sorted_rows(
        matches_df, "complaint_pk", "recall_pk", "shared_phrase", "same_component"
    ) == [
        ("odi:after", "nhtsa:late", "brake hose burst", True),
        ("odi:before", "nhtsa:van", "brake hose burst", None),
        ("odi:between", "nhtsa:early", "brake hose burst", False),
        ("odi:own", "nhtsa:van", "brake hose burst", None),
        ("odi:sibling", "nhtsa:late", "brake hose burst", None),
        ("odi:undated", "nhtsa:late", "brake hose burst", None),
    ]
    assert collect_sorted_rows(
        matches_df.where("score > 75"), "complaint_pk", "score"
    ) == [("odi:own", 100)]


def test_matches_mostly_agree_with_held_out_component_labels(spark, sample):
    matches = run(queries.match_complaints_to_recalls, spark, sample)
    assert matches.complaint_pk.is_unique and len(matches) > 5000
    assert matches.same_component.dropna().mean() > 0.75
