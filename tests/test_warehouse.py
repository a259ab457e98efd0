"""Tests for staging, the star schema, the mart, and their build, refresh and validation jobs."""

import hashlib
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from defectlens.ingest.compaction import compact
from defectlens.plans import build, queries, star
from defectlens.plans.kpis import MART
from defectlens.plans.refresh import refresh_mart
from defectlens.schemas import COMPLAINTS, FEEDS, RECALLS
from defectlens.sinks.table import PartitionLayout
from tests.messy_data import MessyDataGenerator
from tests.support import (
    assert_same_rows,
    at,
    make_complaint,
    run_sql_definition,
    create_df,
    make_recall,
    collect_sorted_rows,
)

MEASURES = (
    "complaint_count",
    "complaints_7d",
    "complaints_30d",
    "complaints_7d_growth",
)


def populate_raw_tables(warehouse, rows_by_table):
    for feed in FEEDS:
        warehouse.raw(feed).adopt(
            create_df(feed.raw_table, rows_by_table.get(feed.raw_table, []))
        )


def test_staging_trims_only_spaces_and_keeps_latest_version(spark, tables):
    latest = make_complaint(
        1, None, make="  Acme ", component=" SERVICE \t Brakes ", ingested_at=at(1)
    )
    rows = [
        make_complaint(1, make="OLD"),
        *[latest] * 2,
        make_complaint(2, make="   ", component="\tÉcran\xa0"),
    ]
    queries.stg_complaints(spark, tables(raw_complaints=rows))
    assert collect_sorted_rows(
        spark.table("stg_complaints"), "complaint_pk", "make", "component_norm"
    ) == [
        ("odi:1", "Acme", "service brakes"),
        ("odi:2", None, " écran\xa0"),
    ]


def test_facts_derive_dimension_keys_by_hashing(spark, tables):
    rows = [
        make_complaint(1),
        make_complaint(2, make=None, component=None),
        make_complaint(3, None),
    ]
    facts_df = queries.fact_complaints(spark, tables(raw_complaints=rows))

    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    assert collect_sorted_rows(
        facts_df, "complaint_pk", "vehicle_id", "component_id"
    ) == [
        ("odi:1", md5("ACME|ROADSTER|2024"), md5("steering")),
        ("odi:2", md5("|ROADSTER|2024"), None),
    ]


def test_daily_kpis_use_row_windows_and_calendar_kpis_use_date_windows(spark, tables):
    days = [f"2024-01-0{n}" for n in range(1, 9)] + ["2024-03-01"]
    data_dir = tables(
        raw_complaints=[
            make_complaint(f"{d}/{n}", d)
            for daily_count, d in enumerate(days, 1)
            for n in range(daily_count)
        ]
    )
    assert collect_sorted_rows(queries.daily_quality_kpis(spark, data_dir), *MEASURES)[
        -3:
    ] == [
        (7, 28, 28, None),
        (8, 35, 36, 34),
        (9, 42, 45, 39),
    ]
    assert collect_sorted_rows(
        queries.calendar_quality_kpis(spark, data_dir), *MEASURES
    )[-3:] == [
        (7, 28, 28, 28),
        (8, 35, 36, 34),
        (9, 9, 9, 9),
    ]


def test_constant_series_fills_both_window_frames(spark, tables):
    days = [(date(2024, 1, 1) + timedelta(days=2 * n)).isoformat() for n in range(31)]
    mart_df = queries.daily_quality_kpis(
        spark, tables(raw_complaints=[make_complaint(d, d) for d in days])
    )
    assert collect_sorted_rows(mart_df, "date_id", *MEASURES)[-1][1:] == (1, 7, 30, 0)


def test_mart_joins_recalls_and_complaints_only_on_non_null_keys(spark, tables):
    make_only_fields = {"model": None, "model_year": None}
    data_dir = tables(
        raw_recalls=[make_recall(1), make_recall(2, component=None)],
        raw_complaints=[
            make_complaint(1, **make_only_fields),
            make_complaint(2, component=None, **make_only_fields),
            make_complaint(3, make=None),
            make_complaint(4, make="A|B", model="C"),
            make_complaint(5, None, make="A", model="B|C"),
        ],
    )
    mart_df = queries.daily_quality_kpis(spark, data_dir)
    assert collect_sorted_rows(
        mart_df, "make", "component", "recall_count", *MEASURES[:2]
    ) == [
        (None, "steering", 0, 1, 1),
        ("A", "steering", 0, 1, 1),
        ("ACME", None, 0, 1, 1),
        ("ACME", None, 1, 0, 1),
        ("ACME", "steering", 1, 1, 1),
        ("A|B", "steering", 0, 1, 1),
    ]


def test_build_publishes_all_models_to_catalog(spark, warehouse, tables):
    rows_by_table = MessyDataGenerator(seed=5).tables()
    populate_raw_tables(warehouse, rows_by_table)
    data_dir = tables(**rows_by_table)

    for name in build.rebuild(warehouse):
        namespace = "stg" if name.startswith("stg_") else "mart"
        assert_same_rows(
            spark.table(f"{namespace}.{name}"), run_sql_definition(name, data_dir)
        )


def test_failed_build_preserves_previous_models(spark, warehouse, monkeypatch):
    populate_raw_tables(warehouse, {"raw_complaints": [make_complaint(1)]})
    before_rows = collect_sorted_rows(
        build.describe_models(build.rebuild(warehouse)).where("stored_as = 'table'")
    )
    warehouse.raw(COMPLAINTS).upsert(
        create_df("raw_complaints", [make_complaint(2, "2024-05-05", make="B")])
    )
    failing_col = F.raise_error("boom").cast("int")
    monkeypatch.setattr(star, "fact", lambda df, feed: df.select(failing_col))

    with pytest.raises(Exception, match="boom"):
        build.rebuild(warehouse)

    after_df = build.describe_models(build.publish(warehouse)).where(
        "stored_as = 'table'"
    )
    assert collect_sorted_rows(after_df) == before_rows


def test_crash_before_any_model_commit_preserves_previous_build(
    warehouse, crash_on_commit
):
    populate_raw_tables(warehouse, {"raw_complaints": [make_complaint(1)]})
    expected_rows = {
        name: collect_sorted_rows(df) for name, df in build.rebuild(warehouse).items()
    }
    warehouse.raw(RECALLS).upsert(
        create_df("raw_recalls", [make_recall(1, component="SEATS")])
    )
    warehouse.raw(COMPLAINTS).upsert(
        create_df("raw_complaints", [make_complaint(2, "2024-01-05")])
    )

    for failing_model in build.STORED_MODELS:
        with crash_on_commit(build.get_model_table(warehouse, failing_model)):
            build.build_current_models(warehouse)
        assert {
            build.last_completed_version(warehouse, name)
            for name in build.STORED_MODELS
        } == {1}

    published_models = build.publish(warehouse)
    assert all(
        collect_sorted_rows(published_models[name]) == expected_rows[name]
        for name in build.STORED_MODELS
    )


def test_refresh_matches_full_recompute_after_corrections(
    warehouse, tables, crash_on_commit
):
    complaints_by_pk = {
        row["complaint_pk"]: row
        for row in [
            *(make_complaint(n, f"2024-01-{n + 10}") for n in range(10)),
            make_complaint("piped", make="A|B", model="C"),
            make_complaint("orphan", make=None, model="X|Y"),
        ]
    }
    populate_raw_tables(
        warehouse,
        {"raw_complaints": complaints_by_pk.values(), "raw_recalls": [make_recall(1)]},
    )
    raw_table = warehouse.raw(COMPLAINTS)
    mart_table = build.get_model_table(warehouse, MART)

    def upsert_corrections(*rows):
        complaints_by_pk.update({row["complaint_pk"]: row for row in rows})
        raw_table.upsert(create_df("raw_complaints", rows))

    def assert_refresh_matches_sql():
        refresh_mart(warehouse)
        data_dir = tables(
            raw_complaints=complaints_by_pk.values(), raw_recalls=[make_recall(1)]
        )
        assert_same_rows(mart_table.read(), run_sql_definition(MART, data_dir))

    assert_refresh_matches_sql()
    upsert_corrections(
        make_complaint("late", "2019-01-01"),
        make_complaint(3, component="SEATS"),
        make_complaint(4, None),
    )
    with crash_on_commit(mart_table):
        refresh_mart(warehouse)
    compact(raw_table)
    assert_refresh_matches_sql()
    upsert_corrections(
        make_complaint(5, "2024-02-02"),
        make_complaint(6, None),
        make_complaint(3),
        make_complaint(7),
    )
    compact(raw_table)
    # A make/model variant with a colliding vehicle ID relabels every row with that ID,
    # even when its complaint has no date and a different component.
    upsert_corrections(
        make_complaint("twin", None, make="A", model="B|C", component="SEATS"),
        make_complaint("parent", None, make="|X", model="Y", component=None),
    )
    assert_refresh_matches_sql()
    upsert_corrections(make_complaint("twin"), make_complaint("parent"))
    assert_refresh_matches_sql()
    del complaints_by_pk["odi:piped"]
    raw_table.replace(create_df("raw_complaints", complaints_by_pk.values()))
    assert_refresh_matches_sql()

    version = mart_table.version()
    assert refresh_mart(warehouse).isEmpty() and mart_table.version() == version


def test_refresh_reports_changes_to_unlabeled_and_relabeled_series(warehouse, tables):
    null_fields = {"model": None, "model_year": None, "component": None}
    recalls = [make_recall(1, component=None)] * 2
    initial_rows = [
        *[make_complaint(1, make=None, **null_fields)] * 2,
        make_complaint(2, make="A|B", model="C"),
        make_complaint(3, None, make="A", model="B|C"),
        make_complaint(4, make=None, model="X|Y"),
    ]
    updated_rows = [
        make_complaint(1, ingested_at=at(1), **null_fields),
        make_complaint(3, None, make="|X", model="Y", ingested_at=at(1)),
    ]
    populate_raw_tables(
        warehouse, {"raw_recalls": recalls, "raw_complaints": initial_rows}
    )
    refresh_mart(warehouse)
    before_rows, after_rows = (
        set(
            collect_sorted_rows(
                run_sql_definition(
                    MART, tables(raw_recalls=recalls, raw_complaints=rows)
                )
            )
        )
        for rows in (initial_rows, initial_rows + updated_rows)
    )

    warehouse.raw(COMPLAINTS).upsert(create_df("raw_complaints", updated_rows))
    changes = collect_sorted_rows(refresh_mart(warehouse))

    expected = {
        ("removed" if row in before_rows else "added", *row)
        for row in before_rows ^ after_rows
    }
    assert set(changes) == expected and len(changes) == len(expected) == 7
    for batch in (updated_rows, []):
        warehouse.raw(COMPLAINTS).upsert(create_df("raw_complaints", batch))
        assert refresh_mart(warehouse).isEmpty()


def test_refresh_finds_colliding_ids_in_counts_without_dedicated_shard(
    warehouse, tables
):
    initial_rows = [
        make_complaint(1, make="A|B", model="C"),
        make_complaint(2, make=None, model="X|Y"),
    ]
    late_rows = [
        make_complaint(3, make="A", model="B|C"),
        make_complaint(4, None, make="|X", model="Y"),
    ]
    populate_raw_tables(warehouse, {"raw_complaints": initial_rows * 2})
    refresh_mart(warehouse)
    counts_table = build.get_model_table(warehouse, build.DAILY_COUNTS)
    series_layout = PartitionLayout("shard", build.series_shard(), star.DAY_KEY)
    counts_table.commit(
        counts_table.prepare(
            counts_table.read(), tag=counts_table.tag(), layout=series_layout
        )
    )
    warehouse.raw(COMPLAINTS).upsert(create_df("raw_complaints", late_rows))

    refresh_mart(warehouse)

    expected = run_sql_definition(MART, tables(raw_complaints=initial_rows + late_rows))
    assert_same_rows(build.get_model_table(warehouse, MART).read(), expected)


def test_refresh_skips_unaffected_series(warehouse):
    populate_raw_tables(
        warehouse,
        {"raw_complaints": [make_complaint(1), make_complaint(2, component="SEATS")]},
    )
    refresh_mart(warehouse)
    mart_table = build.get_model_table(warehouse, MART)
    # Write an invalid sentinel value that is only overwritten if the series is recomputed.
    mart_table.replace(
        mart_table.read().withColumn("complaints_30d", F.lit(-1).cast("long")),
        mart_table.tag(),
    )
    warehouse.raw(COMPLAINTS).upsert(create_df("raw_complaints", [make_complaint(3)]))

    changes_df = refresh_mart(warehouse)

    assert collect_sorted_rows(changes_df, "change_type", "complaint_count") == [
        ("added", 2),
        ("removed", 1),
    ]
    assert collect_sorted_rows(mart_table.read(), "component", "complaints_30d") == [
        ("seats", -1),
        ("steering", 2),
    ]
