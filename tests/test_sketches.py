"""Tests that sketch estimates match exact results within their stated error bounds."""

import bisect
from collections import Counter

import pytest
from pyspark.sql import functions as F

from defectlens.analytics import queries, sketches
from defectlens.operators.bloom import build_bloom_filter, probe_bloom_filter
from tests.messy_data import MessyDataGenerator
from tests.support import run_sql_definition, collect_sorted_rows, write_tables


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    rows_by_table = (
        MessyDataGenerator(seed=2).tables() if request.param == "messy" else {}
    )
    return write_tables(tmp_path_factory.mktemp(request.param), **rows_by_table)


def test_approx_affected_cars_is_within_error_bounds(spark, data_dir):
    vins_by_make_year = {}
    for make, received_date, vin in collect_sorted_rows(
        run_sql_definition("complaint_details", data_dir),
        "make",
        "received_date",
        "vin",
    ):
        if None not in (make, received_date, vin):
            vins_by_make_year.setdefault(make.upper(), {}).setdefault(
                received_date.year, []
            ).append(vin)

    actual_rows = collect_sorted_rows(queries.approx_affected_cars(spark, data_dir))

    assert [row[:2] for row in actual_rows] == sorted(
        (m, y) for m in vins_by_make_year for y in vins_by_make_year[m]
    )
    for make, year, complaint_count, car_count, cumulative_car_count in actual_rows:
        cumulative_vins = {
            vin
            for received_year, vins in vins_by_make_year[make].items()
            if received_year <= year
            for vin in vins
        }
        assert complaint_count == len(vins_by_make_year[make][year])
        assert car_count == pytest.approx(
            len(set(vins_by_make_year[make][year])), rel=0.05, abs=2
        )
        assert cumulative_car_count == pytest.approx(
            len(cumulative_vins), rel=0.05, abs=2
        )


def test_approx_mileage_quantiles_are_within_rank_error(spark, data_dir):
    mileages = {}
    for component, mileage in collect_sorted_rows(
        run_sql_definition("complaint_details", data_dir), "component_norm", "mileage"
    ):
        if None not in (component, mileage):
            mileages.setdefault(component, []).append(mileage)

    actual_rows = collect_sorted_rows(queries.approx_mileage_quantiles(spark, data_dir))

    assert [row[:2] for row in actual_rows] == sorted(
        (component, len(values)) for component, values in mileages.items()
    )
    for component, count, *estimates in actual_rows:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.1, 0.5, 0.9)):
            min_rank = bisect.bisect_left(mileages[component], estimate) + 1
            max_rank = bisect.bisect_right(mileages[component], estimate)
            tolerance = 0.01 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def assert_heavy_hitters(actual_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {
        (vehicle, component): estimate
        for vehicle, component, estimate, _ in actual_rows
    }
    assert len(estimates) == len(actual_rows)
    assert all(row[-1] == total for row in actual_rows)
    assert {
        series for series, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for series, estimate in estimates.items():
        assert exact_counts[series] >= 0.001 * total
        assert abs(estimate - exact_counts[series]) <= 0.001 * total


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    series_keys = collect_sorted_rows(
        run_sql_definition("fact_complaints", data_dir), "vehicle_id", "component_id"
    )
    exact_counts = Counter(key for key in series_keys if key[1] is not None)
    assert_heavy_hitters(
        collect_sorted_rows(queries.approx_heavy_series(spark, data_dir)), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    """Series 0 to 299 have 1, 3, 5, ..., 599 rows, covering both sides of both thresholds."""
    permuted_id = F.pmod(F.col("id") * 7919, F.lit(250_000))
    vehicle_id = (
        F.when(permuted_id < 90_000, F.floor(F.sqrt(permuted_id)))
        .otherwise(permuted_id)
        .cast("string")
    )
    facts_df = spark.range(250_000).select(
        vehicle_id.alias("vehicle_id"), F.lit("c").alias("component_id")
    )
    assert_heavy_hitters(
        collect_sorted_rows(sketches.find_heavy_hitters(facts_df)),
        Counter(collect_sorted_rows(facts_df)),
    )


def test_approx_known_keys_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    stored_keys = {
        key
        for key, in collect_sorted_rows(
            run_sql_definition("latest_complaints", data_dir), "complaint_pk"
        )
    }
    incoming_key_counts = Counter(
        key
        for _, key in collect_sorted_rows(
            run_sql_definition("key_complaint_records", data_dir)
        )
    )

    actual_rows = collect_sorted_rows(queries.approx_known_keys(spark, data_dir))

    assert [row[:2] for row in actual_rows] == sorted(incoming_key_counts.items())
    assert all(
        might_contain is True
        for key, _, might_contain in actual_rows
        if key in stored_keys
    )
    false_positive_flags = [
        might_contain for key, _, might_contain in actual_rows if key not in stored_keys
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_bloom_filter_size_and_false_positive_rate_are_bounded(spark):
    keys_df = spark.range(200_000).select(
        "id", F.format_string("odi:%d", "id").alias("key")
    )
    is_stored = F.col("id") < 100_000
    bloom_df = build_bloom_filter(keys_df.where(is_stored), "key")

    matches_df = probe_bloom_filter(keys_df, "key", bloom_df, "maybe").where("maybe")

    assert matches_df.where(is_stored).count() == 100_000
    assert matches_df.where(~is_stored).count() < 1000
    assert bloom_df.count() * len(bloom_df.columns) * 8 < 2.1 * 100_000
