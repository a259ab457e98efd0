"""Tests for physical plan properties that keep jobs fast on large or skewed tables."""

import re
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.ingest.pages import PageScan
from defectlens.ingest.queries import map_complaint_records
from defectlens.ingest.settings import resolve_settings
from defectlens.jobs import JOBS
from defectlens.operators.joins import lookup_join
from defectlens.plans import build, publishing, star
from defectlens.plans.kpis import MART, daily_quality_kpis
from defectlens.plans.refresh import refresh_mart
from defectlens.schemas import COMPLAINTS, RECALLS
from defectlens.sinks.scratch import materialize
from defectlens.sinks.table import PRESENT, PartitionLayout, Table
from defectlens.streaming import loads, monitors
from defectlens.streaming.replay import run_available_now
from tests.support import (
    Inbox,
    at,
    make_complaint,
    create_df,
    pages,
    make_recall,
    collect_sorted_rows,
)

# Settings that make Spark plan small tables as if they were very large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}

MULTI_SERIES_COMPLAINTS = [
    make_complaint(n, f"2024-0{1 + n % 4}-01", component=f"PART {n}") for n in range(80)
]
ID_COLLISION_COMPLAINTS = [
    make_complaint("one", make="A|B", model="C"),
    make_complaint("twin", make="A", model="B|C"),
]


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its executed plan, stripping AQE initial plans at every level."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(
        r"^([ :]*)\+- == Initial Plan ==\n(?:\1   .*\n?)*", "", plan, flags=re.MULTILINE
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows read from files. Adaptive execution must be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).longMetric("numOutputRows").value() for i in range(scans.size())
    )


@pytest.fixture
def mart_writes(warehouse, configure):
    """Spy on mart writes, with AQE disabled as :func:`count_scanned_rows` requires."""
    configure({"spark.sql.adaptive.enabled": "false"})
    mart = build.get_model_table(warehouse, MART)
    with patch.object(mart, "prepare", wraps=mart.prepare) as spy:
        yield spy


def test_mart_prunes_payload_column_and_sorts_each_series_once(
    spark, data_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    daily_df = star.daily_events(star.read_events(spark, data_dir))
    daily_plan = get_final_plan(daily_df)
    rolling_plan = get_final_plan(daily_quality_kpis(materialize(daily_df, "test")))

    assert (
        "ReadSchema: struct<complaint_pk" in daily_plan
        and "raw_payload" not in daily_plan
    )
    assert len(re.findall(r"WindowGroupLimit .*, Partial", daily_plan)) == 2
    # Only vehicles whose IDs can collide need extra operators, which sit below the union.
    above_union, _, below_union = rolling_plan.partition("Union")
    assert above_union.count("Exchange") == rolling_plan.count("Sort [") == 1
    assert "Join" not in above_union and "Contains(concat_ws" in below_union


def test_mapping_parses_json_once_in_jvm_without_shuffle(spark, data_dir):
    plan = get_final_plan(map_complaint_records(spark, data_dir))
    assert plan.count("from_json(StructField(ODINumber") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_lookup_join_splits_skewed_key_when_broadcast_is_disabled(spark, configure):
    configure(LARGE_DATA_CONF)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    df = spark.range(0, 150_000, 1, 8).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("value")
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined_df.groupBy("key").max("value", "count"))


def test_extraction_uses_skew_join_when_one_run_dominates(configure):
    configure(
        {**LARGE_DATA_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    bodies = [
        [{"make": "ACME", "n": hash((page, n))} for n in range(200)]
        for page in range(60)
    ]
    responses = [(0, 1000 * page, 200, body) for page, body in enumerate([*bodies, []])]
    scan = PageScan(create_df("recall_pages", pages(*responses)))
    settings = resolve_settings(create_df("ingest_runs", [{"run_id": 0, "make": "A"}]))
    assert "skew=true" in get_final_plan(scan.extract(settings))


def test_small_key_lookup_does_not_shuffle_table(spark, tmp_path, configure):
    table = Table(spark, str(tmp_path), ["id"])
    table.replace(spark.range(40_000))
    table.upsert(spark.range(20_000))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})

    result_df = table.read_keys(spark.range(19_999, 20_001))

    assert collect_sorted_rows(result_df) == [(19_999,), (20_000,)]
    assert re.findall("LeftAnti|LeftSemi", get_final_plan(result_df))[:2] == [
        "LeftAnti",
        "LeftSemi",
    ]


def test_upserts_larger_than_base_data_are_scanned_once(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        ["id"],
        layout=PartitionLayout("odd", F.col("id") % 2, ["id"]),
    )
    table.replace(
        spark.createDataFrame([(None, 0), (1, 0), (2, 0), (3, 0)], "id long, v long")
    )
    table.upsert(spark.range(4, 5000).withColumn("v", F.xxhash64("id")))
    assert collect_sorted_rows(table.read().where("v = 0"), "id") == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]

    changes = [
        (None, 7, True),
        (None, 7, True),
        (2, 0, False),
        (3, 0, False),
        (3, 7, True),
    ]
    table.upsert(spark.createDataFrame(changes, f"id long, v long, {PRESENT} boolean"))
    table.upsert(table.read().limit(0))

    plan = get_final_plan(table.read())
    assert plan.count("FileScan") == 2 and plan.count("Exchange") == 1
    assert collect_sorted_rows(table.read().where("v IN (0, 7)")) == [
        (None, 7),
        (1, 0),
        (3, 7),
    ]
    assert collect_sorted_rows(table.read(narrow=lambda df: df.where("v = 0"))) == [
        (1, 0)
    ]
    assert table.read(parts=F.col("odd") == 1).count() == 2500


def test_small_upsert_does_not_shuffle_base_data(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        ["id"],
        layout=PartitionLayout("odd", F.col("id") % 2, ["id"]),
    )
    table.replace(spark.range(40_000))
    table.upsert(spark.range(3))

    above_scan, _, _ = get_final_plan(table.read()).partition("FileScan")
    assert "BroadcastHashJoin" in above_scan and "Exchange" not in above_scan


def test_views_push_down_date_filter_without_shuffling_base_data(warehouse, configure):
    configure({**LARGE_DATA_CONF, "spark.sql.maxMetadataStringLength": "1000"})
    table = warehouse.raw(COMPLAINTS)
    table.upsert(create_df("raw_complaints", MULTI_SERIES_COMPLAINTS))
    table.upsert(create_df("raw_complaints", [make_complaint(1, "2024-03-03")]))
    publishing.create_namespaces(warehouse)

    for df in (publishing.publish_staging(warehouse, COMPLAINTS), table.read()):
        plan = get_final_plan(df.where("received_date = DATE '2024-03-01'"))
        above_scan, _, scan = plan.partition("FileScan")
        assert (
            "Join" in above_scan
            and "Exchange" not in above_scan
            and "Window" not in above_scan
        )
        assert "Bucketed: true" in scan.splitlines()[0]
        assert "EqualTo(received_date,2024-03-01)" in scan.splitlines()[0]


def corrupt_nonmatching_files(folder: str, column: str, value: object) -> int:
    """Corrupt Parquet files without ``value`` in ``column`` so reads fail; return their count."""
    files = Path(folder.removeprefix("file:")).rglob("*.parquet")
    nonmatching_files = [
        path
        for path in files
        if value not in pq.ParquetFile(path).read()[column].to_pylist()
    ]
    for file in nonmatching_files:
        file.write_bytes(b"spoiled on purpose")
    return len(nonmatching_files)


def test_date_range_read_prunes_month_partitions(warehouse):
    warehouse.raw(RECALLS).create()
    warehouse.raw(COMPLAINTS).upsert(
        create_df("raw_complaints", MULTI_SERIES_COMPLAINTS)
    )
    build.build_current_models(warehouse)

    for name in (COMPLAINTS.fact_model, MART):
        assert (
            corrupt_nonmatching_files(
                warehouse.mart(name).path, "date_id", date(2024, 3, 1)
            )
            == 3
        )
        assert (
            build.read_date_range(
                warehouse, name, date(2024, 3, 1), date(2024, 3, 31)
            ).count()
            == 20
        )


def test_mart_build_scans_daily_counts_once(warehouse, mart_writes):
    warehouse.raw(RECALLS).create()
    warehouse.raw(COMPLAINTS).upsert(
        create_df("raw_complaints", MULTI_SERIES_COMPLAINTS + ID_COLLISION_COMPLAINTS)
    )

    mart_df = build.build_current_models(warehouse)[MART]

    assert count_scanned_rows(mart_writes.call_args.args[0]) <= len(
        MULTI_SERIES_COMPLAINTS
    ) + 3 * len(ID_COLLISION_COMPLAINTS)
    assert collect_sorted_rows(
        mart_df.where("make != 'ACME'"), "make", "complaints_7d"
    ) == [("A", 2), ("A|B", 2)]


@pytest.mark.parametrize("shared", [[], ID_COLLISION_COMPLAINTS])
def test_refresh_scans_affected_days_once_per_diff_side(warehouse, mart_writes, shared):
    rows = MULTI_SERIES_COMPLAINTS + shared
    warehouse.raw(RECALLS).create()
    warehouse.raw(COMPLAINTS).upsert(create_df("raw_complaints", rows))
    refresh_mart(warehouse)
    new_rows = [{**row, "complaint_pk": f"{row['complaint_pk']}/2"} for row in rows]
    warehouse.raw(COMPLAINTS).upsert(create_df("raw_complaints", new_rows))

    assert refresh_mart(warehouse).count() == 2 * len(rows)

    diff_df = mart_writes.call_args.args[0]
    assert count_scanned_rows(diff_df) <= 2 * (
        len(MULTI_SERIES_COMPLAINTS) + 3 * len(shared)
    )
    assert ("Join" in get_final_plan(diff_df)) == bool(shared)


def test_model_read_does_not_repeat_partition_discovery(spark, warehouse, configure):
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "1"})
    table = warehouse.mart(
        "numbers", layout=PartitionLayout("odd", F.col("id") % 2, ["id"])
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup

    for row_count in (4, 6):
        table.replace(spark.range(row_count))
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        last_job_id = max(get_job_ids())
        df = table.read()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        assert max(get_job_ids()) == last_job_id and df.count() == row_count


def test_single_row_update_reads_one_bucket_and_shard_without_mart_scan(
    spark, warehouse, tmp_path
):
    complaint_inbox = Inbox(spark, tmp_path / "in", "raw_complaints")
    empty_recall_inbox = Inbox(spark, tmp_path / "none", "raw_recalls")
    warehouse.raw(RECALLS).upsert(create_df("raw_recalls", [make_recall(1)]))
    warehouse.raw(COMPLAINTS).upsert(
        create_df("raw_complaints", MULTI_SERIES_COMPLAINTS)
    )
    refresh_mart(warehouse)
    assert (
        corrupt_nonmatching_files(
            warehouse.raw(COMPLAINTS).path, "complaint_pk", "odi:7"
        )
        == 7
    )
    assert (
        corrupt_nonmatching_files(
            warehouse.mart(build.DAILY_COUNTS).path, "component_norm", "part 7"
        )
        > 20
    )
    assert corrupt_nonmatching_files(warehouse.raw(RECALLS).path, "make", "") > 0
    assert corrupt_nonmatching_files(warehouse.mart(MART).path, "make", "") > 0

    warehouse.raw(COMPLAINTS).upsert(
        create_df(
            "raw_complaints", [make_complaint(7, "2024-06-06", component="PART 7")]
        )
    )
    changes_df = refresh_mart(warehouse)
    complaint_inbox.deliver(
        [make_complaint(7, "2024-07-07", component="PART 7", ingested_at=at(1))]
    )
    run_available_now(
        loads.maintain_mart(
            warehouse,
            {RECALLS: empty_recall_inbox.stream, COMPLAINTS: complaint_inbox.stream},
        )
    )

    assert collect_sorted_rows(changes_df, "change_type", "date_id") == [
        ("added", date(2024, 6, 6)),
        ("removed", date(2024, 4, 1)),
    ]
    mart = build.get_model_table(warehouse, MART)
    last_commit_df = mart.read_commit(mart.commits()[-1])
    assert collect_sorted_rows(last_commit_df, "date_id") == [
        (date(2024, 6, 6),),
        (date(2024, 7, 7),),
    ]


def test_volume_monitor_reads_only_affected_bucket(spark, warehouse, tmp_path):
    complaint_inbox = Inbox(spark, tmp_path / "in", "raw_complaints")
    job = monitors.monitor_volume(warehouse, complaint_inbox.stream)
    complaint_inbox.deliver(MULTI_SERIES_COMPLAINTS)
    run_available_now(job)
    assert (
        corrupt_nonmatching_files(
            warehouse.audit("complaint_dates").path, "complaint_pk", "odi:7"
        )
        == 7
    )

    complaint_inbox.deliver([make_complaint(7, "2024-01-01", ingested_at=at(1))])
    run_available_now(job)

    assert collect_sorted_rows(monitors.get_volume_table(warehouse).read(), "n") == [
        (19,),
        (20,),
        (20,),
        (21,),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "component_signal_ratios",
        "state_component_hotspots",
        "top_components_per_vehicle",
    ],
)
def test_totals_use_single_scan_without_cross_join(spark, data_dir, name):
    plan = get_final_plan(JOBS[name](spark, data_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert plan.count("FileScan") == 1
