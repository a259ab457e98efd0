"""Tests for table storage: commits, upserts, constraints and the relational database sink."""

from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from defectlens.ingest.compaction import compact
from defectlens.ingest.setup import initialize
from defectlens.schemas import COMPLAINTS, RECALLS
from defectlens.session import map_concurrently
from defectlens.sinks import scratch
from defectlens.sinks.catalog import current_rows_sql
from defectlens.sinks.database import (
    DatabaseTable,
    embedded_database_url,
)
from defectlens.sinks.raw_table import ConstraintError
from defectlens.sinks.table import PRESENT, ConcurrentWriteError, Table
from defectlens.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    make_complaint,
    create_df,
    make_recall,
    collect_sorted_rows,
)


def create_pairs_df(*rows):
    keys, values = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"k": pa.array(keys, pa.string()), "v": pa.array(values, pa.int64())}
    )
    return SparkSession.active().createDataFrame(table)


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "a table"), ["k"])
    seeded_table.replace(create_pairs_df(("a", 1), ("b", 2), (None, 0)))
    return seeded_table


def test_upsert_inserts_and_updates_without_deleting(spark, table):
    before_df = table.read()
    table.upsert(create_pairs_df(("b", None), ("c", 3)))
    table.upsert(create_pairs_df())
    table.upsert(create_pairs_df((None, 9), ("c", 4)))

    expected = [(None, 9), ("a", 1), ("b", None), ("c", 4)]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(Table(spark, table.path, ["k"]).read()) == expected
    assert (
        collect_sorted_rows(spark.sql(current_rows_sql(table, ["k", "v"]))) == expected
    )
    assert (
        collect_sorted_rows(before_df)
        == collect_sorted_rows(table.read(version=1))
        == [(None, 0), ("a", 1), ("b", 2)]
    )


def test_upsert_writes_only_batch_rows(table):
    assert table.read_commit(table.upsert(create_pairs_df(("c", 3)))).count() == 1


def test_tombstoned_rows_are_hidden_unless_reinserted(spark, table):
    tombstones_df = create_pairs_df(("a", 1), ("b", 2)).withColumn(
        PRESENT, F.lit(False)
    )
    table.upsert(
        tombstones_df.union(create_pairs_df(("b", 5)).withColumn(PRESENT, F.lit(True)))
    )
    assert collect_sorted_rows(table.read()) == [(None, 0), ("b", 5)]
    assert collect_sorted_rows(spark.sql(current_rows_sql(table, ["k", "v"]))) == [
        (None, 0),
        ("b", 5),
    ]


def test_failed_write_preserves_data_and_allows_later_writes(table):
    failing_df = create_pairs_df(("a", 5)).withColumn(
        "v", F.raise_error("disk on fire").cast("long")
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="disk on fire"):
            write(failing_df)
    table.upsert(create_pairs_df(("c", 3)))
    assert collect_sorted_rows(table.read()) == [
        (None, 0),
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_stale_commit_is_rejected(table):
    stale_commit = table.prepare(create_pairs_df(("slow", 1)))
    table.replace(create_pairs_df(("fast", 1)))
    with pytest.raises(ConcurrentWriteError):
        table.commit(stale_commit)
    assert collect_sorted_rows(table.read()) == [("fast", 1)]


def test_only_one_writer_commits_when_both_pass_version_check(
    spark, table, monkeypatch
):
    other_writer = Table(spark, table.path, ["k"])
    slow_commit = other_writer.prepare(create_pairs_df(("slow", 1)))
    fast_commit = table.prepare(create_pairs_df(("fast", 1)))
    monkeypatch.setattr(other_writer, "version", lambda: 1)
    table.commit(fast_commit)

    with pytest.raises(ConcurrentWriteError):
        other_writer.commit(slow_commit)

    assert collect_sorted_rows(Table(spark, table.path, ["k"]).read()) == [("fast", 1)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_upsert_newer_ignores_stale_rows_even_after_compaction(table):
    table.upsert_newer(create_pairs_df(("a", 7), ("a", 5), ("b", 1)), ["v"])
    table.compact()
    table.upsert_newer(create_pairs_df(("a", 6), ("c", 1)), ["v"])
    assert collect_sorted_rows(table.read()) == [
        (None, 0),
        ("a", 7),
        ("b", 2),
        ("c", 1),
    ]
    assert len(table.live_commits()) == 2


def test_change_history_survives_compaction_but_not_replace(table):
    table.upsert(create_pairs_df(("a", 5), ("c", 3)))
    table.compact()
    table.upsert(create_pairs_df(("a", 6)))
    before_df, after_df = table.changes(1, 4)
    assert (collect_sorted_rows(before_df), collect_sorted_rows(after_df)) == (
        [("a", 1)],
        [("a", 6), ("c", 3)],
    )
    assert [collect_sorted_rows(df) for df in table.changes(2, 3)] == [[], []]
    table.replace(create_pairs_df())
    assert table.changes(4, 5) is None


def test_merging_upsert_commits_preserves_read_results(spark, table, monkeypatch):
    monkeypatch.setattr("defectlens.sinks.table.MAX_UNMERGED", 3)
    table.upsert(create_pairs_df(("a", 1)).withColumn(PRESENT, F.lit(False)))
    for i in range(6):
        table.upsert(create_pairs_df(("b", i), (f"new {i % 2}", i)), tag=str(i))
        assert len(table.live_commits()) <= 4

    expected = [(None, 0), ("b", 5), ("new 0", 4), ("new 1", 5)]
    reopened = Table(spark, table.path, ["k"])
    assert collect_sorted_rows(reopened.read()) == expected and reopened.tag() == "5"
    assert (
        collect_sorted_rows(spark.sql(current_rows_sql(reopened, ["k", "v"])))
        == expected
    )
    before_df, after_df = reopened.changes(1, reopened.version())
    assert (collect_sorted_rows(before_df), collect_sorted_rows(after_df)) == (
        [("a", 1), ("b", 2)],
        expected[1:],
    )


def test_missing_raw_columns_use_defaults(warehouse):
    started_at = datetime.now(UTC)
    warehouse.raw(RECALLS).upsert(
        create_pairs_df(("nhtsa:1", 1)).toDF("recall_pk", "raw_payload")
    )
    ((source, make, ingested_at),) = collect_sorted_rows(
        warehouse.raw(RECALLS).records(), "source", "make", "ingested_at"
    )
    assert (source, make) == ("socrata", None)
    assert started_at <= ingested_at <= datetime.now(UTC)


@pytest.mark.parametrize(
    "rows",
    [
        *([make_recall(2, **{name: None})] for name in RECALLS.required),
        [make_recall(2), make_recall(2)],
    ],
)
def test_raw_table_rejects_null_required_columns_and_duplicate_keys(warehouse, rows):
    table = warehouse.raw(RECALLS)
    table.upsert(create_df("raw_recalls", [make_recall(1)]))
    with pytest.raises(ConstraintError):
        table.upsert(create_df("raw_recalls", [make_recall(3), *rows]))
    assert collect_sorted_rows(table.records(), "recall_pk") == [("nhtsa:1",)]


def test_reinitializing_preserves_existing_rows(spark, warehouse):
    initialize(warehouse)
    assert (
        spark.table("raw.complaints").dtypes == create_df("raw_complaints", []).dtypes
    )
    warehouse.raw(RECALLS).upsert(
        create_df("raw_recalls", [make_recall(1, make="LOADED")])
    )
    seed_rows = [
        make_recall(1, ingested_at=at(9)),
        make_recall(2, make="OLD"),
        make_recall(2, ingested_at=at(1)),
    ]

    initialize(warehouse, {RECALLS: create_df("raw_recalls", seed_rows)})

    assert all(spark.catalog.databaseExists(name) for name in ("raw", "stg", "mart"))
    assert collect_sorted_rows(spark.table("raw.recalls"), "recall_pk", "make") == [
        ("nhtsa:1", "LOADED"),
        ("nhtsa:2", "ACME"),
    ]


def test_compaction_partitions_latest_rows_by_month_and_sorts_within_files(warehouse):
    table = warehouse.raw(COMPLAINTS)
    rows = [
        make_complaint(n, f"2024-01-{28 - n % 9}", make=f"M{n % 4}") for n in range(60)
    ]
    table.upsert(
        create_df("raw_complaints", [*rows, make_complaint("moved", "2023-05-05")])
    )
    table.upsert(create_df("raw_complaints", [make_complaint("moved", None)]))
    before_df = table.read()

    compact(table)

    assert_same_rows(table.read(), before_df)
    (commit,) = table.live_commits()
    files = sorted(Path(table.folder(commit).removeprefix("file:")).glob("*/*.parquet"))
    assert {path.parent.name for path in files} == {
        "received_month=2024-01",
        "received_month=undated",
    }
    for path in files:
        arrow_table = pq.ParquetFile(path).read(["received_date", "make"])
        assert [
            tuple(row.values()) for row in arrow_table.to_pylist()
        ] == collect_sorted_rows(arrow_table)


def test_raw_table_is_readable_without_catalog_entries(spark, tmp_path):
    root = str(tmp_path / "it's a warehouse")
    table = Warehouse(spark, root).raw(COMPLAINTS)
    table.upsert(
        create_df("raw_complaints", [make_complaint(1), make_complaint(2, None)])
    )
    compact(table)
    expected = collect_sorted_rows(table.read())
    for commit in table.commits():
        spark.sql(f"DROP TABLE {table.sql_source(commit)}")

    reopened = Warehouse(spark, root).raw(COMPLAINTS)

    assert (
        collect_sorted_rows(reopened.read(1))
        == collect_sorted_rows(reopened.read(2))
        == expected
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = "hdfs://shared/checkpoints/"
    assert scratch.scratch_path(mock_spark, "x").startswith(
        "hdfs://shared/checkpoints/defectlens/x-"
    )

    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    for mock_spark.sparkContext.master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.scratch_path(mock_spark, "x")


def test_temporary_scratch_deletes_only_files_created_in_scope(spark):
    def write_scratch_file(_=None) -> Path:
        file, *_ = scratch.materialize(spark.range(1), "test").inputFiles()
        return Path(file.removeprefix("file:"))

    existing_path = write_scratch_file()
    with pytest.raises(ZeroDivisionError), scratch.temporary_scratch(spark):
        temp_paths = [
            write_scratch_file(),
            *map_concurrently(write_scratch_file, range(2)),
        ]
        assert all(path.exists() for path in temp_paths)
        raise ZeroDivisionError

    assert not any(path.exists() for path in temp_paths)
    assert (
        existing_path.exists()
        and write_scratch_file().parents[1] == existing_path.parents[1]
    )


@pytest.fixture
def database(spark, tmp_path):
    table = DatabaseTable(
        spark, embedded_database_url(spark, str(tmp_path)), "recalls", RECALLS
    )
    assert table.create() and not table.create()
    return table


def test_database_round_trips_edge_case_values(database):
    rows = [
        make_recall(
            "1", make="", source_id=None, component=" é🚗\t ", ingested_at=at(1 / 60e6)
        ),
        make_recall("1 ", "1901-01-01", raw_payload="x" * 100_000),
        make_recall(
            "a", None, source_updated_at=datetime(2024, 11, 3, 4, 0, tzinfo=UTC)
        ),
        make_recall("A", "9999-12-31"),
        make_recall("it's", "0001-01-01"),
    ]
    for batch in (rows[:1], rows[1:], rows[:1]):
        database.upsert(create_df("raw_recalls", batch))
    assert_same_rows(database.read(), create_df("raw_recalls", rows))


def test_failed_database_upsert_leaves_table_unchanged(database):
    database.upsert(create_df("raw_recalls", [make_recall(1)]))
    with pytest.raises(Py4JJavaError, match="NULL"):
        database.upsert(
            create_df(
                "raw_recalls", [make_recall(1, make="NEW"), make_recall(2, source=None)]
            )
        )
    assert collect_sorted_rows(database.read(), "recall_pk", "make") == [
        ("nhtsa:1", "ACME")
    ]


def test_database_upsert_deduplicates_rows_staged_by_task_retry(database):
    database.upsert(create_df("raw_recalls", [make_recall(1), make_recall(1)]))
    assert database.read().count() == 1
