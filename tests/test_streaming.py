"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

from datetime import date
from pathlib import Path

import pytest
from defectlens.ingest.uploads import get_rejected_files_table
from defectlens.plans.build import get_model_table
from defectlens.plans.kpis import MART
from defectlens.plans.staging import stage
from defectlens.schemas import COMPLAINTS, RECALLS
from defectlens.streaming import loads, monitors
from defectlens.streaming.replay import run_available_now
from tests.support import (
    Inbox,
    at,
    make_complaint,
    create_df,
    make_feed_rows,
    make_recall,
    collect_sorted_rows,
    make_upload_rows,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table_name: Inbox(spark, tmp_path / table_name, table_name)


def delete_last_checkpoint_commit(warehouse) -> None:
    """Simulate a crash between writing a batch's output and committing it to the checkpoint."""
    (checkpoint_dir,) = Path(warehouse.root.removeprefix("file:"), "streams").iterdir()
    last_commit = max((checkpoint_dir / "commits").glob("[0-9]*"))
    for path in (checkpoint_dir / "commits").glob(f"*{last_commit.name}*"):
        path.unlink()


def test_rejected_file_does_not_stop_stream(warehouse, inbox, crash_on_commit):
    upload_inbox = inbox("upload_files")
    job = loads.load_file_stream(warehouse, upload_inbox.stream)

    upload_inbox.deliver(
        make_upload_rows(
            "[", [{"nhtsa_id": "1", "make": "LAST"}], [{"ODINumber": 1}], first_id=5
        )
    )
    with crash_on_commit(warehouse.raw(COMPLAINTS)):
        run_available_now(job)
    upload_inbox.deliver(
        make_upload_rows([{"nhtsa_id": "2"}, {"nhtsa_id": "1", "make": "EARLY"}])
    )
    run_available_now(job)

    assert collect_sorted_rows(
        warehouse.raw(RECALLS).read(), "recall_pk", "make", "file_id"
    ) == [
        ("nhtsa:1", "LAST", 6),
        ("nhtsa:2", None, 1),
    ]
    assert warehouse.raw(COMPLAINTS).read().count() == 1
    assert collect_sorted_rows(
        get_rejected_files_table(warehouse).read(), "file_id"
    ) == [(5,)]


def test_mart_applies_corrections_and_recovers_from_crash(
    warehouse, inbox, crash_on_commit
):
    recall_inbox = inbox("raw_recalls")
    complaint_inbox = inbox("raw_complaints")
    job = loads.maintain_mart(
        warehouse, {RECALLS: recall_inbox.stream, COMPLAINTS: complaint_inbox.stream}
    )
    mart = get_model_table(warehouse, MART)

    def read_rolling_counts():
        return collect_sorted_rows(mart.read(), "date_id", "complaints_7d")

    complaint_inbox.deliver(
        [make_complaint(1, "2024-01-01"), make_complaint(2, "2024-01-02")]
    )
    run_available_now(job)
    complaint_inbox.deliver([make_complaint(1, None, ingested_at=at(5))])
    with crash_on_commit(mart):
        run_available_now(job)
    assert read_rolling_counts() == [(date(2024, 1, 1), 1), (date(2024, 1, 2), 2)]

    complaint_inbox.deliver([make_complaint(1, "2020-01-01", ingested_at=at(4))])
    recall_inbox.deliver([make_recall(1, "2024-03-03")])
    run_available_now(job)
    assert read_rolling_counts() == [(date(2024, 1, 2), 1), (date(2024, 3, 3), 0)]


def test_spike_alert_is_raised_then_cleared_after_correction(
    warehouse, inbox, crash_on_commit
):
    complaint_inbox = inbox("raw_complaints")
    volume_table = monitors.get_volume_table(warehouse)
    job = monitors.monitor_volume(warehouse, complaint_inbox.stream)

    complaint_inbox.deliver(
        [make_complaint("first"), *(make_complaint(n, "2024-01-09") for n in range(11))]
    )
    run_available_now(job)
    assert collect_sorted_rows(volume_table.read(), "n", "is_spike") == [
        (1, False),
        (11, True),
    ]

    complaint_inbox.deliver([make_complaint(0, "2024-01-01", ingested_at=at(1))])
    with crash_on_commit(volume_table):
        run_available_now(job)
    run_available_now(job)
    delete_last_checkpoint_commit(warehouse)
    run_available_now(job)
    assert collect_sorted_rows(volume_table.read(), "n", "is_spike") == [
        (2, False),
        (10, False),
    ]


def test_hourly_counters_include_late_data_without_double_counting(warehouse, inbox):
    recall_inbox = inbox("recall_feed")
    job = monitors.monitor_feed_health(warehouse, {RECALLS: recall_inbox.stream})

    recall_inbox.deliver(
        make_feed_rows({}, "")
        + [{**make_feed_rows({}, first_id=3)[0], "fetched_at": at(6_000_000)}]
    )
    run_available_now(job)
    delete_last_checkpoint_commit(warehouse)
    recall_inbox.deliver(make_feed_rows({"nhtsa_id": "1"}, first_id=4))
    run_available_now(job)

    assert collect_sorted_rows(monitors.feed_health_table(warehouse).read()) == [
        ("recalls", at(0), 3, 1, 1, 2),
        ("recalls", at(6_000_000), 1, 0, 1, 1),
    ]


def test_redeliveries_are_detected_across_restarts(warehouse, inbox):
    complaint_inbox = inbox("complaint_feed")
    job = monitors.monitor_redeliveries(warehouse, complaint_inbox.stream)

    complaint_inbox.deliver(
        make_feed_rows('{"ODINumber":1}', '{"ODINumber":2}', first_id=7)
    )
    run_available_now(job)
    delete_last_checkpoint_commit(warehouse)
    complaint_inbox.deliver(make_feed_rows('{"ODINumber":1}', '{"ODINumber": 1}'))
    run_available_now(job)

    assert collect_sorted_rows(monitors.redeliveries(warehouse)) == [
        ("odi:1", 3, 2, at(0), at(0), 7)
    ]
    checkpoint_dir = Path(
        warehouse.stream_checkpoint("redeliveries").removeprefix("file:")
    )
    assert "RocksDBStateStoreProvider" in (checkpoint_dir / "offsets" / "0").read_text()


def test_recall_alerts_are_appended_exactly_once(spark, warehouse, inbox):
    complaint_inbox = inbox("complaint_feed")
    makers_df = create_df("maker_names", [])
    recalls = [
        make_recall("b", "2023-01-01"),
        make_recall("a", "2023-01-01"),
        make_recall("c", "2023-03-01"),
    ]
    recall_periods = monitors.store_recall_periods(
        warehouse, stage(create_df("raw_recalls", recalls), RECALLS), makers_df
    )
    job = monitors.monitor_recalled_complaints(
        warehouse, complaint_inbox.stream, recall_periods, makers_df
    )

    def make_payloads(*received_dates):
        return [
            {"Make": "acme", "Component": "Steering", "DateReceived": day}
            for day in received_dates
        ]

    complaint_inbox.deliver(
        make_feed_rows(*make_payloads("2022-12-31", "2023-01-01", "2023-02-28"))
    )
    run_available_now(job)
    delete_last_checkpoint_commit(warehouse)
    complaint_inbox.deliver(
        make_feed_rows(
            *make_payloads("2023-03-01", "2024-02-29", "2024-03-01"), first_id=4
        )
    )
    run_available_now(job)

    alerts_df = spark.read.parquet(monitors.get_alerts_path(warehouse))
    assert collect_sorted_rows(alerts_df, "record_id", "recall_pk") == [
        (2, "nhtsa:a"),
        (3, "nhtsa:a"),
        (4, "nhtsa:c"),
        (5, "nhtsa:c"),
    ]
