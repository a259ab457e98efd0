"""Helpers for building small input tables and comparing results regardless of row order."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from defectlens.definitions import render_definition
from defectlens.schemas import INPUT_SCHEMAS
from defectlens.sources.tables import read_stream

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def day(iso_date: str | None) -> date | None:
    return iso_date and date.fromisoformat(iso_date)


def make_complaint(key: object, received: str | None = "2024-01-01", **values) -> dict:
    """Build a raw steering complaint for a 2024 ACME ROADSTER, with overrides from ``values``."""
    return {
        "complaint_pk": f"odi:{key}",
        "source": "nhtsa",
        "make": "ACME",
        "model": "ROADSTER",
        "model_year": 2024,
        "component": "STEERING",
        "received_date": day(received),
        "ingested_at": START_TIME,
        "raw_payload": json.dumps(values.pop("payload", {})),
        **values,
    }


def make_recall(key: object, reported: str | None = "2024-01-01", **values) -> dict:
    """Build a raw ACME steering recall, with overrides from ``values``."""
    return {
        "recall_pk": f"nhtsa:{key}",
        "source": "socrata",
        "make": "ACME",
        "component": "STEERING",
        "report_date": day(reported),
        "ingested_at": START_TIME,
        "raw_payload": json.dumps(values.pop("payload", {})),
        **values,
    }


def serialize_payload(value: object) -> str | None:
    """Serialize a value as JSON, returning strings and None unchanged."""
    return value if value is None or isinstance(value, str) else json.dumps(value)


def make_feed_rows(
    *payloads: object, first_id: int = 1, batch_id: int = 1
) -> list[dict]:
    """Build feed rows with consecutive record IDs."""
    return [
        {
            "record_id": record_id,
            "batch_id": batch_id,
            "fetched_at": START_TIME,
            "payload": serialize_payload(payload),
        }
        for record_id, payload in enumerate(payloads, first_id)
    ]


def make_upload_rows(*payloads: object, first_id: int = 1) -> list[dict]:
    """Build ``upload_files`` rows with consecutive file IDs."""
    return [
        {
            "file_id": file_id,
            "file_name": "a.json",
            "arrived_at": START_TIME,
            "file_text": serialize_payload(payload),
        }
        for file_id, payload in enumerate(payloads, first_id)
    ]


def pages(*responses: tuple) -> list[dict]:
    """Build recall page rows from (run_id, offset, status, body), with increasing response IDs."""
    return [
        {
            "response_id": response_id,
            "run_id": run_id,
            "page_offset": offset,
            "http_status": status,
            "fetched_at": START_TIME,
            "body": serialize_payload(body),
        }
        for response_id, (run_id, offset, status, body) in enumerate(responses, 1)
    ]


def make_response_rows(*responses: tuple) -> list[dict]:
    """Build complaint response rows for 2024 ACME vehicles from (model, status, body)."""
    return [
        {
            "response_id": response_id,
            "make": "ACME",
            "model": model,
            "model_year": 2024,
            "http_status": status,
            "fetched_at": START_TIME,
            "body": serialize_payload(body),
        }
        for response_id, (model, status, body) in enumerate(responses, 1)
    ]


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def create_df(table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing fields are null."""
    return SparkSession.active().createDataFrame(create_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.pop(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


class Inbox:
    """A streaming file source directory for one input table."""

    def __init__(self, spark, folder: Path, table_name: str):
        folder.mkdir()
        self._folder = folder
        self._table = table_name
        self._files = 0
        self.stream = read_stream(spark, str(folder), table_name)

    def deliver(self, rows: list[dict]) -> None:
        self._files += 1
        pq.write_table(
            create_arrow_table(self._table, rows),
            self._folder / f"{self._files}.parquet",
        )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of row tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[column].to_pylist() for column in columns or table.column_names]
    return sorted(zip(*values), key=lambda row: [_sort_key(value) for value in row])


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(query).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    return run_sql(render_definition(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    The ``payload`` column is compared as JSON, and doubles to nine significant digits.
    """
    actual_table, expected_table = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert list(zip(actual_table.column_names, actual_table.schema.types)) == list(
        zip(expected_table.column_names, expected_table.schema.types)
    )
    actual_rows = collect_sorted_rows(_normalize_payloads(actual_table))
    expected_rows = collect_sorted_rows(_normalize_payloads(expected_table))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row} instead of\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_payloads(table: pa.Table) -> pa.Table:
    if "payload" not in table.column_names:
        return table
    normalized = [
        json.dumps(json.loads(payload), sort_keys=True)
        for payload in table["payload"].to_pylist()
    ]
    return table.drop_columns("payload").append_column(
        "payload", pa.array(normalized, pa.string())
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _sort_key(value: object) -> tuple:
    return (value is not None, round(value, 6) if isinstance(value, float) else value)
