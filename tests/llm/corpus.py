"""Helpers for building small test corpora. All test texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT, LONG = pa.string(), pa.int64()
TABLE_SCHEMAS = {
    "documents": pa.schema(
        dict(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
    ),
    "pages": pa.schema(dict(page_id=LONG, url=TEXT, html=TEXT)),
    "benchmark": pa.schema(dict(item_id=LONG, text=TEXT)),
    "labels": pa.schema(dict(doc_id=LONG, quality=pa.int32(), toxic=pa.int32())),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block contaminated count digest held host ids kept key kind label length line n_hit n_lines
    n_removed n_words node number payload rank row row_key rule seed signature site spans start
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words that share no phrases with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrstkéß", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build the named Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows], TABLE_SCHEMAS[name]
    )


def create_df(name: str, rows: Iterable[tuple]) -> DataFrame:
    """Load :func:`table` into several partitions, adding extra columns to test name collisions."""
    df = SparkSession.active().createDataFrame(table(name, rows)).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def documents(rows: Iterable[tuple]) -> DataFrame:
    return create_df("documents", rows)


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to ``folder``; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Null, empty, blank and very long texts, duplicate rows, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, generate_text(4, 40_000)),
    (5, generate_text(5, 60)),
    (5, generate_text(5, 60)),
    (5, generate_text(6, 60)),
    (None, generate_text(7, 60)),
    (None, None),
    (-(2**63), "😀 one"),
]
