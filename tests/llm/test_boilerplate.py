from collections import Counter

from pyspark.sql import functions as F

from defectlens.llm.boilerplate import (
    strip_boilerplate,
    find_boilerplate_lines,
    drop_boilerplate,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_sorted_rows

SITE_DOCUMENTS = [
    (1, "own 1\nfooter\n\ntwo sites", "en", "a"),
    (2, "  footer\r\nown 2\n\nfooter", "en", "b"),
    (3, "footer\n", "en", None),
    (4, "two sites", "en", "b"),
    *((n, "one site\n", "en", "a") for n in range(5, 9)),
]


def test_strips_lines_by_distinct_site_count_not_frequency():
    assert collect_sorted_rows(
        strip_boilerplate(documents(SITE_DOCUMENTS), min_sites=3)
    ) == [
        (1, "own 1\n\ntwo sites", 4, 1),
        (2, "own 2\n", 4, 2),
        (3, "", 2, 1),
        (4, "two sites", 1, 0),
        *((n, "one site\n", 2, 0) for n in range(5, 9)),
    ]


def test_keeps_first_occurrence_and_drops_emptied_documents():
    docs_df = documents([*SITE_DOCUMENTS[:3], (9, None), (10, "")])

    cleaned_df = drop_boilerplate(docs_df, min_sites=3, keep_first=True)

    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        SITE_DOCUMENTS[0][:2],
        (2, "own 2\n"),
        (9, None),
        (10, ""),
    ]


def test_site_counts_near_threshold_are_exact(spark):
    site_counts = [1, 1000, *range(1990, 2010), 4000]
    lines_df = spark.createDataFrame(
        [(n,) for n in site_counts], "line_hash long"
    ).select("line_hash", F.explode(F.sequence(F.lit(1), "line_hash")).alias("row_key"))
    lines_df = lines_df.withColumn("site", F.concat_ws(".", "line_hash", "row_key"))

    boilerplate_df = find_boilerplate_lines(lines_df.union(lines_df), min_sites=2000)

    assert collect_sorted_rows(boilerplate_df, "line_hash") == [
        (n,) for n in site_counts if n >= 2000
    ]


def test_leaves_edge_case_rows_unchanged():
    stripped_df = strip_boilerplate(documents(EDGE_CASE_ROWS), min_sites=2)
    assert Counter(collect_sorted_rows(stripped_df, "doc_id", "text")) == Counter(
        EDGE_CASE_ROWS
    )
