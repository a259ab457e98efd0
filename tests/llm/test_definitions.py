"""Check corpus reports against their reference SQL definitions, where available."""

import pytest

from defectlens.definitions import render_definition
from defectlens.llm import queries
from tests.llm.corpus import run_sql, write_corpus
from tests.support import assert_same_rows

QUERIES_WITH_SQL = [
    queries.near_duplicate_groups,
    queries.archived_pages,
    queries.boilerplate_free_texts,
    queries.benchmark_overlap,
]
QUERIES_WITHOUT_SQL = [
    queries.url_verdicts,
    queries.personal_data_spans,
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.repeated_passage_removals,
    queries.stored_token_ids,
]


@pytest.mark.parametrize("report", QUERIES_WITH_SQL)
def test_report_matches_reference_sql(spark, data_root, report):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        report(spark, data_dir), run_sql(render_definition(report.__name__), data_dir)
    )


def test_quality_counts_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    counts_df = queries.quality_verdicts(spark, data_dir).drop("kept")
    assert_same_rows(counts_df, run_sql(render_definition("text_counts"), data_dir))


@pytest.mark.parametrize("report", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_tables_produce_empty_report(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path)).collect() == []
