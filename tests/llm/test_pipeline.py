import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.support import collect_sorted_rows


def test_pipeline_applies_all_cleaning_stages(spark, tmp_path):
    benchmark_text = generate_text(1, 30)
    footer = generate_text(2, 12)
    base_text = generate_text(3, 200)
    rows = [
        (0, "too short", "en", "a"),
        (1, base_text, "en", "a"),
        (2, f"{base_text} more", "en", "a"),
        (3, f"{generate_text(4, 50)} {benchmark_text}", "en", "a"),
        *(
            (n, f"the {generate_text(n, 40)}\n{footer}", "en", f"site {n}")
            for n in range(10, 22)
        ),
        *((n, generate_text(5, 80), "en", f"site {n}") for n in range(30, 42)),
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    packed_df = corpus_pipeline.run(spark, data_dir)

    expected_rows = [
        rows[1],
        rows[4],
        *((n, f"the {generate_text(n, 40)}") for n in range(11, 22)),
        rows[16],
    ]
    expected_df = corpus_pipeline.pack(spark, documents(expected_rows), data_dir)
    assert collect_sorted_rows(packed_df.drop("sequence_id")) == collect_sorted_rows(
        expected_df.drop("sequence_id")
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, 5),
        (corpus_pipeline.dedup_lines, 10),
        (corpus_pipeline.dedup_documents, 9),
        (corpus_pipeline.decontaminate, 10),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, tmp_path, stage, kept
):
    docs_df = documents(EDGE_CASE_ROWS)
    result_df = stage(
        spark, docs_df, write_corpus(tmp_path, benchmark=[(1, "nowhere")])
    )
    assert result_df.dtypes == docs_df.dtypes
    assert (
        collect_sorted_rows(result_df, "row", "row_key") == [("extra", "extra")] * kept
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
