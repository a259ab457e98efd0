import hashlib
import os
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from defectlens.llm import sorted_runs
from defectlens.llm.queries import repeated_passage_removals
from defectlens.llm.repeated_passages import SuffixSortConfig, remove_repeated_passages
from defectlens.llm.sorted_runs import merge_runs, decode_run, encode_run
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_sorted_rows


def brute_force_passage_removal(rows: list[tuple], width: int) -> list[tuple]:
    """Return the document ID, byte length, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        doc[i : i + width] for doc in texts for i in range(len(doc) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                repeat_mask[i : i + width] = b"\1" * width
        spans = tuple(run.span() for run in re.finditer(b"\1+", repeat_mask))
        remaining = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results.append((doc_id, len(text), spans, remaining))
    return results


def run_passage_removal(rows: list[tuple], sort: SuffixSortConfig) -> Counter:
    results = remove_repeated_passages(documents(rows), sort).collect()
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in results
    )


@pytest.mark.parametrize(
    "sort",
    [
        SuffixSortConfig(16),
        SuffixSortConfig(
            15, suffixes_per_sort=200, suffixes_per_bucket=100, max_anchor_uses=40
        ),
    ],
)
def test_removal_matches_brute_force_on_small_alphabet(sort):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(300)]
    rows = list(enumerate([*texts, "a" * 100, "ab" * 50]))
    assert run_passage_removal(rows, sort) == Counter(
        brute_force_passage_removal(rows, sort.min_bytes)
    )


def test_handles_boundary_length_passages_and_edge_case_rows():
    def generate_letters(seed: int, size: int) -> str:
        return "".join(random.Random(seed).choices("abcdefghijklmnop", k=size))

    texts = [
        *(f"{delimiter}{generate_letters(1, 200)}{delimiter}" for delimiter in "XY"),
        *(f"{delimiter}{generate_letters(2, 199)}{delimiter}" for delimiter in "XY"),
        generate_letters(3, 300)[:150],
        generate_letters(3, 300)[150:],
        generate_letters(3, 300),
        "y" * 200,
        "z" * 201,
        f"é{generate_letters(4, 199)}",
        f"©{generate_letters(4, 199)}",
        EDGE_CASE_ROWS[3][1][50_000:80_000],
        *(
            f"{generate_text(n, 30)} {generate_text(99, 60)} {generate_text(-n - 200, 30)}"
            for n in range(10, 50)
        ),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 10)]
    assert run_passage_removal(rows, SuffixSortConfig(max_anchor_uses=30)) == Counter(
        brute_force_passage_removal(rows, 200)
    )


def test_report_matches_brute_force_on_sample_documents(spark, data_root):
    rows = collect_sorted_rows(
        pq.read_table(data_root / "sf0.001" / "documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        repeated_passage_removals(spark, str(data_root / "sf0.001"))
    ) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_passage_removal(rows, 200)
    ]


@given(st.lists(st.lists(st.text("ab\0", max_size=6).map(str.encode))))
def test_merge_returns_sorted_keys_with_common_prefix_lengths(runs):
    merged = merge_runs(
        [decode_run(encode_run((key, key[::-1]) for key in run)) for run in runs]
    )
    keys = sorted(key for run in runs for key in run)
    assert list(merged) == [
        (len(os.path.commonprefix([previous_key, key])), key, key[::-1])
        for previous_key, key in zip([b"", *keys], keys)
    ]


def test_merge_scans_shared_prefix_only_during_tree_initialization(monkeypatch):
    keys = [b"p" * 500 + n.to_bytes(2) for n in range(800)]
    runs = [decode_run(encode_run((key, b"") for key in keys[n::8])) for n in range(8)]
    start_offsets = []
    original_common_prefix = sorted_runs.common_prefix

    def common_prefix_spy(left: bytes, right: bytes, start_offset: int) -> int:
        start_offsets.append(start_offset)
        return original_common_prefix(left, right, start_offset)

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)

    assert [key for _, key, _ in merge_runs(runs)] == keys
    assert sum(start < 500 for start in start_offsets) == len(runs) - 1
