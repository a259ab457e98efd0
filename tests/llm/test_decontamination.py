import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from defectlens.llm.decontamination import (
    ScreeningConfig,
    drop_contaminated,
    find_contamination,
)
from defectlens.llm.fm_index import FmIndex, suffix_array
from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_df, generate_text
from tests.support import collect_sorted_rows

SYMBOLS = st.integers(1, 5)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    """Return (word count, spans, item IDs, matched word count, contaminated) by exhaustive scan."""
    words, matched_ids = split_words(text), set()
    match_mask = bytearray(len(words))
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in ngrams:
                match_mask[i : i + width] = b"\1" * width
                matched_ids.add("" if item_id is None else str(item_id))
    spans = tuple(run.span() for run in re.finditer(b"\1+", match_mask))
    n_matched = sum(match_mask)
    return (
        len(words),
        spans,
        tuple(sorted(matched_ids)),
        n_matched,
        n_matched > 0 and 20 * n_matched >= len(words),
    )


@settings(deadline=None)
@given(st.lists(SYMBOLS, max_size=80), st.lists(SYMBOLS, min_size=1, max_size=3))
def test_fm_index_finds_all_occurrences(text, phrase):
    text = [*text, 5, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )

    index = FmIndex(np.array(text))
    _, positions = index.find(np.array(phrase), np.array([0]), np.array([len(phrase)]))

    assert sorted(positions) == [
        n for n in range(len(text)) if text[n : n + len(phrase)] == phrase
    ]


@pytest.mark.parametrize(
    "screening", [ScreeningConfig(), ScreeningConfig(shard_bytes=500, block_bytes=300)]
)
def test_contamination_matches_brute_force(screening):
    rng = random.Random(1)

    def generate_repetitive_text(n_words: int) -> str:
        return "".join(rng.choices(["a ", "A_", "é, ", "é\n"], k=n_words))

    items = [(n, generate_repetitive_text(rng.randint(13, 25))) for n in range(12)]
    items += [
        (2, "short item"),
        (2, "short item"),
        (None, "😀"),
        (20, None),
        (21, "?!"),
    ]
    texts = [generate_repetitive_text(rng.randint(0, 200)) for _ in range(80)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "a short", "item", "SHORT-item É"], 10),
    ]

    results = find_contamination(
        documents(rows), create_df("benchmark", items), screening
    ).collect()

    assert Counter(
        (doc_id, n_words, tuple(map(tuple, spans)), tuple(item_ids), *metrics)
        for doc_id, n_words, spans, item_ids, *metrics in results
    ) == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


def test_drops_documents_with_at_least_five_percent_overlap():
    item = generate_text(1, 13)
    docs_df = documents(
        [
            (1, f"{item} {generate_text(2, 247)}"),
            (2, f"{item} {generate_text(2, 248)}"),
            (3, None),
        ]
    )

    cleaned_df = drop_contaminated(docs_df, create_df("benchmark", [(1, item)]))

    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(
        docs_df.where("doc_id > 1")
    )
    assert drop_contaminated(docs_df, create_df("benchmark", [])).count() == 3


def test_does_not_collect_benchmark_to_driver(spark, monkeypatch):
    items = [(n, generate_text(n, 13)) for n in range(6)]
    docs_df = documents(items)
    benchmark_df = create_df("benchmark", items)

    with monkeypatch.context() as patcher:
        for name in ("toLocalIterator", "collect", "toArrow", "toPandas"):
            patcher.setattr(
                type(benchmark_df), name, lambda *_: pytest.fail("rows were gathered")
            )
        contamination_df = find_contamination(
            docs_df, benchmark_df, ScreeningConfig(block_bytes=250)
        )

    assert collect_sorted_rows(contamination_df, "doc_id", "item_ids", "n_hit") == [
        (n, [str(n)], 13) for n in range(6)
    ]
