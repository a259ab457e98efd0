"""Check encoding, packing and compressed token files against direct tokenizer output."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from defectlens.llm.grammar import MIN_USES, compress
from defectlens.llm.packing import pack_sequences, write_buckets
from defectlens.llm.queries import packed_pieces, stored_token_ids
from defectlens.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from defectlens.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_sorted_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r  　\u0085\x1ć,.'!1aZsÉßÿİΣ中😀×",
    *["  ", " the", "'re", "<|endoftext|>", "<|startoftext|>"],
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(tokenizer(name).to_str())


def reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text()
    )
)
@example(["a\n\n<|endoftext|>", "b\n\n", "One.\nTwo \n\n\n're", "\t", ","])
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()), 7)
    expected = [reference_token_ids(name, text, 7) for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    prefix_space_tokenizer = Tokenizer.from_str(tokenizer(BYTES).to_str())
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    ids, _ = Encoder(prefix_space_tokenizer.to_str()).encode(pa.array(["one, two."]), 0)
    assert ids.tolist() == [*prefix_space_tokenizer.encode("one, two.").ids, 0]


def test_splits_document_into_power_of_two_sequences(spark, tmp_path):
    sequences_df = pack_sequences(
        documents([(1, "the " * 20)]), resolve_tokenizer_path(WORDS), 2, max_length=8
    )
    write_buckets(sequences_df, str(tmp_path / "buckets"), batch_tokens=8)

    stored_df = spark.read.parquet(str(tmp_path / "buckets"))
    assert collect_sorted_rows(
        stored_df, "start", "length", "sequence_id", "batch"
    ) == [
        (0, 8, 0, 0),
        (8, 8, 1, 1),
        (16, 4, 2, 0),
        (20, 1, 3, 0),
    ]


def test_packing_edge_case_rows_preserves_tokens_and_numbers_sequences_by_bucket():
    sequences_df = pack_sequences(
        documents(EDGE_CASE_ROWS), resolve_tokenizer_path(WORDS), 2
    )
    rows = collect_sorted_rows(
        sequences_df, "sequence_id", "length", "doc_id", "start", "ids"
    )

    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = reference_token_ids(WORDS, text, 2)
        start = 0
        while start < len(ids):
            length = min(4096, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (length, doc_id, start, ids_to_bytes(ids[start : start + length]))
            )
            start += length
    assert Counter(row[1:] for row in rows) == Counter(expected)
    assert [row[0] for row in rows] == list(range(len(rows)))
    assert [row[1] for row in rows] == sorted((row[1] for row in rows), reverse=True)


def test_max_length_must_be_power_of_two():
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(documents([]), resolve_tokenizer_path(WORDS), 2, max_length=3000)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=60), st.integers(1, 40), st.data()
)
def test_grammar_round_trips_and_extracts_any_range(pattern, repeats, data):
    ids = np.array(pattern * repeats, np.uint32) * 30_000
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))

    grammar = compress(ids)

    assert grammar.decode().tolist() == ids.tolist()
    assert grammar.extract(start, end).tolist() == ids[start:end].tolist()


@pytest.mark.parametrize("distinct", [1, 300, 70_000])
def test_compresses_repetition_for_any_vocabulary_size(distinct):
    ids = np.append(
        np.arange(distinct), np.arange(600_000) % min(distinct, 300)
    ).astype(np.uint32)
    grammar = compress(ids)
    assert np.array_equal(grammar.decode(), ids)
    assert len(grammar.symbols) < distinct + 6_000


@pytest.mark.parametrize("distinct", [30_000, 49_000, 65_536, 70_000])
def test_compression_replaces_all_frequent_pairs(distinct):
    shuffled_ids = np.random.default_rng(1).permutation(distinct).astype(np.uint32)
    ids = np.append(shuffled_ids, np.tile(shuffled_ids[:20_000], MIN_USES))

    grammar = compress(ids)

    symbols = grammar.symbols.tolist()
    assert max(Counter(zip(symbols, symbols[1:])).values()) < MIN_USES
    assert grammar.rules.dtype == grammar.symbols.dtype
    assert np.array_equal(grammar.decode(), ids)


def test_token_files_round_trip_in_order_and_support_random_access(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((99 - n, generate_text(n % 7, 300)) for n in range(40))]
    path = str(tmp_path / "a b")
    write_token_files(
        documents(rows), path, resolve_tokenizer_path(BYTES), 0, shard_bytes=20_000
    )

    stored_rows = collect_sorted_rows(
        read_token_files(spark, path), "start", "doc_id", "n_tokens", "ids"
    )

    expected = [
        (doc_id, ids_to_bytes(reference_token_ids(BYTES, text, 0)))
        for doc_id, text in rows
    ]
    starts, doc_ids, lengths, ids = zip(*stored_rows)
    assert Counter(zip(doc_ids, ids)) == Counter(expected)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert list(starts) == np.cumsum([0, *lengths[:-1]]).tolist()
    for start, end in [
        (0, 1),
        (70_001, 70_777),
        (sum(lengths) - 30_000, sum(lengths) + 5),
    ]:
        parts = collect_sorted_rows(read_token_range(spark, path, start, end))
        assert b"".join(part for _, part in parts) == b"".join(ids)[4 * start : 4 * end]
    with pytest.raises(FileExistsError):
        write_token_files(documents(rows), path, resolve_tokenizer_path(BYTES), 0)


def test_ignores_orphaned_shard_from_failed_attempt(spark, tmp_path):
    write_token_files(
        documents([(1, "one")]), str(tmp_path), resolve_tokenizer_path(BYTES), 0
    )
    (shard,) = tmp_path.glob("*.repair")
    Path(tmp_path, "000000-000000-other.repair").write_bytes(shard.read_bytes())
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path)), "doc_id") == [
        (1,)
    ]


def test_reports_match_reference_tokenizer_on_sample_documents(spark, data_root):
    data_dir = data_root / "sf0.001"
    texts = collect_sorted_rows(
        pq.read_table(data_dir / "documents.parquet"), "doc_id", "text"
    )

    expected, start = [], 0
    for doc_id, text in texts:
        ids = reference_token_ids(BYTES, text, 0)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids))))
        start += len(ids)
    assert collect_sorted_rows(stored_token_ids(spark, str(data_dir))) == expected

    ids, token_counts = {
        doc_id: reference_token_ids(WORDS, text, 2) for doc_id, text in texts
    }, defaultdict(int)
    sequences = collect_sorted_rows(packed_pieces(spark, str(data_dir)))
    for doc_id, start, length, crc, total, _, offset in sequences:
        assert (start, total, offset) == (token_counts[doc_id], len(ids[doc_id]), 0)
        assert crc == zlib.crc32(ids_to_bytes(ids[doc_id][start : start + length]))
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(all_ids) for doc_id, all_ids in ids.items()}
