"""Word shingling: MinHash signatures, shingle hashes and exact Jaccard comparisons.

Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer words than the shingle
size produces a single shingle, and a text with no words produces none.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from defectlens.llm.arrays import split_batches, flatten_bytes

MINHASH_VALUE_BYTES = 2

_BATCH_BYTES = 1 << 20
_SHINGLES_PER_STEP = 1024
# Prune a pair only if its MinHash estimate is over this many standard deviations below the threshold.
_PREFILTER_TOLERANCE = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``shingle_words``) and Jaccard similarity threshold (``percent``)."""

    shingle_words: int = 5
    percent: int = 80

    def shingles(self, words: list[bytes]) -> set[bytes]:
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[start:] for start in range(width)))))


def compute_minhash_signatures(
    texts: DataFrame, config: SimilarityConfig, n_hashes: int
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a ``fingerprint`` of its words and a ``signature``.

    The signature holds the low bits of the minimum shingle hash under each of ``n_hashes`` hash
    functions.
    """
    multipliers, offsets = np.random.default_rng(0).integers(
        1 << 32, size=(2, n_hashes), dtype=np.uint32
    )
    multipliers |= 1

    def compute_sketch(text: bytes) -> tuple[int, bytes, bytes]:
        words = _words(text)
        hashes = _hash_shingles(config.shingles(words)).astype(np.uint32)
        min_hashes = np.full(n_hashes, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_STEP):
            permuted = hashes[start : start + _SHINGLES_PER_STEP, None] * multipliers
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        fingerprint = hashlib.sha256(b" ".join(words)).digest()[:16]
        return (
            len(hashes),
            fingerprint,
            min_hashes.astype(f"<u{MINHASH_VALUE_BYTES}").tobytes(),
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            columns = map(
                pa.array, zip(*map(compute_sketch, _to_bytes_list(batch["text"])))
            )
            yield pa.record_batch(
                [batch["row_key"], batch["doc_id"], *columns],
                ["row_key", "doc_id", "n_shingles", "fingerprint", "signature"],
            )

    return texts.select("row_key", "doc_id", "text").mapInArrow(
        sketch_batches,
        "row_key long, doc_id long, n_shingles long, fingerprint binary, signature binary",
    )


def compute_shingle_hashes(
    texts: pa.Array, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of each text's distinct shingles, and the count per text."""
    hashes_per_text = [
        _hash_shingles(config.shingles(_words(text))) for text in _to_bytes_list(texts)
    ]
    return np.concatenate(hashes_per_text).view(np.int64), np.array(
        [len(hashes) for hashes in hashes_per_text]
    )


def filter_candidate_pairs(pairs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep pairs whose ``signature`` and ``neighbor_signature`` could belong to similar texts."""
    signature_cols = ["signature", "neighbor_signature"]
    threshold = config.percent / 100

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            left, right = (
                flatten_bytes(batch[name])[0].view(f"u{MINHASH_VALUE_BYTES}")
                for name in signature_cols
            )
            matches = (left == right).reshape(len(batch), -1)
            std_dev = np.sqrt(threshold * (1 - threshold) / matches.shape[1])
            is_candidate = (
                matches.mean(axis=1) >= threshold - _PREFILTER_TOLERANCE * std_dev
            )
            yield batch.drop_columns(signature_cols).filter(pa.array(is_candidate))

    return pairs.mapInArrow(filter_batches, pairs.drop(*signature_cols).schema)


def filter_similar_pairs(pairs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep pairs whose ``text`` and ``neighbor_text`` meet the threshold by exact Jaccard similarity."""
    text_cols = ["text", "neighbor_text"]

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(4)(lambda text: config.shingles(_words(text)))

        def is_similar(text: bytes, other_text: bytes) -> bool:
            left = get_shingles(text)
            right = get_shingles(other_text)
            n_shared = len(left & right)
            return 100 * n_shared >= config.percent * (
                len(left) + len(right) - n_shared
            )

        for batch in split_batches(batches, _BATCH_BYTES):
            similar_mask = map(
                is_similar, *(_to_bytes_list(batch[name]) for name in text_cols)
            )
            yield batch.drop_columns(text_cols).filter(
                pa.array(similar_mask, pa.bool_())
            )

    return pairs.mapInArrow(filter_batches, pairs.drop(*text_cols).schema)


def _to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


def _hash_shingles(shingles: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64)
