"""Exact substring deduplication of a corpus using a distributed merge sort of suffixes.

1. Count anchors (see :mod:`anchors`) by hash. Only an anchor with a repeated hash can start a
   suffix that shares a long prefix with another.
2. In each task, sort the suffixes at those anchors into front-coded runs, one per bucket. A suffix
   is truncated after its last window and carries its left context back to its first window.
3. Shuffle the runs and merge each bucket with a loser tree into its part of the sparse suffix
   array, including longest common prefix (LCP) lengths.
4. Mark a window as repeated if another suffix matches far enough to the right and to the left.

Hashes are used only to route suffixes; removal is decided by comparing bytes. Identical suffixes
are deduplicated before the shuffle. To avoid skew, each window of a hot anchor becomes a separate
suffix, which spreads those windows across all buckets.
"""

import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.anchors import find_anchors
from defectlens.llm.arrays import (
    SPANS_TYPE,
    to_binary_array,
    split_batches,
    lengths_to_bounds,
    flatten_bytes,
    flatten_spans,
    merge_spans,
    run_start_mask,
    to_span_lists,
)
from defectlens.llm.rows import get_shuffle_partitions, text_or_empty, with_row_key
from defectlens.llm.sorted_runs import (
    Entry,
    common_prefix,
    merge_runs,
    decode_run,
    encode_run,
)
from defectlens.operators.joins import lookup_join
from defectlens.sinks.scratch import materialize

_BATCH_BYTES = 2 << 20

# Suffix value layout: row key, byte offset and duplicate flag, followed by the left context bytes.
_SUFFIX_SOURCE_DTYPE = np.dtype(
    [("row_key", "<i8"), ("place", "<u4"), ("is_copied", "?")]
)
_SUFFIX_SOURCE_FORMAT = "<qI?"
_SHUFFLE_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "run": pa.binary(), "copies": pa.binary()}
)


@dataclass(frozen=True)
class SuffixSortConfig:
    """Minimum passage length, plus size limits that bound memory without affecting the result."""

    min_bytes: int = 200
    suffixes_per_sort: int = 100_000
    suffixes_per_bucket: int = 30_000
    max_anchor_uses: int = 20_000


def remove_repeated_passages(
    docs: DataFrame, sort: SuffixSortConfig = SuffixSortConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    A UTF-8 byte is removed if it is part of a substring of ``min_bytes`` that also occurs at another
    position, in the same document or a different one. All occurrences are removed. Spans are
    maximal, have exclusive ends, and may split a multi-byte character.

    Each row is treated as a document, even if its id is null or duplicated, so duplicate rows count
    as repeats of each other. A null text is treated as empty, texts are never truncated, and empty
    input produces empty output. Other input columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts = with_row_key(texts, "doc_id", "text")
    repeated_anchors, n_suffixes = _find_repeated_anchors(texts, sort)
    n_buckets = max(
        -(-n_suffixes // sort.suffixes_per_bucket), get_shuffle_partitions(docs)
    )

    # Both joins are left joins so that Spark shuffles the texts once and reuses the exchange.
    runs = texts.join(repeated_anchors, "row_key", "left").mapInArrow(
        partial(_build_sorted_runs, sort=sort, buckets=n_buckets),
        "bucket long, run binary, copies binary",
    )
    repeated_spans = (
        runs.repartitionById(get_shuffle_partitions(docs), F.col("bucket").cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_merge_buckets, sort=sort), "row_key long, start long, end long"
        )
    )
    spans_by_row = repeated_spans.groupBy("row_key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return texts.join(spans_by_row, "row_key", "left").mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    )


def _find_repeated_anchors(
    texts: DataFrame, sort: SuffixSortConfig
) -> tuple[DataFrame, int]:
    """Return each row's repeated ``seeds`` and hot (``crowded``) seeds, and their total count."""

    def count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            anchors = find_anchors(*flatten_bytes(batch["text"]), sort.min_bytes)
            order = np.lexsort((anchors.seed, anchors.text))
            text_idx = anchors.text[order]
            seeds = anchors.seed[order]
            group_starts = np.flatnonzero(
                run_start_mask(text_idx) | run_start_mask(seeds)
            )
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"].take(text_idx[group_starts]),
                    "seed": seeds[group_starts],
                    "uses": np.diff(group_starts, append=len(seeds)),
                }
            )

    counts = texts.mapInArrow(count_seeds, "row_key long, seed long, uses long")
    seed_counts = materialize(counts, "seeds")
    totals = seed_counts.groupBy("seed").agg(F.sum("uses").alias("total"))
    repeated_seeds = materialize(totals.where(F.col("total") > 1), "repeated-seeds")
    hot_seed = F.when(F.col("total") > sort.max_anchor_uses, F.col("seed"))
    seeds_by_row = (
        lookup_join(seed_counts, repeated_seeds, ["seed"], "inner")
        .groupBy("row_key")
        .agg(
            F.collect_list("seed").alias("seeds"),
            F.collect_list(hot_seed).alias("crowded"),
        )
    )
    return seeds_by_row, repeated_seeds.agg(F.sum("total")).first()[0] or 0


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], sort: SuffixSortConfig, buckets: int
) -> Iterator[pa.RecordBatch]:
    window_size = sort.min_bytes
    sorter = _RunSorter(buckets)
    for batch in split_batches(batches, _BATCH_BYTES):
        batch = batch.filter(batch["seeds"].is_valid())
        anchors = find_anchors(*flatten_bytes(batch["text"]), window_size)
        anchors = anchors.where(
            np.isin(anchors.seed, batch["seeds"].flatten().to_numpy())
        )
        hot_mask = np.isin(anchors.seed, batch["crowded"].flatten().to_numpy())
        texts = batch["text"].cast(pa.binary()).to_pylist()
        row_keys = batch["row_key"].to_pylist()
        for text_idx, seed, offset, first, last, is_hot in np.stack(
            [*anchors, hot_mask], 1
        ).tolist():
            text = texts[text_idx]
            if is_hot:
                for start in range(first, last + 1):
                    window = text[start : start + window_size]
                    sorter.add(
                        xxhash.xxh3_64_intdigest(window),
                        window,
                        b"",
                        row_keys[text_idx],
                        start,
                    )
            else:
                sorter.add(
                    seed,
                    text[offset : last + window_size],
                    text[first:offset],
                    row_keys[text_idx],
                    offset,
                )
            if sorter.size >= sort.suffixes_per_sort:
                yield sorter.finish()
                sorter = _RunSorter(buckets)
    yield sorter.finish()


class _RunSorter:
    """Buffers suffixes by bucket. For a duplicate suffix, only the span it covers is emitted."""

    def __init__(self, buckets: int):
        self._buckets, self.size = buckets, 0
        self._origins: dict[int, dict[tuple[bytes, bytes], tuple]] = defaultdict(dict)
        self._copies: dict[int, list[list[int]]] = defaultdict(list)
        self._last_copy = [0, 0, -1]

    def add(
        self, seed: int, suffix: bytes, left_context: bytes, row_key: int, offset: int
    ) -> None:
        bucket = (seed >> 16) % self._buckets
        origins = self._origins[bucket]
        if existing := origins.get((suffix, left_context)):
            origins[suffix, left_context] = *existing[:2], True
            self._add_copy(
                bucket, row_key, offset - len(left_context), offset + len(suffix)
            )
        else:
            origins[suffix, left_context] = row_key, offset, False
        self.size += 1

    def _add_copy(self, bucket: int, row_key: int, start: int, end: int) -> None:
        """Record a duplicate span, merging it with the previous one if they overlap or touch.

        A row's suffixes arrive in order, so a duplicated passage of any length becomes one span.
        """
        last_row_key, _, last_end = self._last_copy
        if row_key == last_row_key and start <= last_end:
            self._last_copy[2] = end
        else:
            self._last_copy = [row_key, start, end]
            self._copies[bucket].append(self._last_copy)

    def finish(self) -> pa.RecordBatch:
        runs = [
            encode_run(
                (suffix, struct.pack(_SUFFIX_SOURCE_FORMAT, *origin) + left_context)
                for (suffix, left_context), origin in origins.items()
            )
            for origins in self._origins.values()
        ]
        duplicate_spans = [
            np.array(self._copies[bucket], "<i8").tobytes() for bucket in self._origins
        ]
        return pa.record_batch(
            [list(self._origins), runs, duplicate_spans], _SHUFFLE_SCHEMA
        )


def _merge_buckets(
    batches: Iterator[pa.RecordBatch], sort: SuffixSortConfig
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, itemgetter("bucket")):
        runs, duplicate_spans = zip(*map(itemgetter("run", "copies"), group))
        repeated_spans = _find_repeated_spans(
            merge_runs([decode_run(run) for run in runs]), sort.min_bytes
        )
        spans = np.concatenate(
            [
                repeated_spans,
                np.frombuffer(b"".join(duplicate_spans), "<i8").reshape(-1, 3),
            ]
        )
        yield pa.record_batch(list(spans.T.copy()), ["row_key", "start", "end"])


def _find_repeated_spans(suffixes: Iterable[Entry], window_size: int) -> np.ndarray:
    """Return (row key, start, end) rows covering the repeated windows of the sorted suffixes.

    The windows starting ``shift`` bytes before two suffixes are equal if the suffixes fall in the
    same LCP interval with ``window_size - shift`` common bytes, and their reversed left contexts,
    once sorted, fall in the same LCP interval with ``shift`` common bytes.
    """
    lcp, lengths, values = zip(
        *((n, len(suffix), value) for n, suffix, value in suffixes)
    )
    origins = np.frombuffer(
        b"".join(value[: _SUFFIX_SOURCE_DTYPE.itemsize] for value in values),
        _SUFFIX_SOURCE_DTYPE,
    )
    contexts = [value[_SUFFIX_SOURCE_DTYPE.itemsize :][::-1] for value in values]
    context_order = sorted(range(len(contexts)), key=contexts.__getitem__)
    context_lcp = np.array(
        [
            0,
            *(
                common_prefix(contexts[a], contexts[b])
                for a, b in pairwise(context_order)
            ),
        ]
    )
    context_rank = np.argsort(context_order)
    lcp = np.array(lcp)

    min_shift = window_size - np.array(lengths)
    max_shift = np.array([len(context) for context in contexts])
    min_match_shift = np.where(origins["is_copied"], min_shift, window_size)
    max_match_shift = np.where(origins["is_copied"], max_shift, -1)
    for shift in range(max_shift.max() + 1):
        active_idx = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
        right_intervals = np.cumsum(lcp < window_size - shift)[active_idx]
        left_intervals = np.cumsum(context_lcp < shift)[context_rank[active_idx]]
        window_keys = right_intervals << 32 | left_intervals
        order = np.argsort(window_keys, kind="stable")
        is_group_start = run_start_mask(window_keys[order])
        repeated_idx = active_idx[
            order[~(is_group_start & np.roll(is_group_start, -1))]
        ]
        min_match_shift[repeated_idx] = np.minimum(min_match_shift[repeated_idx], shift)
        max_match_shift[repeated_idx] = np.maximum(max_match_shift[repeated_idx], shift)
    # All windows of a suffix overlap, so its repeated windows form a single span.
    offsets = origins["place"].astype(np.int64)
    spans = np.stack(
        [
            origins["row_key"],
            offsets - max_match_shift,
            offsets - min_match_shift + window_size,
        ],
        axis=1,
    )
    return spans[max_match_shift >= 0]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        data, bounds = flatten_bytes(batch["text"])
        # Leave a gap after each text so that spans don't merge across document boundaries.
        padded_bounds = bounds + np.arange(len(bounds))
        spans = to_span_lists(
            *merge_spans(*flatten_spans(batch["spans"], padded_bounds)), padded_bounds
        )
        starts, ends = flatten_spans(spans, bounds)
        segment_lengths = np.diff(
            np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        kept_bounds = (
            bounds - lengths_to_bounds(ends - starts)[np.searchsorted(starts, bounds)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "spans": spans,
                "kept": to_binary_array(kept_bytes, kept_bounds).cast(pa.binary()),
            }
        )
