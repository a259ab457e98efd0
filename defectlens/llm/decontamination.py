"""Detect benchmark contamination in training documents, using one FM-index per shard.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is 13
consecutive words of a benchmark item, or all words of a shorter item. Each task indexes its
documents one shard at a time, searches for every window and merges the matches into word spans.

Documents are never shuffled. The benchmark is written to the checkpoint directory in blocks of at
most ``block_bytes`` of text plus one item. Tasks load these, and the corpus is read once per block.

Rows are evaluated independently, so IDs may be null or duplicated. In both tables, null or empty
text has no words and long text is never truncated. Items with the same ID count as one item, and a
null item ID is treated as an empty string. An empty benchmark produces no matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from defectlens.llm.arrays import (
    SPANS_TYPE,
    to_binary_array,
    split_batches,
    lengths_to_bounds,
    flatten_bytes,
    flatten_spans,
    merge_spans,
    concat_ranges,
    to_span_lists,
)
from defectlens.llm.fm_index import FmIndex
from defectlens.llm.rows import text_or_empty, total_span_length, row_as_struct
from defectlens.operators.joins import SALT_COLUMN, salt_bucket
from defectlens.sinks.files import Folder
from defectlens.sinks.scratch import materialize, scratch_path
from defectlens.sinks.stores import resolve_filesystem

# Maps A-Z to a-z and every non-word byte to 0.
_CASE_FOLD_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else 0 for n in range(256)
).lower()
_END_OF_SHARD, _END_OF_DOCUMENT, _FIRST_WORD = range(3)


@dataclass(frozen=True)
class ScreeningConfig:
    """Contamination thresholds and memory limits."""

    window_words: int = 13
    min_hit_percent: int = 5
    shard_bytes: int = 1 << 20
    block_bytes: int = 16 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: ScreeningConfig = ScreeningConfig()
) -> DataFrame:
    """Return the benchmark matches and contamination status of each document.

    The columns are ``doc_id``, ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and
    ``contaminated``. ``spans`` holds the maximal word ranges to remove (zero-based, end-exclusive),
    and ``n_hit`` is their total length. ``item_ids`` lists the matched items, sorted as strings.
    Other input columns are ignored.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    return _screen(rows, benchmark, config).select("row.doc_id", "*").drop("row")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: ScreeningConfig = ScreeningConfig()
) -> DataFrame:
    """Filter out contaminated rows, preserving all columns."""
    return (
        _screen(docs, benchmark, config).where(~F.col("contaminated")).select("row.*")
    )


def _screen(
    docs: DataFrame, benchmark: DataFrame, config: ScreeningConfig
) -> DataFrame:
    results = docs.select(
        row_as_struct(),
        F.lit(None).cast("long").alias("n_words"),
        F.lit(None).cast(SPANS_TYPE).alias("spans"),
        F.lit(None).cast("array<string>").alias("item_ids"),
    )
    for i, block_path in enumerate(
        _store_blocks(benchmark, config.block_bytes) or [None]
    ):
        results = _add_hits(
            materialize(results, "hits") if i else results, block_path, config
        )
    meets_threshold = 100 * F.col("n_hit") >= config.min_hit_percent * F.col("n_words")
    return results.withColumn("n_hit", total_span_length(F.col("spans"))).withColumn(
        "contaminated", (F.col("n_hit") > 0) & meets_threshold
    )


def _store_blocks(benchmark: DataFrame, block_bytes: int) -> list[str]:
    """Write item IDs and text to Parquet, partitioned by block, and return the partition paths."""

    def byte_offset(window_spec: WindowSpec) -> Column:
        return F.sum("size").over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    size = F.octet_length("item_id") + F.octet_length("text") + 1
    items = benchmark.select(item_id.alias("item_id"), text_or_empty().alias("text"))
    items = items.select("*", size.alias("size"), salt_bucket("item_id", "text"))
    # Pre-aggregate so that the unpartitioned window processes only one row per salt bucket.
    salt_sizes = items.groupBy(SALT_COLUMN).agg(F.sum("size").alias("size"))
    salt_offsets = salt_sizes.select(
        SALT_COLUMN, byte_offset(Window.orderBy(SALT_COLUMN)).alias("origin")
    )
    with_offsets = items.withColumn(
        "at", byte_offset(Window.partitionBy(SALT_COLUMN).orderBy("item_id"))
    )
    block_id = F.floor((F.col("origin") + F.col("at")) / block_bytes).alias("block")

    spark = benchmark.sparkSession
    folder = Folder(spark, scratch_path(spark, "benchmark"))
    with_block_ids = with_offsets.join(salt_offsets, SALT_COLUMN).select(
        "item_id", "text", block_id
    )
    with_block_ids.write.parquet(folder.path, partitionBy="block")
    return [f"{folder.absolute_path()}/{name}" for name in folder.names("block=*")]


def _load_block(block_path: str) -> list[tuple[str, str]]:
    fs, root = resolve_filesystem(block_path)
    items = []
    for entry in fs.get_file_info(FileSelector(root)):
        if entry.extension == "parquet":
            with fs.open_input_file(entry.path) as file:
                table = pq.ParquetFile(file).read(use_threads=False)
            items += zip(table["item_id"].to_pylist(), table["text"].to_pylist())
    return items


def _add_hits(
    results: DataFrame, block_path: str | None, config: ScreeningConfig
) -> DataFrame:
    def get_texts(batch: pa.RecordBatch) -> pa.Array:
        return batch["row"].field("text")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _WindowIndex(
            _load_block(block_path) if block_path else [], config.window_words
        )
        for shard in split_batches(batches, config.shard_bytes, get_texts):
            words, word_bounds = _words(get_texts(shard))
            window_ids, starts = windows.find_in(words, word_bounds)
            bounds = word_bounds + np.arange(len(word_bounds))
            prev_starts, prev_ends = flatten_spans(shard["spans"], bounds)
            spans = merge_spans(
                np.append(prev_starts, starts),
                np.append(prev_ends, starts + windows.lengths[window_ids]),
            )
            item_ids = [
                set(prev_ids or ()) for prev_ids in shard["item_ids"].to_pylist()
            ]
            doc_indices = np.searchsorted(bounds, starts, "right") - 1
            for doc_index, window_id in set(
                zip(doc_indices.tolist(), window_ids.tolist())
            ):
                item_ids[doc_index].update(windows.item_ids(window_id))
            yield pa.record_batch(
                {
                    "row": shard["row"],
                    "n_words": np.diff(word_bounds),
                    "spans": to_span_lists(*spans, bounds),
                    "item_ids": pa.array(map(sorted, item_ids), pa.list_(pa.string())),
                }
            )

    return results.mapInArrow(search_partition, results.schema)


class _WindowIndex:
    """Inverted index from each distinct window in a benchmark block to the items containing it."""

    def __init__(self, items: list[tuple[str, str]], window_words: int):
        words, bounds = _words(pa.array([text for _, text in items], pa.large_string()))
        self._vocabulary = words.dictionary
        self._words = words.indices.to_numpy()
        n_words = np.diff(bounds)
        n_windows = np.maximum(n_words - window_words + 1, np.minimum(n_words, 1))
        item_indices = np.repeat(np.arange(len(items)), n_windows)
        starts = concat_ranges(bounds[:-1], n_windows)
        lengths = np.minimum(n_words, window_words)[item_indices]
        window_ids = lengths
        for offset in range(window_words):
            word_ids = self._words[starts + np.minimum(offset, lengths - 1)]
            _, first_indices, window_ids = np.unique(
                window_ids * len(self._vocabulary) + word_ids, True, True
            )
        self._starts = starts[first_indices]
        self.lengths = lengths[first_indices]
        self._holders = np.array([item_id for item_id, _ in items], object)[
            item_indices[np.argsort(window_ids)]
        ]
        self._holder_bounds = lengths_to_bounds(np.bincount(window_ids))

    def item_ids(self, window_id: int) -> np.ndarray:
        return self._holders[
            self._holder_bounds[window_id] : self._holder_bounds[window_id + 1]
        ]

    def find_in(
        self, words: pa.DictionaryArray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each match's window ID and position. Positions count end-of-document markers."""
        text = np.insert(
            words.indices.to_numpy() + _FIRST_WORD, bounds[1:], _END_OF_DOCUMENT
        )
        index = FmIndex(np.append(text, np.int32(_END_OF_SHARD)))
        shard_word_ids = (
            pc.index_in(self._vocabulary, words.dictionary).fill_null(-1).to_numpy()
        )
        symbols = shard_word_ids[self._words]
        oov_cumsum = lengths_to_bounds(symbols < 0)
        candidates = np.flatnonzero(
            oov_cumsum[self._starts] == oov_cumsum[self._starts + self.lengths]
        )
        pattern_indices, positions = index.find(
            symbols + _FIRST_WORD, self._starts[candidates], self.lengths[candidates]
        )
        return candidates[pattern_indices], positions


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words, dictionary-encoded in first-seen order, and each text's word offsets."""
    data, bounds = flatten_bytes(texts)
    normalized = data.tobytes().translate(_CASE_FOLD_TABLE)
    is_word_byte = np.frombuffer(normalized + b"\0", np.uint8) != 0
    continues_word = is_word_byte & np.roll(is_word_byte, 1)
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word)
    ends = np.flatnonzero(is_word_byte[:-1] & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(normalized.translate(None, b"\0"), np.uint8)
    words = to_binary_array(word_bytes, lengths_to_bounds(ends - starts))
    return words.dictionary_encode(), np.searchsorted(starts, bounds)
