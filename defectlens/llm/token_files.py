"""Store a corpus as grammar-compressed shards of token ids with random access.

A dataset is a folder of ``.repair`` shards and a Parquet ``manifest`` with each shard's ``file``,
``first_token``, ``n_tokens`` and ``n_docs``. Shards are little-endian, with this layout:

    header        "REPAIR01", then six uint64: bytes per symbol and the lengths of five arrays
    alphabet      uint32 per distinct token id
    rules         two symbols per rule
    rule_lengths  uint32 per rule: its expanded length in tokens
    seek_index    int64 per 256 symbols: the token offset of the first symbol
    documents     per document: int64 id, int64 token count, and one byte (1 if the id is null)
    symbols       the compressed sequence
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from defectlens.llm.arrays import to_binary_array, split_batches, lengths_to_bounds
from defectlens.llm.grammar import Grammar, compress
from defectlens.llm.rows import text_or_empty, with_row_key
from defectlens.llm.storage import create_output_folder, open_file, write_file
from defectlens.llm.tokens import SharedEncoder
from defectlens.sinks.files import Folder
from defectlens.sinks.scratch import materialize

SHARD_BYTES = 2 << 20

_MAGIC, _HEADER = b"REPAIR01", "<8s6Q"
_SEEK_INDEX_INTERVAL = 256
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("is_null", "?")])


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize documents and write them to a new folder in ascending ``doc_id`` order.

    Each document is terminated by ``end_id``. Shards are limited to roughly ``shard_bytes`` of
    text, but documents are never split, so a very long one produces a larger shard. Every row is
    written: duplicate ids are adjacent and null ids sort last. Null or empty text is encoded as
    just ``end_id``. Empty input produces a dataset with no shards. Other input columns are ignored.
    """
    folder = create_output_folder(docs.sparkSession, path)
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for shard_index, batch in enumerate(split_batches(batches, shard_bytes)):
            ids, bounds = encoder.get().encode(batch["text"], end_id)
            content = _serialize_shard(compress(ids), batch["doc_id"], np.diff(bounds))
            name = write_file(
                folder, f"{partition_id:06d}-{shard_index:06d}", ".repair", content
            )
            shard = {"file": name, "n_tokens": len(ids), "n_docs": len(batch)}
            yield pa.RecordBatch.from_pylist(
                [{**shard, "block": partition_id, "before": offset}]
            )
            offset += len(ids)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    partitioned = with_row_key(texts, "doc_id", "text").repartitionByRange("row_key")
    shards = partitioned.sortWithinPartitions("row_key").mapInArrow(
        write_shards, "file string, n_tokens long, n_docs long, block long, before long"
    )
    _build_manifest(materialize(shards, "shards")).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds its token ids as
    little-endian 32-bit integers.
    """
    folder = Folder(spark, path).absolute_path()

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_file(folder, entry["file"]) as file:
                reader = ShardReader(file)
                ids, documents = reader.read_all(), reader.documents
            bounds = lengths_to_bounds(documents["n_tokens"])
            doc_ids = pa.array(
                documents["doc_id"].copy(), mask=documents["is_null"].copy()
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["first_token"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds).cast(pa.binary()),
                }
            )

    shards = _repartition_manifest(spark.read.parquet(f"{folder}/manifest"))
    return shards.mapInArrow(
        decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the tokens in ``[start, end)`` as one (``start``, ``ids``) row per shard.

    Only the shards that overlap the range are opened, and only the symbols near it are read.
    """
    folder = Folder(spark, path).absolute_path()

    def extract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            offset = entry["first_token"]
            local_start = max(start - offset, 0)
            local_end = min(end - offset, entry["n_tokens"])
            with open_file(folder, entry["file"]) as file:
                ids = ShardReader(file).read(local_start, local_end)
            yield pa.record_batch(
                {"start": [offset + local_start], "ids": [ids.tobytes()]}
            )

    shard_end = F.col("first_token") + F.col("n_tokens")
    overlaps = F.greatest("first_token", F.lit(start)) < F.least(shard_end, F.lit(end))
    shards = _repartition_manifest(
        spark.read.parquet(f"{folder}/manifest").where(overlaps)
    )
    return shards.mapInArrow(extract_range, "start long, ids binary")


class ShardReader:
    """Reader that loads a shard's lookup tables eagerly and its symbols on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, width, n_ids, n_rules, n_seek_points, n_docs, self._n_symbols = (
            struct.unpack(_HEADER, file.read(struct.calcsize(_HEADER)))
        )
        if magic != _MAGIC:
            raise ValueError("not a shard of token ids")
        self._symbol = np.dtype(f"<u{width}")
        self._tables = (
            self._next("<u4", n_ids),
            self._next(self._symbol, 2 * n_rules).reshape(-1, 2),
            self._next("<u4", n_rules),
        )
        self._landmarks = self._next("<i8", n_seek_points)
        self.documents = self._next(_DOCUMENT_DTYPE, n_docs)
        self._symbols_at = file.tell()

    def read_all(self) -> np.ndarray:
        return self._grammar(0, self._n_symbols).decode()

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the shard-relative range ``[start, end)``."""
        lo = int(np.searchsorted(self._landmarks, start, "right")) - 1
        hi = max(int(np.searchsorted(self._landmarks, end)), lo + 1)
        grammar = self._grammar(
            lo * _SEEK_INDEX_INTERVAL, min(hi * _SEEK_INDEX_INTERVAL, self._n_symbols)
        )
        return grammar.extract(start - self._landmarks[lo], end - self._landmarks[lo])

    def _grammar(self, first_symbol: int, end_symbol: int) -> Grammar:
        self._file.seek(self._symbols_at + first_symbol * self._symbol.itemsize)
        return Grammar(
            *self._tables, self._next(self._symbol, end_symbol - first_symbol)
        )

    def _next(self, dtype: np.dtype | str, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read(count * np.dtype(dtype).itemsize), dtype, count
        )


def _serialize_shard(
    grammar: Grammar, doc_ids: pa.Array, token_counts: np.ndarray
) -> bytes:
    documents = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["n_tokens"] = token_counts
    documents["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    alphabet = grammar.alphabet
    rules = grammar.rules
    symbols = grammar.symbols
    seek_index = grammar.symbol_bounds()[:-1:_SEEK_INDEX_INTERVAL]
    counts = map(len, (alphabet, rules, seek_index, documents, symbols))
    sections = (alphabet, rules, grammar.rule_lengths, seek_index, documents, symbols)
    return struct.pack(_HEADER, _MAGIC, symbols.itemsize, *counts) + b"".join(
        np.asarray(section, section.dtype.newbyteorder("<")).tobytes()
        for section in sections
    )


def _build_manifest(shards: DataFrame) -> DataFrame:
    # The unpartitioned window only processes one row per write task.
    partition_totals = shards.groupBy("block").agg(F.sum("n_tokens").alias("total"))
    offset = F.sum("total").over(Window.orderBy("block")) - F.col("total")
    return shards.join(
        partition_totals.select("block", offset.alias("origin")), "block"
    ).select(
        "file",
        (F.col("origin") + F.col("before")).alias("first_token"),
        "n_tokens",
        "n_docs",
    )


def _repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition for parallel shard reads, as Spark would read the small manifest in one task."""
    return manifest.repartition(
        2 * manifest.sparkSession.sparkContext.defaultParallelism, "file"
    )
