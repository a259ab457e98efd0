"""Build training sequences with power-of-two lengths that never cross document boundaries.

Each document is split by the binary decomposition of its length, so 4,500 tokens become sequences
of 4096, 256, 128, 16 and 4 tokens. Sequences are bucketed by length, and a batch drawn from one
bucket needs neither padding nor a cross-document attention mask.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.llm.arrays import (
    to_binary_array,
    split_batches,
    lengths_to_bounds,
    concat_ranges,
)
from defectlens.llm.rows import text_or_empty
from defectlens.llm.tokens import SharedEncoder
from defectlens.operators.joins import lookup_join
from defectlens.sinks.scratch import materialize

_BATCH_BYTES = 2 << 20
_PIECES_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, ids binary, block long, rank long
"""


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return one row per sequence.

    The columns are ``doc_id``, ``start`` (the token offset within the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian uint32), ``sequence_id`` and ``bucket_position``.
    Sequence IDs are contiguous from 0, ordered by descending sequence length. Within a bucket they
    follow the input's storage order, which avoids sorting the token data.

    Each row is a separate document, even if its ID is null or duplicated. Null or empty text yields
    one sequence containing only ``end_id``, and long text yields as many full-length sequences as
    needed. Empty input produces empty output. Other input columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path)
    lengths = max_length >> np.arange(max_length.bit_length())

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(len(lengths), np.int64)
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, bounds = encoder.get().encode(batch["text"], end_id)
            doc_tokens = np.diff(bounds)
            counts = doc_tokens[:, None] // lengths
            counts[:, 1:] &= 1
            doc_indices, bucket_indices = np.divmod(
                np.repeat(np.arange(counts.size), counts.ravel()), len(lengths)
            )
            seq_bounds = lengths_to_bounds(lengths[bucket_indices])
            first_ranks = running_counts + np.cumsum(counts, axis=0) - counts
            running_counts += counts.sum(axis=0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": seq_bounds[:-1] - bounds[doc_indices],
                    "length": lengths[bucket_indices],
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(np.asarray(ids, "<u4"), seq_bounds).cast(
                        pa.binary()
                    ),
                    "block": np.full(len(doc_indices), TaskContext.get().partitionId()),
                    "rank": concat_ranges(first_ranks.ravel(), counts.ravel()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sequences = materialize(
        texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA), "pieces"
    )
    offsets = materialize(_compute_block_offsets(sequences), "block-origins")
    return lookup_join(sequences, offsets, ["length", "block"]).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        (F.col("bucket_origin") + F.col("block_origin") + F.col("rank")).alias(
            "sequence_id"
        ),
        (F.col("block_origin") + F.col("rank")).alias("bucket_position"),
    )


def write_buckets(sequences: DataFrame, path: str, batch_tokens: int = 1 << 20) -> None:
    """Assign sequences to batches of ``batch_tokens`` and write Parquet partitioned by length."""
    batch_id = F.expr(f"bucket_position * length div {int(batch_tokens)}")
    sequences.withColumn("batch", batch_id).write.partitionBy("length").parquet(path)


def _compute_block_offsets(sequences: DataFrame) -> DataFrame:
    """Compute each bucket's global offset and each input partition's offset within the bucket."""
    block_counts = sequences.groupBy("length", "block").count()
    block_cumsum = F.sum("count").over(Window.partitionBy("length").orderBy("block"))
    # The unpartitioned window below processes only one row per power of two.
    bucket_counts = block_counts.groupBy("length").agg(F.sum("count").alias("count"))
    bucket_cumsum = F.sum("count").over(Window.orderBy(F.desc("length")))
    return block_counts.select(
        "length", "block", (block_cumsum - F.col("count")).alias("block_origin")
    ).join(
        bucket_counts.select(
            "length", (bucket_cumsum - F.col("count")).alias("bucket_origin")
        ),
        "length",
    )
