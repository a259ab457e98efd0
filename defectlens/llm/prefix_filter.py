"""Prefix filtering for exact similarity search within a large group of texts.

With shingles sorted by ascending frequency, a pair's overlap is bounded by the number of shingles
remaining in either text from their first shared shingle onward. Only a short prefix of each text is
therefore needed to find its matches, and texts that share only a common passage have no shared
shingles in their prefixes.

Each shingle also flips one bit of its text's ``parity`` bitmap. The Hamming distance between two
bitmaps is a lower bound on the number of differing shingles, which prunes variants of the same text
that are each missing different parts of it.

Shingle counts are pre-aggregated per block of texts, so a shingle shared by a whole group is
shuffled once per block rather than once per text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.arrays import lengths_to_bounds, run_start_mask
from defectlens.llm.shingles import SimilarityConfig, compute_shingle_hashes
from defectlens.operators.joins import lookup_join
from defectlens.sinks.scratch import materialize

BLOCK_BYTES = 1 << 20

_PARITY_WORDS = 16
_PREFIX_SCHEMA = (
    "node long, label long, shingle long, left long, size long, parity array<long>"
)
_COUNTS_SCHEMA = "block long, bucket long, shingles array<long>, counts array<long>"


def find_candidate_pairs(
    nodes: DataFrame, config: SimilarityConfig, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return a superset of the similar pairs of nodes with different labels.

    ``nodes`` must have ``node``, ``label`` and ``text`` columns.
    """
    prefixes = materialize(
        _extract_prefix_shingles(nodes, config, block_bytes), "leading-shingles"
    )
    # Every pair has a node outside its shingle's largest label group, so skip that group's self-join.
    largest_groups = (
        prefixes.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(F.max(F.struct("count", "label"))["label"].alias("label"))
    )
    minority_prefixes = lookup_join(
        prefixes, largest_groups, ["shingle", "label"], "anti"
    )
    other_prefixes = minority_prefixes.select("shingle", F.struct("*").alias("other"))
    total_size = F.col("size") + F.col("other.size")
    percent = config.percent
    hamming_distance = sum(
        F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other.parity")[i]))
        for i in range(_PARITY_WORDS)
    )
    return (
        lookup_join(prefixes, other_prefixes, ["shingle"], "inner")
        .where(F.col("label") != F.col("other.label"))
        .where((100 + percent) * F.least("left", "other.left") >= percent * total_size)
        .where((100 + percent) * hamming_distance <= (100 - percent) * total_size)
        .select(F.greatest("node", "other.node"), F.least("node", "other.node"))
        .toDF("node", "neighbor")
        .distinct()
    )


def _extract_prefix_shingles(
    nodes: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return the shingles in each text's prefix that also occur in another text.

    A ``shingle`` is in the prefix if the number remaining from it onward (``left``) is a large
    enough fraction of the text's ``size`` to reach the similarity threshold.
    """
    n_blocks = (
        nodes.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1

    def count_shingles(texts: pa.Table) -> pa.Table:
        hashes, _ = compute_shingle_hashes(texts["text"], config)
        shingles, counts = np.unique(hashes, return_counts=True)
        # Buckets are hash ranges, so the sorted shingles are already ordered by bucket.
        buckets = (shingles >> 32) * n_blocks >> 32
        starts = np.flatnonzero(run_start_mask(buckets))
        block_ids = np.full(len(starts), texts["block"][0].as_py())
        return _build_counts_table(
            block_ids,
            buckets[starts],
            np.append(starts, len(shingles)),
            shingles,
            counts,
        )

    def sum_counts(bucket_counts: pa.Table) -> pa.Table:
        shingles, counts = _flatten_counts(bucket_counts)
        _, inverse = np.unique(shingles, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)[inverse]
        lengths = pc.list_value_length(bucket_counts["shingles"]).to_numpy()
        bounds = lengths_to_bounds(totals > 1)[lengths_to_bounds(lengths)]
        return _build_counts_table(
            bucket_counts["block"],
            bucket_counts["bucket"],
            bounds,
            shingles[totals > 1],
            totals[totals > 1],
        )

    def select_prefixes(texts: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        shingles, sizes = compute_shingle_hashes(texts["text"], config)
        shared_shingles, totals = _flatten_counts(shingle_counts)
        shared_idx = (
            pc.index_in(shingles, pa.array(shared_shingles)).fill_null(-1).to_numpy()
        )
        counts = np.append(totals, 1)[shared_idx]
        text_idx = np.repeat(np.arange(len(sizes)), sizes)
        rarest_first = np.lexsort((shingles, counts, text_idx))
        remaining = lengths_to_bounds(sizes)[text_idx + 1] - np.arange(len(text_idx))
        in_prefix = (counts[rarest_first] > 1) & (
            100 * remaining >= config.percent * sizes[text_idx]
        )
        parity = np.zeros((len(sizes), _PARITY_WORDS), np.int64)
        np.bitwise_xor.at(
            parity, (text_idx, (shingles >> 6) % _PARITY_WORDS), 1 << (shingles & 63)
        )
        return pa.table(
            {
                "node": texts["node"].take(text_idx[in_prefix]),
                "label": texts["label"].take(text_idx[in_prefix]),
                "shingle": shingles[rarest_first[in_prefix]],
                "left": remaining[in_prefix],
                "size": sizes[text_idx[in_prefix]],
                "parity": pa.array(parity.tolist()).take(text_idx[in_prefix]),
            }
        )

    def assign_blocks() -> DataFrame:
        return nodes.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(n_blocks)))

    partial_counts = (
        assign_blocks().groupBy("block").applyInArrow(count_shingles, _COUNTS_SCHEMA)
    )
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, _COUNTS_SCHEMA
    )
    return (
        assign_blocks()
        .groupBy("block")
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(select_prefixes, _PREFIX_SCHEMA)
    )


def _build_counts_table(
    block_ids: np.ndarray,
    bucket_ids: np.ndarray,
    bounds: np.ndarray,
    *value_arrays: np.ndarray
) -> pa.Table:
    columns = [
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
        for values in value_arrays
    ]
    return pa.table(
        [block_ids, bucket_ids, *columns], ["block", "bucket", "shingles", "counts"]
    )


def _flatten_counts(counts_table: pa.Table) -> list[np.ndarray]:
    return [
        pc.list_flatten(counts_table[name]).to_numpy()
        for name in ("shingles", "counts")
    ]
