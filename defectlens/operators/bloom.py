"""A split-block Bloom filter stored as a DataFrame, so it can scale to any size.

Each key hashes to one block of eight 64-bit words and sets one bit in each word. The filter is
built by aggregating by block and probed by joining on it, so it never has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.operators.joins import lookup_join

_WORD_COLUMNS = [f"word_{position}" for position in range(8)]
_BIT_INDEX_WIDTH = 6

# About 13 bits per key, for a false positive rate of about 0.4%.
KEYS_PER_BLOCK = 40


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on ``key``, sized assuming every row has a distinct value."""
    num_blocks = F.lit(df.count() // KEYS_PER_BLOCK + 1).cast("long")
    return (
        df.groupBy(_block_index(key, num_blocks))
        .agg(
            *(
                F.bit_or(mask).alias(word)
                for word, mask in zip(_WORD_COLUMNS, _bit_masks(key))
            )
        )
        .withColumn("blocks", num_blocks)
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean column ``output_col``, false only for keys that aren't in the filter."""
    num_blocks = bloom_df.agg(F.max("blocks")).scalar()
    bit_matches = F.array(
        *(
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(key))
        )
    )
    return lookup_join(
        df.select("*", _block_index(key, num_blocks)), bloom_df, ["block"]
    ).select(*df.columns, F.array_min(bit_matches).eqNullSafe(True).alias(output_col))


def _block_index(key: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks).alias("block")


def _bit_masks(key: str) -> list[Column]:
    key_hash = F.xxhash64(F.lit("bits"), key)
    return [
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, position * _BIT_INDEX_WIDTH)
            .bitwiseAND(63)
            .cast("int"),
        )
        for position in range(len(_WORD_COLUMNS))
    ]
