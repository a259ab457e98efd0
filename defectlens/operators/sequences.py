"""``lag``, ``lead`` and ``row_number`` for skewed keys with too many rows for one task.

A ``block`` is an expression that is non-decreasing in a key's sort order. Rows are sorted within
(key, block), and only one or two rows per block are combined across the key's blocks. This costs
extra shuffles, so :func:`apply_in_key_order` assigns blocks only to hot keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.operators.joins import lookup_join
from defectlens.sinks.scratch import materialize

# Maximum rows per key to sort in a single task. A typical key has only a few.
MAX_SORT_ROWS = 2_000


def apply_in_key_order(
    df: DataFrame,
    key: str,
    order_col: str,
    transform: Callable[[DataFrame, Column | None], DataFrame],
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Apply ``transform(df, block)``, splitting keys with over ``max_sort_rows`` rows into blocks.

    Blocks are range partitions of roughly equal size, regardless of how ``order_col`` is
    distributed. Rows that tie on key and order must be exact duplicates, which ``transform`` must
    treat as one row.
    """
    key_counts_df = df.groupBy(key).count()
    hot_keys_df = materialize(
        key_counts_df.where(F.col("count") > max_sort_rows), "crowded-keys"
    )
    if hot_keys_df.isEmpty():
        return transform(df, None)
    skewed_df = (
        lookup_join(df, hot_keys_df, [key], "semi")
        .distinct()
        .repartitionByRange(key, order_col)
    )
    # Range boundaries are sampled, so materialize to give all downstream steps the same ranges.
    blocked_df = materialize(
        skewed_df.withColumn("_range", F.spark_partition_id()), "crowded-rows"
    )
    non_skewed_df = transform(lookup_join(df, hot_keys_df, [key], "anti"), None)
    return non_skewed_df.unionByName(
        transform(blocked_df, F.col("_range")).drop("_range")
    )


def with_previous(
    df: DataFrame,
    key: str,
    order_col: str,
    block: Column | None,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of ``value_cols`` from the key's prior row, null for the first.

    Rows that tie on ``order_col`` must have equal ``value_cols``.
    """
    current = F.struct(*value_cols)
    if block is None:
        key_window = Window.partitionBy(key).orderBy(order_col)
        return df.withColumn("previous", F.lag(current).over(key_window))
    block_window = Window.partitionBy(key, "_block").orderBy(order_col)
    lagged_df = df.withColumn("_block", block).withColumns(
        {
            "previous": F.lag(current).over(block_window),
            "_closes": F.lead(F.lit(False), 1, True).over(block_window),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("_closes")
    boundary_window = Window.partitionBy(key).orderBy("_block", "_closes")
    boundary_df = lagged_df.where(is_boundary).withColumn(
        "previous", F.coalesce("previous", F.lag(current).over(boundary_window))
    )
    return (
        lagged_df.where(~is_boundary).unionByName(boundary_df).drop("_block", "_closes")
    )


def with_position_and_next(
    df: DataFrame, key: str, order_col: str, block: Column | None
) -> DataFrame:
    """Add the 1-based ``position`` within the key and ``next``, the next row's ``order_col``."""

    def add_window_columns(input_df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(order_col)
        return input_df.withColumns(
            {
                "position": F.row_number().over(window),
                "next": F.lead(order_col).over(window),
            }
        )

    if block is None:
        return add_window_columns(df, key)
    blocked_df = materialize(df.withColumn("_block", block), "blocks")
    cross_block_window = Window.partitionBy(key).orderBy("_block")
    block_stats_df = (
        blocked_df.groupBy(key, "_block")
        .agg(F.count("*").alias("_rows"), F.min(order_col).alias("_opening"))
        .select(
            key,
            "_block",
            (F.sum("_rows").over(cross_block_window) - F.col("_rows")).alias(
                "_rows_before"
            ),
            F.lead("_opening").over(cross_block_window).alias("_next_opening"),
        )
        .where((F.col("_rows_before") > 0) | F.col("_next_opening").isNotNull())
    )
    return lookup_join(
        add_window_columns(blocked_df, key, "_block"), block_stats_df, [key, "_block"]
    ).select(
        *df.columns,
        (F.col("position") + F.coalesce("_rows_before", F.lit(0))).alias("position"),
        F.coalesce("next", "_next_opening").alias("next"),
    )
