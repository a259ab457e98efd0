"""LSH forest stored as sorted rows. Each tree sorts nodes by a different slice of their signatures.

A node's path in a tree is its signature, rotated so that each tree starts with different labels
(MinHash values). Nodes with the same leading labels share a root bucket. A region is a subtree
small enough to sort as one window partition: an entire root bucket if the bucket is small, or the
nodes sharing a longer prefix if it is oversized.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.llm.shingles import MINHASH_VALUE_BYTES
from defectlens.operators.joins import lookup_join


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters.

    A pair with similarity ``s`` shares no root with probability ``(1 - s ** root_depth) ** trees``.
    With the defaults, this is 5e-8 at a similarity of 0.8.
    """

    trees: int = 32
    root_depth: int = 4
    deeper_levels: tuple[int, ...] = (6, 10, 16)
    region_size: int = 32

    @property
    def labels(self) -> int:
        return self.trees * self.root_depth

    def shared_roots(self, nodes: DataFrame) -> DataFrame:
        """Return ``node``, ``tree``, ``root`` and ``size`` for root buckets with multiple nodes.

        ``nodes`` must have the columns ``node`` and ``signature``.
        """
        tree = F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1))).alias("tree")
        entries = nodes.select("*", tree).select(
            "node",
            "tree",
            F.xxhash64("tree", self._path(self.root_depth)).alias("root"),
        )
        root_sizes = entries.groupBy("root").agg(F.count("*").alias("size"))
        return lookup_join(
            entries, root_sizes.where(F.col("size") > 1), ["root"], "inner"
        )

    def neighbors(self, roots: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return pairs that are adjacent in a sorted region, ordered so that ``neighbor < node``.

        ``prefix`` is the length in labels of their longest common path prefix, taken over the trees
        in which they are adjacent.
        """
        max_depth = max(self.deeper_levels)
        entries = roots.join(nodes, "node").withColumn("path", self._path(max_depth))
        is_small_bucket = F.col("size") <= self.region_size
        with_regions = entries.where(is_small_bucket).select(
            "node", "path", F.col("root").alias("region")
        )
        with_regions = with_regions.unionByName(
            self._deeper_regions(entries.where(~is_small_bucket))
        )

        region_window = Window.partitionBy("region").orderBy(
            "path", F.xxhash64("region", "node")
        )
        adjacent = with_regions.withColumn(
            "before", F.lag(F.struct("node", "path")).over(region_window)
        )
        common_prefix_ends = F.filter(
            F.sequence(
                F.lit(MINHASH_VALUE_BYTES),
                F.lit(max_depth * MINHASH_VALUE_BYTES),
                F.lit(MINHASH_VALUE_BYTES),
            ),
            lambda end: F.substring("path", 1, end)
            == F.substring("before.path", 1, end),
        )
        return (
            adjacent.where(F.col("before").isNotNull())
            .groupBy(
                F.greatest("node", "before.node").alias("node"),
                F.least("node", "before.node").alias("neighbor"),
            )
            .agg(F.max(F.size(common_prefix_ends)).alias("prefix"))
        )

    def _path(self, depth: int) -> Column:
        start = F.col("tree") * self.root_depth * MINHASH_VALUE_BYTES + 1
        return F.substring(
            F.concat("signature", "signature"), start, depth * MINHASH_VALUE_BYTES
        )

    def _deeper_regions(self, entries: DataFrame) -> DataFrame:
        """Assign each entry of an oversized bucket to its shallowest subtree that fits in a region.

        If even the deepest subtree exceeds ``region_size``, it is split by salting. Entries that
        would form singleton subtrees are salted within their root bucket instead.
        """

        def salted_key(key_col: str, size_col: str) -> Column:
            n_salts = F.ceil(F.col(size_col) / self.region_size)
            return F.xxhash64(key_col, F.pmod(F.xxhash64("node", "tree"), n_salts))

        prefix = F.substring("path", 1, F.col("depth") * MINHASH_VALUE_BYTES)
        levels = entries.withColumn("depth", F.explode(F.lit(list(self.deeper_levels))))
        levels = levels.withColumn("subtree", F.xxhash64("tree", prefix))
        with_counts = lookup_join(
            levels, levels.groupBy("subtree").count(), ["subtree"], "inner"
        )
        count = F.col("count")
        is_deepest = F.col("depth") == max(self.deeper_levels)
        region = F.when(count == 1, salted_key("root", "size")).otherwise(
            salted_key("subtree", "count")
        )
        return (
            with_counts.where((count <= self.region_size) | is_deepest)
            .groupBy("node", "tree", "path")
            .agg(F.min_by(region, "depth").alias("region"))
            .drop("tree")
        )
