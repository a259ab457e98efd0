"""Cluster near-duplicate documents with MinHash and an LSH forest.

Texts with identical words are first deduplicated into one node. Candidate pairs are then generated
in three passes and verified against the full shingle sets. Already connected pairs are skipped.

1. Each node's longest-common-prefix neighbors in the forest. These connect most clusters,
   regardless of size, with a few comparisons per node.
2. The remaining adjacent pairs, plus unconnected pairs within root buckets of bounded size.
3. Unconnected pairs within oversized root buckets. Splitting these buckets into subtrees can
   separate similar pairs, so they are searched exactly by prefix filtering on the rarest shingles.

Oversized buckets therefore do not reduce recall. A pair is missed only if it shares no root in any
tree or its MinHash estimate is far from its true similarity. The combined false negative rate is
below one in a million at the similarity threshold.

Each row is a separate document, even if its ID is null or duplicated. One copy of duplicate rows is
kept, and null IDs sort last. Text that is null or has no words has no shingles and never matches.
Long text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.llm.lsh_forest import ForestConfig
from defectlens.llm.prefix_filter import find_candidate_pairs
from defectlens.llm.rows import text_or_empty, row_as_struct, with_row_key
from defectlens.llm.shingles import (
    SimilarityConfig,
    filter_candidate_pairs,
    filter_similar_pairs,
    compute_minhash_signatures,
)
from defectlens.operators.graph import connected_components
from defectlens.operators.joins import lookup_join
from defectlens.sinks.scratch import materialize, compute_task_count

_FIRST_PASS_NEIGHBORS = 2
_CANDIDATES_PER_TASK = 2_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ID in a connected component of similar documents, and
    identifies the document that is kept. Other input columns are ignored.
    """
    rows = _add_row_keys(docs.select("doc_id", "text"))
    return _find_connected_components(rows, similarity, forest).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, preserving all columns."""
    rows = _add_row_keys(docs)
    duplicate_keys = (
        _find_connected_components(rows, similarity, forest)
        .where(~F.col("kept"))
        .select("row_key")
    )
    return rows.join(materialize(duplicate_keys, "surplus"), "row_key", "anti").select(
        "row.*"
    )


def _add_row_keys(docs: DataFrame) -> DataFrame:
    rows = docs.select(
        row_as_struct(), F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return with_row_key(rows, "doc_id", "text")


def _find_connected_components(
    rows: DataFrame, similarity: SimilarityConfig, forest: ForestConfig
) -> DataFrame:
    sketches = materialize(
        compute_minhash_signatures(rows, similarity, forest.labels), "sketches"
    )
    deduplicated = (
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min(
                F.struct(F.col("row_key").alias("node"), "doc_id", "signature")
            ).alias("first")
        )
    )
    nodes = materialize(deduplicated.select("fingerprint", "first.*"), "nodes")
    labels = _label_nodes(rows, nodes.select("node", "signature"), similarity, forest)

    members = nodes.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    representatives = members.groupBy("label").agg(
        F.min(F.struct("node", "doc_id")).alias("leader")
    )
    representative_lookup = lookup_join(members, representatives, ["label"]).select(
        "fingerprint", "leader"
    )
    representative = F.coalesce(
        "leader", F.struct(F.col("row_key").alias("node"), "doc_id")
    )
    return lookup_join(sketches, representative_lookup, ["fingerprint"]).select(
        "row_key",
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative["node"] == F.col("row_key")).alias("kept"),
    )


def _label_nodes(
    rows: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    forest: ForestConfig,
) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` that shares a root bucket."""
    roots = materialize(forest.shared_roots(nodes), "roots")
    texts = rows.select(F.col("row_key").alias("node"), "text")
    candidate_nodes = materialize(
        texts.join(nodes.join(roots, "node", "semi"), "node"), "suspects"
    )
    signatures = candidate_nodes.select("node", "signature")
    components = _ConnectedComponents(candidate_nodes, similarity)

    neighbors = components.store(forest.neighbors(roots, signatures), "neighbors")
    rank_window = Window.partitionBy("node").orderBy(F.desc("prefix"), "neighbor")
    ranked = neighbors.withColumn("rank", F.row_number().over(rank_window))
    components.link(ranked.where(F.col("rank") <= _FIRST_PASS_NEIGHBORS))

    is_small_bucket = F.col("size") <= forest.region_size
    bucket_nodes = components.mixed(roots.where(is_small_bucket))
    bucket_neighbors = bucket_nodes.withColumnsRenamed(
        {"node": "neighbor", "label": "neighbor_label"}
    )
    unconnected_pairs = bucket_nodes.join(bucket_neighbors, "root").where(
        (F.col("node") > F.col("neighbor"))
        & (F.col("label") != F.col("neighbor_label"))
    )
    components.link(
        unconnected_pairs.select("node", "neighbor")
        .union(neighbors.drop("prefix"))
        .distinct()
    )

    large_bucket_labels = (
        components.mixed(roots.where(~is_small_bucket))
        .select("node", "label")
        .distinct()
    )
    large_bucket_nodes = components.store(
        candidate_nodes.join(large_bucket_labels, "node").drop("signature"), "crowd"
    )
    if not large_bucket_nodes.isEmpty():
        components.link(find_candidate_pairs(large_bucket_nodes, similarity))
    return components.labels


class _ConnectedComponents:
    """Incremental connected components over candidate nodes (``node``, ``signature``, ``text``)."""

    def __init__(self, candidate_nodes: DataFrame, similarity: SimilarityConfig):
        self._suspects = candidate_nodes
        self._similarity = similarity
        self._members = candidate_nodes.select(
            "node", F.col("node").alias("label"), "signature"
        )
        self._tasks = compute_task_count(
            candidate_nodes.sparkSession, candidate_nodes.count(), _CANDIDATES_PER_TASK
        )

    @property
    def labels(self) -> DataFrame:
        return self._members.select("node", "label")

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` with tasks scaled to the candidate node count, which may be small."""
        return materialize(df, name, self._tasks)

    def link(self, candidate_pairs: DataFrame) -> None:
        """Verify candidate pairs (``node``, ``neighbor``) and merge the components of matches."""
        pairs = _join_node_attributes(
            candidate_pairs.select("node", "neighbor"), self._members
        )
        unconnected_pairs = pairs.where(F.col("label") != F.col("neighbor_label"))
        filtered_pairs = self.store(
            filter_candidate_pairs(unconnected_pairs, self._similarity), "candidates"
        )
        if filtered_pairs.isEmpty():
            return
        with_texts = _join_node_attributes(
            filtered_pairs, self._suspects.select("node", "text")
        )
        similar_pairs = filter_similar_pairs(with_texts, self._similarity).select(
            "label", "neighbor_label"
        )
        edges = self.store(similar_pairs.toDF("node", "neighbor"), "links")
        label_mapping = connected_components(edges, self._tasks).toDF("label", "merged")
        relabeled = lookup_join(self._members, label_mapping, ["label"])
        self._members = self.store(
            relabeled.withColumn("label", F.coalesce("merged", "label")).drop("merged"),
            "members",
        )

    def mixed(self, roots: DataFrame) -> DataFrame:
        """Return ``root``, ``node`` and ``label`` for root buckets spanning multiple components."""
        members = roots.join(self.labels, "node").select("root", "node", "label")
        root_flags = members.groupBy("root").agg(
            (F.min("label") < F.max("label")).alias("is_mixed")
        )
        return lookup_join(members, root_flags.where("is_mixed"), ["root"], "semi")


def _join_node_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join node columns to both sides of each pair, naming the neighbor's ``neighbor_<name>``."""
    neighbor_names = {name: f"neighbor_{name}" for name in nodes.columns} | {
        "node": "neighbor"
    }
    with_node_attrs = lookup_join(pairs, nodes, ["node"], "inner")
    return lookup_join(
        with_node_attrs, nodes.withColumnsRenamed(neighbor_names), ["neighbor"], "inner"
    )
