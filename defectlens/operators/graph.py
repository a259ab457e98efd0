"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to shared storage, so losing an executor recomputes at most part of
one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.operators.joins import lookup_join, union_all
from defectlens.sinks.scratch import materialize, compute_task_count

_EDGES_PER_TASK = 2_000_000


def connected_components(
    input_edges_df: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    """Assign a component ``label`` to each ``node`` of an undirected (node, neighbor) edge list.

    Uses randomized contraction: each node merges into the node with the lowest hash within two
    hops. A star collapses in one iteration, and any graph shrinks by a constant factor per
    iteration. The label is an arbitrary member of the component. For small inputs, ``num_tasks``
    can limit the first iteration's parallelism; later iterations derive it from the edge count.
    """
    reversed_df = input_edges_df.select(
        F.col("neighbor").alias("node"), F.col("node").alias("neighbor")
    )
    edges_df = _materialize_edges(input_edges_df.unionByName(reversed_df), num_tasks)
    mappings = []
    while num_edges := edges_df.count():
        num_tasks = compute_task_count(
            input_edges_df.sparkSession, num_edges, _EDGES_PER_TASK
        )
        mapping_df = materialize(
            _min_label_within_two_hops(edges_df, seed=len(mappings)),
            "merges",
            num_tasks,
        )
        mappings.append(mapping_df)
        edges_df = _materialize_edges(
            _relabel(_relabel(edges_df, "node", mapping_df), "neighbor", mapping_df),
            num_tasks,
        )

    labels_df = (
        mappings.pop() if mappings else edges_df.withColumnRenamed("neighbor", "label")
    )
    for mapping_df in reversed(mappings):
        labels_df = _relabel(mapping_df, "label", labels_df)
    return labels_df


def find_roots(parents_df: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` by following its ``parent`` links.

    Roots have a null parent, and every non-null parent must be a node. Nodes that lead into a cycle
    are dropped. Uses pointer jumping: each iteration doubles the distance covered and rewrites only
    the unresolved nodes.
    """
    is_root = F.col("parent").isNull()
    paths_df = materialize(
        parents_df.select(
            "node",
            F.coalesce("parent", "node").alias("root"),
            (~is_root).cast("long").alias("depth"),
            is_root.alias("arrived"),
        ),
        "walks",
    )
    # Each iteration resolves the shortest pending path, so no progress means only cycles remain.
    resolved_dfs, prev_num_pending = [], None
    while (num_pending := paths_df.where(~F.col("arrived")).count()) not in (
        0,
        prev_num_pending,
    ):
        ancestors_df = union_all([*resolved_dfs, paths_df]).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "arrived").alias("ahead"),
        )
        extended_df = lookup_join(
            paths_df.where(~F.col("arrived")), ancestors_df, ["root"], "inner"
        ).select(
            "node",
            "ahead.root",
            (F.col("depth") + F.col("ahead.depth")).alias("depth"),
            "ahead.arrived",
        )
        resolved_dfs.append(paths_df.where("arrived"))
        paths_df = materialize(extended_df, "walks")
        prev_num_pending = num_pending
    return union_all([*resolved_dfs, paths_df.where("arrived")]).drop("arrived")


def _min_label_within_two_hops(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_rank(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), col_name).alias("rank"),
            F.col(col_name).alias("label"),
        )

    min_endpoint = F.least(hash_rank("node"), hash_rank("neighbor"))
    one_hop_df = edges_df.groupBy("neighbor").agg(F.min(min_endpoint).alias("best"))
    two_hop_df = lookup_join(edges_df, one_hop_df, ["neighbor"])
    return two_hop_df.groupBy("node").agg(F.min("best")["label"].alias("label"))


def _relabel(df: DataFrame, col_name: str, labels_df: DataFrame) -> DataFrame:
    mapping_df = labels_df.select(
        F.col("node").alias(col_name), F.col("label").alias("_renamed")
    )
    joined_df = lookup_join(df, mapping_df, [col_name])
    return joined_df.withColumn(col_name, F.coalesce("_renamed", col_name)).drop(
        "_renamed"
    )


def _materialize_edges(edges_df: DataFrame, num_tasks: int | None) -> DataFrame:
    return materialize(
        edges_df.where(F.col("node") != F.col("neighbor")).distinct(),
        "edges",
        num_tasks,
    )
