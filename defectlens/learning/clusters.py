"""Grouping vehicles by their mix of failing components."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.learning.evidence import has_single_component
from defectlens.operators.joins import lookup_join, with_totals
from defectlens.schemas import VEHICLE_COLUMNS, columns
from defectlens.sinks.scratch import materialize

_SEEDS = range(5)
_DECIMAL_TYPE = "decimal(38,30)"


def cluster_vehicles(
    complaints: DataFrame, clusters: int = 8, min_complaints: int = 10
) -> DataFrame:
    """K-means over each vehicle's shares of single-component complaints.

    ``distance`` is the exact Euclidean distance to the mean profile of the vehicle's cluster.
    """
    counts = (
        complaints.dropna(subset=VEHICLE_COLUMNS)
        .where(has_single_component())
        .groupBy(*VEHICLE_COLUMNS, "component_norm")
        .count()
    )
    shares = materialize(
        with_totals(counts, "count", complaints=VEHICLE_COLUMNS)
        .where(F.col("complaints") >= min_complaints)
        .withColumn("share", F.col("count") / F.col("complaints")),
        "shares",
    )
    if shares.isEmpty():
        assigned = shares.withColumn("cluster_no", F.lit(0))
    else:
        profiles = materialize(_build_profiles(shares), "profiles")
        labels = _fit_kmeans(profiles, clusters).transform(profiles).drop("features")
        assigned = materialize(shares.join(labels, list(VEHICLE_COLUMNS)), "assigned")
    return _compute_centroid_distances(assigned)


def _build_profiles(shares: DataFrame) -> DataFrame:
    """Each vehicle's shares as sparse ``features``, with an axis for every component."""
    components = shares.select("component_norm").distinct()
    # The window sees one row per component, as many as each cluster's mean has.
    axes = components.withColumn(
        "axis", F.row_number().over(Window.orderBy("component_norm")) - 1
    )
    entries = F.sort_array(F.collect_list(F.struct("axis", "share")))
    sparse = F.struct(
        F.lit(0).alias("type"),
        F.lit(components.count()).alias("size"),
        entries["axis"].alias("indices"),
        entries["share"].alias("values"),
    )
    # SQL has no constructor for sparse vectors, but it can read one from its stored form.
    vector = F.from_json(
        F.to_json(F.struct(sparse.alias("it"))), columns(it=VectorUDT())
    )["it"]
    return (
        lookup_join(shares, axes, ["component_norm"])
        .groupBy(*VEHICLE_COLUMNS)
        .agg(vector.alias("features"))
        .sortWithinPartitions(*VEHICLE_COLUMNS)
    )


def _fit_kmeans(profiles: DataFrame, clusters: int) -> KMeansModel:
    """Run to convergence, starting over in the rare case that a cluster ends up empty."""
    # The block solver fails when there are fewer distinct profiles than clusters.
    learner = KMeans(k=clusters, maxIter=100, solver="row", predictionCol="cluster_no")
    for seed in _SEEDS:
        model = learner.setSeed(seed).fit(profiles)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return model


def _compute_centroid_distances(assigned: DataFrame) -> DataFrame:
    """Profiles are sparse: a component that a vehicle lacks counts with its squared mean."""

    def squares(value: Column) -> Column:
        return F.sum(F.pow(value, 2).cast(_DECIMAL_TYPE))

    sizes = assigned.groupBy("cluster_no").agg(
        F.count_distinct(*VEHICLE_COLUMNS).alias("vehicles")
    )
    sums = assigned.groupBy("cluster_no", "component_norm").agg(
        F.sum("share").alias("mean")
    )
    means = materialize(
        lookup_join(sums, sizes, ["cluster_no"]).withColumn(
            "mean", F.col("mean") / F.col("vehicles")
        ),
        "cluster-means",
    )
    lengths = means.groupBy("cluster_no").agg(squares(F.col("mean")).alias("length"))
    lacking = F.first("length") - squares(F.col("mean"))
    distance = F.sqrt(squares(F.col("share") - F.col("mean")) + lacking)
    return (
        lookup_join(
            lookup_join(assigned, means, ["cluster_no", "component_norm"]),
            lengths,
            ["cluster_no"],
        )
        .groupBy(*VEHICLE_COLUMNS, "complaints", "cluster_no")
        .agg(distance.alias("distance"))
    )
