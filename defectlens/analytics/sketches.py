"""Approximate aggregations using mergeable sketches with bounded memory per group."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.schemas import SERIES_KEY

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
_RANK_ACCURACY = 1000
_SKETCHES_PER_MERGE = 128

MILEAGE_QUANTILES = {"p10_miles": 0.1, "p50_miles": 0.5, "p90_miles": 0.9}


def estimate_affected_cars(complaints: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct ``vin`` counts for each make's complaints."""
    cumulative_window = Window.partitionBy("make").orderBy("received_year")
    return (
        complaints.dropna(subset=["make", "received_date", "vin"])
        .groupBy(
            F.upper("make").alias("make"),
            F.year("received_date").alias("received_year"),
        )
        .agg(
            F.count("*").alias("complaints"),
            F.hll_sketch_agg("vin", _REGISTER_BITS).alias("vins"),
        )
        .withColumns(
            {
                "cars": F.hll_sketch_estimate("vins"),
                "cars_to_date": F.hll_sketch_estimate(
                    F.hll_union_agg("vins").over(cumulative_window)
                ),
            }
        )
        .drop("vins")
    )


def estimate_mileage_quantiles(complaints: DataFrame) -> DataFrame:
    """Estimate quantiles of ``mileage`` at failure for each component."""
    quantiles = F.percentile_approx(
        F.col("mileage").cast("long"), list(MILEAGE_QUANTILES.values()), _RANK_ACCURACY
    )
    return (
        complaints.dropna(subset=["component_norm", "mileage"])
        .groupBy(F.col("component_norm").alias("component"))
        .agg(
            F.count("*").alias("complaints"),
            *(quantiles[i].alias(name) for i, name in enumerate(MILEAGE_QUANTILES)),
        )
    )


def find_heavy_hitters(facts: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every series with at least ``share`` of the complaints, and none below half that.

    Each task shuffles one frequent-items sketch instead of a count per series, and the sketches are
    merged in two stages. With 16 / share counters, the error is under share / 4 of the total count.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    key_parts = F.split("item", " ")
    return (
        facts.where(F.col("component_id").isNotNull())
        .withColumn("series", F.concat_ws(" ", *SERIES_KEY))
        .groupBy(F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(
            F.expr(f"approx_top_k_accumulate(series, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        # Group by a constant so that empty input returns no rows instead of raising an error.
        .groupBy(F.lit("all"))
        .agg(F.expr(top_k_expr).alias("top"), F.sum("rows").alias("total_complaints"))
        .select(F.inline("top"), "total_complaints")
        .where(F.col("count") >= 0.75 * share * F.col("total_complaints"))
        .select(
            *(key_parts[i].alias(name) for i, name in enumerate(SERIES_KEY)),
            F.col("count").alias("complaints"),
            "total_complaints",
        )
    )
