"""Component failure reports by vehicle, by state and by co-occurrence.

Complaints are pre-aggregated by their full component text, so component lists are split once per
distinct text rather than once per complaint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions.text import split_components
from defectlens.operators.joins import lookup_join, with_totals
from defectlens.operators.latest import top_per_group
from defectlens.schemas import VEHICLE_COLUMNS
from defectlens.sinks.scratch import materialize


def get_top_components(complaints: DataFrame, limit: int = 3) -> DataFrame:
    """Return each vehicle's most mentioned components and their share of all its complaints."""
    text_counts = (
        complaints.dropna(subset=VEHICLE_COLUMNS)
        .groupBy(*VEHICLE_COLUMNS, "component_norm")
        .count()
    )
    totals = text_counts.groupBy(*VEHICLE_COLUMNS).agg(F.sum("count").alias("total"))
    order_by = [F.desc("complaints"), "component"]
    ranked = top_per_group(
        _count_component_mentions(text_counts, VEHICLE_COLUMNS, "complaints"),
        VEHICLE_COLUMNS,
        order_by,
        limit,
        "rank_no",
    )
    share = (F.col("complaints") / F.col("total")).alias("share")
    return ranked.join(totals, list(VEHICLE_COLUMNS)).select(
        *VEHICLE_COLUMNS, "rank_no", "component", "complaints", share
    )


def compute_state_hotspots(complaints: DataFrame) -> DataFrame:
    """Compare mentions per state and component with the count expected under independence."""
    text_counts = (
        complaints.dropna(subset="state")
        .groupBy(F.upper("state").alias("state"), "component_norm")
        .count()
    )
    mentions = _count_component_mentions(text_counts, ["state"], "mentions")
    marginals = with_totals(
        mentions, "mentions", in_state=["state"], of_part=["component"], total=[]
    )
    expected = F.col("in_state").cast("double") * F.col("of_part") / F.col("total")
    return marginals.select(
        *mentions.columns,
        expected.alias("expected"),
        (F.col("mentions") / expected).alias("ratio"),
    )


def compute_reporting_ratios(
    complaints: DataFrame, min_complaints: int = 3, threshold: int = 2
) -> DataFrame:
    """Compute the proportional reporting ratio (PRR) per vehicle and component.

    The PRR is a component's share of one vehicle's complaints divided by its share on all others.
    """
    counts = (
        complaints.dropna(subset=[*VEHICLE_COLUMNS, "component_norm"])
        .groupBy(*VEHICLE_COLUMNS, F.col("component_norm").alias("component"))
        .agg(F.count("*").alias("complaints"))
    )
    numerator = _to_decimal("complaints") * _to_decimal("other_total")
    denominator = _to_decimal("other_complaints") * _to_decimal("vehicle_complaints")
    marginals = with_totals(
        counts,
        "complaints",
        vehicle_complaints=VEHICLE_COLUMNS,
        of_part=["component"],
        total=[],
    )
    return (
        marginals.where(F.col("complaints") >= min_complaints)
        .withColumns(
            {
                "other_complaints": F.col("of_part") - F.col("complaints"),
                "other_total": F.col("total") - F.col("vehicle_complaints"),
            }
        )
        .withColumns(
            {
                "reporting_ratio": F.try_divide(
                    numerator.cast("double"), denominator.cast("double")
                ),
                "is_signal": (denominator > 0) & (numerator >= threshold * denominator),
            }
        )
        .drop("of_part", "total")
    )


def find_component_pairs(complaints: DataFrame) -> DataFrame:
    """Find component pairs that co-occur in a complaint and compute their lift.

    Pairs are generated within each complaint's component list, never across complaints.
    """
    text_counts = materialize(
        complaints.groupBy("component_norm").count(), "component-texts"
    )
    component_lists = text_counts.withColumn(
        "names", F.sort_array(split_components(F.col("component_norm")))
    )
    remaining_names = F.slice("names", F.col("position") + 2, F.size("names"))
    pairs = (
        component_lists.select(
            "*", F.posexplode("names").alias("position", "component_a")
        )
        .select("count", "component_a", F.explode(remaining_names).alias("component_b"))
        .groupBy("component_a", "component_b")
        .agg(F.sum("count").alias("complaints_both"))
    )
    component_counts = _count_component_mentions(text_counts, [], "complaints")
    for side in "ab":
        join_key = f"component_{side}"
        pairs = lookup_join(
            pairs, component_counts.toDF(join_key, f"complaints_{side}"), [join_key]
        )
    total = component_lists.where(F.size("names") > 0).agg(F.sum("count")).scalar()
    marginal_product = F.col("complaints_a").cast("double") * F.col("complaints_b")
    return pairs.withColumn(
        "lift", F.col("complaints_both").cast("double") * total / marginal_product
    )


def _count_component_mentions(
    text_counts: DataFrame, group_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Explode component texts and sum their counts by ``group_keys`` and ``component``."""
    exploded = text_counts.withColumn(
        "component", F.explode(split_components(F.col("component_norm")))
    )
    return exploded.groupBy(*group_keys, "component").agg(
        F.sum("count").alias(output_col)
    )


def _to_decimal(count_col: str) -> Column:
    """Cast a count to decimal to avoid overflow and precision loss in multiplication."""
    return F.col(count_col).cast("decimal(16,0)")
