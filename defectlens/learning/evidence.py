"""Learn term-label associations from co-occurrence counts. The model is a DataFrame of weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.operators.joins import with_totals
from defectlens.sinks.scratch import materialize

# A term is predictive of a label if its lift is at least 2, the excess passes a likelihood-ratio
# test at about the 0.1% level, and the label accounts for at least 10% of the term's occurrences.
# The last threshold prevents common words from being associated with rare labels.
_MIN_LIFT = 2.0
_MIN_DEVIANCE = 10.8
_MIN_SHARE = 0.1


def has_single_component() -> Column:
    """Return whether a staged row has exactly one component. The result is never null."""
    return (~F.col("component_norm").contains(",")).eqNullSafe(True)


def poisson_deviance(observed: Column, expected: Column) -> Column:
    """Compute the Poisson deviance, approximately chi-squared(1) under the null hypothesis."""
    log_term = F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
        0.0
    )
    return 2 * (log_term - observed + expected)


def learn_term_weights(examples: DataFrame) -> DataFrame:
    """Weight the predictive (term, label) pairs in rows with a ``label`` and distinct ``terms``.

    ``weight`` is the log of the term's smoothed lift. Terms common to all labels are dropped,
    which keeps both the table and downstream joins small.
    """
    counts = materialize(
        examples.select("label", F.explode("terms").alias("term"))
        .groupBy("term", "label")
        .count(),
        "term-counts",
    )
    observed = F.col("count")
    expected = F.col("of_term").cast("double") * F.col("of_label") / F.col("total")
    weight = F.log((observed + 0.5) / (expected + 0.5)).alias("weight")
    return (
        with_totals(counts, "count", of_term=["term"], of_label=["label"], total=[])
        .where(
            observed >= F.greatest(_MIN_LIFT * expected, _MIN_SHARE * F.col("of_term"))
        )
        .where(poisson_deviance(observed, expected) >= _MIN_DEVIANCE)
        .select("term", "label", "count", weight)
    )
