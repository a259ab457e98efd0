"""Recall and complaint metrics by brand.

Most recalls have a manufacturer's legal name and no model, so they can be joined to complaints
only after both sides are resolved to a brand.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions.dates import month_index, month_start
from defectlens.operators.joins import lookup_join
from defectlens.plans.star import count_events
from defectlens.schemas import RECALLS
from defectlens.sinks.scratch import materialize

CASE_KEYS = ("brand", "component")

_NAME_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def with_brand(df: DataFrame, makers: DataFrame) -> DataFrame:
    """Drop null makes and add ``brand`` from ``makers``, falling back to the uppercased make."""
    normalized = df.where(F.col("make").isNotNull()).withColumn(
        "maker_name", F.upper("make")
    )
    joined = lookup_join(normalized, makers, ["maker_name"])
    return joined.withColumn("brand", F.coalesce("brand", "maker_name")).drop(
        "maker_name"
    )


def with_case_keys(staged: DataFrame, makers: DataFrame, date_col: str) -> DataFrame:
    """Add ``brand`` and ``component``; drop rows with a null make, component or ``date_col``."""
    valid_rows = staged.where(
        F.col("component_norm").isNotNull() & F.col(date_col).isNotNull()
    )
    return with_brand(valid_rows, makers).withColumnRenamed(
        "component_norm", "component"
    )


def compute_brand_kpis(
    events: DataFrame, makers: DataFrame, months: int = 12
) -> DataFrame:
    """Compute counts, rolling sums and growth per brand, component and calendar month."""
    month_window = Window.partitionBy(*CASE_KEYS).orderBy("month_no")

    def rolling_sum(measure: str, start: int, end: int) -> Column:
        return F.coalesce(
            F.sum(measure).over(month_window.rangeBetween(start, end)), F.lit(0)
        )

    cases = with_case_keys(events, makers, "date_id")
    return (
        count_events(cases, *CASE_KEYS, month_start("date_id").alias("month_start"))
        .withColumn("month_no", month_index("month_start"))
        .withColumns(
            {
                f"recalls_{months}m": rolling_sum("recall_count", 1 - months, 0),
                f"complaints_{months}m": rolling_sum("complaint_count", 1 - months, 0),
                "complaint_growth": F.col("complaint_count")
                - rolling_sum("complaint_count", -1, -1),
            }
        )
        .drop("month_no")
    )


def compute_recall_exposure(recalls: DataFrame, makers: DataFrame) -> DataFrame:
    """Return recall counts, affected vehicle totals and the largest recall per brand and year."""
    affected_count = F.col("potentially_affected")
    largest_recall = F.min(
        F.when(affected_count.isNotNull(), F.struct(-affected_count, RECALLS.key))
    )
    return (
        with_brand(recalls.where(F.col("report_date").isNotNull()), makers)
        .groupBy("brand", F.year("report_date").alias("report_year"))
        .agg(
            F.count("*").alias("recalls"),
            F.count_if(affected_count.isNull()).alias("unsized_recalls"),
            F.coalesce(F.sum(affected_count), F.lit(0)).alias("vehicles_affected"),
            largest_recall[RECALLS.key].alias("largest_recall_pk"),
        )
    )


def find_unmatched_makers(events: DataFrame, makers: DataFrame) -> DataFrame:
    """Find brands with recalls but no complaints, usually names missing from ``makers``.

    ``proposed_brand`` is the brand with the most complaints whose words appear consecutively in the
    name. Joining on the name's word n-grams avoids comparing it with every brand.
    """
    totals = materialize(
        count_events(with_brand(events, makers), "brand"), "brand-totals"
    )
    tokenized = totals.withColumn(
        "words", F.regexp_extract_all("brand", F.lit(_NAME_WORD_PATTERN), 0)
    )
    known_brands = tokenized.where(F.col("complaint_count") > 0)
    unmatched = tokenized.where(F.col("complaint_count") == 0)

    sort_key = F.struct(-F.col("complaint_count"), "brand", "complaint_count")
    brand_lookup = known_brands.groupBy(F.array_join("words", " ").alias("phrase")).agg(
        F.min(sort_key).alias("proposal")
    )
    max_length = F.least(
        known_brands.agg(F.max(F.size("words"))).scalar(),
        F.size("words") - F.col("start"),
    )
    ngrams = (
        unmatched.select("*", F.posexplode_outer("words").alias("start", "word"))
        .withColumn("longest", F.greatest(max_length, F.lit(1)))
        .withColumn("length", F.explode(F.sequence(F.lit(1), "longest")))
        .withColumn(
            "phrase", F.array_join(F.slice("words", F.col("start") + 1, "length"), " ")
        )
    )
    best_match = F.min("proposal")
    return (
        lookup_join(ngrams, brand_lookup, ["phrase"])
        .groupBy(
            F.col("brand").alias("maker_name"), F.col("recall_count").alias("recalls")
        )
        .agg(
            best_match["brand"].alias("proposed_brand"),
            best_match["complaint_count"].alias("complaints"),
        )
    )
