"""Temporal analysis of complaints and recalls for the same case (brand and component).

Inputs come from ``brands.with_case_keys``. Both are pre-aggregated to a few rows per day to avoid a
many-to-many join, so the work per case is bounded by the number of days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.analytics.brands import CASE_KEYS
from defectlens.operators.joins import (
    SALT_COLUMN,
    asof_join,
    lookup_join,
    salt_bucket,
    union_all,
)
from defectlens.sinks.scratch import materialize


def aggregate_daily_recalls(recalls: DataFrame) -> DataFrame:
    """Return the recall count and smallest ``recall_pk`` per case and ``report_date``."""
    return recalls.groupBy(*CASE_KEYS, "report_date").agg(
        F.count("*").alias("recalls"), F.min("recall_pk").alias("recall_pk")
    )


def count_complaints_around_recalls(
    recalls: DataFrame,
    complaints: DataFrame,
    window_days: int = 90,
    join_keys: Sequence[str] = CASE_KEYS,
) -> DataFrame:
    """Count complaints in the ``window_days`` before and after each recall.

    Complaints are matched on ``join_keys``, and those on the recall date count as after.
    ``lead_days`` is the time from the earliest prior complaint to the recall.
    """
    daily_keys = [*join_keys, "report_date"]
    salted_recalls = recalls.select("recall_pk", *daily_keys, salt_bucket("recall_pk"))
    timeline = union_all(
        [
            complaints.select(
                *join_keys, F.col("received_date").alias("report_date"), "received_date"
            ),
            salted_recalls,
        ]
    )
    day_window = Window.partitionBy(*join_keys).orderBy("day_no")

    def cumulative_count(offset: int) -> Column:
        frame = day_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum("received").over(frame), F.lit(0))

    preceding_window = day_window.rangeBetween(Window.unboundedPreceding, -1)
    first_complaint_day = F.min(F.when(F.col("received") > 0, F.col("day_no"))).over(
        preceding_window
    )
    complaint_stats = (
        timeline.groupBy(*daily_keys, SALT_COLUMN)
        .agg(F.count("received_date").alias("received"))
        .withColumn("day_no", F.unix_date("report_date"))
        .withColumns(
            {
                "complaints_before": cumulative_count(-1)
                - cumulative_count(-window_days - 1),
                "complaints_after": cumulative_count(window_days - 1)
                - cumulative_count(-1),
                "lead_days": F.col("day_no") - first_complaint_day,
            }
        )
        .where(F.col(SALT_COLUMN).isNotNull())
        .drop("received", "day_no")
    )
    return lookup_join(
        salted_recalls, complaint_stats, [*daily_keys, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def compute_recall_effectiveness(
    recalls: DataFrame, complaints: DataFrame, window_days: int = 90
) -> DataFrame:
    """Compare each recall's change in complaints with the same component's on all other brands.

    The comparison controls for seasonality and market-wide trends. A ``rate_ratio`` below 1 means
    a relative decrease; ``z_score`` measures its significance. A 0.5 continuity correction on each
    count handles zeros, but both metrics are null if there were no complaints in the window before
    the recall. ``is_cut_short`` flags recalls whose window extends beyond the date range of all
    complaints.
    """
    recalls = materialize(
        recalls.select("recall_pk", *CASE_KEYS, "report_date"), "recall-cases"
    )
    complaints = materialize(
        complaints.select(*CASE_KEYS, "received_date"), "complaint-cases"
    )
    brand_counts = count_complaints_around_recalls(
        recalls, complaints, window_days
    ).drop("lead_days")
    market_counts = count_complaints_around_recalls(
        recalls, complaints, window_days, ["component"]
    ).select(
        "recall_pk", F.struct("complaints_before", "complaints_after").alias("market")
    )
    control_counts = {
        f"others_{period}": F.col(f"market.complaints_{period}")
        - F.col(f"complaints_{period}")
        for period in ("before", "after")
    }
    corrected_counts = [
        F.col(name) + 0.5
        for name in ("complaints_before", "complaints_after", *control_counts)
    ]
    before, after, control_before, control_after = corrected_counts
    has_prior_complaints = F.col("complaints_before") > 0
    ratio = F.when(
        has_prior_complaints, (after / before) / (control_after / control_before)
    )
    min_date, max_date = (
        complaints.agg(agg_func("received_date")).scalar()
        for agg_func in (F.min, F.max)
    )
    has_full_window = F.col("report_date").between(
        F.date_add(min_date, window_days), F.date_sub(max_date, window_days - 1)
    )
    z_score = F.log(ratio) / F.sqrt(sum(1 / count for count in corrected_counts))
    return (
        brand_counts.join(market_counts, "recall_pk")
        .withColumns(control_counts)
        .withColumns({"rate_ratio": ratio, "z_score": z_score})
        .withColumn("is_cut_short", ~has_full_window.eqNullSafe(True))
        .drop("market")
    )


def get_latest_recall(recalls: DataFrame, complaints: DataFrame) -> DataFrame:
    """Return the latest recall and recall count for each complaint's case, on or before its date."""
    cumulative_window = Window.partitionBy(*CASE_KEYS).orderBy("report_date")
    recall_history = aggregate_daily_recalls(recalls).select(
        *CASE_KEYS,
        F.col("report_date").alias("received_date"),
        F.sum("recalls").over(cumulative_window).alias("prior_recalls"),
        "recall_pk",
        "report_date",
    )
    complaint_cols = ["complaint_pk", *CASE_KEYS, "received_date"]
    return asof_join(
        complaints.select(*complaint_cols), recall_history, CASE_KEYS, "received_date"
    ).select(
        *complaint_cols,
        F.coalesce("prior_recalls", F.lit(0)).alias("prior_recalls"),
        "recall_pk",
        F.datediff("received_date", "report_date").alias("days_since_recall"),
    )


def find_unrecalled_hotspots(
    recalls: DataFrame, complaints: DataFrame, year: int, min_complaints: int = 3
) -> DataFrame:
    """Find vehicle-component pairs with repeated complaints in ``year`` and no recall since."""
    hotspots = (
        complaints.where(F.year("received_date") == year)
        .dropna(subset=["model", "model_year"])
        .groupBy("brand", "model", "model_year", "component")
        .agg(
            F.count("*").alias("complaints"),
            F.min("received_date").alias("first_date"),
            F.max("received_date").alias("last_date"),
        )
        .where(F.col("complaints") >= min_complaints)
    )
    last_recalls = recalls.groupBy(*CASE_KEYS).agg(
        F.max("report_date").alias("last_recall")
    )
    return (
        lookup_join(hotspots, last_recalls, CASE_KEYS)
        .where(
            F.col("last_recall").isNull() | (F.col("last_recall") < F.col("first_date"))
        )
        .drop("last_recall")
    )


def estimate_time_to_recall(
    recalls: DataFrame, complaints: DataFrame, cutoff_date: date
) -> DataFrame:
    """Estimate each component's Kaplan-Meier curve of days from a brand's first complaint to recall.

    Cases without a recall by ``cutoff_date`` are right-censored on that date.
    """
    first_complaints = (
        complaints.where(F.col("received_date") <= cutoff_date)
        .groupBy(*CASE_KEYS)
        .agg(F.min("received_date").alias("opened"))
    )
    first_recalls = (
        lookup_join(recalls, first_complaints, CASE_KEYS, "inner")
        .where(F.col("report_date").between(F.col("opened"), cutoff_date))
        .groupBy(*CASE_KEYS)
        .agg(F.min("report_date").alias("closed"))
    )
    days_open = F.datediff(F.coalesce("closed", F.lit(cutoff_date)), "opened").alias(
        "days_open"
    )
    component_window = Window.partitionBy("component")
    step_survival = 1 - F.col("recalled") / F.col("at_risk")
    # Survival can be zero only at a curve's last step, so log(0) never affects a later step.
    cumulative_survival = F.exp(
        F.sum(F.log(step_survival)).over(component_window.orderBy("days_open"))
    )
    return (
        lookup_join(first_complaints, first_recalls, CASE_KEYS)
        .groupBy("component", days_open)
        .agg(F.count("*").alias("ended"), F.count("closed").alias("recalled"))
        .withColumn(
            "at_risk",
            F.sum("ended").over(component_window.orderBy(F.desc("days_open"))),
        )
        .where(F.col("recalled") > 0)
        .select(
            "component",
            "days_open",
            "at_risk",
            "recalled",
            F.when(step_survival > 0, cumulative_survival)
            .otherwise(0.0)
            .alias("share_unrecalled"),
        )
    )
