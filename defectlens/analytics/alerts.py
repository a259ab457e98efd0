"""Backtest complaint growth as a predictor of recalls, for all alert thresholds at once.

Signals and recalls are aggregated by case (brand and component) and day instead of being joined.
Each metric is expressed as the increment gained by lowering the threshold to a given value, so a
cumulative sum yields the totals for every threshold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.analytics.brands import CASE_KEYS, with_brand
from defectlens.operators.joins import union_all
from defectlens.sinks.scratch import materialize

_METRIC_COLUMNS = ("alerts", "alerts_confirmed", "recalls_foretold", "lead_days")


def backtest_alerts(
    mart: DataFrame, recalls: DataFrame, makers: DataFrame, horizon_days: int = 180
) -> DataFrame:
    """Count alerts per growth ``threshold`` and the recalls that follow within ``horizon_days``.

    An alert is a mart row whose growth reaches the threshold. ``recalls`` must come from
    ``with_case_keys``. Signals later than ``horizon_days`` before the latest recall are excluded
    because their outcome isn't known yet.
    """
    recall_day = F.unix_date("report_date").alias("day")
    daily_recalls = materialize(
        recalls.groupBy(*CASE_KEYS, recall_day).agg(F.count("*").alias("recalls")),
        "recall-days",
    )
    growth = F.col("complaints_7d_growth")
    signals = (
        with_brand(mart.where(F.col("component").isNotNull() & (growth > 0)), makers)
        .groupBy(
            *CASE_KEYS, F.unix_date("date_id").alias("day"), growth.alias("threshold")
        )
        .agg(F.count("*").alias("alerts"))
        .where(F.col("day") <= daily_recalls.agg(F.max("day")).scalar() - horizon_days)
    )
    case_window = Window.partitionBy(*CASE_KEYS).orderBy("day")
    peak = F.when(F.col("peak").isNotNull(), F.struct("peak", "day"))
    timeline = (
        union_all([signals, daily_recalls])
        .groupBy(*CASE_KEYS, "day")
        .agg(
            F.sum("recalls").alias("recalls"),
            F.max("threshold").alias("peak"),
            F.collect_list(F.struct("threshold", "alerts")).alias("signals"),
        )
        .withColumns(
            {
                "followed_by": F.sum("recalls").over(
                    case_window.rangeBetween(1, horizon_days)
                ),
                "warnings": F.when(
                    F.col("recalls") > 0,
                    F.collect_list(peak).over(
                        case_window.rangeBetween(-horizon_days, -1)
                    ),
                ),
            }
        )
    )
    timeline = materialize(timeline, "alert-days")
    alerts = timeline.select("followed_by", F.inline("signals")).dropna(
        subset="threshold"
    )
    confirmed_count = F.when(F.col("followed_by") > 0, F.col("alerts"))

    # This unpartitioned window runs over only one row per distinct growth value.
    threshold_window = Window.orderBy(F.desc("threshold"))
    totals = (
        union_all(
            [
                alerts.withColumn("alerts_confirmed", confirmed_count),
                _compute_detection_increments(timeline),
            ]
        )
        .groupBy("threshold")
        .agg(*(F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS))
        .withColumns(
            {
                metric: F.zeroifnull(F.sum(metric).over(threshold_window))
                for metric in _METRIC_COLUMNS
            }
        )
    )
    return totals.withColumns(
        {
            "share_foretold": F.col("recalls_foretold")
            / daily_recalls.agg(F.sum("recalls")).scalar(),
            "mean_lead_days": F.try_divide("lead_days", "recalls_foretold"),
        }
    ).drop("lead_days")


def _compute_detection_increments(timeline: DataFrame) -> DataFrame:
    """Compute the increments in detected recalls and lead time at each threshold.

    A recall is detected at thresholds up to its highest warning peak. Earlier warnings with lower
    peaks only add lead time.
    """
    warnings = timeline.select(
        *CASE_KEYS, "day", "recalls", F.explode("warnings").alias("warning")
    )
    lead_days = F.col("day") - F.col("warning.day")
    peak_window = Window.partitionBy(*CASE_KEYS, "day").orderBy(
        F.desc("warning.peak"), -lead_days
    )
    prev_max_lead = F.max(lead_days).over(
        peak_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return warnings.select(
        F.col("warning.peak").alias("threshold"),
        F.when(prev_max_lead.isNull(), F.col("recalls")).alias("recalls_foretold"),
        (
            F.greatest(lead_days - F.zeroifnull(prev_max_lead), F.lit(0))
            * F.col("recalls")
        ).alias("lead_days"),
    )
