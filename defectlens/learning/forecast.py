"""Forecast weekly complaint counts per make."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.analytics.trends import count_weekly_by_make
from defectlens.sinks.scratch import materialize

HALF_LIVES_IN_WEEKS = (4, 8, 13, 26, 52)


def forecast_weekly(
    complaints: DataFrame, first_week: date, weeks: int = 13
) -> DataFrame:
    """Forecast ``weeks`` weeks from ``first_week`` (a Monday), alongside the ``actual`` counts.

    A make's forecast is the exponentially weighted mean of its prior weeks, including weeks with no
    complaints. Most series are too sparse to tune individually, so all makes share the half-life
    with the lowest error on a holdout of the preceding ``weeks`` weeks.
    """
    if first_week.weekday():
        raise ValueError(f"{first_week} is not a Monday")
    week_no = (F.datediff("week_start", F.lit(first_week)) / 7).alias("week_no")
    counts = materialize(
        count_weekly_by_make(complaints).select("*", week_no), "weekly-counts"
    )

    holdout_total = F.sum(
        F.when(F.col("week_no") >= -weeks, F.col("complaints")).otherwise(0)
    )
    levels = (
        counts.where(F.col("week_no") < 0)
        .withColumn("half_life", F.explode(F.lit(list(HALF_LIVES_IN_WEEKS))))
        .groupBy("make", "half_life")
        .agg(
            _smoothed_level(0).alias("forecast"),
            _smoothed_level(-weeks).alias("trial"),
            (holdout_total / weeks).alias("held_out"),
        )
    )
    # The square root stabilizes the variance, so high-volume makes don't dominate the loss.
    loss = F.sum(F.pow(F.sqrt("trial") - F.sqrt("held_out"), 2).cast("decimal(28,9)"))
    ranked = (
        levels.groupBy("half_life")
        .agg(loss.alias("miss"))
        .orderBy("miss", F.desc("half_life"))
    )
    horizon = F.lit([first_week + timedelta(weeks=offset) for offset in range(weeks)])
    return (
        levels.where(F.col("half_life") == ranked.select("half_life").limit(1).scalar())
        .withColumn("week_start", F.explode(horizon))
        .join(counts, ["make", "week_start"], "left")
        .withColumn("actual", F.coalesce("complaints", F.lit(0)))
        .select("make", "week_start", "actual", "forecast")
    )


def _smoothed_level(origin: int) -> Column:
    """Return a make's exponentially weighted mean before week ``origin``, or null if no history."""
    age = F.when(F.col("week_no") < origin, origin - 1 - F.col("week_no"))
    decay = F.pow(0.5, 1 / F.col("half_life"))
    weighted_sum = F.sum(
        (F.col("complaints") * F.pow(decay, age)).cast("decimal(28,12)")
    )
    return weighted_sum * (1 - decay) / (1 - F.pow(decay, F.max(age) + 1))
