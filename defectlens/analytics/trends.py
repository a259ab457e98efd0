"""Complaint volume trends. All window functions run over daily, weekly or monthly aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions.dates import month_start, to_utc_ntz, week_start
from defectlens.operators.latest import top_per_group
from defectlens.plans.staging import stage
from defectlens.schemas import COMPLAINTS, SERIES_KEY, VEHICLE_COLUMNS

# Rollup grain labels, indexed by the number of vehicle columns in the grouping set.
GRAINS = ("all", "make", "model", "vehicle")


def get_top_rising_series(mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return each month's top series by peak complaint growth in the daily mart."""
    growth = F.col("complaints_7d_growth")
    peaks = (
        mart.where(
            F.col("make").isNotNull() & F.col("component_id").isNotNull() & (growth > 0)
        )
        .groupBy(month_start("date_id").alias("month_start"), *SERIES_KEY, "component")
        .agg(
            F.max(growth).alias("peak_growth"),
            F.min(F.struct(-growth, "date_id"))["date_id"].alias("peak_date"),
        )
    )
    order_by = [F.desc("peak_growth"), *SERIES_KEY]
    ranked = top_per_group(peaks, ["month_start"], order_by, limit, "rank_no")
    return ranked.select(
        "month_start", "rank_no", *SERIES_KEY, "component", "peak_growth", "peak_date"
    )


def build_monthly_rollup(complaints: DataFrame) -> DataFrame:
    """Compute monthly totals for the whole market and per make, model and model year."""
    grouping_sets = [
        ["month_start", *VEHICLE_COLUMNS[:depth]] for depth in range(len(GRAINS))
    ]
    depth = len(VEHICLE_COLUMNS) - F.bit_count(F.grouping_id())
    return (
        complaints.where(F.col("received_date").isNotNull())
        .withColumn("month_start", month_start("received_date"))
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            F.get(F.lit(list(GRAINS)), depth).alias("grain"),
            F.count("*").alias("complaints"),
            F.count_distinct("component_norm").alias("components"),
            F.count_distinct("state").alias("states"),
        )
        .select(
            "month_start",
            "grain",
            *VEHICLE_COLUMNS,
            "complaints",
            "components",
            "states"
        )
    )


def count_weekly_by_make(complaints: DataFrame) -> DataFrame:
    """Count complaints per uppercased make and ``week_start``, omitting weeks with none."""
    return (
        complaints.dropna(subset=["make", "received_date"])
        .groupBy(
            F.upper("make").alias("make"),
            week_start("received_date").alias("week_start"),
        )
        .agg(F.count("*").alias("complaints"))
    )


def score_weekly_anomalies(
    complaints: DataFrame, baseline_weeks: int = 12
) -> DataFrame:
    """Compute the z-score of each make's weekly volume against its previous ``baseline_weeks``.

    Weeks without complaints count as zero in the baseline.
    """
    make_window = Window.partitionBy("make").orderBy("day_no")
    baseline_window = make_window.rangeBetween(-7 * baseline_weeks, -7)
    # Exact integer sums ensure the variance is exactly 0 when all weekly counts are equal.
    count = F.col("complaints").cast("decimal(14,0)")
    total = F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
    sum_squares = F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0))
    variance = (baseline_weeks * sum_squares - total * total).cast("double") / (
        baseline_weeks * (baseline_weeks - 1)
    )
    z_score = F.try_divide(F.col("complaints") - F.col("baseline_mean"), "baseline_sd")
    return (
        count_weekly_by_make(complaints)
        .withColumn("day_no", F.unix_date("week_start"))
        .withColumns(
            {
                "baseline_mean": total.cast("double") / baseline_weeks,
                "baseline_sd": F.sqrt(variance),
                "days_known": F.col("day_no") - F.min("day_no").over(make_window),
            }
        )
        .where(F.col("days_known") >= 7 * baseline_weeks)
        .withColumn("z_score", z_score)
        .drop("day_no", "days_known")
    )


def detect_bursts(
    facts: DataFrame, max_gap_days: int = 7, min_complaints: int = 3
) -> DataFrame:
    """Detect bursts by sessionizing complaints per vehicle and component using ``max_gap_days``."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date_id")
    gap_days = F.datediff("date_id", F.lag("date_id").over(series_window))
    return (
        facts.where(F.col("component_id").isNotNull())
        .groupBy(*SERIES_KEY, "date_id")
        .agg(F.count("*").alias("received"))
        .withColumn("after_gap", gap_days > max_gap_days)
        .withColumn("episode", F.count_if("after_gap").over(series_window))
        .groupBy(*SERIES_KEY, "episode")
        .agg(
            F.min("date_id").alias("first_date"),
            F.max("date_id").alias("last_date"),
            F.sum("received").alias("complaints"),
            F.count("*").alias("active_days"),
            F.min(F.struct(-F.col("received"), "date_id"))["date_id"].alias(
                "peak_date"
            ),
        )
        .where(F.col("complaints") >= min_complaints)
        .drop("episode")
    )


def compute_reporting_lags(raw_complaints: DataFrame) -> DataFrame:
    """Compute exact quantiles of incident-to-filing and filing-to-first-load days per make.

    Quantiles come from a histogram with one row per lag value, to avoid sorting each make's rows.
    """
    first_loads = raw_complaints.groupBy(COMPLAINTS.key).agg(
        F.min("ingested_at").alias("first_loaded")
    )
    lags = F.create_map(
        F.lit("filing"),
        F.datediff("received_date", "incident_date"),
        F.lit("loading"),
        F.datediff(to_utc_ntz(F.col("first_loaded")).cast("date"), "received_date"),
    )
    histogram_window = Window.partitionBy("make", "lag_kind")

    def quantile(decile: int) -> Column:
        return F.min(
            F.when(10 * F.col("so_far") >= decile * F.col("total"), F.col("days"))
        )

    return (
        stage(raw_complaints, COMPLAINTS)
        .dropna(subset=["make", "received_date"])
        .join(first_loads, COMPLAINTS.key)
        .select(
            F.upper("make").alias("make"), F.explode(lags).alias("lag_kind", "days")
        )
        .where(F.col("days") >= 0)
        .groupBy("make", "lag_kind", "days")
        .count()
        .withColumn("so_far", F.sum("count").over(histogram_window.orderBy("days")))
        .withColumn("total", F.sum("count").over(histogram_window))
        .groupBy("make", "lag_kind")
        .agg(
            F.sum("count").alias("complaints"),
            quantile(5).alias("median_days"),
            quantile(9).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )
