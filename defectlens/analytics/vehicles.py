"""Vehicle comparisons by reported harm and by age cohort."""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions.text import blank_to_null
from defectlens.operators.joins import union_all
from defectlens.schemas import VEHICLE_COLUMNS
from defectlens.sinks.scratch import materialize

# Vehicles go on sale the year before their model year. Out-of-range ages are placeholders or typos.
MIN_AGE, MAX_AGE = -1, 30

HARM_COLUMNS = ("crash", "fire", "injuries", "deaths")


def compute_harm_totals(complaints: DataFrame) -> DataFrame:
    """Aggregate crashes, fires, injuries and deaths per vehicle from :data:`HARM_COLUMNS`."""
    is_harmful = (
        F.col("crash") | F.col("fire") | (F.col("injuries") > 0) | (F.col("deaths") > 0)
    )
    return (
        complaints.where(F.col("make").isNotNull())
        .groupBy(*VEHICLE_COLUMNS)
        .agg(
            F.count("*").alias("complaints"),
            F.count_if("crash").alias("crashes"),
            F.count_if("fire").alias("fires"),
            F.coalesce(F.sum("injuries"), F.lit(0)).alias("injuries"),
            F.coalesce(F.sum("deaths"), F.lit(0)).alias("deaths"),
            F.count_if(is_harmful).alias("harmful_complaints"),
        )
    )


def compute_rates_per_vehicle_sold(
    complaints: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute complaints per 10,000 units sold for every vehicle in either input.

    Make and model are trimmed and matched case-insensitively. Negative ``units`` reduce the total.
    The rate is null unless a vehicle's total known sales are positive.
    """
    normalized_cols = {
        name: F.upper(blank_to_null(F.col(name))) for name in ("make", "model")
    }
    combined = union_all(
        [
            complaints.select(*VEHICLE_COLUMNS, F.lit(1).alias("filed")),
            sales.select(*VEHICLE_COLUMNS, "units"),
        ]
    )
    complaint_count = F.count("filed")
    units_sold = F.sum("units")
    return (
        combined.withColumns(normalized_cols)
        .dropna(subset=VEHICLE_COLUMNS)
        .groupBy(*VEHICLE_COLUMNS)
        .agg(
            complaint_count.alias("complaints"),
            units_sold.alias("vehicles_sold"),
            F.when(units_sold > 0, 10_000 * complaint_count / units_sold).alias(
                "complaints_per_10k"
            ),
        )
    )


def count_repeat_failures(complaints: DataFrame) -> DataFrame:
    """Count the cars (``vin``) with failures on more than one day, per vehicle and component.

    Repeat failures suggest an ineffective repair. Incidents dated after the complaint was received,
    or outside the valid age range, are excluded as typos. Components with no repeats are omitted.
    """
    incident_date = F.col("incident_date")
    repeats = F.col("repeats")
    age = F.year(incident_date) - F.col("model_year").cast("long")
    repeats_by_vin = (
        complaints.dropna(subset=[*VEHICLE_COLUMNS, "component_norm", "vin"])
        .where(
            age.between(MIN_AGE, MAX_AGE)
            & (incident_date <= F.coalesce("received_date", incident_date))
        )
        .groupBy(*VEHICLE_COLUMNS, F.col("component_norm").alias("component"), "vin")
        .agg(
            (F.count_distinct(incident_date) - 1).alias("repeats"),
            F.datediff(F.max(incident_date), F.min(incident_date)).alias("days"),
        )
    )
    return (
        repeats_by_vin.groupBy(*VEHICLE_COLUMNS, "component")
        .agg(
            F.count("*").alias("cars"),
            F.count_if(repeats > 0).alias("repeat_cars"),
            (F.count_if(repeats > 0) / F.count("*")).alias("repeat_share"),
            F.try_divide(F.sum("days"), F.sum(repeats)).alias("mean_days_between"),
        )
        .where(F.col("repeat_cars") > 0)
    )


def compare_age_cohorts(complaints: DataFrame) -> DataFrame:
    """Compare complaint counts per vehicle and age with the prior model year at the same age."""
    age = F.year("received_date") - F.col("model_year").cast("long")
    cumulative_window = Window.partitionBy(*VEHICLE_COLUMNS).orderBy("age_years")
    prior_year_window = (
        Window.partitionBy("make", "model", "age_years")
        .orderBy("model_year")
        .rangeBetween(-1, -1)
    )
    return (
        complaints.dropna(subset=VEHICLE_COLUMNS)
        .where(age.between(MIN_AGE, MAX_AGE))
        .groupBy(*VEHICLE_COLUMNS, age.cast("int").alias("age_years"))
        .agg(F.count("*").alias("complaints"))
        .repartition("make", "model")
        .withColumn(
            "cumulative_complaints", F.sum("complaints").over(cumulative_window)
        )
        .withColumn(
            "prior_year_complaints", F.sum("complaints").over(prior_year_window)
        )
    )


def compute_age_adjusted_rates(
    complaints: DataFrame, first_year: int, last_year: int, iterations: int = 20
) -> DataFrame:
    """Estimate each vehicle's annual complaint rate using ``count = vehicle rate * age factor``.

    Vehicles of the same model year are observed at the same ages, so fitting the factors needs only
    the totals per model year and age. Their row count is bounded by the year range, not input size.
    """
    received_year = F.year("received_date")
    age = received_year - F.col("model_year").cast("long")
    vehicle_age_counts = materialize(
        complaints.dropna(subset=VEHICLE_COLUMNS)
        .where(received_year.between(first_year, last_year) & age.between(0, MAX_AGE))
        .groupBy(*VEHICLE_COLUMNS, age.alias("age"))
        .count(),
        "age-cells",
    )
    totals = vehicle_age_counts.groupBy("model_year", "age").sum("count").collect()
    age_ranges = {
        model_year: range(
            max(first_year - model_year, 0), min(last_year - model_year, MAX_AGE) + 1
        )
        for model_year, _, _ in totals
    }
    years_observed = _lookup_by_model_year(
        {year: len(ages) for year, ages in age_ranges.items()}, "int"
    )
    exposure = _lookup_by_model_year(
        _fit_exposures(totals, age_ranges, iterations), "double"
    )
    return vehicle_age_counts.groupBy(*VEHICLE_COLUMNS).agg(
        years_observed.alias("years_observed"),
        F.sum("count").alias("complaints"),
        (F.sum("count") / exposure).alias("adjusted_rate"),
    )


def _fit_exposures(
    totals: list[tuple[int, int, int]], age_ranges: dict[int, range], iterations: int
) -> dict[int, float]:
    """Fit each model year's exposure (sum of age factors), the final iteration's denominator."""
    counts_by_year = Counter()
    counts_by_age = Counter()
    for model_year, age, count in totals:
        counts_by_year[model_year] += count
        counts_by_age[age] += count
    exposures = {
        model_year: float(len(age_ranges[model_year]))
        for model_year in sorted(age_ranges)
    }
    for _ in range(iterations - 1):
        rates_by_age = Counter()
        for model_year, exposure in exposures.items():
            rates_by_age.update(
                dict.fromkeys(
                    age_ranges[model_year], counts_by_year[model_year] / exposure
                )
            )
        exposures = {
            model_year: sum(
                counts_by_age[age] / rates_by_age[age] for age in age_ranges[model_year]
            )
            for model_year in exposures
        }
    return exposures


def _lookup_by_model_year(values: dict[int, float], value_type: str) -> Column:
    lookup_map = F.create_map(
        *(F.lit(item) for pair in values.items() for item in pair)
    )
    return lookup_map.cast(f"map<int,{value_type}>")[F.col("model_year")]
