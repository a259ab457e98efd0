"""Report entry points, each taking a Spark session and a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.analytics import (
    brands,
    components,
    links,
    recalls,
    sketches,
    trends,
    vehicles,
)
from defectlens.analytics.alerts import backtest_alerts
from defectlens.ingest.records import key_records
from defectlens.operators.bloom import build_bloom_filter, probe_bloom_filter
from defectlens.plans import star
from defectlens.plans.details import read_staged_with_details
from defectlens.plans.kpis import daily_quality_kpis
from defectlens.plans.staging import read_all_staged, read_staged
from defectlens.schemas import COMPLAINTS, FEEDS, RECALLS
from defectlens.sources.tables import read_table
from defectlens.warehouse import Warehouse


def brand_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and complaint KPIs per brand, component and month."""
    return brands.compute_brand_kpis(
        star.read_events(spark, data_dir), _read_makers(spark, data_dir)
    )


def recall_exposure_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls and potentially affected vehicles per brand and year."""
    recall_details = read_staged_with_details(
        spark, data_dir, RECALLS, "potentially_affected"
    )
    return brands.compute_recall_exposure(recall_details, _read_makers(spark, data_dir))


def unmatched_recall_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find makers with recalls but no matching complaints, and suggest a brand mapping."""
    return brands.find_unmatched_makers(
        star.read_events(spark, data_dir), _read_makers(spark, data_dir)
    )


def complaints_around_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints in the 90 days before and after each recall, with first-complaint lead time."""
    return recalls.count_complaints_around_recalls(*_read_cases(spark, data_dir))


def recall_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether complaints fell after each recall, relative to other brands."""
    return recalls.compute_recall_effectiveness(*_read_cases(spark, data_dir))


def complaint_latest_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest recall as of each complaint, to identify ineffective remedies."""
    return recalls.get_latest_recall(*_read_cases(spark, data_dir))


def unrecalled_hotspots(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Find vehicle-component pairs with repeated complaints and no subsequent recall."""
    return recalls.find_unrecalled_hotspots(*_read_cases(spark, data_dir), year)


def time_to_recall_curve(
    spark: SparkSession, data_dir: str, until: date = date(2024, 12, 31)
) -> DataFrame:
    """Estimate the share of brands without a recall by component and days since first complaint."""
    return recalls.estimate_time_to_recall(*_read_cases(spark, data_dir), until)


def top_rising_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten vehicle-component pairs by complaint growth."""
    daily_events = star.materialize_daily_events(read_all_staged(spark, data_dir))
    return trends.get_top_rising_series(daily_quality_kpis(daily_events))


def backtest_growth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how soon a recall followed an alert, per complaint growth threshold."""
    mart = daily_quality_kpis(
        star.materialize_daily_events(read_all_staged(spark, data_dir))
    )
    recall_cases, _ = _read_cases(spark, data_dir)
    return backtest_alerts(mart, recall_cases, _read_makers(spark, data_dir))


def monthly_complaint_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly complaint totals for drilling down from the market to a model year."""
    return trends.build_monthly_rollup(_read_complaints(spark, data_dir))


def weekly_make_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each make's weekly complaint volume against its trailing baseline to detect spikes."""
    return trends.score_weekly_anomalies(_read_complaints(spark, data_dir))


def complaint_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect complaint bursts per vehicle and component as candidates for a defect inquiry."""
    return trends.detect_bursts(
        star.fact(_read_complaints(spark, data_dir), COMPLAINTS)
    )


def reporting_lag_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute filing and ingestion lags per make, which indicate when counts are final."""
    return trends.compute_reporting_lags(
        read_table(spark, data_dir, COMPLAINTS.raw_table)
    )


def top_components_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's top three components by complaint count."""
    return components.get_top_components(_read_complaints(spark, data_dir))


def state_component_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected component mentions per state to identify hotspots."""
    return components.compute_state_hotspots(_read_complaints(spark, data_dir))


def component_signal_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag components overrepresented in one vehicle's complaints relative to other vehicles."""
    return components.compute_reporting_ratios(_read_complaints(spark, data_dir))


def component_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of components reported in the same complaint."""
    return components.find_component_pairs(_read_complaints(spark, data_dir))


def vehicle_harm_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes, fires, injuries and deaths per vehicle."""
    return vehicles.compute_harm_totals(
        read_staged_with_details(spark, data_dir, COMPLAINTS, *vehicles.HARM_COLUMNS)
    )


def complaint_rates_per_vehicle_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's complaints per 10,000 units sold, to normalize for sales volume."""
    sales = read_table(spark, data_dir, "vehicle_sales")
    return vehicles.compute_rates_per_vehicle_sold(
        _read_complaints(spark, data_dir), sales
    )


def repeat_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat failures of a component on the same VIN, which suggest ineffective repairs."""
    return vehicles.count_repeat_failures(
        read_staged_with_details(spark, data_dir, COMPLAINTS, "vin")
    )


def vehicle_age_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model year with the previous one at the same age, to track improvement."""
    return vehicles.compare_age_cohorts(_read_complaints(spark, data_dir))


def age_adjusted_complaint_rates(
    spark: SparkSession, data_dir: str, first_year: int = 2021, last_year: int = 2024
) -> DataFrame:
    """Compute age-adjusted yearly complaint rates, so old and new vehicles are comparable."""
    return vehicles.compute_age_adjusted_rates(
        _read_complaints(spark, data_dir), first_year, last_year
    )


def duplicate_complaint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group complaints that inflate counts by reporting the same incident under different keys."""
    return links.find_duplicate_groups(
        read_staged_with_details(spark, data_dir, COMPLAINTS, "vin", "narrative")
    )


def recall_supersession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each recall to its original campaign, to find defects recalled repeatedly."""
    return links.resolve_supersession_chains(
        read_staged_with_details(spark, data_dir, RECALLS, "supersedes")
    )


def approx_affected_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct VINs in each make's complaints."""
    return sketches.estimate_affected_cars(
        read_staged_with_details(spark, data_dir, COMPLAINTS, "vin")
    )


def approx_mileage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of mileage at failure for each component."""
    return sketches.estimate_mileage_quantiles(
        read_staged_with_details(spark, data_dir, COMPLAINTS, "mileage")
    )


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vehicle-component pairs with the highest estimated complaint volume."""
    return sketches.find_heavy_hitters(
        star.fact(_read_complaints(spark, data_dir), COMPLAINTS)
    )


def approx_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the raw complaint keys and probe it with the landing table's keys."""
    key = COMPLAINTS.key
    filter_table = Warehouse.scratch(spark).audit("complaint_key_filter")
    bloom_filter = filter_table.replace(
        build_bloom_filter(read_table(spark, data_dir, COMPLAINTS.raw_table), key)
    )
    landing_records = key_records(
        read_table(spark, data_dir, COMPLAINTS.landing_table), COMPLAINTS
    )
    delivery_counts = landing_records.groupBy(key).agg(F.count("*").alias("deliveries"))
    return probe_bloom_filter(delivery_counts, key, bloom_filter, "maybe_stored")


def _read_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staged(spark, data_dir, COMPLAINTS)


def _read_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "maker_names")


def _read_cases(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read staged recalls and complaints, adding ``brand`` and ``component`` to each."""
    makers = _read_makers(spark, data_dir)
    return [
        brands.with_case_keys(
            read_staged(spark, data_dir, feed), makers, feed.event_date
        )
        for feed in FEEDS
    ]
