"""Machine learning jobs, each taking a Spark session and a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from defectlens.learning import clusters, defects, forecast, narratives, risk
from defectlens.plans.details import read_staged_with_details
from defectlens.plans.staging import read_staged
from defectlens.plans.star import read_events
from defectlens.schemas import COMPLAINTS, RECALLS
from defectlens.sources.tables import read_table


def predict_missing_component(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the component for complaints that lack one and for a labeled holdout set."""
    complaints = read_staged_with_details(spark, data_dir, COMPLAINTS, "narrative")
    return narratives.predict_components(complaints, learn_before)


def score_complaint_harm(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Score how likely each recent narrative is to describe a crash or fire, for triage."""
    complaints = read_staged_with_details(
        spark, data_dir, COMPLAINTS, "narrative", "crash", "fire"
    )
    return narratives.score_harm(complaints, learn_before)


def predict_recall_risk(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the risk of a recall in the next six months for each brand and component."""
    makers = read_table(spark, data_dir, "maker_names")
    return risk.recall_risk(read_events(spark, data_dir), makers, as_of)


def forecast_weekly_complaints(
    spark: SparkSession, data_dir: str, first_week: date = date(2024, 9, 30)
) -> DataFrame:
    """Forecast thirteen weeks of complaints per make, alongside the actual counts."""
    return forecast.forecast_weekly(
        read_staged(spark, data_dir, COMPLAINTS), first_week
    )


def cluster_vehicle_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles by their distribution of failing components to reveal shared weaknesses."""
    return clusters.cluster_vehicles(read_staged(spark, data_dir, COMPLAINTS))


def emerging_defect_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract defect topics from the narratives and flag spikes by vehicle and quarter."""
    return defects.detect_emerging_topics(
        read_staged_with_details(spark, data_dir, COMPLAINTS, "narrative")
    )


def match_complaints_to_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each complaint to a recall whose text describes the same defect."""
    return defects.match_to_recalls(
        read_staged_with_details(spark, data_dir, COMPLAINTS, "narrative"),
        read_staged_with_details(spark, data_dir, RECALLS, "subject", "defect_summary"),
        read_table(spark, data_dir, "maker_names"),
    )
