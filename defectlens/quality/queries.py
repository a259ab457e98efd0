"""Data quality checks and audits, each taking a Spark session and an input data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from defectlens.operators.joins import union_all
from defectlens.plans import star
from defectlens.plans.build import build_models, write_models
from defectlens.plans.kpis import MART
from defectlens.plans.staging import read_all_staged, read_staged, stage
from defectlens.quality import assertions, audits, history, repairs, suite
from defectlens.quality.assertions import TargetColumn
from defectlens.schemas import COMPLAINTS, FEEDS
from defectlens.sources.tables import read_landed, read_table
from defectlens.warehouse import Warehouse


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the failure count for each assertion."""
    warehouse = Warehouse.scratch(spark)
    models = build_models(warehouse, read_all_staged(spark, data_dir), stored=())
    return suite.run_suite(warehouse, models).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with a null in the key or in a column required by dimensions and facts."""
    models = {feed.staging_model: read_staged(spark, data_dir, feed) for feed in FEEDS}
    targets = [
        TargetColumn(feed.staging_model, column)
        for feed in FEEDS
        for column in (feed.key, "make", "component_norm", feed.event_date)
    ]
    return assertions.find_null_violations(models, targets, suite.MODEL_KEYS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw input tables and their downstream models."""
    raw_tables = {
        feed.raw_table: read_table(spark, data_dir, feed.raw_table) for feed in FEEDS
    }
    models = build_models(
        Warehouse.scratch(spark), read_all_staged(spark, data_dir), stored=()
    )
    targets = [
        *(TargetColumn(feed.raw_table, feed.key) for feed in FEEDS),
        *suite.UNIQUE_TARGETS,
    ]
    return assertions.find_unique_violations(raw_tables | models, targets)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose vehicle, component or date key has no matching dimension row."""
    staged = read_all_staged(spark, data_dir)
    models = build_models(
        Warehouse.scratch(spark), staged, stored=list(star.DIMENSIONS)
    )
    return assertions.find_relationship_violations(
        models, suite.FOREIGN_KEYS, suite.MODEL_KEYS
    )


def check_volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with more than ten times the complaint count of the previous observed day."""
    return assertions.find_volume_spikes(
        read_staged(spark, data_dir, COMPLAINTS), COMPLAINTS.event_date
    )


def rejected_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit of undated staged records excluded from the fact tables, with the reason."""
    rejected_df = union_all(
        audits.find_undated_records(read_table(spark, data_dir, feed.raw_table), feed)
        for feed in FEEDS
    )
    return Warehouse.scratch(spark).audit("undated_records").replace(rejected_df)


def recoverable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing dates, model years and components that can be recovered from raw payloads."""
    return union_all(
        repairs.find_recoverable_values(
            read_table(spark, data_dir, feed.raw_table), feed
        )
        for feed in FEEDS
    )


def repaired_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart with recoverable values backfilled, so repaired records are counted."""
    staged = {
        feed: stage(
            repairs.fill_recoverable_values(
                read_table(spark, data_dir, feed.raw_table), feed
            ),
            feed,
        )
        for feed in FEEDS
    }
    return write_models(Warehouse.scratch(spark), staged, [MART])[MART]


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's JSON fields and types by month to detect renamed or new fields."""
    return audits.profile_field_drift(read_landed(spark, data_dir))


def page_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run's paginated download for completeness, failure point and page overlap."""
    return audits.audit_page_scans(
        read_table(spark, data_dir, "ingest_runs"),
        read_table(spark, data_dir, "recall_pages"),
    )


def reconcile_source_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaints that differ between the source API and warehouse or are missing from one."""
    return audits.reconcile(
        read_table(spark, data_dir, "complaint_responses"),
        read_staged(spark, data_dir, COMPLAINTS),
    )


def vehicle_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle dimension entries that differ only by case or whitespace."""
    return audits.find_spelling_variants(star.read_events(spark, data_dir))


def load_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a log of what each landed complaint would change, since upserts don't record it."""
    change_log_df = history.build_change_log(
        read_table(spark, data_dir, COMPLAINTS.landing_table),
        read_table(spark, data_dir, COMPLAINTS.raw_table),
    )
    return Warehouse.scratch(spark).audit("complaint_changes").replace(change_log_df)


def complaint_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's versions with validity intervals for point-in-time queries."""
    return history.build_version_history(
        read_table(spark, data_dir, COMPLAINTS.raw_table)
    )


def restated_daily_counts(
    spark: SparkSession, data_dir: str, published_on: date = date(2024, 1, 1)
) -> DataFrame:
    """Report how late-arriving and corrected complaints have changed published daily counts."""
    return history.find_restated_counts(
        read_table(spark, data_dir, COMPLAINTS.raw_table), published_on
    )
