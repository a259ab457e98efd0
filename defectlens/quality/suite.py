"""The warehouse's data quality assertions, run as a single audit."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.plans.star import DIMENSION_KEYS
from defectlens.quality.assertions import (
    Models,
    TargetColumn,
    count_failures,
    find_volume_spikes,
)
from defectlens.schemas import COMPLAINTS, FEEDS
from defectlens.warehouse import Warehouse

logger = logging.getLogger(__name__)

MODEL_KEYS = {
    **{feed.staging_model: feed.key for feed in FEEDS},
    **DIMENSION_KEYS,
    **{feed.fact_model: feed.key for feed in FEEDS},
}

UNIQUE_TARGETS = [TargetColumn(model, key) for model, key in MODEL_KEYS.items()]
NOT_NULL_TARGETS = [
    *UNIQUE_TARGETS,
    *(TargetColumn(feed.fact_model, "vehicle_id") for feed in FEEDS),
]
FOREIGN_KEYS = {
    TargetColumn(feed.fact_model, key): TargetColumn(dimension, key)
    for feed in FEEDS
    for dimension, key in DIMENSION_KEYS.items()
}
VOLUME_SPIKE_TARGET = TargetColumn(COMPLAINTS.staging_model, COMPLAINTS.event_date)


class DataQualityError(RuntimeError):
    """Raised when at least one assertion fails."""


@dataclass(frozen=True)
class SuiteResult:
    """A report with one row per assertion, plus a description of each failed assertion."""

    report: DataFrame
    failed: list[str]

    @property
    def passed(self) -> bool:
        return not self.failed

    def raise_for_failures(self) -> None:
        if self.failed:
            raise DataQualityError(f"failed assertions: {', '.join(self.failed)}")


def run_suite(warehouse: Warehouse, models: Models) -> SuiteResult:
    """Evaluate all assertions without stopping on failure, and write the report."""
    spike_count_df = find_volume_spikes(
        models[VOLUME_SPIKE_TARGET.model], VOLUME_SPIKE_TARGET.column
    ).agg(
        F.lit(VOLUME_SPIKE_TARGET.model),
        F.lit(VOLUME_SPIKE_TARGET.column),
        F.lit("volume_spike"),
        F.count("*"),
    )
    results_df = count_failures(
        models, NOT_NULL_TARGETS, UNIQUE_TARGETS, FOREIGN_KEYS
    ).union(spike_count_df)
    report_df = warehouse.audit("checks").replace(
        results_df.withColumn("passed", F.col("failures") == 0)
    )
    failed_checks = sorted(
        f"{row.check_name} on {row.model_name}.{row.column_name} ({row.failures})"
        for row in report_df.where(~F.col("passed")).collect()
    )
    if failed_checks:
        logger.warning("failed assertions: %s", ", ".join(failed_checks))
    return SuiteResult(report_df, failed_checks)
