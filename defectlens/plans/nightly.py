"""The nightly job: load both feeds, rebuild the warehouse and run the data quality checks."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from defectlens.ingest.compaction import compact
from defectlens.ingest.load import LoadCounts, load_feed
from defectlens.plans.build import build_current_models, publish
from defectlens.quality.suite import SuiteResult, run_suite
from defectlens.schemas import FEEDS, Feed
from defectlens.session import run_concurrently
from defectlens.warehouse import Warehouse


class NightlyResult(NamedTuple):
    loaded: dict[Feed, LoadCounts]
    models: dict[str, DataFrame]
    checks: SuiteResult


def run_nightly(
    warehouse: Warehouse, landed_dfs: Mapping[Feed, DataFrame]
) -> NightlyResult:
    """Commit recalls, then complaints, then the models. Failed assertions do not remove rows.

    Every step is idempotent, so an interrupted job can safely be rerun.
    """
    load_counts = {feed: load_feed(warehouse, feed, landed_dfs[feed]) for feed in FEEDS}
    for table in map(warehouse.raw, FEEDS):
        if table.needs_compaction():
            compact(table)
    built_models = build_current_models(warehouse)
    models, checks = run_concurrently(
        lambda: publish(warehouse), lambda: run_suite(warehouse, built_models)
    )
    return NightlyResult(load_counts, models, checks)
