"""Registry of the jobs that run on a folder of input tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from defectlens.analytics import queries as analytics
from defectlens.ingest import queries as ingest
from defectlens.learning import queries as learning
from defectlens.plans import queries as plans
from defectlens.quality import queries as quality
from defectlens.streaming import queries as streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (ingest, plans, quality, analytics, learning, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
