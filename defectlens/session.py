"""Spark session setup and helpers for running independent jobs concurrently."""

import operator
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins use no hints: AQE picks the strategy from runtime sizes and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With one partition per month, listing on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat their plans; these two settings enable codegen reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, leaving master and resource settings to spark-submit."""
    defaults = {} if SparkSession.getActiveSession() else DEFAULT_SPARK_CONF
    settings = {**defaults, **(overrides or {})}
    return SparkSession.builder.appName("defectlens").config(map=settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def restoring(spark: SparkSession, settings: Iterable[str]) -> Iterator[None]:
    """Restore the given Spark settings to their original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in settings}
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in its own thread and return the results in input order.

    Intended for a small number of independent writes, such as one per table. If a call fails, its
    exception is raised after the others have finished.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        make_inheritable = inheritable_thread_target(SparkSession.active())
        futures = [
            pool.submit(copy_context().run, make_inheritable(func), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables concurrently using :func:`map_concurrently`."""
    return map_concurrently(operator.call, steps)
