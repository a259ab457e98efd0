"""Persist intermediate results for reuse across steps, tolerating executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from defectlens.session import is_local

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's checkpoint directory."""
    parent = (
        _temporary_folder.get()
        or f"{_get_checkpoint_root(spark).rstrip('/')}/defectlens"
    )
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str, max_tasks: int | None = None) -> DataFrame:
    """Write the DataFrame to shared storage and read it back to truncate its lineage.

    Parquet is used rather than ``checkpoint()`` so that later steps can prune columns and Spark
    has accurate size statistics. ``max_tasks`` caps the write tasks, and thus the output files.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    (rows.coalesce(max_tasks) if max_tasks else rows).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def compute_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a task count that saturates the cluster with at most ``rows_per_task`` rows each.

    Iterative algorithms process fewer rows on each pass. Using the session's partition count
    would make small-file overhead dominate their runtime.
    """
    return max(spark.sparkContext.defaultParallelism, rows // rows_per_task + 1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a temporary scratch directory within the block and delete it on exit.

    Only safe if the block writes its output elsewhere and returns no lazily evaluated results.
    """
    temp_dir = scratch_path(spark, "temporary")
    token = _temporary_folder.set(temp_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="defectlens-"))
    return sc.getCheckpointDir()
