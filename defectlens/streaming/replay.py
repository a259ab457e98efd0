"""Backfill a streaming job from archived tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from defectlens.session import map_concurrently
from defectlens.sinks.files import Folder
from defectlens.sinks.scratch import scratch_path
from defectlens.sources.tables import read_stream

NUM_BATCHES = 3


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_tables(
    tables: Mapping[str, DataFrame],
    job: Callable[..., DataStreamWriter],
    num_batches: int = NUM_BATCHES,
) -> None:
    """Replay all rows of the named input tables through ``job``, which takes one stream per table.

    Rows are hash-partitioned into batches, so they arrive in no particular order. The job is
    stopped after each batch and resumed from its checkpoint for the next.
    """
    spark = next(iter(tables.values())).sparkSession
    root = scratch_path(spark, "replay")
    input_dirs = {name: Folder(spark, f"{root}/inbox/{name}") for name in tables}

    def stage_batches(name: str) -> Folder:
        df = tables[name]
        staging_dir = Folder(spark, f"{root}/waiting/{name}")
        batch_id = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
        df.withColumn("delivery", batch_id).write.parquet(
            staging_dir.path, partitionBy="delivery"
        )
        if not _list_batch_partitions(staging_dir):
            # Write one batch even for an empty table, so the job still creates its outputs.
            df.write.parquet(f"{staging_dir.path}/delivery=0")
        input_dirs[name].create()
        return staging_dir

    staging_dirs = dict(zip(tables, map_concurrently(stage_batches, tables)))
    writer = job(
        *(
            read_stream(spark, input_dir.path, name)
            for name, input_dir in input_dirs.items()
        )
    )
    while any(
        _list_batch_partitions(staging_dir) for staging_dir in staging_dirs.values()
    ):
        for name, staging_dir in staging_dirs.items():
            for partition in _list_batch_partitions(staging_dir)[:1]:
                input_dirs[name].move_in(f"{staging_dir.path}/{partition}", partition)
        run_available_now(writer)


def _list_batch_partitions(staging_dir: Folder) -> list[str]:
    return staging_dir.names("delivery=*")
