"""Readers for folders of JSON files (one row per file) and JSON Lines (one row per line)."""

import sys
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from defectlens.operators.joins import lookup_join
from defectlens.sinks.files import Folder
from defectlens.sinks.scratch import materialize
from defectlens.sinks.stores import resolve_filesystem

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A JSON array is parsed by a single task, so larger inputs must use JSON Lines.
MAX_FILE_BYTES = 256 * 1024**2

_FILE_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "size": pa.int64(), "nanos": pa.int64()}
)


def read_json_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.json",
    max_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Read the matching files under ``folder`` into the ``upload_files`` schema.

    ``file_id`` increases in path order, so files load in name order. ``arrived_at`` is the
    modification time. Tasks list and open the files directly, because Spark's readers skip empty
    files and names starting with a dot or underscore. If any file exceeds ``max_bytes``,
    ``ValueError`` is raised before any file is read.
    """
    root = Folder(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    root_uri = root.absolute_path()

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(root_uri)
        for _ in batches:
            entries = [
                {
                    "name": info.path.removeprefix(path),
                    "size": info.size,
                    "nanos": info.mtime_ns,
                }
                for info in fs.get_file_info(pafs.FileSelector(path, recursive=True))
                if info.is_file and fnmatchcase(info.base_name, pattern)
            ]
            yield pa.RecordBatch.from_pylist(entries, _FILE_LISTING_SCHEMA)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(root_uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_stream(path + entry["name"]) as stream:
                text = stream.read().decode("utf-8", errors="replace")
            yield pa.RecordBatch.from_pylist([{**entry, "text": text}])

    # Materialize the file IDs so they stay stable across retries.
    listing_df = spark.range(0, 1, 1, 1).mapInArrow(
        list_files, "name string, size long, nanos long"
    )
    indexed_df = listing_df.sortWithinPartitions("name").withColumn(
        "id", F.monotonically_increasing_id()
    )
    manifest_df = materialize(indexed_df, "file-names")
    if oversized := manifest_df.where(F.col("size") > max_bytes).first():
        raise ValueError(
            f"{root_uri}{oversized['name']} is too large; convert it to JSON Lines"
        )
    contents_df = manifest_df.repartition(
        spark.sparkContext.defaultParallelism, "id"
    ).mapInArrow(read_files, "name string, size long, nanos long, id long, text string")
    files_df = contents_df.select(
        F.col("id").alias("file_id"),
        F.concat(F.lit(root_uri), "name").alias("file_name"),
        F.timestamp_micros(F.expr("nanos div 1000")).alias("arrived_at"),
        F.col("text").alias("file_text"),
    )
    return materialize(files_df, "json-files")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line`` in the folder with a global 1-based ``line_no``, in file name order.

    Large files are read in splits, and line numbers are assigned without shuffling the lines.
    """
    if hidden_files := Folder(spark, folder).names(
        "[._]*.{json,jsonl,ndjson,txt}{,.gz,.bz2}"
    ):
        raise ValueError(
            f"Spark would pass over {', '.join(hidden_files)} in {folder}; rename them"
        )
    split = F.struct("_metadata.file_name", "_metadata.file_block_start").alias("split")
    text_df = spark.read.text(folder).select(
        split,
        F.monotonically_increasing_id().alias("read_as"),
        F.col("value").alias("line"),
    )
    lines_df = materialize(text_df, "lines")
    # IDs are consecutive within a split, and the running total processes only one row per split.
    splits_df = lines_df.groupBy("split").agg(
        F.count("*").alias("lines"), F.max("read_as").alias("last")
    )
    offset = F.sum("lines").over(Window.orderBy("split")) - F.col("last")
    offsets_df = materialize(
        splits_df.select("split", offset.alias("shift")), "line-splits"
    )
    line_no = (F.col("read_as") + F.col("shift")).alias("line_no")
    return lookup_join(lines_df, offsets_df, ["split"]).select(line_no, "line")
