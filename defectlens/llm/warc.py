"""WARC archives with a globally sorted capture index, built by an external merge sort.

Each task writes its partition's pages to ``.warc.gz`` files and emits each file's captures as
sorted runs, one per key range. Each range's runs are then merged with a loser tree. The resulting
Parquet table ``index`` lists every capture by URL key and time, with its ``position`` in that order
and the ``file``, ``offset`` and ``length`` of its record.
"""

import struct
import uuid
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import accumulate, count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from defectlens.llm.rows import get_shuffle_partitions, text_or_empty, with_row_key
from defectlens.llm.sorted_runs import Entry, merge_runs, decode_run, encode_run
from defectlens.llm.storage import create_output_folder, open_file, write_file
from defectlens.llm.urls import url_sort_key
from defectlens.llm.warc_records import (
    REVISIT_PROFILE,
    decode_record,
    encode_record,
    escape_target_uri,
)
from defectlens.operators.joins import lookup_join
from defectlens.sinks.files import Folder
from defectlens.sinks.scratch import materialize

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SAMPLES_PER_RANGE, _MAX_RANGES = 20, 20_000
_READ_BYTES, _CAPTURES_PER_BATCH = 1 << 20, 10_000

# Capture key layout: URL key, a zero byte, then timestamp and row key in big-endian offset binary.
_KEY_TAIL, _KEY_OFFSET = ">xQQ", 1 << 63
_KEY_TAIL_SIZE = struct.calcsize(_KEY_TAIL)
# Capture value layout: the record's offset and length, then its file name.
_LOCATION_FORMAT = "<2q"
_LOCATION_SIZE = struct.calcsize(_LOCATION_FORMAT)

_INDEX_SCHEMA = pa.schema(
    {
        "position": pa.int64(),
        "url_key": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "offset": pa.int64(),
        "length": pa.int64(),
        "file": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "position": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Minimum payload size for deduplication, and target sizes for files and key ranges."""

    min_revisit_bytes: int = 100
    file_bytes: int = 64 << 20
    captures_per_range: int = 1_000_000


def write_archive(
    pages_df: DataFrame,
    path: str,
    captured_at: Column | None = None,
    archiving: ArchiveConfig = ArchiveConfig(),
) -> None:
    """Write one record per row of (``page_id``, ``url``, ``html``) to a new folder, and index them.

    Payloads are deduplicated: the page with the smallest id gets a response record and its
    duplicates get revisit records. ``captured_at`` is a timestamp expression over the pages and
    defaults to the current time when omitted or null. Ties on URL and time are ordered by id.

    Every row gets a record, even if its id is null or duplicated; null ids sort last. A null
    ``html`` becomes an empty payload and a null URL becomes ``about:blank``. Pages are never
    truncated. Empty input produces an archive with no WARC files. Other input columns are ignored.
    """
    spark = pages_df.sparkSession
    folder = create_output_folder(spark, path)
    now = F.lit(datetime.now(UTC))
    df = pages_df.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
        F.unix_micros(
            now if captured_at is None else F.coalesce(captured_at, now)
        ).alias("micros"),
    )
    df = with_row_key(df, "page_id", "payload")
    df = df.withColumns({"key": _capture_key(), "digest": F.sha2("payload", 256)})

    splitters = spark.sparkContext.broadcast(
        _compute_range_boundaries(df.select("key"), archiving)
    )
    captures_df = df.join(_find_revisits(df, archiving), "row_key", "left")
    write = partial(
        _write_files, folder=folder, splitters=splitters, archiving=archiving
    )
    runs_df = materialize(
        captures_df.mapInArrow(write, "range long, captures long, run binary"), "runs"
    )
    _merge_index(runs_df).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's capture index. A filter on ``url_key`` scans only the matching range."""
    return spark.read.parquet(f"{path}/index")


def with_capture_history(index_df: DataFrame) -> DataFrame:
    """Add each capture's 1-based ``capture_number`` and the total ``n_captures`` for its URL."""
    url_stats_df = index_df.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("n_captures")
    )
    capture_number = F.col("position") - F.col("first") + 1
    return (
        lookup_join(index_df, url_stats_df, ["url_key"])
        .withColumn("capture_number", capture_number)
        .drop("first")
    )


def read_records(index_df: DataFrame, path: str) -> DataFrame:
    """Read the WARC records for the given index rows, which may be a subset of the index.

    The columns are ``position``, ``page_id``, ``url``, ``record_type``, ``record_id``,
    ``refers_to_record`` and ``payload``, which is empty for revisit records.
    """
    folder = Folder(index_df.sparkSession, path).absolute_path()
    offset_bucket = F.floor(F.col("offset") / _READ_BYTES)
    return (
        index_df.select("position", "file", "offset", "length")
        .repartition(get_shuffle_partitions(index_df), "file", offset_bucket)
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            partial(_read_files, folder=folder), from_arrow_schema(_RECORD_SCHEMA)
        )
    )


def _capture_key() -> Column:
    def to_sortable_bytes(col_name: str) -> Column:
        return F.unhex(F.lpad(F.hex(F.col(col_name).bitwiseXOR(-_KEY_OFFSET)), 16, "0"))

    url_key = F.replace(url_sort_key(F.col("url")), F.lit("\0"), F.lit("%00")).cast(
        "binary"
    )
    return F.concat(
        url_key, F.lit(b"\0"), to_sortable_bytes("micros"), to_sortable_bytes("row_key")
    )


def _compute_range_boundaries(
    keys_df: DataFrame, archiving: ArchiveConfig
) -> list[bytes]:
    """Sample boundary keys for evenly sized index ranges. A URL may span several ranges."""
    num_keys = keys_df.count()
    num_ranges = min(
        max(num_keys // archiving.captures_per_range, get_shuffle_partitions(keys_df)),
        _MAX_RANGES,
    )
    sample_df = keys_df.sample(
        min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(num_keys, 1)), seed=0
    )
    return sorted(bytes(key) for (key,) in sample_df.collect())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _find_revisits(df: DataFrame, archiving: ArchiveConfig) -> DataFrame:
    """Map each duplicate payload's ``row_key`` to ``original``, the key of its first occurrence."""
    eligible_df = df.where(F.length("payload") >= archiving.min_revisit_bytes)
    digests_df = materialize(
        eligible_df.select("row_key", F.unhex("digest").alias("digest")), "digests"
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min("row_key").alias("original"), F.count("*").alias("uses")
    )
    duplicates_df = lookup_join(
        digests_df, originals_df.where(F.col("uses") > 1), ["digest"], "inner"
    )
    revisits_df = duplicates_df.where(F.col("row_key") != F.col("original"))
    return materialize(revisits_df.select("row_key", "original"), "revisits")


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    splitters: Broadcast,
    archiving: ArchiveConfig,
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    while True:
        content, captures = bytearray(), []
        for page in pages:
            record = _encode_page(page, folder)
            captures.append(
                (page["key"], struct.pack(_LOCATION_FORMAT, len(content), len(record)))
            )
            content += record
            if len(content) >= archiving.file_bytes:
                break
        if not captures:
            return
        file_name = write_file(
            folder, f"{TaskContext.get().partitionId():06d}", ".warc.gz", content
        )
        runs = defaultdict(list)
        for key, location in captures:
            runs[bisect_right(splitters.value, key)].append(
                (key, location + file_name.encode())
            )
        yield pa.RecordBatch.from_pylist(
            [
                {"range": range_id, "captures": len(run), "run": encode_run(run)}
                for range_id, run in runs.items()
            ]
        )


def _encode_page(page: dict, folder: str) -> bytes:
    def make_record_id(row_key: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}#{row_key}').urn}>"

    captured_at = _EPOCH + timedelta(microseconds=page["micros"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["row_key"]),
        "WARC-Date": captured_at.isoformat().replace("+00:00", "Z"),
        "WARC-Target-URI": escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if page["original"] is None:
        return encode_record(fields, page["payload"], len(page["payload"]))
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original"]),
    }
    return encode_record(fields, b"", len(page["payload"]))


def _merge_index(runs_df: DataFrame) -> DataFrame:
    # Collects only one row per key range to the driver.
    range_sizes = dict(sorted(runs_df.groupBy("range").sum("captures").collect()))
    start_positions = dict(
        zip(range_sizes, accumulate(range_sizes.values(), initial=0))
    )

    def to_index_row(position: int, entry: Entry) -> tuple:
        _, key, value = entry
        micros, _ = struct.unpack(_KEY_TAIL, key[-_KEY_TAIL_SIZE:])
        url_key = key[:-_KEY_TAIL_SIZE].decode()
        file_name = value[_LOCATION_SIZE:].decode()
        return (
            position,
            url_key,
            micros - _KEY_OFFSET,
            *struct.unpack_from(_LOCATION_FORMAT, value),
            file_name,
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for range_id, group in groupby(rows, itemgetter("range")):
            merged = merge_runs([decode_run(row["run"]) for row in group])
            captures = map(to_index_row, count(start_positions[range_id]), merged)
            while chunk := list(islice(captures, _CAPTURES_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), _INDEX_SCHEMA)

    partitioned_df = runs_df.repartition(
        get_shuffle_partitions(runs_df), "range"
    ).sortWithinPartitions("range")
    return partitioned_df.mapInArrow(merge_partition, from_arrow_schema(_INDEX_SCHEMA))


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    captures = (capture for batch in batches for capture in batch.to_pylist())
    records, batch_bytes = [], 0
    for file_name, group in groupby(captures, itemgetter("file")):
        with open_file(folder, file_name) as file:
            for capture in group:
                fields, payload = decode_record(
                    file.read_at(capture["length"], capture["offset"])
                )
                records.append(
                    {
                        "position": capture["position"],
                        "page_id": (
                            int(fields["Page-ID"]) if "Page-ID" in fields else None
                        ),
                        "url": fields["WARC-Target-URI"],
                        "record_type": fields["WARC-Type"],
                        "record_id": fields["WARC-Record-ID"],
                        "refers_to_record": fields.get("WARC-Refers-To"),
                        "payload": payload,
                    }
                )
                batch_bytes += capture["length"] + len(payload)
                if batch_bytes >= _READ_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
