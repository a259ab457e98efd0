"""Convert between Arrow batches and flat NumPy arrays inside a task.

Variable-length items are stored as one flat array plus offsets, called ``bounds``: item ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_TYPE = "array<struct<start: long, end: long>>"


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int,
    get_texts: Callable[[pa.RecordBatch], pa.Array] = lambda batch: batch["text"],
) -> Iterator[pa.RecordBatch]:
    """Split batches into even slices whose text exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(get_texts(batch)).fill_null(0).to_numpy().astype(np.int64)
            + 1
        )
        bounds = lengths_to_bounds(sizes)
        n_slices = -(-bounds[-1] // max_bytes)
        split_points = np.searchsorted(bounds, np.linspace(0, bounds[-1], n_slices + 1))
        for start, end in pairwise(np.unique(split_points)):
            yield batch.slice(start, end - start)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to bounds (cumulative offsets starting at zero)."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    values = np.repeat(starts - bounds[:-1], lengths)
    values += np.arange(bounds[-1])
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of a string or binary array, treating nulls as empty."""
    strings = strings.cast(pa.large_binary())
    if strings.null_count:
        strings = strings.fill_null(b"")
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the items in an Arrow binary array without copying their bytes."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def flatten_spans(
    spans: pa.Array, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of span lists into starts and ends, shifted by each row's offset."""
    shift = row_offsets[pc.list_parent_indices(spans).to_numpy()]
    flat = spans.flatten()
    return flat.field("start").to_numpy() + shift, flat.field("end").to_numpy() + shift


def to_span_lists(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Group sorted spans over a flat array into one list per item, relative to the item's start."""
    list_offsets = np.searchsorted(starts, bounds)
    shift = np.repeat(bounds[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays([starts - shift, ends - shift], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), spans)
