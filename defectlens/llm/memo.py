"""Vectorized memoization for functions of short byte strings."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from defectlens.llm.arrays import flatten_bytes, concat_ranges

MAX_KEY_BYTES = 32

_HASH_WEIGHTS = (
    np.random.default_rng(0).integers(1 << 32, size=MAX_KEY_BYTES, dtype=np.uint32) | 1
)


class MemoCache:
    """Fixed-size hash table backed by flat arrays, with keys and values interleaved.

    A value is recomputed on every lookup if its key is too long, its slot holds another key, or the
    table was full at insertion time. Keys are compared in full, so this never affects correctness.
    """

    def __init__(self, slot_bits: int = 23, max_bytes: int = 48 << 20):
        self._slot_bits = slot_bits
        self._places = np.zeros(1 << slot_bits, np.int32)
        self._data = np.empty(max_bytes, np.uint8)
        self._bounds = np.zeros(len(self._places) // 2 + 3, np.int64)
        # Unused slots point to a sentinel first entry with an empty key and value.
        self._size = 2

    def get(self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return ``compute(keys)``, computing only the cache misses.

        Keys must be non-empty. Both keys and values are ``large_binary`` arrays.
        """
        slots = self._slots(keys)
        key_indices = self._places[slots]
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        cached = pa.Array.from_buffers(pa.large_binary(), self._size, buffers)
        is_miss = pc.not_equal(cached.take(key_indices), keys)
        new_keys = keys.filter(is_miss)
        new_values = compute(new_keys)
        self._add(new_keys, new_values, slots[is_miss.to_numpy(zero_copy_only=False)])
        return pc.replace_with_mask(cached.take(key_indices + 1), is_miss, new_values)

    def _slots(self, keys: pa.Array) -> np.ndarray:
        data, bounds = flatten_bytes(keys)
        offsets = concat_ranges(np.zeros(len(keys), np.int64), np.diff(bounds))
        terms = _HASH_WEIGHTS.take(offsets, mode="clip") * data
        return np.add.reduceat(terms, bounds[:-1], dtype=np.uint32) >> (
            32 - self._slot_bits
        )

    def _add(self, keys: pa.Array, values: pa.Array, slots: np.ndarray) -> None:
        is_short = pc.binary_length(keys).to_numpy() <= MAX_KEY_BYTES
        insert_indices = np.flatnonzero(is_short & (self._places[slots] == 0))
        interleaved = np.stack(
            [insert_indices, insert_indices + len(keys)], axis=1
        ).ravel()
        data, bounds = flatten_bytes(pa.concat_arrays([keys, values]).take(interleaved))
        used_bytes = self._bounds[self._size]
        new_size = self._size + len(interleaved)
        if new_size < len(self._bounds) and used_bytes + len(data) <= len(self._data):
            self._data[used_bytes : used_bytes + len(data)] = data
            self._bounds[self._size : new_size + 1] = used_bytes + bounds
            self._places[slots[insert_indices]] = np.arange(self._size, new_size, 2)
            self._size = new_size
