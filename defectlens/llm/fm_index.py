"""FM-index over the word IDs of one shard. All operations are vectorized over arrays of queries."""

import numpy as np

from defectlens.llm.arrays import lengths_to_bounds, concat_ranges, run_start_mask

SAMPLE_STEP = 8


class BitVector:
    """Bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = lengths_to_bounds(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """Wavelet tree for rank queries, stored as a wavelet matrix with one bit vector per level."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        # Stable partitioning from the least significant bit up radix-sorts the symbols.
        self.smaller = lengths_to_bounds(np.bincount(symbols, minlength=alphabet_size))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, positions, symbols >> bit & 1)
        return positions - self.smaller[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(positions)
        for bit, level in enumerate(self._levels):
            is_set = level.at(positions)
            symbols |= is_set.astype(positions.dtype) << bit
            positions = self._descend(level, positions, is_set)
        return symbols, positions - self.smaller[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, is_set: np.ndarray
    ) -> np.ndarray:
        ones_before = level.rank(positions)
        return np.where(is_set, level.zeros + ones_before, positions - ones_before)


class FmIndex:
    """Pattern search over a ``text`` of small non-negative integers with a unique trailing 0."""

    def __init__(self, text: np.ndarray):
        suffixes = suffix_array(text)
        self._transform = WaveletTree(text[suffixes - 1], int(text.max()) + 1)
        is_sampled = suffixes % SAMPLE_STEP == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._size = len(text)

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and text position of every match.

        Each pattern is ``symbols[start:start + length]``.
        """
        low, high = self._search_backward(symbols, starts, lengths)
        return np.repeat(np.arange(len(low)), high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _search_backward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array interval of the suffixes that start with each pattern."""
        intervals = np.zeros((2, len(starts)), np.int64)
        intervals[1] = self._size
        remaining = lengths.copy()
        pending = np.flatnonzero(lengths)
        while len(pending):
            remaining[pending] -= 1
            symbol = symbols[starts[pending] + remaining[pending]]
            ranks = self._transform.rank(symbol, intervals[:, pending])
            intervals[:, pending] = self._transform.smaller[symbol] + ranks
            pending = pending[(remaining[pending] > 0) & (ranks[0] < ranks[1])]
        return intervals

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            sample_indices = self._is_sampled.rank(rows[is_sampled])
            positions[pending[is_sampled]] = self._samples[sample_indices] + steps
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._transform.smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(text)
    bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits
        keys[: size - offset] |= text[offset:]
    suffixes = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied[order]]
        is_run_start = run_start_mask(keys[order])
        rank[reordered] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        keys = rank[suffixes[tied]] * size + rank[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
