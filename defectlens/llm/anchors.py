"""Use minimizers to select the few suffixes that must be sorted to find all repeated windows.

A window's anchor (minimizer) is the position in its first half where the following half window has
the smallest hash. This depends only on the window's bytes, so identical windows have anchors at the
same offset. Adjacent windows usually share an anchor: about fifty do for 200-byte windows.
"""

from typing import NamedTuple

import numpy as np

from defectlens.llm.arrays import run_start_mask

_WINDOWS_PER_STEP = 1 << 16
_POSITION_BITS = 24
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Anchors(NamedTuple):
    """Per-anchor arrays: text index, ``seed`` hash, and position and window range in that text."""

    text: np.ndarray
    seed: np.ndarray
    place: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray

    def where(self, selector: np.ndarray) -> "Anchors":
        return Anchors(*(column[selector] for column in self))


def find_anchors(data: np.ndarray, bounds: np.ndarray, width: int) -> Anchors:
    """Find the anchors of all ``width``-byte windows that lie within a single text."""
    n_windows = max(len(data) - width + 1, 0)
    chunks = [
        _compute_anchors(
            data[start : start + _WINDOWS_PER_STEP + width - 1], start, width
        )
        for start in range(0, n_windows, _WINDOWS_PER_STEP)
    ]
    candidates = np.concatenate([np.empty((3, 0), np.int64), *chunks], axis=1)
    seed, position, first = candidates[:, run_start_mask(candidates[1])]
    last = np.append(first, n_windows)[1:] - 1
    text_index = np.searchsorted(bounds, position, "right") - 1
    offset = bounds[text_index]
    last = np.minimum(last, bounds[text_index + 1] - width)
    anchors = Anchors(
        text_index,
        seed,
        position - offset,
        np.maximum(first - offset, 0),
        last - offset,
    )
    return anchors.where(anchors.first_window <= anchors.last_window)


def _compute_anchors(data: np.ndarray, offset: int, width: int) -> np.ndarray:
    """Return one chunk's anchors as three rows: seed hash, position and first window."""
    n_candidates = width // 2 + 1
    seeds = _rolling_hashes(data, width - n_candidates + 1)
    # Pack the position into the low bits so the minimum also gives the argmin, leftmost on ties.
    minimizers = seeds >> _POSITION_BITS << _POSITION_BITS | np.arange(len(seeds))
    covered = 1
    while step := min(covered, n_candidates - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    first = np.flatnonzero(run_start_mask(minimizers))
    position = minimizers[first] & (1 << _POSITION_BITS) - 1
    return np.stack([seeds[position], offset + position, offset + first])


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every ``length``-byte window by repeatedly combining the hashes of shorter windows."""
    hashes = (data + np.uint64(1)) * _HASH_MULTIPLIER
    covered = 1
    while step := min(covered, length - covered):
        hashes = (
            (hashes[:-step] >> 29 ^ hashes[:-step]) + hashes[step:]
        ) * _HASH_MULTIPLIER
        covered += step
    return hashes.view(np.int64)
