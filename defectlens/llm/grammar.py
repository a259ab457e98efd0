"""Re-Pair compression of one shard of token IDs.

Symbols below ``len(alphabet)`` are terminals for the shard's distinct IDs. Each higher symbol is a
nonterminal that expands to a pair of earlier symbols. Each pass replaces many of the most frequent
pairs at once, so it needs only a few vectorized operations. Where two pairs overlap, the more
frequent one takes precedence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from defectlens.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    run_start_mask,
)

# Storing a rule costs as much as four symbols, so it needs at least five uses to save space.
MIN_USES = 5

_FIRST_PASS_RULES, _PASS_GROWTH = 512, 4
_SLOT_BITS = 18


@dataclass
class Grammar:
    """A compressed sequence of ``symbols``, its ``rules`` and each rule's expanded length."""

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    symbols: np.ndarray

    def __post_init__(self):
        self._lengths = np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.rule_lengths]
        )

    def symbol_bounds(self) -> np.ndarray:
        """Return each symbol's offset in the decoded sequence, followed by the total length."""
        return lengths_to_bounds(self._lengths[self.symbols])

    def extract(self, start: int, end: int) -> np.ndarray:
        """Decode the token IDs in ``[start, end)``, expanding only rules that overlap the range."""
        symbols = self.symbols
        while True:
            bounds = lengths_to_bounds(self._lengths[symbols])
            first = np.searchsorted(bounds, start, "right") - 1
            symbols = symbols[first : np.searchsorted(bounds, end)]
            start = start - bounds[first]
            end = end - bounds[first]
            if not (symbols >= len(self.alphabet)).any():
                return self.alphabet[symbols]
            symbols = self._expand_once(symbols)

    def decode(self) -> np.ndarray:
        """Decode all token IDs, computing each rule's expansion once and reusing it."""
        expanded = np.arange(len(self._lengths))
        while (expanded >= len(self.alphabet)).any():
            expanded = self._expand_once(expanded)
        expansion_table = to_binary_array(
            self.alphabet[expanded], lengths_to_bounds(self._lengths)
        )
        return flatten_bytes(expansion_table.take(pa.array(self.symbols)))[0].view(
            self.alphabet.dtype
        )

    def _expand_once(self, symbols: np.ndarray) -> np.ndarray:
        is_rule = symbols >= len(self.alphabet)
        expanded = np.repeat(symbols, 1 + is_rule)
        pairs = self.rules[symbols[is_rule] - len(self.alphabet)]
        expanded[np.repeat(is_rule, 1 + is_rule)] = pairs.ravel()
        return expanded


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs until every pair occurs fewer than :data:`MIN_USES` times.

    Symbols are 16-bit, widened to 32-bit if the distinct IDs and rules together exceed that range.
    """
    is_used = np.zeros(int(ids.max(initial=0)) + 1, bool)
    is_used[ids] = True
    alphabet = np.flatnonzero(is_used).astype(np.uint32)
    dtype = np.uint16 if len(alphabet) <= 1 << 16 else np.uint32
    symbols = (np.cumsum(is_used) - 1).astype(dtype).take(ids)
    rules = np.empty((0, 2), dtype)
    lengths = np.ones(len(alphabet), np.uint32)
    max_rules = _FIRST_PASS_RULES
    while True:
        n_free_symbols = np.iinfo(symbols.dtype).max + 1 - len(lengths)
        source = symbols if n_free_symbols else symbols.astype(np.uint32)
        compressed, pairs = _replace_pairs(
            source, min(max_rules, n_free_symbols or max_rules), len(lengths)
        )
        if not len(pairs):
            break
        symbols = compressed
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1, dtype=np.uint32)])
        max_rules = min(max_rules * _PASS_GROWTH, np.iinfo(np.uint16).max)
    return Grammar(alphabet, rules, lengths[len(alphabet) :], symbols)


def _replace_pairs(
    symbols: np.ndarray, max_rules: int, first_rule_id: int
) -> tuple[np.ndarray, ...]:
    """Run one replacement pass and return the compressed sequence and the new rules' pairs."""
    bits = 8 * symbols.itemsize
    pairs = symbols[:-1].astype(f"u{2 * symbols.itemsize}")
    pairs <<= bits
    pairs |= symbols[1:]
    frequent_pairs = _find_frequent_pairs(pairs)[-max_rules:]
    if not len(frequent_pairs):
        return symbols, np.empty((0, 2), symbols.dtype)
    priorities = _lookup_priorities(pairs, frequent_pairs)
    positions = _select_disjoint_positions(priorities)
    selected_priorities = priorities.take(positions)
    is_used = np.zeros(len(frequent_pairs) + 1, bool)
    is_used[selected_priorities] = True

    replaced = symbols.copy()
    keep_mask = np.ones(len(symbols), bool)
    replaced[positions] = (
        (first_rule_id - 1 + np.cumsum(is_used))
        .astype(symbols.dtype)
        .take(selected_priorities)
    )
    keep_mask[1:][positions] = False
    used_pairs = frequent_pairs[is_used[1:]]
    return replaced.compress(keep_mask), np.stack(
        [used_pairs >> bits, used_pairs], axis=1
    ).astype(symbols.dtype)


def _find_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least :data:`MIN_USES` times, by ascending frequency.

    Ties are shuffled because monotonically increasing priorities along a passage would allow only
    its last pair to be replaced.
    """
    sorted_pairs = np.sort(pairs)
    starts = np.flatnonzero(run_start_mask(sorted_pairs))
    counts = np.diff(starts, append=len(sorted_pairs))
    candidates = np.flatnonzero(counts >= MIN_USES)
    np.random.default_rng(0).shuffle(candidates)
    return sorted_pairs[
        starts[candidates[np.argsort(counts[candidates], kind="stable")]]
    ]


def _slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    golden_ratio = pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits))
    return (pairs * golden_ratio >> (bits - _SLOT_BITS)).astype(np.intp)


def _lookup_priorities(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's one-based index in ``frequent_pairs``, or 0 if it is absent.

    On a hash collision between frequent pairs, the rarer gets 0 and is deferred to the next pass.
    """
    table = np.zeros(1 << _SLOT_BITS, np.uint16)
    np.maximum.at(
        table,
        _slots(frequent_pairs),
        np.arange(1, len(frequent_pairs) + 1, dtype=np.uint16),
    )
    priorities = table.take(_slots(pairs))
    priorities *= np.insert(frequent_pairs, 0, 0).take(priorities) == pairs
    return priorities


def _select_disjoint_positions(priorities: np.ndarray) -> np.ndarray:
    """Return the positions of pairs with higher priority than both overlapping pairs.

    Within a run of identical symbols, ties are broken in favor of odd positions.
    """
    padded_scores = np.zeros(len(priorities) + 2, np.uint32)
    scores = padded_scores[1:-1]
    np.left_shift(priorities, 1, out=scores, dtype=np.uint32)
    scores[1::2] |= 1
    return np.flatnonzero(
        (priorities > 0) & (scores > padded_scores[:-2]) & (scores > padded_scores[2:])
    )
