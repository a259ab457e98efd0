"""Front-coded sorted runs and a k-way loser tree merge that skips known common prefixes."""

import struct
from collections.abc import Iterable, Iterator, Sequence

import zstandard

# (length of the prefix shared with the previous key, key, value)
Entry = tuple[int, bytes, bytes]

_HEADER = "<3I"
_HEADER_SIZE = struct.calcsize(_HEADER)
_EXHAUSTED = (-1, b"", b"")


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the common prefix length of two keys, assuming their first ``known`` bytes match."""
    end = min(len(one), len(other))
    difference = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
    return end - (difference.bit_length() + 7) // 8


def encode_run(records: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Sort (key, value) pairs, front-code the keys and compress the result with Zstandard."""
    parts, previous_key = [], b""
    for key, value in sorted(records):
        lcp = common_prefix(previous_key, key)
        parts += struct.pack(_HEADER, lcp, len(key) - lcp, len(value)), key[lcp:], value
        previous_key = key
    return zstandard.compress(b"".join(parts), 1)


def decode_run(run: bytes) -> Iterator[Entry]:
    """Decompress a run and yield its entries in key order."""
    data = zstandard.decompress(run)
    offset = 0
    key = b""
    while offset < len(data):
        lcp, suffix_size, value_size = struct.unpack_from(_HEADER, data, offset)
        value_offset = offset + _HEADER_SIZE + suffix_size
        key = key[:lcp] + data[offset + _HEADER_SIZE : value_offset]
        offset = value_offset + value_size
        yield lcp, key, data[value_offset:offset]


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge runs in key order, with each prefix length relative to the previous output key.

    Each tree node tracks the loser of its comparison and the length of its longest common prefix
    (LCP) with the winner. All losers on the path to the root lost to the key just emitted, and the
    run's next key is front-coded against that same key. The longer LCP therefore wins outright;
    bytes are compared only on a tie, starting after the common prefix.
    """
    n_runs = len(runs)
    heads = [next(run, _EXHAUSTED) for run in runs]
    lcps = [head[0] for head in heads]

    def compare_heads(one: int, other: int) -> tuple[int, int]:
        """Return the (winner, loser) run indices, updating the loser's LCP if needed."""
        if lcps[one] != lcps[other] or lcps[one] < 0:
            return (one, other) if lcps[one] > lcps[other] else (other, one)
        key, other_key = heads[one][1], heads[other][1]
        lcp = common_prefix(key, other_key, lcps[one])
        if key[lcp : lcp + 1] > other_key[lcp : lcp + 1]:
            one, other = other, one
        lcps[other] = lcp
        return one, other

    if not runs:
        return
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in reversed(range(1, n_runs)):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], *heads[winner][1:]
        heads[winner] = next(runs[winner], _EXHAUSTED)
        lcps[winner] = heads[winner][0]
        node = (n_runs + winner) // 2
        while node:
            winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
