import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from defectlens.llm.memo import MAX_KEY_BYTES, MemoCache


def binary(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.large_binary())


def doubled_tails(keys: pa.Array) -> pa.Array:
    return binary([2 * key[1:] for key in keys.to_pylist()])


KEYS = st.sampled_from([b"a", b"ab", b"\0", b"\0\0"]) | st.binary(
    min_size=1, max_size=40
)


@settings(deadline=None)
@given(st.lists(st.lists(KEYS)), st.integers(1, 8), st.integers(0, 300))
def test_hash_collisions_and_full_cache_do_not_affect_results(
    batches, slot_bits, max_bytes
):
    cache = MemoCache(slot_bits, max_bytes)
    for keys in map(binary, 2 * batches):
        assert cache.get(keys, doubled_tails) == doubled_tails(keys)


def test_computes_only_uncached_and_oversized_keys():
    cache = MemoCache()
    oversized_key = b"x" * (MAX_KEY_BYTES + 1)
    calls = []

    def compute_spy(keys: pa.Array) -> pa.Array:
        calls.append(keys.to_pylist())
        return doubled_tails(keys)

    cache.get(binary([b"one", oversized_key]), compute_spy)
    cache.get(binary([b"two", oversized_key, b"one"]), compute_spy)

    assert calls == [[b"one", oversized_key], [b"two", oversized_key]]
