import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm.arrays import byte_window_hashes, factorize_hashes, sort_hashes

# Include small values, which differ only in the low bits that the sort uses to store the index.
hashes = st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)).map(
    lambda values: np.array(values, np.uint64)
)


@given(hashes)
def test_sort_hashes_is_stable_for_poorly_distributed_hashes(values):
    sorted_hashes, sort_indices = sort_hashes(values)
    assert sort_indices.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert sorted_hashes.tolist() == sorted(values.tolist())


@given(hashes)
def test_factorize_hashes_returns_indices_into_sorted_distinct_hashes(values):
    distinct, codes = factorize_hashes(values)
    assert distinct.tolist() == sorted(set(values.tolist()))
    assert distinct[codes].tolist() == values.tolist()


@given(st.text("ab", max_size=40), st.integers(1, 3), st.integers(1, 50))
def test_byte_window_hashes_match_iff_windows_are_equal(phrase, repeats, width):
    data = (phrase * repeats).encode()
    windows = [data[start : start + width] for start in range(len(data) - width + 1)]
    window_hashes = byte_window_hashes(np.frombuffer(data, np.uint8), width).tolist()
    assert (
        len(set(zip(windows, window_hashes, strict=True)))
        == len(set(windows))
        == len(set(window_hashes))
    )
