import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.induced_sort import sort_suffixes
from quotemill.llm.scratch import ScratchSpace

# Repeat short phrases to exercise runs, periodic substrings and multiple recursion levels.
repetitive_texts = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=7), st.integers(1, 12)), max_size=8
).map(
    lambda phrases: [
        symbol for phrase, repeats in phrases for symbol in phrase * repeats
    ]
)


def common_prefix_length(a, b):
    return next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )


@settings(max_examples=300, deadline=None)
@given(
    text=repetitive_texts | st.lists(st.integers(0, 255), max_size=200),
    limit=st.sampled_from([1, 5, 50, 1000]),
    page=st.sampled_from([2, 7, 40, 1000]),
    memory=st.sampled_from([0, 256, 1 << 20]),
)
def test_suffix_order_and_lcp_match_naive_sort(
    tmp_path_factory, text, limit, page, memory
):
    scratch = ScratchSpace(
        str(tmp_path_factory.getbasetemp()), resident_bytes=memory, page=page
    )
    pages = list(sort_suffixes(np.array(text, np.uint8), 256, limit, scratch))

    expected_order = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    expected_lcps = [
        common_prefix_length(text[a:], text[b:])
        for a, b in zip([len(text), *expected_order], expected_order)
    ]
    assert [pos for page in pages for pos in page.position] == expected_order
    assert [lcp for page in pages for lcp in page.common] == [
        min(lcp, limit) for lcp in expected_lcps
    ]


def test_large_text_spills_to_disk_with_bounded_memory(tmp_path):
    half = np.random.default_rng(1).integers(97, 105, 750_000, np.uint8)
    text = np.tile(half, 2)
    scratch = ScratchSpace(str(tmp_path), resident_bytes=1 << 14, page=1 << 11)
    data = text.tobytes()
    previous_suffix = b"z"
    num_suffixes = 0
    num_long_matches = 0

    tracemalloc.start()
    for page in sort_suffixes(text, 256, 50, scratch):
        first_suffix, last_suffix = (
            data[pos : pos + 50] for pos in page.position[[0, -1]]
        )
        assert previous_suffix >= first_suffix >= last_suffix
        previous_suffix = last_suffix
        num_suffixes = num_suffixes + len(page.position)
        num_long_matches += int((page.common == 50).sum())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert (num_suffixes, num_long_matches) == (len(text), len(half) - 49)
    suffix_and_lcp_array_bytes = 8 * len(text)
    assert peak_bytes < suffix_and_lcp_array_bytes / 4
    assert not list(tmp_path.iterdir())
