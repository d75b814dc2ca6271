import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.passages import ShardingConfig
from quotemill.llm.recompression import WordWindows, remove_repeated_windows
from tests.llm.corpora import (
    documents,
    make_edge_case_corpus,
    make_random_text,
    split_words,
)


def expected_rows(rows, width):
    tokenized_docs = [tuple(split_words(text)) for _, text in rows]
    window_counts = Counter(
        words[start : start + width]
        for words in tokenized_docs
        for start in range(len(words) - width + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_docs):
        repeat_starts = [
            start
            for start in range(len(words))
            if window_counts[words[start : start + width]] > 1
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(width)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


@pytest.mark.parametrize(
    ("width", "layout"),
    [
        (35, ShardingConfig()),
        (35, ShardingConfig(4000, 20_000, common=3, hot=8)),
        (3, ShardingConfig(common=20)),
    ],
    ids=["usual", "hot anchors", "short windows"],
)
def test_remove_repeated_windows_matches_brute_force(spark, width, layout):
    rows = make_edge_case_corpus()
    result = remove_repeated_windows(documents(spark, rows), width, layout).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.kept_text)))
        for r in result
    ]
    assert Counter(actual) == Counter(expected_rows(rows, width))


word_lists = st.lists(st.sampled_from("aaabbcdefgh"), max_size=40)
context_pairs = st.lists(st.tuples(word_lists, word_lists), min_size=2, max_size=4)


@settings(max_examples=300, deadline=None)
@given(context_pairs, st.integers(1, 35), st.data())
def test_identical_windows_get_same_anchor_regardless_of_context(contexts, width, data):
    shared_words = data.draw(
        st.lists(st.sampled_from("aaabbcdefgh"), min_size=width, max_size=60)
    )
    texts = [" ".join(prefix + shared_words + suffix) for prefix, suffix in contexts]
    anchor_by_window, num_windows = {}, 0
    for batch in (texts[:1], texts[1:]):
        for row, start, end, anchor in zip(
            *WordWindows(width).segments(pa.array(batch))
        ):
            words = tuple(batch[row][start:end].split())
            for pos in range(len(words) - width + 1):
                assert (
                    anchor_by_window.setdefault(words[pos : pos + width], anchor)
                    == anchor
                )
                num_windows += 1
    assert num_windows == sum(len(text.split()) - width + 1 for text in texts)


def test_unique_text_produces_sparse_distinct_anchors():
    anchors = (
        WordWindows(35)
        .segments(pa.array([make_random_text(random.Random(1), 50_000)]))
        .anchor
    )
    assert len(set(anchors)) == len(anchors) < 50_000 / 6


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(documents(spark, [])).isEmpty()
