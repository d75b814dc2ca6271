"""Text metrics used by the quality rules, all computed in one pass over a text's bytes."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import (
    row_change_mask,
    merge_spans,
    lengths_to_segment_ids,
    find_repeated_windows,
    runs,
    segment_sums,
)
from quotemill.llm.texts import WordSpans, is_space, split_words, substrings

REPEAT_WINDOW = 8

MEASUREMENTS = {
    "n_words": "runs of characters other than white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_digits": "digits from 0 to 9",
    "n_upper": "letters from A to Z",
    "n_lower": "letters from a to z",
    "n_letter_words": "words with a letter or any character outside ASCII",
    "longest_word": "bytes of the longest word",
    "top_word_count": "occurrences of the most frequent word",
    "n_repeat_words": "words in 8-word windows that the text has twice or more, the first included",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_bullet_lines": "lines that start with a dash, a star or a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
    "n_ended_lines": "lines that end with a full stop, a question or exclamation mark, or a quote",
}


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every metric in ``MEASUREMENTS`` for each text."""
    words = split_words(texts)
    metrics = (
        _compute_char_metrics(words)
        | _compute_word_metrics(words)
        | _compute_line_metrics(words)
    )
    return {name: metrics[name].astype(np.int64) for name in MEASUREMENTS}


def _compute_char_metrics(words: WordSpans) -> dict[str, np.ndarray]:
    data = words.data

    def in_range(first: str, last: str) -> np.ndarray:
        return (data >= ord(first)) & (data <= ord(last))

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, words.text_starts)

    n_bytes = np.diff(words.text_starts)
    is_upper = in_range("A", "Z")
    is_lower = in_range("a", "z")
    is_continuation_byte = (data & 0xC0) == 0x80
    has_letter = np.logical_or.reduceat(
        is_upper | is_lower | (data >= 0x80), words.starts
    )
    return {
        "word_chars": n_bytes - count_per_text(is_space(data) | is_continuation_byte),
        "n_symbols": count_per_text(
            np.logical_or.reduce([data == symbol for symbol in b"#*$%&|<>"])
        ),
        "n_digits": count_per_text(in_range("0", "9")),
        "n_upper": count_per_text(is_upper),
        "n_lower": n_bytes - count_per_text(~is_lower),
        "n_letter_words": segment_sums(has_letter, words.offsets),
    }


def _compute_word_metrics(words: WordSpans) -> dict[str, np.ndarray]:
    n_words = np.diff(words.offsets)
    row_ids = lengths_to_segment_ids(n_words)
    word_ids, vocab = words.numbered()
    # Use a composite (row, word) key so that repeats are only detected within the same text.
    keys = row_ids * len(vocab) + word_ids
    run_first, run_last = runs(np.sort(keys))
    repeat_starts = find_repeated_windows(keys, words.offsets, REPEAT_WINDOW)
    span_rows, starts, ends = merge_spans(
        row_ids[repeat_starts], repeat_starts, repeat_starts + REPEAT_WINDOW
    )

    longest_word = np.zeros_like(n_words)
    top_word_count = np.zeros_like(n_words)
    np.maximum.at(longest_word, row_ids, words.ends - words.starts)
    np.maximum.at(top_word_count, row_ids[run_first], run_last - run_first + 1)
    return {
        "n_words": n_words,
        "longest_word": longest_word,
        "top_word_count": top_word_count,
        "n_repeat_words": np.bincount(span_rows, ends - starts, len(n_words)),
    }


def _compute_line_metrics(words: WordSpans) -> dict[str, np.ndarray]:
    newlines = np.flatnonzero(words.data == ord("\n"))
    line_bounds = np.sort(np.concatenate([words.text_starts, newlines, newlines + 1]))
    word_bounds = np.searchsorted(words.starts, line_bounds)
    non_blank = np.flatnonzero(np.diff(word_bounds))
    offsets = np.searchsorted(line_bounds[non_blank], words.text_starts)

    lines = substrings(words.data, line_bounds[non_blank], line_bounds[non_blank + 1])
    line_ids = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = ~row_change_mask(
        np.sort(lengths_to_segment_ids(np.diff(offsets)) * len(lines) + line_ids)
    )

    first_word = word_bounds[non_blank]
    last_word = word_bounds[non_blank + 1] - 1
    trimmed = substrings(words.data, words.starts[first_word], words.ends[last_word])

    def count_lines(predicate: Callable, *patterns: str) -> np.ndarray:
        matches = [
            predicate(trimmed, pattern).to_numpy(zero_copy_only=False)
            for pattern in patterns
        ]
        return segment_sums(np.logical_or.reduce(matches), offsets)

    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": segment_sums(is_duplicate, offsets),
        "n_bullet_lines": count_lines(pc.starts_with, "-", "*", "•"),
        "n_ellipsis_lines": count_lines(pc.ends_with, "...", "…"),
        "n_ended_lines": count_lines(pc.ends_with, ".", "!", "?", '"', "”", "»", "。"),
    }
