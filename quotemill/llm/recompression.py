"""Remove repeated word sequences using recompression (Jeż, 2015).

Rounds alternate between two steps: run compression merges each run of identical symbols, and pair
compression merges each "left" symbol with a following "right" symbol. A new symbol's id is a hash
of its parts, and its side is a hash of its id and the round number. Ids are therefore consistent
across the corpus without a shared dictionary, and all rounds run in one Spark stage.

Identical passages are parsed identically except near their boundaries. To make this exact, every
symbol tracks its context: the words that determined how it was formed. A symbol is interior to a
window if its context lies within the window, so identical windows have identical interior symbols.
The longest of these is the window's anchor. Windows with a repeated anchor are shuffled to the same
shard and compared word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    merge_spans,
    mix64,
    lengths_to_segment_ids,
    find_repeated_windows,
    runs,
    sliding_maxima,
    valid_window_mask,
    window_hashes,
)
from quotemill.llm.passages import (
    ShardingConfig,
    Segments,
    remove_spans,
    repeated_spans,
)
from quotemill.llm.texts import WordSpans, split_words

WINDOW_WORDS = 35

_INDEX_BITS = 32
_TIEBREAK_BITS = 16


class Symbols(NamedTuple):
    """Symbols with id ``name``, covering ``length`` words, with context words ``[low, high)``."""

    name: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    layout: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every word in a window that also occurs elsewhere, including in the same text.

    All occurrences are removed, so duplicate rows all lose their text regardless of their ids.
    Whitespace is ignored when matching and preserved outside the removed spans. Nothing is removed
    from null texts or texts shorter than a window.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` and the removed byte ``spans``.
    """
    spans_df = repeated_spans(docs, WordWindows(window_words), layout)
    deduped_df = remove_spans(
        docs, spans_df, measure=lambda texts: np.diff(split_words(texts).offsets)
    )
    return deduped_df.select(
        "doc_id",
        F.col("size").alias("n_words"),
        (F.col("size") - F.col("kept_size")).alias("n_removed"),
        F.col("kept").cast("string").alias("kept_text"),
        "spans",
    )


@dataclass(frozen=True)
class WordWindows:
    """A ``WindowingStrategy`` for windows of ``width`` words, anchored by recompression."""

    width: int
    repeats_within_text = True
    wants_trimming = False

    def segments(self, texts: pa.Array) -> Segments:
        words = split_words(texts)
        word_hashes = words.hashes()
        # Contexts are padded to half a window, so one symbol can anchor half a window of positions.
        max_context = (self.width + 1) // 2
        symbols = recompress(word_hashes, max_context)
        start = np.flatnonzero(valid_window_mask(words.offsets, self.width))
        best_idx = find_longest_interior_symbols(
            symbols, len(word_hashes), self.width - max_context + 1
        )[start]

        # A window with no interior symbol (e.g. inside a long run) uses its own hash as its anchor.
        first, last = runs(np.where(best_idx < 0, ~start, best_idx))
        anchor = window_hashes(word_hashes, self.width)[start[first]]
        symbol_idx = best_idx[first][best_idx[first] >= 0]
        # Every window with this anchor contains the context, so it can also distinguish anchors.
        context_hash = window_hashes(word_hashes, max_context)[symbols.low[symbol_idx]]
        anchor[best_idx[first] >= 0] = symbols.name[symbol_idx] ^ context_hash
        return self._in_bytes(words, start[first], start[last], anchor)

    def windows(self, texts: pa.Array) -> Segments:
        words = split_words(texts)
        start = np.flatnonzero(valid_window_mask(words.offsets, self.width))
        return self._in_bytes(
            words, start, start, window_hashes(words.hashes(), self.width)[start]
        )

    def settle(
        self, first_occurrence: np.ndarray, locations: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Mark all duplicate passages for removal and search one representative of each passage."""
        return np.bincount(first_occurrence)[
            first_occurrence
        ] > 1, first_occurrence == np.arange(len(locations))

    def search(self, passages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.concat_batches(list(passages))
        words = split_words(shard["text"])
        repeated = find_repeated_windows(words.numbered()[0], words.offsets, self.width)
        row, start, end = merge_spans(
            *self._in_bytes(words, repeated, repeated, repeated)[:3]
        )
        base_offset = shard["start"].to_numpy()[row]
        yield pa.record_batch(
            {
                "key": shard["key"].take(row),
                "start": base_offset + start,
                "end": base_offset + end,
            }
        )

    def _in_bytes(
        self, words: WordSpans, first: np.ndarray, last: np.ndarray, anchor: np.ndarray
    ) -> Segments:
        """Return byte segments covering the windows that start at words ``first`` to ``last``."""
        row = lengths_to_segment_ids(np.diff(words.offsets))[first]
        base_offset = words.text_starts[row]
        end = words.ends[last + self.width - 1]
        return Segments(
            row, words.starts[first] - base_offset, end - base_offset, anchor
        )


def recompress(word_hashes: np.ndarray, max_context: int) -> Symbols:
    """Return the run and pair symbols of all rounds with at most ``max_context`` context words.

    The input may concatenate several texts, since a context that crosses a text boundary is never
    inside a valid window.
    """
    positions = np.arange(len(word_hashes))
    symbols = Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)
    symbols_by_round = [[column[:0] for column in symbols]]
    while len(symbols.name) > 1 and (symbols.high - symbols.low).min() < max_context:
        round_num = len(symbols_by_round)
        symbols, is_new = (
            _compress_runs(symbols)
            if round_num % 2
            else _compress_pairs(symbols, round_num)
        )
        valid_idx = np.flatnonzero(
            is_new & (symbols.low >= 0) & (symbols.high <= symbols.low + max_context)
        )
        symbols_by_round.append([column[valid_idx] for column in symbols])
    return Symbols(*map(np.concatenate, zip(*symbols_by_round)))


def find_longest_interior_symbols(
    symbols: Symbols, num_words: int, lookahead: int
) -> np.ndarray:
    """For each word, find the longest symbol whose context starts within ``lookahead`` words.

    Returns the symbol's index, or -1 if there is none. Ties are broken by symbol id, then by round
    and position, all of which are consistent across identical windows.
    """
    tiebreak = (symbols.name >> (64 - _TIEBREAK_BITS)).astype(np.int64)
    priority = (symbols.length << _TIEBREAK_BITS | tiebreak) << _INDEX_BITS | np.arange(
        1, len(tiebreak) + 1
    )
    max_priority = np.zeros(num_words, np.int64)
    np.maximum.at(max_priority, symbols.low, priority)
    return (sliding_maxima(max_priority, lookahead) & ((1 << _INDEX_BITS) - 1)) - 1


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Merge runs of identical symbols. A run's context includes both neighbouring symbols."""
    first, last = runs(symbols.name)
    return _merge_symbols(
        symbols, first, last, (last - first).astype(np.uint64), first - 1, last + 1
    )


def _compress_pairs(symbols: Symbols, round_num: int) -> tuple[Symbols, np.ndarray]:
    """Merge each left symbol with the right symbol that follows it, if any.

    A pair's context comes only from its two symbols. An unpaired symbol's context also includes
    the neighbour it could have paired with.
    """
    is_right = mix64(symbols.name + round_num).view(np.int64) < 0
    merges_with_prev = np.append(False, ~is_right[:-1] & is_right[1:])
    first, last = runs(np.cumsum(~merges_with_prev))
    right_ids = symbols.name[last]
    return _merge_symbols(
        symbols, first, last, right_ids, first - is_right[first], last + ~is_right[last]
    )


def _merge_symbols(
    symbols: Symbols,
    first: np.ndarray,
    last: np.ndarray,
    hash_input: np.ndarray,
    context_first: np.ndarray,
    context_last: np.ndarray,
) -> tuple[Symbols, np.ndarray]:
    """Merge each range ``[first, last]`` into one symbol. Also return a mask of the new symbols."""
    is_new = last > first
    symbol_ids = symbols.name[first]
    symbol_ids[is_new] = mix64(mix64(symbol_ids[is_new]) + hash_input[is_new])
    ends = np.cumsum(symbols.length)
    # Words beyond the input are unknown, so sentinels put contexts needing them outside all windows.
    low = np.append(symbols.low, -1)[context_first]
    high = np.append(symbols.high, ends[-1] + 1)[context_last]
    return Symbols(symbol_ids, np.diff(ends[last], prepend=0), low, high), is_new
