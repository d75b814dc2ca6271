"""Executor-side helpers for processing Arrow string arrays as bytes, code points and words."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from quotemill.llm.arrays import chunks, lengths_to_offsets

# Sized so that arrays with one element per byte of text fit in the CPU cache.
SLICE_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 32

# Lookup table used by ``fold_texts``. Characters outside the Basic Multilingual Plane are unchanged.
_CASE_FOLD_TABLE = np.array(
    [
        ord(c.lower()[0] if category(c)[0] in "LMN" else " ")
        for c in map(chr, range(1 << 16))
    ],
    np.uint16,
)


class WordSpans(NamedTuple):
    """The words in a batch of texts, stored as byte ranges into ``data``.

    Text boundaries are given as word indices in ``offsets`` and as byte offsets in ``text_starts``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    def strings(self) -> pa.Array:
        return substrings(self.data, self.starts, self.ends)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        indices, dictionary = self.numbered()
        return hash_strings(dictionary)[indices]


class FoldedTexts(NamedTuple):
    """Texts normalized by ``fold_texts``, stored as code points.

    ``kept`` holds the position of each code point before consecutive spaces were collapsed.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    kept: np.ndarray

    def source(self, row_idx: np.ndarray, symbol_idx: np.ndarray) -> np.ndarray:
        """Map ``symbol_idx`` in text ``row_idx`` to its code point index in the original text."""
        return (
            self.kept[self.offsets[row_idx] + symbol_idx]
            - self.kept[self.offsets[row_idx]]
            - 1
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string that is stable across tasks."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, values), np.uint64, len(strings))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, without splitting any text."""
    return chunks(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, target_bytes
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], target_bytes):
            yield batch[rows]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are not supported."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``utf8_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges from ``data``. The ranges must be sorted and non-overlapping."""
    boundaries = np.append(np.column_stack([starts, ends]), len(data))
    return binary_array(data, boundaries).take(np.arange(0, 2 * len(starts), 2))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> WordSpans:
    data, offsets = utf8_bytes(texts)
    is_word_byte = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def fold_texts(texts: pa.Array) -> FoldedTexts:
    """Lowercase texts, collapse non-alphanumeric runs to one space, and space-pad both ends."""
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    code_points = np.frombuffer(
        str(utf8_bytes(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    symbols = np.where(
        code_points < len(_CASE_FOLD_TABLE),
        _CASE_FOLD_TABLE.take(code_points, mode="clip"),
        code_points,
    )
    keep_mask = symbols != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    kept_idx = np.flatnonzero(keep_mask)
    return FoldedTexts(symbols[kept_idx], np.searchsorted(kept_idx, offsets), kept_idx)
