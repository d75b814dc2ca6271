"""NumPy helpers for ragged arrays: many short sequences (segments) stored in one flat array."""

from collections.abc import Iterator

import numpy as np

# Multipliers from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_SCRAMBLE = 0xBF58476D1CE4E5B9


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment, or 0 for an empty segment."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    return np.diff(lengths_to_offsets(values)[offsets])


def row_change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive equal rows."""
    boundaries = np.append(np.flatnonzero(row_change_mask(*columns)), len(columns[0]))
    return boundaries[:-1], boundaries[1:] - 1


def chunks(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight``, or a single oversized element."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans per group. The result is sorted by group and start."""
    shift = group_ids.astype(np.int64) * (int(end.max(initial=0)) + 1)
    order = np.argsort(start + shift, kind="stable")
    group_ids = group_ids[order]
    start = start[order]
    shift = shift[order]
    max_end = np.maximum.accumulate(end[order] + shift)
    first, last = runs(np.cumsum(start + shift > np.append(-1, max_end)[:-1]))
    return group_ids[first], start[first], (max_end - shift)[last]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values so that their high bits are uniform."""
    mixed = values * np.uint64(_GOLDEN)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(_SCRAMBLE)
    return mixed


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort uint64 hashes and return the sorted values and their original indices.

    NumPy's sort is several times faster than argsort, so each index is packed into the low bits of
    its hash. The few hashes that differ only in those bits are reordered in a second pass.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes.take(correction), order.take(correction)
    return sorted_hashes, order


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them."""
    sorted_hashes, order = sort_hashes(hashes)
    is_new = row_change_mask(sorted_hashes)
    codes = np.empty_like(order)
    codes[order] = np.cumsum(is_new)
    codes -= 1
    return sorted_hashes[is_new], codes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each window of ``width`` values, in about log2(width) passes."""
    return mix64(_extend_window_hashes(values.astype(np.uint64, copy=False), 1, width))


def byte_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each window of ``width`` bytes, reading eight bytes at a time."""
    if width < 8 or len(data) < width:
        return window_hashes(data, width)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return _extend_window_hashes(mix64(words), 8, width)


def sliding_maxima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.maximum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of start positions whose window of ``width`` fits within its segment."""
    is_valid = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    is_valid[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_valid


def find_repeated_windows(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the start positions of duplicate windows of ``width`` symbols, without hashing.

    Uses prefix doubling (Karp, Miller and Rosenberg, 1972): each window is labelled from the labels
    of its two halves. A window with a unique half is itself unique, so most are pruned early.
    """
    labels = _label_duplicates(symbols)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        candidates = np.flatnonzero(
            (labels >= 0) & valid_window_mask(offsets, current_width)
        )
        candidates = candidates[labels[candidates + step] >= 0]
        pair_keys = labels[candidates] * len(symbols) + labels[candidates + step]
        labels = np.full(len(symbols), -1)
        labels[candidates] = _label_duplicates(pair_keys)
    return np.flatnonzero(labels >= 0)


def _extend_window_hashes(
    hashes: np.ndarray, current_width: int, width: int
) -> np.ndarray:
    """Combine hashes of windows of ``current_width`` into hashes of windows of ``width``."""
    factor = _SCRAMBLE
    while current_width < width:
        step = min(current_width, width - current_width)
        extended = hashes[:-step] * np.uint64(factor)
        extended += hashes[step:]
        hashes = extended
        current_width = current_width + step
        factor = factor * factor % 2**64
    return hashes


def _label_duplicates(keys: np.ndarray) -> np.ndarray:
    """Assign the same label to equal keys, and -1 to keys that occur only once."""
    _, labels, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(counts[labels] > 1, labels, -1)
