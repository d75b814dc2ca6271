"""External-memory suffix array and LCP (longest common prefix) construction by induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009) in the external-memory form of Bingmann, Fischer and
Osipov (2013). A suffix is S-type if it is less than the next suffix and L-type otherwise; an LMS
(leftmost S-type) suffix is an S-type suffix that follows an L-type one. Given the sorted LMS
suffixes, one pass over a priority queue sorts all L-type suffixes, because each popped suffix
pushes its predecessor. A pass in the opposite direction adds the S-type suffixes. The LMS suffixes
themselves are sorted by naming (ranking) the LMS substrings and recursing on the reduced text.

Each tuple carries its LCP with the previous tuple: one plus the minimum LCP between the two
suffixes that induced them. Queues and per-suffix arrays are stored in ``ScratchSpace`` and
processed one page at a time, so the text may be far larger than memory.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np

from quotemill.llm.arrays import row_change_mask
from quotemill.llm.scratch import BucketQueue, ScratchSpace, ColumnBuffer

_UNKNOWN = -1
_WORD_DTYPE = np.dtype("<u8")


class SuffixBatch(NamedTuple):
    """A columnar batch of suffixes: first symbol, position, and LCP with the previous suffix."""

    key: np.ndarray
    position: np.ndarray
    common: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return SuffixBatch(*(column.take(indices) for column in self))


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, limit: int, scratch: ScratchSpace
) -> Iterator[SuffixBatch]:
    """Yield all suffixes of ``text`` in descending order, one page at a time.

    Symbols must be less than ``alphabet_size``. LCP values are capped at ``limit`` symbols.
    """
    if len(text):
        level = _RecursionLevel(text, alphabet_size, scratch)
        yield from level.induce(level.reverse(level.sorted_valleys(limit)), limit)


class _RecursionLevel:
    """The text and bucket boundaries for one level of the SA-IS recursion."""

    def __init__(self, text: np.ndarray, alphabet_size: int, scratch: ScratchSpace):
        self.size = len(text)
        self.alphabet = alphabet_size
        self.scratch = scratch
        self.index_type = np.int32 if self.size < 1 << 31 else np.int64
        self.tuple_types = (text.dtype, self.index_type, np.int32)
        self.text = scratch.zeros(self.size + _WORD_DTYPE.itemsize, text.dtype)
        self.text[: self.size] = text
        # Strided view of the machine word at each position, to compare several symbols at once.
        self._words = np.ndarray(
            self.size, _WORD_DTYPE, self.text, strides=text.itemsize
        )
        self.bounds, self.starts = self._bands()

    def induce(
        self, lms_batches: Iterable[SuffixBatch], limit: int
    ) -> Iterator[SuffixBatch]:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""
        l_pass = _InductionPass(self, lms_batches, limit, downward=False)
        l_batches = self.reverse(
            batch.take(np.flatnonzero(~is_seed)) for batch, is_seed in l_pass
        )
        del l_pass
        return (
            batch for batch, _ in _InductionPass(self, l_batches, limit, downward=True)
        )

    def sorted_valleys(self, limit: int) -> Iterator[SuffixBatch]:
        """Yield the LMS suffixes in descending order by recursing on the LMS substring names."""
        lms = self._valleys()
        fits_in_memory = len(lms) * _WORD_DTYPE.itemsize <= self.scratch.resident_bytes
        names, n_names = (
            self._name_by_sorting(lms)
            if fits_in_memory
            else self._name_by_induction(lms)
        )
        last_position = self.size
        # LMS positions are at least two symbols apart, so the reduced text needs half the limit.
        for batch in sort_suffixes(names, n_names, (limit + 1) // 2, self.scratch):
            positions = lms[batch.position].astype(np.int64)
            min_lcp = np.minimum(lms[batch.position + batch.common] - positions, limit)
            previous = np.append(last_position, positions[:-1])
            lcp = min_lcp + self.matching(
                previous + min_lcp, positions + min_lcp, limit - min_lcp
            )
            yield self.tuples(positions, lcp)
            last_position = positions[-1]

    def reverse(self, batches: Iterable[SuffixBatch]) -> Iterator[SuffixBatch]:
        """Yield the suffixes in reverse order, realigning their LCP values."""
        buffer = ColumnBuffer(self.scratch, *self.tuple_types[1:])
        for batch in batches:
            buffer.append(batch.position, batch.common)
        buffer.append(np.zeros(1), np.zeros(1))
        positions, lcp = buffer.columns()
        for page in self.scratch.pages(buffer.length - 1, backwards=True):
            yield self.tuples(positions[page][::-1], lcp[1:][page][::-1])

    def tuples(self, positions: np.ndarray, lcp: np.ndarray) -> SuffixBatch:
        return SuffixBatch(self.text.take(positions), positions, lcp)

    def matching(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP of the suffixes at positions ``a`` and ``b``, capped at ``limit``."""
        limit = np.minimum(limit, self.size - np.maximum(a, b))
        lcp = np.zeros(len(a), np.int64)
        active = np.flatnonzero(limit > 0)
        offset = 0
        while len(active):
            diff = (
                self._words[a.take(active) + offset]
                ^ self._words[b.take(active) + offset]
            )
            trailing_zeros = np.bitwise_count(~diff & (diff - 1))
            lcp[active] += trailing_zeros // (8 * self.text.itemsize)
            offset += _WORD_DTYPE.itemsize // self.text.itemsize
            active = active.take(
                np.flatnonzero((diff == 0) & (limit.take(active) > offset))
            )
        return np.minimum(lcp, limit)

    def _bands(self) -> tuple[np.ndarray, np.ndarray]:
        """Partition the alphabet into buckets and return their bounds and starting suffix ranks.

        Each bucket covers either a single symbol or less than one page of suffixes.
        """
        counts = self.scratch.zeros(self.alphabet + 1, np.int64)
        for page in self.scratch.pages(self.size):
            np.add.at(counts[1:], self.text[page], 1)
        np.cumsum(counts, out=counts)
        splits = (
            np.searchsorted(counts, np.arange(0, self.size, self.scratch.page), "right")
            - 1
        )
        bounds = np.unique(np.concatenate([[0, self.alphabet], splits, splits + 1]))
        return bounds, counts[bounds]

    def _valleys(self) -> np.ndarray:
        """Return the LMS positions: the start of each run of equal symbols at a local minimum."""
        lms_buffer = ColumnBuffer(self.scratch, self.index_type)
        run_starts = np.zeros(0, np.int64)
        for page in self.scratch.pages(self.size - 1):
            new_starts = (
                np.flatnonzero(self.text[page] != self.text[1:][page]) + page.start + 1
            )
            run_starts = np.append(run_starts[-1:], new_starts)
            is_increase = self.text[run_starts] > self.text[run_starts - 1]
            lms_buffer.append(run_starts[:-1][~is_increase[:-1] & is_increase[1:]])
        return lms_buffer.columns()[0]

    def _name_by_sorting(self, lms: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct ranks.

        Each iteration breaks ties on as many further symbols as fit in a machine word. An LMS
        substring ends in an S-type position, so it sorts after longer substrings that it is a
        prefix of. The last substring is the exception and sorts before them.
        """
        start = lms.astype(np.int64)
        tied = np.arange(len(lms))
        stop = np.append(start[1:] + 1, self.size)
        rank = np.zeros_like(start)
        symbol_bits = (self.alphabet + 1).bit_length()
        offset = 0
        while len(tied):
            key = rank.take(tied)
            cursor = start.take(tied) + offset
            end = stop.take(tied)
            sentinel = np.where(tied == len(lms) - 1, -1, self.alphabet)
            for _ in range((63 - int(key.max()).bit_length()) // symbol_bits):
                key <<= symbol_bits
                key += np.where(
                    cursor < end, self.text.take(cursor, mode="clip"), sentinel
                )
                cursor, offset = cursor + 1, offset + 1
            order = np.argsort(key)
            indices = np.arange(len(key))
            tied = tied.take(order)
            is_new = row_change_mask(key.take(order))
            old_group_start = np.maximum.accumulate(
                indices * row_change_mask(rank.take(tied))
            )
            rank[tied] += np.maximum.accumulate(indices * is_new) - old_group_start
            is_unique = is_new & np.append(is_new[1:], True)
            tied = tied[~is_unique & (cursor <= end).take(order)]
        dense_rank = np.cumsum(np.bincount(rank) > 0, dtype=self.index_type)
        return dense_rank.take(rank) - 1, int(dense_rank.max(initial=0))

    def _name_by_induction(self, lms: np.ndarray) -> tuple[np.ndarray, int]:
        """Rank the LMS substrings like ``_name_by_sorting`` when they do not fit in memory.

        Inducing from the LMS suffixes in any order is enough to sort the LMS substrings.
        """
        ordinals = self.scratch.zeros(self.size, self.index_type)
        pages = list(self.scratch.pages(len(lms)))
        for page in pages:
            ordinals[lms[page]] = np.arange(page.start, page.stop) + 1
        unsorted = (self.tuples(lms[page], np.zeros_like(lms[page])) for page in pages)

        names = self.scratch.zeros(len(lms), self.index_type)
        last_id = previous_id = len(lms) - 1
        n_names = 0
        for batch in self.induce(
            (b.take(_stable_argsort(b.key)) for b in unsorted), limit=0
        ):
            batch_ordinals = ordinals.take(batch.position)
            if batch_ordinals.any():
                ids = np.append(previous_id, batch_ordinals[batch_ordinals > 0] - 1)
                start = lms[ids].astype(np.int64)
                # The last LMS substring extends to the end of the text, so it is always unique.
                size = lms[np.minimum(ids + 1, last_id)] - start + 1
                max_lcp = np.where(
                    (size[1:] == size[:-1]) & (ids[1:] != last_id), size[1:], 0
                )
                is_new = self.matching(start[:-1], start[1:], max_lcp) < size[1:]
                names[ids[1:]] = n_names + np.cumsum(is_new)
                previous_id = ids[-1]
                n_names = n_names + int(is_new.sum())
        return np.subtract(n_names, names, out=names), n_names


class _InductionPass:
    """One induction pass. Yields sorted suffix batches, each with a mask of its seed suffixes.

    A downward pass inverts the symbol order, so that both directions pop the smallest key first.
    For equal keys, induced suffixes come before seeds.
    """

    def __init__(
        self,
        level: _RecursionLevel,
        seeds: Iterable[SuffixBatch],
        limit: int,
        downward: bool,
    ):
        self.level = level
        self.limit = limit
        self.downward = downward
        self.bounds, starts = level.bounds, level.starts
        if downward:
            self.bounds = level.alphabet - level.bounds[::-1]
            starts = level.size - starts[::-1]
        self.band_sizes = np.diff(starts)
        self.induced = BucketQueue(
            level.scratch, self.bounds, starts, *level.tuple_types
        )
        self.given = BucketQueue(level.scratch, self.bounds, starts, *level.tuple_types)
        self.previous = level.size
        for batch in seeds:
            self.given.push(batch._replace(key=self._mirrored(batch.key)))
        if not downward:
            # The empty suffix is the smallest, so its predecessor (the last symbol) is pushed first.
            self.induced.push(level.tuples(np.array([level.size - 1]), np.zeros(1)))

    def __iter__(self) -> Iterator[tuple[SuffixBatch, np.ndarray]]:
        page_size = self.level.scratch.page
        for bucket, bucket_size in enumerate(self.band_sizes):
            if bucket_size > page_size:
                for queue in (self.induced, self.given):
                    while queue.waiting(bucket):
                        popped = SuffixBatch(*queue.pop(bucket, page_size))
                        yield self._emit(
                            popped, np.full(len(popped.key), queue is self.given), 0
                        )
            elif self.induced.waiting(bucket) or self.given.waiting(bucket):
                end_key = int(self.bounds[bucket + 1])
                popped = (
                    SuffixBatch(*queue.pop(bucket, page_size))
                    for queue in (self.induced, self.given)
                )
                yield self._emit(*self._whole_band(*popped, end_key), end_key)

    def _mirrored(self, symbols: np.ndarray) -> np.ndarray:
        return self.level.alphabet - 1 - symbols if self.downward else symbols

    def _predecessors(
        self, batch: SuffixBatch, is_seed: np.ndarray, start_key: int, end_key: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the predecessors that this pass induces with keys in ``[start_key, end_key)``.

        Returns the batch indices of the inducing suffixes and the keys of their predecessors.
        """
        key = self._mirrored(self.level.text.take(batch.position - 1))
        can_induce = ((key > batch.key) | ((key == batch.key) & ~is_seed)) & (
            batch.position > 0
        )
        source = np.flatnonzero(can_induce & (key >= start_key) & (key < end_key))
        return source, key.take(source)

    def _whole_band(
        self, queued: SuffixBatch, seeds: SuffixBatch, end_key: int
    ) -> tuple[SuffixBatch, np.ndarray]:
        """Sort a bucket that fits in memory, including the suffixes induced within that bucket."""
        initial = SuffixBatch(*map(np.append, queued, seeds))
        n_initial = len(initial.key)
        is_seed = np.arange(n_initial) >= len(queued.key)
        batches = [initial]
        parents = [np.zeros(0, np.int64)]
        offset = 0
        parent, key = self._predecessors(initial, is_seed, 0, end_key)
        while len(parent):
            parents.append(offset + parent)
            offset += len(batches[-1].key)
            batches.append(
                SuffixBatch(
                    key, batches[-1].position[parent] - 1, _fill_unknown(len(key))
                )
            )
            parent, key = self._predecessors(batches[-1], np.False_, 0, end_key)

        combined = SuffixBatch(*map(np.concatenate, zip(*batches)))
        parent = np.concatenate(parents)
        # For equal keys, queued suffixes come first, then those induced here, then the seeds.
        group = (combined.key - combined.key.min()).astype(np.int64) * 3
        group += np.append(2 * is_seed, np.ones_like(parent))
        order = np.append(
            np.arange(n_initial), n_initial + _argsort_chains(group, parent)
        )
        order = order[_stable_argsort(group[order])]
        return combined.take(order), (order >= len(queued.key)) & (order < n_initial)

    def _emit(
        self, batch: SuffixBatch, is_seed: np.ndarray, start_key: int
    ) -> tuple[SuffixBatch, np.ndarray]:
        """Fill in a batch's LCP values and enqueue predecessors with keys >= ``start_key``."""
        source, key = self._predecessors(batch, is_seed, start_key, self.level.alphabet)
        order = _stable_argsort(key)
        source, key, lcp = source.take(order), key.take(order), _fill_unknown(len(key))
        if self.limit:
            self._fill_in_common(batch, is_seed)
            same_key = np.flatnonzero(~row_change_mask(key))
            min_lcp = _range_minima(
                batch.common, source[same_key - 1] + 1, source[same_key] + 1
            )
            lcp[same_key] = np.minimum(min_lcp + 1, self.limit)
        self.induced.push(SuffixBatch(key, batch.position.take(source) - 1, lcp))
        self.previous = batch.position[-1]
        return batch, is_seed

    def _fill_in_common(self, batch: SuffixBatch, is_seed: np.ndarray) -> None:
        """Compare the text directly to compute the LCPs missing at page and queue boundaries."""
        is_new_key = row_change_mask(batch.key)
        is_missing = (
            (batch.common == _UNKNOWN) | row_change_mask(is_seed)
        ) & ~is_new_key
        is_missing[0] = True
        indices = np.flatnonzero(is_missing)
        previous = np.append(self.previous, batch.position[indices[1:] - 1])
        batch.common[is_new_key] = 0
        batch.common[indices] = self.level.matching(
            previous, batch.position[indices], self.limit
        )


def _fill_unknown(count: int) -> np.ndarray:
    return np.full(count, _UNKNOWN, np.int32)


def _argsort_chains(group: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Argsort the last ``len(parent)`` suffixes by group, then by the order of their parents.

    The preceding suffixes must already be sorted within their groups. Pointer doubling along the
    parent chains resolves even a long run of one symbol in a few iterations.
    """
    n_sorted = len(group) - len(parent)
    ancestor = np.where(parent < n_sorted, np.arange(len(parent)), parent - n_sorted)
    group_pair = group[n_sorted:] * (group.max() + 1) + group[parent]
    sort_key = group_pair * (n_sorted + 1) + np.minimum(parent, n_sorted)
    while True:
        order = np.argsort(sort_key)
        is_distinct = row_change_mask(sort_key[order])
        if is_distinct.all():
            return order
        sort_key[order] = np.cumsum(is_distinct)
        sort_key = sort_key * (len(sort_key) + 1) + sort_key[ancestor]
        ancestor = ancestor[ancestor]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stable argsort using NumPy's fastest paths: radix sort for small keys, else a value sort."""
    max_key = keys.max(initial=0)
    if max_key < 1 << 16:
        return np.argsort(keys.astype(np.min_scalar_type(max_key)), kind="stable")
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def _range_minima(
    values: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:stop]`` for each range, using a sparse table."""
    log_length = np.frexp(stop - start)[1].astype(np.int64) - 1
    table = np.empty((log_length.max(initial=0) + 1, len(values)), np.int32)
    table[0] = values
    for power in range(1, len(table)):
        half = 1 << (power - 1)
        count = len(values) - (1 << power) + 1
        prev_row = table[power - 1]
        np.minimum(
            prev_row[:count], prev_row[half : half + count], out=table[power, :count]
        )
    row_offset = log_length * len(values)
    return np.minimum(
        table.take(row_offset + start),
        table.take(row_offset + stop - (1 << log_length)),
    )
