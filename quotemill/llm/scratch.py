"""Arrays and queues that spill to disk when they exceed a task's memory budget."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from tempfile import TemporaryFile
from typing import Self
from urllib.parse import unquote, urlsplit

import numpy as np
from numpy.typing import DTypeLike

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class ScratchSpace:
    """Per-task allocator that memory-maps arrays over ``resident_bytes`` to files in ``folder``.

    The files are anonymous, so they are deleted when their arrays are freed or the process exits.
    Such arrays are processed ``page`` elements at a time. If ``folder`` is None, all arrays stay
    in memory.
    """

    folder: str | None
    resident_bytes: int = 16 << 20
    page: int = 1 << 16

    @classmethod
    def at(cls, location: str) -> Self:
        """Create scratch space at a path or URI. Spilling is disabled for non-local URIs."""
        scheme, _, path, *_ = urlsplit(location)
        return cls(unquote(path) if scheme in ("", "file") else None)

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        if (
            self.folder is None
            or length * np.dtype(dtype).itemsize <= self.resident_bytes
        ):
            return np.zeros(length, dtype)
        with TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def pages(self, length: int, backwards: bool = False) -> Iterator[slice]:
        starts = range(0, length, self.page)
        for start in reversed(starts) if backwards else starts:
            yield slice(start, min(start + self.page, length))


class ColumnBuffer:
    """A growable columnar buffer for data whose length is not known in advance."""

    def __init__(self, scratch: ScratchSpace, *dtypes: DTypeLike):
        self._scratch = scratch
        self._columns = [np.zeros(0, dtype) for dtype in dtypes]
        self.length = 0

    def append(self, *values: np.ndarray) -> None:
        new_length = self.length + len(values[0])
        for i, column in enumerate(self._columns):
            if new_length > len(column):
                self._columns[i] = self._scratch.zeros(2 * new_length, column.dtype)
                self._columns[i][: self.length] = column[: self.length]
            self._columns[i][self.length : new_length] = values[i]
        self.length = new_length

    def columns(self) -> Columns:
        return [column[: self.length] for column in self._columns]


class BucketQueue:
    """A monotone priority queue of tuples, keyed by their first column.

    Bucket ``b`` holds keys in ``[bounds[b], bounds[b + 1])`` and stores its tuples in the slots
    ``[offsets[b], offsets[b + 1])``. Buckets are consumed in ascending order and are FIFO
    internally, so each bucket is written and read sequentially.
    """

    def __init__(
        self,
        scratch: ScratchSpace,
        bounds: np.ndarray,
        offsets: np.ndarray,
        *dtypes: DTypeLike
    ):
        self._bounds = bounds
        self._heads = offsets.tolist()
        self._tails = offsets.tolist()
        self._columns = [scratch.zeros(int(offsets[-1]), dtype) for dtype in dtypes]

    def push(self, tuples: Columns) -> None:
        """Enqueue tuples, which must be sorted by key."""
        splits = np.searchsorted(tuples[0], self._bounds)
        for bucket in np.flatnonzero(np.diff(splits)).tolist():
            start = int(splits[bucket])
            stop = int(splits[bucket + 1])
            tail = self._tails[bucket]
            for column, values in zip(self._columns, tuples):
                column[tail : tail + stop - start] = values[start:stop]
            self._tails[bucket] += stop - start

    def waiting(self, bucket: int) -> int:
        return self._tails[bucket] - self._heads[bucket]

    def pop(self, bucket: int, limit: int) -> Columns:
        head = self._heads[bucket]
        self._heads[bucket] = min(head + limit, self._tails[bucket])
        return [column[head : self._heads[bucket]].copy() for column in self._columns]
