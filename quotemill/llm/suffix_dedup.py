"""Exact substring deduplication across documents using suffix arrays.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), but keeps
the first occurrence. Partitioning by minimizer (Roberts et al., 2004) sends all occurrences of a
substring to the same shard. Each shard sorts its suffixes by external-memory induced sorting, so
duplicates become adjacent suffixes with a long common prefix. All occurrences except those with
the smallest document id are marked for removal.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    byte_window_hashes,
    row_change_mask,
    merge_spans,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
    sliding_maxima,
    valid_window_mask,
)
from quotemill.llm.induced_sort import sort_suffixes
from quotemill.llm.passages import (
    CHUNK_BYTES,
    ShardingConfig,
    Segments,
    remove_spans,
    repeated_spans,
)
from quotemill.llm.scratch import ScratchSpace, ColumnBuffer
from quotemill.llm.texts import utf8_bytes
from quotemill.runtime import shared_folder

MIN_BYTES = 50

_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def remove_seen_strings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Matches are computed on the original input and never cross document boundaries. Rows with the
    same id are not deduplicated against each other, and rows with a null id are excluded from
    matching and left intact.

    Large shards spill to files under ``scratch``, which defaults to the shared folder. If that is
    not a mounted path (on an object store, for example), shards are sorted in memory. The default
    ``sharding`` keeps them small enough for this.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``, ``kept_bytes``,
    and ``kept_text``, which has a replacement character wherever a span splits a UTF-8 character.
    """
    windowing = ByteWindows(
        min_bytes, scratch or ScratchSpace.at(shared_folder(docs.sparkSession))
    )
    spans_df = repeated_spans(
        docs.filter(F.col("doc_id").isNotNull()), windowing, sharding
    )
    deduped_df = remove_spans(
        docs, spans_df, measure=lambda texts: pc.binary_length(texts).to_numpy()
    )
    return deduped_df.select(
        "doc_id",
        F.col("size").alias("n_bytes"),
        (F.col("size") - F.col("kept_size")).alias("n_removed"),
        "spans",
        F.col("kept").alias("kept_bytes"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


@dataclass(frozen=True)
class ByteWindows:
    """A ``WindowingStrategy`` for ``width``-byte windows, with minimizers two thirds as long."""

    width: int
    scratch: ScratchSpace
    repeats_within_text = False
    wants_trimming = True

    def segments(self, texts: pa.Array) -> Segments:
        data, offsets = utf8_bytes(texts)
        ngram_length = max(2 * self.width // 3, 1)
        minimizers = sliding_maxima(
            byte_window_hashes(data, ngram_length), self.width - ngram_length + 1
        )
        is_valid_window = valid_window_mask(offsets, self.width)[: len(minimizers)]

        window_counts = np.maximum(np.diff(offsets) - self.width + 1, 0)
        chunk_counts = -(-window_counts // CHUNK_BYTES)
        chunk_offsets = (
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * CHUNK_BYTES
        )
        is_segment_start = row_change_mask(minimizers) & is_valid_window
        is_segment_start[np.repeat(offsets[:-1], chunk_counts) + chunk_offsets] = True
        starts = np.flatnonzero(is_segment_start)

        row_idx = lengths_to_segment_ids(np.diff(np.searchsorted(starts, offsets)))
        next_starts = np.append(starts, len(data))[1:]
        ends = np.minimum(next_starts + self.width - 1, offsets[row_idx + 1])
        return Segments(
            row_idx,
            starts - offsets[row_idx],
            ends - offsets[row_idx],
            mix64(minimizers[starts]),
        )

    def windows(self, texts: pa.Array) -> Segments:
        data, offsets = utf8_bytes(texts)
        positions = np.flatnonzero(valid_window_mask(offsets, self.width))
        row_idx = lengths_to_segment_ids(np.diff(offsets))[positions]
        starts = positions - offsets[row_idx]
        return Segments(
            row_idx,
            starts,
            starts + self.width,
            byte_window_hashes(data, self.width)[positions],
        )

    def settle(
        self, group_ids: np.ndarray, occurrences: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the passages to remove and the passages to search further.

        Among identical passages, those with the smallest id are searched and the rest are removed.
        """
        doc_ids, text_hashes = (
            field.to_numpy() for field in occurrences["key"].flatten()
        )
        min_doc_ids = np.full(len(doc_ids), _NULL_ID_SENTINEL)
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        # Duplicate rows share the same result, so only one of them needs to be searched.
        sort_keys = (occurrences["start"].to_numpy(), text_hashes, doc_ids)
        order = np.lexsort(sort_keys)
        is_first = np.empty(len(occurrences), bool)
        is_first[order] = row_change_mask(*(column[order] for column in sort_keys))
        return doc_ids > min_doc_ids[group_ids], is_first & (
            doc_ids == min_doc_ids[group_ids]
        )

    def search(self, passages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Store each byte with its passage id, or -1 if its window extends past the passage end.
        shard = ColumnBuffer(self.scratch, np.uint8, np.int32)
        metadata = ColumnBuffer(self.scratch, np.int64, np.int64, np.int64)
        for batch in passages:
            data, offsets = utf8_bytes(batch["text"])
            batch_passage_ids = metadata.length + lengths_to_segment_ids(
                np.diff(offsets)
            )
            batch_shifts = batch["start"].to_numpy() - offsets[:-1] - shard.length
            metadata.append(
                *(field.to_numpy() for field in batch["key"].flatten()), batch_shifts
            )
            shard.append(
                data,
                np.where(valid_window_mask(offsets, self.width), batch_passage_ids, -1),
            )
        (text, passage_by_pos), (doc_ids, text_hashes, shifts) = (
            shard.columns(),
            metadata.columns(),
        )

        for positions in self._later_copies(text, passage_by_pos, doc_ids):
            passage_ids, starts, ends = merge_spans(
                passage_by_pos[positions], positions, positions + self.width
            )
            key = {
                "doc_id": doc_ids[passage_ids],
                "text_hash": text_hashes[passage_ids],
            }
            yield pa.record_batch(
                {
                    "key": pa.record_batch(key).to_struct_array(),
                    "start": starts + shifts[passage_ids],
                    "end": ends + shifts[passage_ids],
                }
            )

    def _later_copies(
        self, text: np.ndarray, passage_by_pos: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield pages of positions whose window also occurs in a document with a smaller id."""
        group_by_pos = self.scratch.zeros(len(text), np.min_scalar_type(len(text)))
        min_doc_ids = self.scratch.zeros(len(text) + 1, np.int64)
        current_group = 0
        for page in sort_suffixes(text, 256, self.width, self.scratch):
            group_ids = current_group + np.cumsum(page.common < self.width)
            group_by_pos[page.position] = group_ids
            passage_ids = passage_by_pos[page.position]
            group_starts, _ = runs(group_ids)
            page_min_ids = np.minimum.reduceat(
                np.where(passage_ids < 0, _NULL_ID_SENTINEL, doc_ids[passage_ids]),
                group_starts,
            )
            if group_ids[0] == current_group:
                page_min_ids[0] = min(page_min_ids[0], min_doc_ids[current_group])
            current_group = group_ids[-1]
            min_doc_ids[group_ids[0] : current_group + 1] = page_min_ids

        for page_slice in self.scratch.pages(len(text)):
            passage_ids = passage_by_pos[page_slice]
            is_duplicate = (passage_ids >= 0) & (
                doc_ids[passage_ids] > min_doc_ids[group_by_pos[page_slice]]
            )
            yield page_slice.start + np.flatnonzero(is_duplicate)
