"""Co-partition identical text windows into one shard, for the two substring deduplicators.

A window is a fixed number of bytes or words. A ``WindowingStrategy`` assigns each window an anchor
that depends only on its content and is usually shared by adjacent windows. A window whose anchor
occurs once in the corpus cannot be a duplicate and is not shuffled. The remaining windows are
extracted as passages and routed according to the frequency of their anchor:

- A rare anchor is routed to the home bucket of one of its occurrences. Nearby anchors share a home
  bucket, so a duplicated text is shuffled as a few long passages.
- A common anchor is its own routing key, which spreads frequently duplicated text over all shards.
- A hot anchor is additionally salted with the hash of each window.

Identical passages are deduplicated within each block, so a shard receives a window at most once per
block. Each shard deduplicates its passages again before searching the remaining ones.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    row_change_mask,
    merge_spans,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
    sort_hashes,
)
from quotemill.llm.corpus import (
    KEY_TYPE,
    document_key,
    document_text,
    keeps_only_result,
    compute_shard_count,
)
from quotemill.llm.tally import (
    BLOCK_BYTES,
    Block,
    BlockTotals,
    stage_blocks,
    tally,
    compute_tally_shard_count,
    map_blocks_with_totals,
)
from quotemill.llm.texts import (
    binary_array,
    slice_batches,
    iter_text_slices,
    utf8_bytes,
)

# Bytes of text that share a home bucket. A strategy's segments must not be much longer than this.
CHUNK_BYTES = 2048

_RESOLVED_BATCH_SIZE = 1 << 20
_SPAN_SCHEMA = f"key {KEY_TYPE}, start long, end long"


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor, as byte ranges in the text at ``row``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


class WindowingStrategy(Protocol):
    repeats_within_text: bool
    # Whether the search is expensive enough to justify trimming its passages first.
    wants_trimming: bool

    def segments(self, texts: pa.Array) -> Segments:
        """Group the windows into ordered segments, with each window in exactly one segment."""

    def windows(self, texts: pa.Array) -> Segments:
        """Return one segment per window, using the window's hash as its anchor."""

    def settle(
        self, first_occurrence: np.ndarray, locations: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the passages to remove entirely and the passages to search.

        For each passage, ``first_occurrence`` holds the index of the first identical passage, and
        ``locations`` holds its ``key`` and ``start``.
        """

    def search(self, passages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search one shard's ``key, start, text`` and yield ``key, start, end`` spans to remove."""


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. These do not affect the results.

    An anchor with more than ``common`` segments counts as common and is split into parts of about
    ``hot`` segments. Each shard runs as one task. With more than ``max_tasks`` shards, a task
    processes several shards sequentially.
    """

    block_bytes: int = BLOCK_BYTES
    shard_bytes: int = 2 << 20
    common: int = 1024
    hot: int = 1 << 15
    max_tasks: int = 1 << 17


@keeps_only_result
def repeated_spans(
    docs: DataFrame, windowing: WindowingStrategy, layout: ShardingConfig
) -> DataFrame:
    """Return ``key`` and ``spans`` for documents with text to remove. Spans may overlap."""

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolved_spans = []
        yield from windowing.search(
            _filter_unresolved(windowing, batches, resolved_spans)
        )
        yield from resolved_spans

    candidates_df = _find_candidates(docs, windowing, layout)
    unresolved_df = candidates_df.filter(F.col("text").isNotNull())
    salted_df = unresolved_df.filter("parts > 1").mapInArrow(
        partial(_split_hot_anchors, windowing),
        f"{_SPAN_SCHEMA}, text binary, route long",
    )
    routed_df = (
        unresolved_df.filter("parts = 1")
        .select(salted_df.columns)
        .unionByName(salted_df)
    )

    num_shards = compute_shard_count(
        routed_df, F.col("end") - F.col("start"), layout.shard_bytes
    )
    sharded_df = routed_df.withColumn(
        "shard", F.pmod(F.xxhash64("route"), F.lit(num_shards)).cast("int")
    )
    partitioned_df = sharded_df.repartitionById(
        min(num_shards, layout.max_tasks), "shard"
    )
    sorted_df = partitioned_df.sortWithinPartitions("shard", "route")
    matches_df = sorted_df.groupBy("shard").applyInArrow(search_shard, _SPAN_SCHEMA)
    spans_df = matches_df.unionByName(
        candidates_df.filter("removed").select(matches_df.columns)
    )
    return spans_df.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def remove_spans(
    docs: DataFrame,
    spans_df: DataFrame,
    measure: Callable[[pa.Array], np.ndarray],
) -> DataFrame:
    """Remove the given byte spans from each document.

    Returns ``doc_id``, the ``kept`` bytes, the merged ``spans``, and the result of ``measure``
    before (``size``) and after (``kept_size``) removal.
    """

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 4 << 20):
            data, offsets = utf8_bytes(batch["text"])
            row = lengths_to_segment_ids(
                batch["spans"].value_lengths().fill_null(0).to_numpy()
            )
            bounds = (
                column.to_numpy() for column in batch["spans"].flatten().flatten()
            )
            row, start, end = merge_spans(row, *bounds)
            span_offsets = np.searchsorted(row, np.arange(len(offsets)))
            kept_bytes = binary_array(
                np.delete(data, concat_ranges(offsets[row] + start, end - start)),
                offsets - lengths_to_offsets(end - start)[span_offsets],
            )
            merged_spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
            yield pa.record_batch(
                {
                    "doc_id": batch["key"].field("doc_id"),
                    "kept": kept_bytes,
                    "spans": pa.ListArray.from_arrays(span_offsets, merged_spans),
                    "size": measure(batch["text"]).astype(np.int64),
                    "kept_size": measure(kept_bytes).astype(np.int64),
                }
            )

    schema = (
        "doc_id long, kept binary, spans array<struct<start: long, end: long>>, "
        "size long, kept_size long"
    )
    texts_df = docs.select(document_key(), document_text())
    return texts_df.join(spans_df, "key", "left").mapInArrow(
        remove_from_batches, schema
    )


@keeps_only_result
def _find_candidates(
    docs: DataFrame, windowing: WindowingStrategy, layout: ShardingConfig
) -> DataFrame:
    """Find candidate duplicate passages. Those resolved within a block have a null ``text``."""
    texts_df = docs.select(document_key(), document_text(), F.lit("text").alias("kind"))
    blocks = stage_blocks(texts_df, layout.block_bytes)
    num_shards = compute_tally_shard_count(blocks)
    # Use enough home buckets that the minimum bucket per rare anchor still spreads over all shards.
    emit_entries = partial(
        _emit_anchor_entries, windowing, num_shards * max(layout.common, 1)
    )
    anchor_totals = tally(blocks, emit_entries, num_shards, _combine_count_and_min_home)
    schema = f"{_SPAN_SCHEMA}, removed boolean, text binary, route long, parts long"
    return map_blocks_with_totals(
        blocks, [anchor_totals], partial(_build_passages, windowing, layout), schema
    )


def _compute_segments(windowing: WindowingStrategy, texts: pa.Array) -> Segments:
    parts = (
        (rows.start, windowing.segments(texts[rows]))
        for rows in iter_text_slices(texts)
    )
    shifted = (part._replace(row=part.row + row_offset) for row_offset, part in parts)
    return Segments(*map(np.concatenate, zip(*shifted)))


def _emit_anchor_entries(
    windowing: WindowingStrategy, homes: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    row, start, _, anchor = _compute_segments(windowing, block.rows["text"])
    text_hash = block.rows["key"].field("text_hash").to_numpy()
    home_bucket = (
        mix64((text_hash[row] + start // CHUNK_BYTES).view(np.uint64)) >> 16
    ) % homes
    return anchor, np.column_stack([np.ones_like(row), home_bucket.astype(np.int64)])


def _combine_count_and_min_home(numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
    count = np.bincount(numbers, values[:, 0]).astype(np.int64)
    min_bucket = np.full(len(count), np.iinfo(np.int64).max)
    np.minimum.at(min_bucket, numbers, values[:, 1])
    return np.column_stack([count, min_bucket])


def _build_passages(
    windowing: WindowingStrategy,
    layout: ShardingConfig,
    block: Block,
    totals: list[BlockTotals],
) -> pa.Table:
    segments = _compute_segments(windowing, block.rows["text"])
    count, home_bucket = totals[0].of(segments.anchor, columns=2).T
    is_shared = count > 1
    is_common = count > layout.common
    if not windowing.repeats_within_text:
        anchors, order = sort_hashes(segments.anchor[is_shared])
        order = np.flatnonzero(is_shared)[order]
        first, last = runs(anchors, segments.row[order])
        is_shared[order] = count[order] > np.repeat(last - first + 1, last - first + 1)
    route = np.where(is_common, segments.anchor.view(np.int64), home_bucket)
    first, last = runs(
        np.cumsum(row_change_mask(segments.row, route, is_shared) | is_common)
    )
    first, last = first[is_shared[first]], last[is_shared[first]]
    row = segments.row[first]
    start = segments.start[first]
    end = segments.end[last]

    keys = block.rows["key"]
    first_occurrence = _first_occurrence_indices(
        _iter_substrings(block.rows["text"], row, start, end)
    )
    locations = pa.record_batch({"key": keys.take(row), "start": start})
    is_removed, needs_search = windowing.settle(first_occurrence, locations)

    removed_row, removed_start, removed_end = merge_spans(
        row[is_removed], start[is_removed], end[is_removed]
    )
    removed_spans = {
        "key": keys.take(removed_row),
        "start": removed_start,
        "end": removed_end,
    }
    row = row[needs_search]
    start = start[needs_search]
    end = end[needs_search]
    first = first[needs_search]
    unresolved = {
        "key": keys.take(row),
        "start": start,
        "end": end,
        "removed": np.zeros(len(row), bool),
        "text": pa.array(
            _iter_substrings(block.rows["text"], row, start, end), pa.binary()
        ),
        "route": route[first],
        "parts": np.where(is_common[first], -(-count[first] // layout.hot), 1),
    }
    resolved = pa.table(removed_spans | {"removed": np.ones(len(removed_row), bool)})
    return pa.concat_tables([pa.table(unresolved), resolved], promote_options="default")


def _filter_unresolved(
    windowing: WindowingStrategy,
    batches: Iterator[pa.RecordBatch],
    resolved_spans: list[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the passages to search, and append removed duplicates to ``resolved_spans``."""
    for batch in slice_batches(batches, _RESOLVED_BATCH_SIZE):
        if windowing.wants_trimming:
            batch = _trim_unique_windows(windowing, batch)
        first_occurrence = _first_occurrence_indices(
            batch["text"].to_numpy(zero_copy_only=False)
        )
        is_removed, needs_search = windowing.settle(first_occurrence, batch)
        resolved_spans.append(batch.select(["key", "start", "end"]).filter(is_removed))
        yield batch.filter(needs_search)


def _trim_unique_windows(
    windowing: WindowingStrategy, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Trim unique windows from the passages, which turns many more of them into exact duplicates.

    Passages are sorted by route, so only the first and last routes can continue in other batches.
    """
    row, start, end, window_hash = windowing.windows(batch["text"])
    route = batch["route"].to_numpy()
    may_repeat = np.isin(route, route[[0, -1]])[row]
    sorted_hashes, order = sort_hashes(window_hash)
    duplicate_idx = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    may_repeat[order[duplicate_idx]] = may_repeat[order[duplicate_idx + 1]] = True
    keep_idx = np.flatnonzero(may_repeat)
    first, last = (
        keep_idx[bound]
        for bound in runs(row[keep_idx], keep_idx - np.arange(len(keep_idx)))
    )
    return _slice_passages(batch, row[first], start[first], end[last])


def _first_occurrence_indices(texts: Iterable[bytes]) -> np.ndarray:
    first_seen = {}
    return np.fromiter(
        (first_seen.setdefault(text, i) for i, text in enumerate(texts)), np.int64
    )


def _split_hot_anchors(
    windowing: WindowingStrategy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        row, start, end, window_hash = windowing.windows(batch["text"])
        route, num_parts = (batch[name].to_numpy()[row] for name in ("route", "parts"))
        salt = (window_hash >> 16).astype(np.int64) % num_parts
        yield _slice_passages(batch, row, start, end).append_column(
            "route", pa.array(route ^ salt)
        )


def _slice_passages(
    passages: pa.RecordBatch, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    base_offset = passages["start"].to_numpy()[row]
    return pa.record_batch(
        {
            "key": passages["key"].take(row),
            "start": base_offset + start,
            "end": base_offset + end,
            "text": pa.array(
                _iter_substrings(passages["text"], row, start, end), pa.binary()
            ),
        }
    )


def _iter_substrings(
    texts: pa.Array, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> Iterator[bytes]:
    data, offsets = utf8_bytes(texts)
    slices = map(slice, (offsets[row] + start).tolist(), (offsets[row] + end).tolist())
    return map(data.tobytes().__getitem__, slices)
