"""Pack document chunks into training sequences using hierarchical best-fit bin packing.

Best-fit packing avoids the truncation caused by plain concatenation (Ding et al., "Fewer
Truncations Improve Language Modeling", 2024). Each partition packs its own chunks, longest first,
and its nearly full bins are final, so most tokens are never shuffled. Underfull bins become the
items of the next round and are merged recursively in larger groups, using only their sizes.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quotemill.llm.arrays import lengths_to_offsets
from quotemill.llm.corpus import stage

SEQUENCE_TOKENS = 2048
MIN_FILL_RATIO = 0.995
MAX_GROUP_ITEMS = 100_000

_MAX_GROUP_BYTES = 64 << 20
# A bin ID is bit-packed from the round number, the partition ID and a per-partition counter.
_ROUND_SHIFT, _PARTITION_SHIFT = 56, 30
_PLACEMENT_COLUMNS = ["bin", "offset", "fill"]


def pack_pieces(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    min_fill_ratio: float = MIN_FILL_RATIO,
    group_items: int = MAX_GROUP_ITEMS,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and the ``offset`` where its ``length`` tokens start.

    A sequence has no gaps and at most ``capacity`` tokens. Existing ``sequence_id`` and ``offset``
    columns are replaced; other columns pass through. Duplicate rows are placed separately, and ties
    are broken by input order. A length that is null or not between 1 and ``capacity`` raises an
    error. Each task packs at most ``group_items`` items at a time.
    """
    unplaced = chunks.drop("sequence_id", "offset")
    items = stage(unplaced.select(F.struct("*").alias("item"), "length"))
    is_underfull = F.col("fill") < min_fill_ratio * capacity
    placed = _pack_partitions(items, capacity, group_items, round_no=0)
    moves = _merge_bins(placed, is_underfull, capacity, group_items, round_no=1)
    final = _apply_bin_moves(placed, moves, is_underfull)
    return final.select("item.*", F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(
        F.aggregate(chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first in the fullest bin that fits."""
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_index = bisect_left(free_sizes, length)
        if best_index == len(free_sizes):
            free_size = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_size = free_sizes[best_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_index]
        bins[item], offsets[item] = bin_id, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bins, offsets


def _merge_bins(
    placed: DataFrame,
    is_underfull: Column,
    capacity: int,
    group_items: int,
    round_no: int,
) -> DataFrame | None:
    """Map each underfull bin (``item``) to its final ``bin`` and ``offset``.

    Returns None if no bins can be merged.
    """
    items = placed.filter(is_underfull & (F.col("offset") == 0)).select(
        F.col("bin").alias("item"), F.col("fill").alias("length")
    )
    smallest = [row.length for row in items.orderBy("length").limit(2).collect()]
    if len(smallest) < 2 or sum(smallest) > capacity:
        return None
    n_items = items.count()
    n_groups = ceil(n_items / group_items)
    repartitioned = items.repartition(
        n_groups, F.pmod(F.xxhash64("item"), F.lit(n_groups * n_groups))
    )
    merged = _pack_partitions(repartitioned, capacity, group_items, round_no)
    if (
        n_groups == 1
        or merged.filter(is_underfull & (F.col("offset") == 0)).count() == n_items
    ):
        return merged
    next_moves = _merge_bins(merged, is_underfull, capacity, group_items, round_no + 1)
    return _apply_bin_moves(merged, next_moves, is_underfull)


def _apply_bin_moves(
    placed: DataFrame, moves: DataFrame | None, is_underfull: Column
) -> DataFrame:
    """Reassign the items of each underfull bin to its target bin and shift their offsets."""
    if moves is None:
        return placed
    moves = moves.select("item", "bin", "offset").toDF("bin", "target", "shift")
    offset = F.col("offset") + F.col("shift")
    moved = (
        placed.filter(is_underfull).join(moves, "bin").select("item", "target", offset)
    )
    return placed.filter(~is_underfull).select("item", "bin", "offset").union(moved)


def _pack_partitions(
    items: DataFrame, capacity: int, group_items: int, round_no: int
) -> DataFrame:
    """Pack each partition, adding each item's ``bin`` and ``offset`` and the bin's ``fill``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin = (
            round_no << _ROUND_SHIFT
            | TaskContext.get().partitionId() << _PARTITION_SHIFT
        )
        for group in _group_batches(batches, group_items):
            lengths = pa.concat_arrays([batch["length"] for batch in group]).fill_null(
                0
            )
            lengths = lengths.to_numpy().astype(np.int64)
            bins, offsets = best_fit_decreasing(lengths, capacity)
            fills = np.bincount(bins, lengths).astype(np.int64)
            placements = (next_bin + bins, offsets, fills[bins])
            next_bin += len(fills)
            for batch, start in zip(
                group, lengths_to_offsets([len(batch) for batch in group])
            ):
                new_columns = [
                    column[start : start + len(batch)] for column in placements
                ]
                yield pa.record_batch(
                    batch.columns + new_columns, batch.column_names + _PLACEMENT_COLUMNS
                )

    new_fields = [StructField(name, LongType()) for name in _PLACEMENT_COLUMNS]
    return stage(
        items.mapInArrow(pack_partition, StructType(items.schema.fields + new_fields))
    )


def _group_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield groups of consecutive rows, limited to ``max_rows`` and about ``_MAX_GROUP_BYTES``."""
    group, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            slice_rows = min(
                max_rows - n_rows,
                len(batch) * _MAX_GROUP_BYTES // (8 * batch.nbytes) + 1,
            )
            head = batch[:slice_rows]
            batch = batch[slice_rows:]
            group.append(head)
            n_rows = n_rows + len(head)
            n_bytes = n_bytes + head.nbytes
            if n_rows == max_rows or n_bytes >= _MAX_GROUP_BYTES:
                yield group
                group, n_rows, n_bytes = [], 0, 0
    if group:
        yield group
