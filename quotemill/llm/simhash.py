"""Near-duplicate detection with SimHash (Charikar, 2002) and a Gray-order index.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The distinct values
are range-partitioned by Gray rank into equal-sized cells, regardless of skew. A global index with
one leaf per cell routes each fingerprint to the few cells that may contain a neighbour, and a
local index in each cell completes the search. Each cell emits a spanning forest of its edges
rather than all matching pairs.
"""

from collections.abc import Iterator
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotemill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
    valid_window_mask,
)
from quotemill.llm.corpus import (
    document_key,
    document_text,
    keeps_only_result,
    to_keyed_rows,
    get_shuffle_partitions,
    stage,
    repartition_if_small,
)
from quotemill.llm.gray_index import GRAY_SHIFTS, GrayIndex
from quotemill.llm.texts import split_words, iter_text_slices
from quotemill.operators.components import connected_components
from quotemill.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CELL_SIZE = 1 << 14
# Cap the cell count to bound the size of the global index. Beyond this, cells grow instead.
MAX_CELLS = 1 << 18

_HASH_SEED = 42
_SIGN_BIT = -(1 << 63)
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_EDGE_BATCH_SIZE = 1 << 20


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns each row's ``key``, its ``fingerprint`` as a signed long, and ``first``, the key of the
    document with the smallest id in its group. Null ids sort last. Texts without words have
    fingerprint 0 and are grouped like any other text.
    """
    texts_df = repartition_if_small(docs.select(document_key(), document_text()))
    fingerprints_df = stage(
        texts_df.select("key", fingerprint(F.col("text"), shingle_words))
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges_df = find_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, cell_size
    )
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    with_root_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    canonical_df = stage(
        with_root_df.groupBy("root").agg(F.min("first")["key"].alias("first"))
    )
    members_df = lookup_join(
        roots_df, canonical_df, ["root"], spread_by="fingerprint"
    ).drop("root")
    groups_df = stage(
        members_df.unionByName(canonical_df.withColumnRenamed("root", "fingerprint"))
    )
    result_df = lookup_join(
        fingerprints_df, groups_df, ["fingerprint"], spread_by="key"
    )
    return result_df.select("key", "fingerprint", "first")


def drop_near_duplicates(docs: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return exactly one row per group: its ``first`` document, deduplicated by key."""
    canonical_df = (
        groups_df.filter(F.col("key") == F.col("first")).select("key").distinct()
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduped_df = (
        to_keyed_rows(docs).groupBy("key").agg(F.min_by("row", tiebreaker).alias("row"))
    )
    return deduped_df.join(canonical_df, "key", "left_semi").select("row.*")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text after ASCII lowercasing.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = (
            _compute_fingerprints(texts[rows], shingle_words)
            for rows in iter_text_slices(texts)
        )
        return pa.array(np.concatenate([np.empty(0, np.int64), *parts]))

    return simhash(text).alias("fingerprint")


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return a sparse edge list over the distinct ``fingerprint`` values.

    It has the same connected components as the graph of all pairs within ``max_distance`` bits.
    """
    cells_df = _build_gray_cells(fingerprints_df, cell_size)
    summary = cells_df.drop("members").toArrow().sort_by("cell")
    if not len(summary):
        return fingerprints_df.select(
            "fingerprint", F.col("fingerprint").alias("other")
        )
    leaves = (
        summary[name].to_numpy().view(np.uint64)
        for name in ("first", "all_set", "any_set")
    )
    global_index = GrayIndex(*leaves)
    cell_ids = summary["cell"].to_numpy()

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_cell, members in zip(batch["cell"].to_numpy(), batch["members"]):
                members = members.values.to_numpy()
                matches = global_index.search(members.view(np.uint64), max_distance)
                member_idx, leaf_idx = map(np.concatenate, zip(*matches))
                # Find each cross-cell edge only once, in the cell with the higher id.
                order = np.lexsort((member_idx, leaf_idx))
                order = order[cell_ids[leaf_idx[order]] >= source_cell]
                starts, _ = runs(leaf_idx[order])
                target_cells = cell_ids[leaf_idx[order[starts]]]
                offsets = np.append(starts, len(order))
                routed = pa.ListArray.from_arrays(offsets, members[member_idx[order]])
                yield pa.record_batch(
                    {
                        "cell": target_cells,
                        "visiting": target_cells != source_cell,
                        "members": routed,
                    }
                )

    def find_cell_edges(cell_table: pa.Table) -> pa.Table:
        member_lists = cell_table.sort_by("visiting")["members"].combine_chunks()
        nodes = member_lists.flatten().to_numpy()
        roots = _find_local_roots(
            nodes.view(np.uint64), len(member_lists[0]), max_distance
        )
        non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.table(
            {"fingerprint": nodes[non_root_idx], "other": nodes[roots[non_root_idx]]}
        )

    routed_df = cells_df.mapInArrow(
        route_to_cells, "cell long, visiting boolean, members array<long>"
    )
    # Cells are small but slow to search, so fix the partition count to prevent AQE coalescing.
    partitioned_df = routed_df.repartition(
        get_shuffle_partitions(fingerprints_df), "cell"
    )
    return partitioned_df.groupBy("cell").applyInArrow(
        find_cell_edges, "fingerprint long, other long"
    )


def _build_gray_cells(fingerprints_df: DataFrame, cell_size: int) -> DataFrame:
    """Range-partition fingerprints into cells by Gray rank.

    Each cell is identified by its minimum rank and includes the bitwise AND and OR of its members.
    """
    ranked_df = fingerprints_df.withColumn("rank", F.col("fingerprint"))
    for shift in GRAY_SHIFTS:
        prefix_xor = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        ranked_df = ranked_df.withColumn("rank", prefix_xor)
    ranked_df = ranked_df.withColumn("rank", F.col("rank").bitwiseXOR(F.lit(_SIGN_BIT)))

    num_cells = min(max(ceil(fingerprints_df.count() / cell_size), 1), MAX_CELLS)
    by_cell = ranked_df.repartitionByRange(num_cells, "rank").groupBy(
        F.spark_partition_id().alias("part")
    )
    members = F.sort_array(F.collect_list(F.struct("rank", "fingerprint")))[
        "fingerprint"
    ]
    cells_df = by_cell.agg(
        F.min("rank").alias("cell"),
        F.min_by("fingerprint", "rank").alias("first"),
        F.bit_and("fingerprint").alias("all_set"),
        F.bit_or("fingerprint").alias("any_set"),
        members.alias("members"),
    )
    return stage(cells_df.drop("part"))


def _find_local_roots(
    nodes: np.ndarray, num_local: int, max_distance: int
) -> np.ndarray:
    """Return the smallest node index in each node's connected component.

    Only edges with an endpoint among the first ``num_local`` nodes are considered.
    """
    local_nodes = nodes[:num_local]
    roots = np.arange(len(nodes))
    pending_edges = []
    num_pending = 0
    for edges in GrayIndex(local_nodes, local_nodes, local_nodes).search(
        nodes, max_distance
    ):
        if num_pending > _EDGE_BATCH_SIZE:
            roots = _union_components(roots, np.hstack(pending_edges))
            pending_edges = []
            num_pending = 0
        pending_edges.append(edges)
        num_pending += len(edges[0])
    return _union_components(roots, np.hstack(pending_edges))


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge components along ``edges`` by union-find with path compression; the lower root wins."""
    while True:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        if not edges.size:
            return roots
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    padded_lengths = words.ends - words.starts + 1
    byte_offsets = lengths_to_offsets(padded_lengths)
    normalized = np.append(words.data, np.uint8(0))[
        concat_ranges(words.starts, padded_lengths)
    ]
    normalized[byte_offsets[1:] - 1] = ord(" ")

    row_idx = lengths_to_segment_ids(np.diff(words.offsets))
    is_first_word = np.arange(len(row_idx)) == words.offsets[row_idx]
    start_words = np.flatnonzero(
        valid_window_mask(words.offsets, shingle_words) | is_first_word
    )
    row_idx = row_idx[start_words]
    end_bytes = (
        byte_offsets[
            np.minimum(start_words + shingle_words, words.offsets[row_idx + 1])
        ]
        - 1
    )
    shingles = map(
        normalized.tobytes().__getitem__,
        map(slice, byte_offsets[start_words].tolist(), end_bytes.tolist()),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(start_words)
    )

    majority_threshold = np.bincount(row_idx, minlength=len(texts))[:, None] / 2
    result = np.empty((len(texts), 8), np.uint8)
    for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            row_idx * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        result[:, byte_idx] = np.packbits(
            histogram @ _BYTE_TO_BITS > majority_threshold, bitorder="little"
        )
    return result.view("<i8").ravel()
