"""A hierarchical index for Hamming distance search over 64-bit fingerprints in Gray code order.

Neighbours in Gray code order share most of their bits (Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015). Each node of a binary tree
over that order stores the bits common to all its members that no ancestor already stores. A search
accumulates the distance as it descends and prunes a subtree once the distance exceeds the limit.
"""

from collections.abc import Iterator

import numpy as np

GRAY_SHIFTS = (1, 2, 4, 8, 16, 32)

_VISIT_BATCH_SIZE = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected binary Gray code sequence."""
    for shift in GRAY_SHIFTS:
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A tree index whose leaves are single fingerprints or groups of fingerprints.

    ``first`` holds each leaf's first fingerprint; these must be distinct and in Gray code order.
    ``all_set`` and ``any_set`` hold the bitwise AND and bitwise OR of each leaf's members.
    """

    def __init__(self, first: np.ndarray, all_set: np.ndarray, any_set: np.ndarray):
        ranks = gray_rank(first)
        all_set = np.append(all_set, np.uint64(0))
        any_set = np.append(any_set, np.uint64(0))
        spans = np.array([[0, len(first)]])
        parent_mask = np.zeros(1, np.uint64)
        levels, node_count = [], 0
        while len(spans):
            pattern = np.bitwise_and.reduceat(all_set, spans.ravel())[::2]
            shared_mask = ~(
                pattern ^ np.bitwise_or.reduceat(any_set, spans.ravel())[::2]
            )
            is_internal = spans[:, 1] - spans[:, 0] > 1
            node_count += len(spans)
            left_child = np.where(
                is_internal, node_count + 2 * (np.cumsum(is_internal) - 1), 0
            )
            levels.append(
                (shared_mask & ~parent_mask, pattern, left_child, spans[:, 0])
            )

            start, stop = spans[is_internal].T
            split = np.searchsorted(
                ranks, _get_split_rank(ranks[start], ranks[stop - 1])
            )
            spans = np.column_stack([start, split, split, stop]).reshape(-1, 2)
            parent_mask = np.repeat(shared_mask[is_internal], 2)
        self.mask, self.pattern, self.left_child, self.leaf = map(
            np.concatenate, zip(*levels)
        )

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, leaf) pairs within ``max_distance`` on the leaf's shared bits."""
        count = len(queries)
        stack = [
            (np.arange(count), np.zeros(count, np.int64), np.zeros(count, np.uint8))
        ]
        while stack:
            batch = stack.pop()
            if len(batch[0]) > _VISIT_BATCH_SIZE:
                stack.extend(zip(*(np.array_split(column, 2) for column in batch)))
                continue
            query, node, distance = batch
            differing_bits = (queries[query] ^ self.pattern[node]) & self.mask[node]
            distance = distance + np.bitwise_count(differing_bits)
            in_range = distance <= max_distance
            child = self.left_child[node]
            if len(matches := np.flatnonzero(in_range & (child == 0))):
                yield query[matches], self.leaf[node[matches]]
            if len(to_expand := np.flatnonzero(in_range & (child > 0))):
                children = np.append(child[to_expand], child[to_expand] + 1)
                stack.append(
                    (
                        np.tile(query[to_expand], 2),
                        children,
                        np.tile(distance[to_expand], 2),
                    )
                )


def _get_split_rank(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return ``high`` with all bits cleared below the highest bit that differs from ``low``."""
    suffix_mask = low ^ high
    for shift in GRAY_SHIFTS:
        suffix_mask |= suffix_mask >> shift
    return high & ~(suffix_mask >> 1)
