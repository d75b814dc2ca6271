import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quotemill.llm.gray_index import GrayIndex, gray_rank
from quotemill.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.helpers import (
    NO_AUTOMATIC_BROADCAST,
    make_df,
    collect_sorted_rows,
    session_settings,
)
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    lower_ascii,
    make_edge_case_corpus,
    split_words,
)


def signed(value):
    return value - (value >> 63 << 64)


def simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = (2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64))
    return signed(sum(is_set << bit for bit, is_set in enumerate(bits)))


def find_near_duplicate_pairs(fingerprints, max_distance):
    codes = np.array(fingerprints, np.int64).view(np.uint64)
    index_pairs = np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= max_distance)
    return [(fingerprints[a], fingerprints[b]) for a, b in index_pairs]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def make_clustered_fingerprints(seed):
    """Generate chains and dense clusters of fingerprints using random walks that flip 1-3 bits per step."""
    rng = random.Random(seed)
    fingerprints = {0, 2**63, 2**64 - 1}
    for num_steps in [1] * 200 + [6] * 60 + [400]:
        walk = [rng.getrandbits(64)]
        for _ in range(num_steps):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 3))
            )
            walk.append(rng.choice(walk) ^ flip_mask)
        fingerprints.update(walk)
    return list(map(signed, fingerprints))


@pytest.mark.parametrize("limit", [0, 2, 5])
def test_gray_index_has_full_recall_and_no_false_positives(limit):
    codes = np.array(make_clustered_fingerprints(1), np.int64).view(np.uint64)
    codes = codes[np.argsort(gray_rank(codes))]
    fingerprints = codes.view(np.int64).tolist()
    batches = GrayIndex(codes, codes, codes).search(codes, limit)
    actual_pairs = [
        (fingerprints[a], fingerprints[b]) for batch in batches for a, b in zip(*batch)
    ]
    assert sorted(actual_pairs) == sorted(
        find_near_duplicate_pairs(fingerprints, limit)
    )


def test_consecutive_gray_ranks_differ_in_one_bit():
    codes = np.arange(1024, dtype=np.uint64)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


def test_spanning_edges_across_cells_preserve_connected_components(spark):
    fingerprints = make_clustered_fingerprints(2)
    edges_df = find_spanning_edges(
        make_df(spark, "fingerprint long", zip(fingerprints)), 2, cell_size=40
    )
    assert find_connected_components(
        fingerprints, collect_sorted_rows(edges_df)
    ) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )


@pytest.mark.parametrize("settings", [{}, NO_AUTOMATIC_BROADCAST])
def test_grouping_and_deduplication_match_brute_force(spark, settings):
    rows = make_edge_case_corpus()
    fingerprints = [simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    docs_with_ids = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_id_by_component = {
        component: min(
            (doc_id for doc_id, fp in docs_with_ids if fp in component), default=None
        )
        for component in components.values()
    }
    assert max(map(len, min_id_by_component)) > 3

    docs_df = documents(spark, rows)
    with session_settings(spark, settings):
        groups_df = near_duplicate_groups(docs_df, cell_size=16)
        deduplicated_df = drop_near_duplicates(docs_df, groups_df)
        assert_same_rows(
            groups_df.select(
                "key.doc_id", "fingerprint", groups_df["first.doc_id"].alias("first")
            ),
            [
                (doc_id, fp, min_id_by_component[components[fp]])
                for (doc_id, _), fp in zip(rows, fingerprints)
            ],
        )
        assert deduplicated_df.columns == docs_df.columns
        assert_same_rows(
            deduplicated_df.select("doc_id"), zip(min_id_by_component.values())
        )


def test_empty_input_returns_no_groups(spark):
    docs_df = documents(spark, [])
    groups_df = near_duplicate_groups(docs_df)
    assert groups_df.isEmpty() and drop_near_duplicates(docs_df, groups_df).isEmpty()
