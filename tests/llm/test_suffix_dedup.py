from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm.passages import ShardingConfig
from quotemill.llm.scratch import ScratchSpace
from quotemill.llm.suffix_dedup import remove_seen_strings
from tests.llm.corpora import assert_same_rows, documents, make_edge_case_corpus


def expected_rows(rows, width):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[offset : offset + width], doc_id)
    for doc_id, data in encoded:
        removed_mask = np.zeros(len(data), int)
        for offset in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + width]] < doc_id
            ):
                removed_mask[offset : offset + width] = 1
        kept_bytes = np.frombuffer(data, np.uint8)[removed_mask == 0].tobytes()
        yield doc_id, len(data), removed_mask.sum(), (
            np.diff(removed_mask, prepend=0) == 1
        ).sum(), kept_bytes


@pytest.mark.parametrize(
    ("width", "layout"),
    [
        (50, ShardingConfig()),
        (50, ShardingConfig(4000, 20_000, common=3, hot=8)),
        (13, ShardingConfig(common=20)),
        (50, ShardingConfig(max_tasks=2)),
    ],
    ids=["usual", "hot anchors", "short strings", "several shards in a task"],
)
def test_deduplication_matches_brute_force(spark, tmp_path, width, layout):
    rows = make_edge_case_corpus()
    disk_scratch = ScratchSpace(str(tmp_path), resident_bytes=4096, page=2048)
    result = remove_seen_strings(documents(spark, rows), width, layout, disk_scratch)
    actual_df = result.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans"), "kept_bytes"
    )
    assert_same_rows(actual_df, expected_rows(rows, width))


def test_keeps_first_occurrence_and_matches_do_not_span_documents(spark):
    rows = [(1, "abcdé"), (2, "fgh"), (3, "défg"), (4, "-abcdè-"), (5, "xyzw xyzw")]
    result = remove_seen_strings(documents(spark, rows, partitions=1), min_bytes=4)
    expected = [*rows[:3], (4, "-�-"), rows[4]]
    assert_same_rows(result.select("doc_id", "kept_text"), expected)


def test_unmounted_scratch_folder_falls_back_to_in_memory_sort(spark):
    assert ScratchSpace.at("file:/shared/my%20job").folder == "/shared/my job"
    unmounted_scratch = replace(
        ScratchSpace.at("hdfs://cluster/shared"), resident_bytes=0
    )
    assert unmounted_scratch.folder is None
    docs = documents(spark, [(1, "abcde"), (2, "-abcd-")])
    result = remove_seen_strings(docs, min_bytes=4, scratch=unmounted_scratch)
    assert_same_rows(result.select("doc_id", "kept_text"), [(1, "abcde"), (2, "--")])


def test_empty_input_returns_no_rows(spark):
    assert remove_seen_strings(documents(spark, [])).isEmpty()
