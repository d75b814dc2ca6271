"""Compare report queries on the sample tables with brute-force reference implementations."""

import os
import zlib
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quotemill.llm import queries
from quotemill.llm.pii import PII_TYPES
from tests.llm import (
    test_pii,
    test_recompression,
    test_simhash,
    test_suffix_dedup,
    test_warc,
)
from tests.llm.corpora import assert_same_rows
from tests.llm.test_decontamination import normalize_text
from tests.llm.test_packing import count_valid_sequences


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet").select(columns)
    return list(zip(*arrow_table.to_pydict().values()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_table_rows(sample_dir, "documents", "doc_id", "text")


def checksum(content: bytes) -> str:
    return sha256(content).hexdigest()


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir, texts
):
    items = [
        normalize_text(item)
        for (item,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    contaminated_ids = [
        (doc_id,)
        for doc_id, text in texts
        if any(map(normalize_text(text).count, items))
    ]
    flags_df = queries.benchmark_contamination(spark, sample_dir)
    assert contaminated_ids and flags_df.count() == len(texts)
    assert_same_rows(flags_df.filter("contaminated").select("doc_id"), contaminated_ids)


def test_simhash_groups(spark, sample_dir, texts):
    fingerprints = {doc_id: test_simhash.simhash(text) for doc_id, text in texts}
    components = test_simhash.find_connected_components(
        fingerprints.values(),
        test_simhash.find_near_duplicate_pairs([*fingerprints.values()], 2),
    )
    min_id_by_component = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{fp % 2**64:016x}", min_id_by_component[components[fp]])
        for doc_id, fp in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_seen_string_removal(spark, sample_dir, texts):
    rows = test_suffix_dedup.expected_rows(texts, 50)
    expected = [(*counts, checksum(kept_bytes)) for *counts, kept_bytes in rows]
    assert_same_rows(queries.seen_string_removal(spark, sample_dir), expected)


def test_repeated_window_removal(spark, sample_dir, texts):
    rows = test_recompression.expected_rows(texts, 35)
    expected = [(*counts, checksum(kept_text.encode())) for *counts, kept_text in rows]
    assert_same_rows(queries.repeated_window_removal(spark, sample_dir), expected)


def test_packing_is_within_one_percent_of_lower_bound(spark, sample_dir, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    expected = []
    encodings = Tokenizer.from_file(path).encode_batch([text for _, text in texts])
    for (doc_id, _), encoding in zip(texts, encodings):
        token_ids = np.array([*encoding.ids, 0], "<u4")
        for chunk_index, chunk in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (doc_id, chunk_index, 2048 * chunk_index, len(chunk), zlib.crc32(chunk))
            )
    packed_df = queries.packed_sequences(spark, sample_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    min_sequences = ceil(sum(length for *_, length, _ in expected) / 2048)
    assert count_valid_sequences(packed_df, 2048) <= 1.01 * min_sequences


def test_archive_revisits(spark, sample_dir):
    records = test_warc.expected_records(
        read_table_rows(sample_dir, "pages", "page_id", "url", "html"), 0
    )
    assert_same_rows(
        queries.archive_revisits(spark, sample_dir), [row[:-1] for row in records]
    )


def test_personal_data_spans(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts:
        spans = test_pii.find_basic_pii_spans(text)
        counts = (sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES)
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        expected.append((doc_id, *counts, checksum(serialized_spans.encode())))
    assert_same_rows(
        queries.personal_data_spans(spark, sample_dir).drop("spans"), expected
    )
