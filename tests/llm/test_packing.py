import os
import random
from itertools import accumulate, groupby
from math import ceil

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from quotemill.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from quotemill.llm.tokens import tokenize_and_chunk
from tests.helpers import make_df
from tests.llm.corpora import assert_same_rows, documents, make_edge_case_corpus

EDGE_CASE_TEXTS = [
    "It's THE end.'s <|endoftext|> <|ENDOFTEXT|>a<|startoftext|>b, don't... x.y, 12,5",
    "J̌ e ́é, ΟΔΟΣ. İstanbul a\u0085b\x1cc​d a!̸ ﬁn;",
]


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_valid_sequences(packed_df, capacity):
    rows = sorted(packed_df.select("sequence_id", "offset", "length").collect())
    sequences = [
        list(chunks) for _, chunks in groupby(rows, key=lambda row: row.sequence_id)
    ]
    for chunks in sequences:
        *offsets, total_length = accumulate(
            (chunk.length for chunk in chunks), initial=0
        )
        assert [
            chunk.offset for chunk in chunks
        ] == offsets and total_length <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    rows = [*make_edge_case_corpus(), *enumerate(EDGE_CASE_TEXTS)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 301)):
            chunk = token_ids[start : start + 301]
            expected.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    assert_same_rows(
        tokenize_and_chunk(documents(spark, rows), get_tokenizer_path(name), 301, 7),
        expected,
    )


def test_sequences_contain_each_chunk_at_its_assigned_offset(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, make_edge_case_corpus()), get_tokenizer_path(), 2048, 0
    )
    packed_df = pack_pieces(chunks_df)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), chunks_df.collect())
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert len(sequences) == count_valid_sequences(packed_df, 2048)
    for chunk in packed_df.collect():
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)


def test_best_fit_selects_fullest_bin_with_capacity():
    bins, offsets = best_fit_decreasing(np.array([1, 4, 7, 5]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 0, 1], [9, 5, 0, 0])


def test_underfilled_bins_merge_over_multiple_rounds(spark):
    rng = random.Random(4)
    lengths = [rng.randint(1, 12) for _ in range(900)]
    rows = [(length, "extra", "replaced") for length in lengths]
    chunks_df = make_df(spark, "length long, bin string, offset string", rows)
    packed_df = pack_pieces(chunks_df.repartition(6), capacity=1000, group_items=8)
    assert packed_df.columns == ["length", "bin", "sequence_id", "offset"]
    assert_same_rows(packed_df.select("length"), zip(lengths))
    assert count_valid_sequences(packed_df, 1000) <= ceil(sum(lengths) / 1000) + 2


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(PySparkException, match="from 1 to 10"):
        pack_pieces(make_df(spark, "length long", [(length,)]), capacity=10)


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(
        tokenize_and_chunk(documents(spark, []), get_tokenizer_path(), 2048, 0)
    ).isEmpty()
