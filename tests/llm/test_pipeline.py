"""End-to-end pipeline tests on a small corpus. The toxic terms, addresses and benchmark are synthetic."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quotemill.llm.corpus import stage
from quotemill.llm.queries import TOKENIZER_FILE, read_table
from tests.helpers import make_df
from tests.llm.corpora import assert_same_rows, documents, make_random_text

rng = random.Random(6)
QUESTION = make_random_text(rng, 40)
CLEAN_DOCS = [(doc_id, make_random_text(rng, 80)) for doc_id in range(120)] + [
    (None, make_random_text(rng, 3000)),
    (500, None),
]
TOXIC_DOCS = [
    (doc_id, f"{make_random_text(rng, 30)} grubwit {make_random_text(rng, 30)} grubwit")
    for doc_id in range(200, 240)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (300, CLEAN_DOCS[1][1]),
    (301, CLEAN_DOCS[2][1].replace(" ", "\n")),
    (501, ""),
]
CONTAMINATED_DOCS = [
    (400, f"{make_random_text(rng, 50)} {QUESTION} {make_random_text(rng, 50)}")
]
PRIVATE = (600, "Write to jo [at] example [dot] org today")
MASKED = (600, "Write to <EMAIL> today")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCS[:100]] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS[:30]
    ]
    tables = {
        "documents": documents(
            spark,
            [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, PRIVATE],
        ).selectExpr("*", "CAST(length(text) AS long) AS n_chars"),
        "labels": make_df(spark, "doc_id long, toxic int", labels),
        "benchmark": make_df(spark, "item_id long, text string", [(1, QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_cleans_expected_documents_and_preserves_schema(spark, corpus_dir):
    docs_df = input_df = read_table(spark, corpus_dir, "documents")
    remaining_by_stage = [
        DUPLICATE_DOCS + CONTAMINATED_DOCS + [PRIVATE],
        CONTAMINATED_DOCS + [PRIVATE],
        [PRIVATE],
        [MASKED],
    ]
    for (_, step), remaining_docs in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs_df = stage(step(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(docs_df.select("doc_id", "text"), CLEAN_DOCS + remaining_docs)
    assert docs_df.filter("n_chars != length(text)").isEmpty()


def test_run_outputs_token_ids_of_retained_documents(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    token_ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, corpus_dir).orderBy("piece").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4")
        )
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 0]
        for doc_id, text in [*CLEAN_DOCS, MASKED]
    }


@pytest.mark.parametrize("step", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, corpus_dir, step):
    assert step(
        spark, read_table(spark, corpus_dir, "documents").limit(0), corpus_dir
    ).isEmpty()
