import random
from collections import Counter
from math import log10
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm import interpolation, queries
from quotemill.llm.interpolation import learn_weights, score_documents
from tests.helpers import assert_rows, make_df
from tests.llm.corpora import documents, lower_ascii, make_edge_case_corpus, split_words


def ngrams(text, order):
    tokens = [" start"] * (order - 1) + split_words(lower_ascii(text)) + [" end"]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def expected_scores(rows, is_training_doc, weights):
    order = len(weights)
    train_ngrams = [
        gram
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for gram in ngrams(text, order)
    ]
    ngram_counts = Counter(
        gram[-k:] for gram in train_ngrams for k in range(1, order + 1)
    )
    context_counts = Counter(
        gram[-k:-1] for gram in train_ngrams for k in range(1, order + 1)
    )
    vocab_size = len({gram[-1] for gram in train_ngrams})

    def interpolated_probability(gram):
        p = 1 / (vocab_size + 1)
        for k in range(1, order + 1):
            if context_count := context_counts[gram[-k:-1]]:
                weight = weights[k - 1][context_count.bit_length()]
                p = weight * ngram_counts[gram[-k:]] / context_count + (1 - weight) * p
        return p

    for doc_id, text in rows:
        doc_ngrams = ngrams(text, order)
        unigram_counts = [ngram_counts[gram[-1:]] for gram in doc_ngrams]
        base_score = sum(
            log10((c + 0.1) / (len(train_ngrams) + 0.1 * (vocab_size + 1)))
            for c in unigram_counts
        )
        score = sum(log10(interpolated_probability(gram)) for gram in doc_ngrams)
        num_in_vocab = sum(map(bool, unigram_counts))
        yield doc_id, is_training_doc(doc_id), len(doc_ngrams), num_in_vocab, len(
            train_ngrams
        ), base_score, score


def test_scores_match_reference_implementation(spark):
    rows = make_edge_case_corpus()
    captured_weights = []

    def capture_weights(*args):
        captured_weights.append(learn_weights(*args))
        return captured_weights[0]

    with patch.object(interpolation, "learn_weights", capture_weights):
        scores_df = score_documents(
            documents(spark, rows), F.col("doc_id") % 5 != 0, folds=4, block_bytes=5000
        )
    assert_rows(
        scores_df,
        expected_scores(
            rows,
            lambda doc_id: doc_id is not None and doc_id % 5 != 0,
            captured_weights[0],
        ),
    )


def test_em_recovers_true_interpolation_weights(spark):
    rng, vocab_size, events = random.Random(3), 99, []
    for context_count, weight in ((4, 0.3), (1000, 0.8)):
        # The counts predict a single word; the lower-order model is uniform over 100 words.
        hits = (rng.random() < weight + (1 - weight) / 100 for _ in range(20_000))
        events += [(context_count * hit, context_count) for hit in hits]
    events += [(0, 0)] * 50
    (weights,) = learn_weights(
        make_df(spark, "count_1 long, context_1 long", events), 1, vocab_size
    )
    assert weights[[0, 3, 10, 20]] == pytest.approx([0.0, 0.3, 0.8, 0.5], abs=0.01)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_dir):
    scores_pdf = (
        queries.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    )
    assert np.isfinite(scores_pdf.score).all()
    assert scores_pdf.score.sum() > scores_pdf.base_score.sum()


def test_scores_are_zero_without_training_data(spark):
    scores_df = score_documents(documents(spark, [(1, "a b"), (2, None)]), F.lit(False))
    assert_rows(
        scores_df, [(1, False, 3, 0, 0, 0.0, 0.0), (2, False, 1, 0, 0, 0.0, 0.0)]
    )


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), F.lit(True)).isEmpty()
