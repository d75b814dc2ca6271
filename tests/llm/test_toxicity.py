import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.logistic import fit_logistic
from quotemill.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_documents,
    train_model,
)
from tests.helpers import assert_rows, make_df
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    make_edge_case_corpus,
    make_random_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used only for testing.
INSULTS = ["grubwit", "snorkface", "dullbrick"]


def make_toxic_text(rng, n_words):
    return " ".join(
        f"{make_random_text(rng, n_words // 2)} {insult}"
        for insult in rng.sample(INSULTS, 2)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [
        (n, make_toxic_text(rng, 60) if n % 5 == 0 else make_random_text(rng, 60))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(402)] + [
        (0, 0),
        (0, 1),
        (None, 1),
        (1, None),
    ]
    # Document 400 is intentionally mislabelled.
    edge_case_rows = [
        (400, None),
        (400, make_random_text(rng, 60)),
        (None, "no id"),
        rows[0],
        rows[1],
    ]
    return train_model(
        documents(spark, rows + edge_case_rows), make_df(spark, LABEL_SCHEMA, labels)
    )


def test_drops_toxic_texts_of_any_length_and_keeps_edge_case_rows(spark, model):
    rng = random.Random(3)
    clean_rows = make_edge_case_corpus()
    clean_rows.append((3, make_toxic_text(rng, 50_000)))
    long_toxic_text = " ".join(make_toxic_text(rng, 200) for _ in range(250))
    toxic_rows = [
        (1, "GRUBWIT! Snorkface!"),
        (2, make_toxic_text(rng, 40)),
        (None, long_toxic_text),
    ]
    docs = documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)
    assert (
        score_documents(docs, model).filter("score BETWEEN 0 AND 1").count()
        == docs.count()
    )


def test_empty_input_returns_no_scores(spark, model):
    assert score_documents(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "limit", "share"),
    [([], 9, 1 / 2), ([(1, 0), (2, 0)], 9, 1 / 4), ([(1, 1), (2, 1)], 1, 2 / 3)],
    ids=["no labels", "one class", "bounded sample"],
)
def test_scores_fall_back_to_class_prior_without_both_classes(
    spark, labels, limit, share
):
    docs = documents(spark, [(1, "one text"), (2, "another"), (3, None)])
    model = train_model(
        docs, make_df(spark, LABEL_SCHEMA, labels), TrainingConfig(max_examples=limit)
    )
    assert_rows(score_documents(docs, model), [(1, share), (2, share), (3, share)])


@pytest.mark.parametrize("entries_per_part", [15_000, 100_000])
def test_logistic_regression_recovers_weights_with_one_or_many_partitions(
    spark, entries_per_part
):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.logistic(size=len(features)) < features @ [2.0, -1.0] + 0.5
    rows = [
        (int(labels[n]), n, [0, 2], vector)
        for n, vector in enumerate(features.tolist())
    ]
    examples = make_df(
        spark, "label int, draw long, columns array<int>, values array<double>", rows
    )
    weights = fit_logistic(examples, 3, 0.1, entries_per_part)
    assert weights == pytest.approx([2.0, 0.0, -1.0, 0.5], abs=0.08)


def test_predicts_held_out_labels(spark, large_sample_dir):
    labels = queries.read_table(spark, large_sample_dir, "labels")
    scores = queries.toxicity_scores(spark, large_sample_dir)
    held_out_df = scores.filter("held_out").join(labels, "doc_id")
    accuracy_expr = F.avg((F.col("predicted") == F.col("toxic")).cast("int"))
    accuracy = dict(held_out_df.groupBy("toxic").agg(accuracy_expr).collect())
    # Label noise: about 4% of the sample texts labelled toxic contain no insult.
    assert accuracy[1] > 0.9 and accuracy[0] > 0.995
