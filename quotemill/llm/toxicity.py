"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

This is the logistic regression variant of NBSVM (Wang and Manning, "Baselines and Bigrams", 2012).
Each feature is an n-gram's count in the text, capped at three, times its log-count ratio between
toxic and clean texts. Counts in long texts are normalized per 10,000 characters; otherwise spurious
matches would accumulate until every long document was classified as toxic. The text is the only
model input.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import lengths_to_segment_ids, runs, valid_window_mask
from quotemill.llm.corpus import document_id, document_text, stage, repartition_if_small
from quotemill.llm.logistic import fit_logistic
from quotemill.llm.texts import FoldedTexts, fold_texts, slice_batches, iter_text_slices
from quotemill.runtime import staging_scope

THRESHOLD = 0.7

_HASH_BITS = 22
# Counts are aggregated in shards of 2 ** _SHARD_BITS hash buckets each.
_SHARD_BITS = 14
# 2 ** 32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_NGRAM_COUNT = 3
_LONG_TEXT_THRESHOLD = 10_000
# Scales the naive Bayes score to the magnitude of individual features, which speeds up convergence.
_NB_SCORE_SCALE = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    ``max_examples`` caps the number of labelled ids, which are sampled by hash and broadcast to
    avoid shuffling the corpus. Feature selection keeps up to ``max_features`` n-grams, ranked by
    G statistic. Each needs a G statistic of at least ``min_evidence`` and an absolute log ratio of
    at least ``min_ratio``. ``smoothing`` is a pseudo-count per n-gram, split by the class prior,
    which shrinks the log ratios of rare n-grams. ``penalty`` is the L2 regularization strength,
    relative to the summed loss.
    """

    ngram_lengths: tuple[int, ...] = (4, 5, 6, 7, 8)
    max_examples: int = 200_000
    max_features: int = 50_000
    min_evidence: float = 11.0
    min_ratio: float = 0.5
    smoothing: float = 50.0
    penalty: float = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes and their weights, premultiplied by their log-count ratios."""

    ngram_lengths: tuple[int, ...]
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.Array:
        feature_index = _build_feature_index(self.features)
        margins = np.full(len(texts), self.intercept)
        for rows in iter_text_slices(texts):
            row_idx, col_idx, counts = _count_ngrams(
                fold_texts(texts[rows]), self.ngram_lengths, feature_index
            )
            margins[rows] += np.bincount(
                row_idx, counts * self.weights[col_idx], rows.stop - rows.start
            )
        return pa.array(0.5 + 0.5 * np.tanh(margins / 2))


@staging_scope()
def train_model(
    docs: DataFrame, labels: DataFrame, how: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``docs`` joined by ``doc_id`` to ``labels``, whose ``toxic`` column is 0 or 1.

    Labels with a null in either column are ignored. Duplicate texts count once, as toxic if any of
    their labels is toxic. With fewer than two classes or no informative n-grams, the model predicts
    the smoothed fraction of toxic examples for every text.
    """
    examples_df = stage(_sample_training_examples(docs, labels, how.max_examples))
    num_examples, num_toxic = examples_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    features, ratios = _compute_log_count_ratios(
        examples_df, num_toxic, num_examples - num_toxic, how
    )
    if not len(features):
        prior_log_odds = log((num_toxic + 1) / (num_examples - num_toxic + 1))
        return ToxicityModel(how.ngram_lengths, features, ratios, prior_log_odds)

    vectors_df = stage(
        _build_feature_vectors(examples_df, features, ratios, how.ngram_lengths)
    )
    *ngram_weights, nb_weight, intercept = fit_logistic(
        vectors_df, len(features) + 1, how.penalty
    )
    weights = (ngram_weights + nb_weight * _NB_SCORE_SCALE) * ratios
    return ToxicityModel(how.ngram_lengths, features, weights, intercept)


def toxicity(model: ToxicityModel) -> Column:
    """Return the probability that ``text`` is toxic. Null or empty texts use only the intercept."""
    return F.arrow_udf(model.score, "double")(document_text())


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id`` and toxicity ``score`` of every row."""
    texts_df = repartition_if_small(docs.select(document_id(), "text"))
    return texts_df.select("doc_id", toxicity(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.filter(toxicity(model) < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled ids and return each distinct ``text`` with its ``label``."""
    texts_df = docs.select(document_id(), document_text())
    valid_labels_df = labels.select(
        document_id(), (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sample_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    labelled_df = texts_df.join(F.broadcast(sample_df), "doc_id")
    return labelled_df.groupBy("text").agg(F.max("toxic").cast("int").alias("label"))


def _compute_log_count_ratios(
    examples_df: DataFrame, num_toxic: int, num_clean: int, how: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected features and their smoothed toxic-to-clean log-count ratios."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2 << _HASH_BITS, np.int32)
        for batch in slice_batches(batches):
            row_idx, feature_ids, _ = _count_ngrams(
                fold_texts(batch["text"]), how.ngram_lengths
            )
            np.add.at(
                doc_freqs,
                2 * feature_ids + batch["label"].to_numpy()[row_idx],
                np.int32(1),
            )
        cells = np.flatnonzero(doc_freqs).astype(np.int32)
        shard_ids = cells >> (_SHARD_BITS + 1)
        offsets = np.append(runs(shard_ids)[0], len(cells))
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (cells, doc_freqs[cells])
        )
        yield pa.record_batch(
            [shard_ids[offsets[:-1]], *list_arrays], ["shard", "cells", "counts"]
        )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_start = key[0].as_py() << _SHARD_BITS
        doc_freqs = np.zeros(2 << _SHARD_BITS, np.int64)
        for batch in batches:
            cells, counts = (
                batch[name].flatten().to_numpy() for name in ("cells", "counts")
            )
            np.add.at(doc_freqs, cells - 2 * shard_start, counts.astype(np.int64))
        clean_counts = doc_freqs[::2]
        toxic_counts = doc_freqs[1::2]
        nonzero_idx = np.flatnonzero(clean_counts + toxic_counts)
        columns = [
            shard_start + nonzero_idx,
            toxic_counts[nonzero_idx],
            clean_counts[nonzero_idx],
        ]
        yield pa.record_batch(columns, ["feature", "toxic", "clean"])

    partial_df = examples_df.mapInArrow(
        count_partition, "shard int, cells array<int>, counts array<int>"
    )
    counts_df = partial_df.groupBy("shard").applyInArrow(
        merge_counts, "feature long, toxic long, clean long"
    )
    toxic_col = F.col("toxic")
    clean_col = F.col("clean")
    null_log_likelihood = _log_likelihood(F.lit(num_toxic), F.lit(num_clean))
    g_statistic = 2 * (
        _log_likelihood(toxic_col, clean_col)
        + _log_likelihood(num_toxic - toxic_col, num_clean - clean_col)
        - null_log_likelihood
    )
    smoothing_term = how.smoothing / max(num_toxic + num_clean, 1)
    log_ratio = F.log(
        (toxic_col / max(num_toxic, 1) + smoothing_term)
        / (clean_col / max(num_clean, 1) + smoothing_term)
    )
    candidates_df = counts_df.filter(
        (g_statistic >= how.min_evidence) & (F.abs(log_ratio) >= how.min_ratio)
    )
    selected_df = candidates_df.orderBy(g_statistic.desc(), "feature").limit(
        how.max_features
    )
    features, ratios = (
        selected_df.select("feature", log_ratio).toArrow().sort_by("feature").columns
    )
    return features.to_numpy(), ratios.to_numpy()


def _log_likelihood(toxic_count: Column, clean_count: Column) -> Column:
    """Return the log-likelihood of the class counts under their empirical proportions."""
    terms = (
        n * F.log(F.try_divide(n, toxic_count + clean_count))
        for n in (toxic_count, clean_count)
    )
    return sum(F.coalesce(term, F.lit(0.0)) for term in terms)


def _build_feature_vectors(
    examples_df: DataFrame,
    features: np.ndarray,
    ratios: np.ndarray,
    ngram_lengths: tuple[int, ...],
) -> DataFrame:
    """Build sparse vectors of each n-gram's count times its ratio, followed by their scaled sum.

    The sum is the naive Bayes score. Including it makes regularization shrink the weights towards a
    shared value instead of zero, so a rare toxic n-gram has an effect even with few examples.
    """

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_index = _build_feature_index(features)
        for batch in slice_batches(batches):
            row_idx, col_idx, counts = _count_ngrams(
                fold_texts(batch["text"]), ngram_lengths, feature_index
            )
            scaled = counts * ratios[col_idx]
            row_ends = np.searchsorted(row_idx, np.arange(len(batch)), "right")
            offsets = np.append(0, row_ends + np.arange(1, len(batch) + 1))
            indices = np.insert(col_idx, row_ends, len(features)).astype(np.int32)
            values = np.insert(
                scaled,
                row_ends,
                np.bincount(row_idx, scaled, len(batch)) * _NB_SCORE_SCALE,
            )
            yield (
                batch.select(["label", "draw"])
                .append_column("columns", pa.ListArray.from_arrays(offsets, indices))
                .append_column("values", pa.ListArray.from_arrays(offsets, values))
            )

    schema = "label int, draw long, columns array<int>, values array<double>"
    return examples_df.withColumn("draw", F.xxhash64("text")).mapInArrow(
        vectorize, schema
    )


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Build a lookup table from each hash bucket to its index in ``features``, or -1 if absent."""
    feature_index = np.full(1 << _HASH_BITS, -1, np.int32)
    feature_index[features] = np.arange(len(features))
    return feature_index


def _count_ngrams(
    texts: FoldedTexts,
    ngram_lengths: tuple[int, ...],
    feature_index: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, n-gram hashes and capped counts, sorted by row and hash.

    If ``feature_index`` is given, hashes are mapped through it and unselected n-grams are dropped.
    """
    row_idx = lengths_to_segment_ids(np.diff(texts.offsets))
    packed_keys = []
    hashes = texts.symbols * _HASH_MULTIPLIER
    for length in range(1, max(ngram_lengths) + 1):
        if length in ngram_lengths:
            feature_ids = (hashes >> (32 - _HASH_BITS)).view(np.int32)
            if feature_index is not None:
                feature_ids = feature_index.take(feature_ids)
            positions = np.flatnonzero(
                valid_window_mask(texts.offsets, length)[: len(feature_ids)]
                & (feature_ids >= 0)
            )
            packed_keys.append(
                row_idx.take(positions) << _HASH_BITS | feature_ids.take(positions)
            )
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + texts.symbols[length:]
        ) * _HASH_MULTIPLIER
    packed_keys = np.sort(np.concatenate(packed_keys))
    first_idx, last_idx = runs(packed_keys)
    packed_keys = packed_keys.take(first_idx)
    row_idx = packed_keys >> _HASH_BITS
    feature_ids = packed_keys & ((1 << _HASH_BITS) - 1)
    length_norm = np.maximum(np.diff(texts.offsets) / _LONG_TEXT_THRESHOLD, 1)
    return (
        row_idx,
        feature_ids,
        np.minimum((last_idx - first_idx + 1) / length_norm[row_idx], _MAX_NGRAM_COUNT),
    )
