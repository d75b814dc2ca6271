"""Document scoring with an n-gram model and deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is defined recursively by order, starting from a uniform distribution::

    p_k = weight * count(k-gram) / count(its context) + (1 - weight) * p_(k-1)

The weight depends on the order and on the context count, bucketed by bit length. To learn the
weights, one fold of the training texts is held out ("deleted") from the counts, and
expectation-maximisation (EM) maximises the likelihood of that fold. Scoring uses the counts from
all folds.

N-grams are identified by 64-bit hashes and are not pruned. Counts stay on the executors.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.errors import ConvergenceError
from quotemill.llm.arrays import mix64, segment_sums
from quotemill.llm.corpus import (
    document_id,
    document_key,
    document_text,
    keeps_only_result,
    stage,
)
from quotemill.llm.tally import (
    BLOCK_BYTES,
    Block,
    BlockTotals,
    count_distinct_keys,
    map_blocks,
    stage_blocks,
    tally,
    compute_tally_shard_count,
    map_blocks_with_totals,
)
from quotemill.llm.texts import hash_strings, split_words

ADDITIVE_SMOOTHING = 0.1

_START, _END = np.uint64(1), np.uint64(2)
_BUCKETS = 64
_CELLS_PER_OCTAVE = 16
_EM_TOLERANCE = 1e-7
_EM_MAX_STEPS = 100_000


class _CorpusSize(NamedTuple):
    texts: int
    tokens: int


@keeps_only_result
def score_documents(
    docs: DataFrame,
    train: Column,
    order: int = 3,
    folds: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the documents where ``train`` is true, then score all documents.

    Tokens are the ASCII-lowercased words plus one end-of-text token; a null or empty text has only
    that token. A null ``train`` is treated as false. Duplicate rows are counted and scored once per
    occurrence. With no training text the vocabulary is just the unknown token, so all scores are 0.

    Returns ``doc_id``; ``trained``; ``n_tokens``; ``n_known``, the number of in-vocabulary tokens;
    ``train_tokens``; ``score``, the text's log10 probability; and ``base_score``, its log10
    probability under a unigram model with additive smoothing.
    """
    is_train = F.coalesce(train, F.lit(False))
    is_held_out = is_train & (F.pmod(F.xxhash64(document_key()), F.lit(folds)) == 0)
    kind = F.when(is_held_out, "deleted").otherwise("retained")
    rows = docs.select(
        document_id(), document_text(), is_train.alias("trained"), kind.alias("kind")
    )

    blocks = stage_blocks(rows, block_bytes, prepare=_tokenize)
    n_shards = compute_tally_shard_count(blocks)
    counts = [
        tally(blocks, partial(_emit_ngram_counts, order=k), n_shards)
        for k in range(1, order + 1)
    ]
    retained_size, total_size = _compute_training_sizes(blocks)
    vocabulary = count_distinct_keys(counts[0])
    weights = learn_weights(
        stage(_get_held_out_counts(blocks, counts, retained_size)), order, vocabulary
    )

    schema = (
        "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    score_fn = partial(
        _score_block, size=total_size, vocabulary=vocabulary, weights=weights
    )
    return map_blocks_with_totals(blocks, counts, score_fn, schema)


def learn_weights(held_out: DataFrame, order: int, vocabulary: int) -> np.ndarray:
    """Fit the interpolation weights, by order and bucket, that maximise held-out likelihood.

    ``held_out`` has one row per token with ``count_k`` and ``context_k`` for each order. An order's
    weight depends only on the ratio of its estimate to the lower-order mixture, so Spark aggregates
    the rows into a fine, bounded-size histogram of that ratio and EM needs no further data passes.
    """
    weights = np.zeros((order, _BUCKETS))
    held_out = held_out.withColumn("lower", F.lit(1 / (vocabulary + 1)))
    for k in range(1, order + 1):
        context_count = F.col(f"context_{k}")
        bucket = F.when(context_count > 0, F.length(F.bin(context_count))).otherwise(0)
        estimate = F.col(f"count_{k}") / F.greatest(context_count, F.lit(1))
        ratio = estimate / F.col("lower")
        grouped = held_out.groupBy(
            bucket.alias("bucket"), F.floor(F.log2(ratio) * _CELLS_PER_OCTAVE)
        )
        histogram = grouped.agg(
            F.avg(ratio).alias("ratio"), F.count("*").alias("n")
        ).toArrow()
        weights[k - 1] = _fit_em_weights(
            *(histogram[c].to_numpy() for c in ("bucket", "ratio", "n"))
        )
        weight = F.lit(weights[k - 1].tolist())[bucket]
        held_out = held_out.withColumn(
            "lower", weight * estimate + (1 - weight) * F.col("lower")
        )
    return weights


def _fit_em_weights(bucket: np.ndarray, ratio: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Fit the weights of all buckets with EM. An unseen context gets weight 0.

    Each mixture component gets a pseudocount of one, so that no text has zero probability.
    """
    n = np.where(bucket > 0, n, 0)
    weights = np.full(_BUCKETS, 0.5)
    token_counts = np.bincount(bucket, n, _BUCKETS)
    for _ in range(_EM_MAX_STEPS):
        weighted = weights[bucket] * ratio
        expected_counts = np.bincount(
            bucket, n * weighted / (weighted + 1 - weights[bucket]), _BUCKETS
        )
        prev_weights = weights
        weights = (expected_counts + 1) / (token_counts + 2)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            return np.append(0.0, weights[1:])
    raise ConvergenceError(
        f"The mixture weights did not settle in {_EM_MAX_STEPS} steps."
    )


def _tokenize(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Replace ``text`` with ``tokens``, a list of token hashes dictionary-encoded per block."""
    words = split_words(pc.ascii_lower(rows["text"]))
    word_ids, vocab = words.numbered()
    tokens = pa.DictionaryArray.from_arrays(
        np.insert(word_ids, words.offsets[1:], len(vocab)),
        np.append(hash_strings(vocab), _END),
    )
    token_lists = pa.ListArray.from_arrays(
        words.offsets + np.arange(len(rows) + 1), tokens
    )
    return rows.select(["doc_id", "trained"]).append_column("tokens", token_lists)


def _ngram_keys(tokens: pa.ListArray, order: int) -> Iterator[np.ndarray]:
    """Yield the hash of the n-gram ending at each token, for each order from 1 to ``order``."""
    token_hashes = tokens.values.dictionary_decode().to_numpy()
    context_hashes = np.full(len(token_hashes), _START)
    for _ in range(order):
        keys = mix64(mix64(context_hashes) + token_hashes)
        yield keys
        context_hashes = np.roll(keys, 1)
        context_hashes[tokens.offsets.to_numpy()[:-1]] = _START


def _emit_ngram_counts(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's key and its increments to the retained and held-out counts."""
    tokens = block.rows["tokens"]
    *_, keys = _ngram_keys(tokens, order)
    is_train = block.rows["trained"].to_numpy(zero_copy_only=False)
    increments = np.zeros((len(keys), 2), np.uint8)
    increments[:, int(block.kind == "deleted")] = np.repeat(
        is_train, tokens.value_lengths()
    )
    return keys, increments


def _compute_training_sizes(blocks: DataFrame) -> tuple[_CorpusSize, _CorpusSize]:
    """Return the sizes of the retained training set and the full training set."""

    def compute_block_size(block: Block) -> pa.RecordBatch:
        lengths = (
            block.rows["tokens"]
            .value_lengths()
            .filter(block.rows["trained"])
            .to_numpy()
        )
        return pa.record_batch(
            {
                "kind": [block.kind],
                "texts": [len(lengths)],
                "tokens": [int(lengths.sum())],
            }
        )

    sizes = map_blocks(
        blocks, compute_block_size, "kind string, texts long, tokens long"
    )
    by_kind = {
        kind: _CorpusSize(*size) for kind, *size in sizes.rollup("kind").sum().collect()
    }
    return by_kind.get("retained", _CorpusSize(0, 0)), by_kind.get(
        None, _CorpusSize(0, 0)
    )


def _lookup_ngram_counts(
    tokens: pa.ListArray,
    totals: list[BlockTotals],
    size: _CorpusSize,
    with_deleted: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every token's n-gram count and context count, for each order.

    The context is the (n-1)-gram ending at the previous token, so it needs no separate lookup.
    """
    context_count = np.full(len(tokens.values), size.tokens)
    for keys, order_totals in zip(_ngram_keys(tokens, len(totals)), totals):
        retained, held_out = order_totals.of(keys, columns=2).T
        count = retained + held_out if with_deleted else retained
        yield count, context_count
        context_count = np.roll(count, 1)
        context_count[tokens.offsets.to_numpy()[:-1]] = size.texts


def _get_held_out_counts(
    blocks: DataFrame, counts: list[DataFrame], retained_size: _CorpusSize
) -> DataFrame:
    """Return each held-out token's n-gram and context counts in the retained texts."""
    column_names = [
        f"{name}_{k}"
        for k in range(1, len(counts) + 1)
        for name in ("count", "context")
    ]

    def lookup_counts(block: Block, totals: list[BlockTotals]) -> pa.Table:
        by_order = _lookup_ngram_counts(
            block.rows["tokens"], totals, retained_size, with_deleted=False
        )
        return pa.table([column for pair in by_order for column in pair], column_names)

    is_held_out = F.col("kind") == "deleted"
    schema = ", ".join(f"{name} long" for name in column_names)
    return map_blocks_with_totals(
        blocks.filter(is_held_out),
        [c.filter(is_held_out) for c in counts],
        lookup_counts,
        schema,
    )


def _score_block(
    block: Block,
    totals: list[BlockTotals],
    size: _CorpusSize,
    vocabulary: int,
    weights: np.ndarray,
) -> pa.Table:
    tokens = block.rows["tokens"]
    counts_by_order = list(
        _lookup_ngram_counts(tokens, totals, size, with_deleted=True)
    )
    probability = 1 / (vocabulary + 1)
    for bucket_weights, (count, context_count) in zip(weights, counts_by_order):
        weight = bucket_weights[np.frexp(context_count)[1]]
        probability = (
            weight * count / np.maximum(context_count, 1) + (1 - weight) * probability
        )

    unigram_counts = counts_by_order[0][0]
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    baseline = (unigram_counts + ADDITIVE_SMOOTHING) / (
        size.tokens + ADDITIVE_SMOOTHING * (vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "trained": block.rows["trained"],
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(unigram_counts > 0, offsets),
            "train_tokens": np.full(len(tokens), size.tokens),
            "base_score": np.add.reduceat(np.log10(baseline), offsets[:-1]),
            "score": np.add.reduceat(np.log10(probability), offsets[:-1]),
        }
    )
