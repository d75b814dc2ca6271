"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quotemill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from quotemill.llm.corpus import document_id, document_text
from quotemill.llm.texts import binary_array, slice_batches, split_words, substrings

# Tokenizers with this config lowercase, drop whitespace and split letters from punctuation.
# No step crosses those boundaries, so each distinct word only needs to be encoded once.
_WORDWISE_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))

# Words are deduplicated across this many bytes of text, then encoded in fixed-size batches.
_BYTES_PER_VOCABULARY = 48 << 20
_WORD_BATCH_SIZE = 1 << 13
_ID_LIST_TYPE = pa.list_(pa.uint32())


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into chunks of at most ``max_tokens``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file, which is read on the driver.
    A null or empty text produces one chunk containing only ``eos_id``.

    Returns ``doc_id``; ``piece``, the zero-based chunk index; ``start``, the chunk's token offset
    in the document; ``length``; and ``ids`` as little-endian unsigned 32-bit integers.
    """
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    encode = (
        _encode_by_word if _supports_wordwise_encoding(config) else _encode_full_texts
    )
    tokenizer_json = json.dumps(config | {"truncation": None, "padding": None})
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(broadcast_json.value)
        for batch in slice_batches(batches, _BYTES_PER_VOCABULARY):
            parts = list(slice_batches([batch]))
            for part, token_ids in zip(
                parts, encode(tokenizer, [part["text"] for part in parts])
            ):
                yield _chunk_token_ids(part["doc_id"], token_ids, max_tokens, eos_id)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(document_id(), document_text()).mapInArrow(tokenize, schema)


def _supports_wordwise_encoding(config: dict) -> bool:
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    return (
        all(config[name] == value for name, value in _WORDWISE_TOKENIZER_CONFIG.items())
        and all(token["content"].startswith("<") for token in config["added_tokens"])
        and not any(c.isspace() or c in _PUNCTUATION for c in added_token_chars)
    )


def _encode_full_texts(
    tokenizer: Tokenizer, parts: list[pa.Array]
) -> Iterator[pa.ListArray]:
    for texts in parts:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        yield pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)


def _encode_by_word(
    tokenizer: Tokenizer, parts: list[pa.Array]
) -> Iterator[pa.ListArray]:
    indices, dictionary, part_offsets = _dictionary_encode_pretokens(parts)
    ids_by_pretoken = _encode_pretokens(tokenizer, dictionary)
    for start, offsets in zip(
        lengths_to_offsets([offsets[-1] for offsets in part_offsets]), part_offsets
    ):
        token_ids = ids_by_pretoken.take(
            indices[start : start + offsets[-1]].combine_chunks()
        )
        yield pa.ListArray.from_arrays(
            token_ids.offsets.take(offsets), token_ids.values
        )


def _dictionary_encode_pretokens(
    parts: list[pa.Array],
) -> tuple[pa.ChunkedArray, pa.Array, list[np.ndarray]]:
    """Return the pre-tokens' dictionary indices, the dictionary, and each part's text offsets."""
    pretokens, offsets = zip(*map(_pretokenize, parts))
    encoded = pa.chunked_array(pretokens).dictionary_encode().chunks
    dictionary = encoded[0].dictionary if encoded else pa.array([])
    indices = pa.chunked_array([chunk.indices for chunk in encoded], pa.int32())
    return indices, dictionary.cast(pa.string()), list(offsets)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, separating a trailing punctuation mark from a lowercase letter.

    Returns the pre-tokens and the offsets between texts.
    """
    data, starts, ends, _, text_starts = split_words(texts)
    split_idx = np.flatnonzero(_IS_PUNCTUATION[data[ends - 1]] & (ends - starts > 1))
    prev_bytes = data[ends[split_idx] - 2]
    split_idx = split_idx[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
    split_points = ends[split_idx] - 1
    starts = np.insert(starts, split_idx + 1, split_points)
    ends = np.insert(ends, split_idx, split_points)
    return substrings(data, starts, ends), np.searchsorted(starts, text_starts)


def _encode_pretokens(tokenizer: Tokenizer, pretokens: pa.Array) -> pa.ListArray:
    """Return the token ids of each pre-token.

    Pre-tokens made of ASCII letters only need lowercasing, so they go directly to the model.
    """
    is_alpha = pc.ascii_is_alpha(pretokens).to_numpy(zero_copy_only=False)
    alpha_words = pc.ascii_lower(pretokens.filter(is_alpha)).dictionary_encode()
    tokenize_word = tokenizer.model.tokenize
    id_lists = [
        pa.array(
            [[token.id for token in tokenize_word(word)] for word in batch.to_pylist()],
            _ID_LIST_TYPE,
        )
        for batch in _batch_words(alpha_words.dictionary)
    ]
    id_lists.extend(
        _encode_full_texts(tokenizer, _batch_words(pretokens.filter(~is_alpha)))
    )
    indices = len(alpha_words.dictionary) + np.cumsum(~is_alpha) - 1
    indices[is_alpha] = alpha_words.indices
    return pa.chunked_array(id_lists, _ID_LIST_TYPE).combine_chunks().take(indices)


def _batch_words(words: pa.Array) -> list[pa.Array]:
    return [
        words[i : i + _WORD_BATCH_SIZE] for i in range(0, len(words), _WORD_BATCH_SIZE)
    ]


def _chunk_token_ids(
    doc_ids: pa.Array, token_ids: pa.ListArray, max_tokens: int, eos_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    ids_with_eos = np.insert(token_ids.values.to_numpy(), offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    token_counts = np.diff(offsets) + 1
    chunk_counts = -(-token_counts // max_tokens)
    row_idx = lengths_to_segment_ids(chunk_counts)
    chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_lengths = np.minimum(
        token_counts[row_idx] - chunk_idx * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * max_tokens,
            "length": chunk_lengths,
            "ids": binary_array(
                ids_with_eos, lengths_to_offsets(chunk_lengths) * ids_with_eos.itemsize
            ),
        }
    )
