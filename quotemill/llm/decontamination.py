"""Detect exact and approximate matches of benchmark passages in a corpus using q-gram filtering.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a passage of ``n`` characters within ``e`` edits of
some text shares at least ``n + 1 - q * (e + 1)`` of its q-grams with it, and those lie on at most
``e + 1`` adjacent diagonals. Shared q-grams are therefore counted in bands of diagonals that
overlap by ``e`` (Rasmussen, Stoye and Myers, 2006). Only bands that reach the threshold are
verified, using banded alignment. The filter has no false negatives.

The benchmark is indexed and broadcast in batches of bounded size; the corpus is scanned, not
shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    chunks,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    valid_window_mask,
    window_hashes,
)
from quotemill.llm.corpus import (
    KEY_TYPE,
    document_key,
    document_text,
    to_keyed_rows,
    stage,
    repartition_if_small,
)
from quotemill.llm.texts import FoldedTexts, fold_texts, slice_batches

INDEX_CHARS = 1 << 21

_BAND_STEP = 16
_FILTER_BITS = 22
_HITS_AT_ONCE = 1 << 19
_ALIGNMENTS_AT_ONCE = 1 << 12


@dataclass(frozen=True)
class MatchRule:
    """Criteria for a benchmark leak. Matching ignores case, punctuation and extra whitespace.

    Each item is split into passages of ``passage_length`` characters, starting every ``stride``
    characters. A shorter item forms a single passage, and items below ``min_length`` are skipped as
    too generic. A document leaks an item if it contains any of its passages with at most
    ``error_rate`` edits per character.
    """

    passage_length: int = 90
    stride: int = 15
    error_rate: float = 0.1
    min_length: int = 40
    q: int = 8

    def __post_init__(self):
        lengths = np.arange(self.min_length, self.passage_length + 1)
        if not len(lengths) or self.shared_qgrams(lengths).min() < 1:
            raise ValueError(
                "Passages this short need share no q-gram; lower q or error_rate."
            )

    def edit_budget(self, length: np.ndarray) -> np.ndarray:
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    def shared_qgrams(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.edit_budget(length) + 1)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    index_chars: int = INDEX_CHARS,
) -> DataFrame:
    """Return one row per document and leaked benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The result has the document's ``key``;
    ``item_id``; ``edits``, the edit distance of the closest passage; and ``start`` and ``end``, the
    code point offsets enclosing the matches, accurate to within the edit budget.

    Null texts never match. Items with the same ID, including null, count as one item. The corpus is
    scanned once per ``index_chars`` characters of the benchmark.
    """
    texts = repartition_if_small(docs.select(document_key(), document_text()))
    scans = (
        _scan(texts, PassageIndex(batch, rule))
        for batch in _parts(benchmark, index_chars)
    )
    grouped_matches = reduce(DataFrame.unionByName, scans).groupBy("key", "item_id")
    return grouped_matches.agg(
        F.min("edits").alias("edits"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated``, ``n_items`` and closest leak, if any."""
    closest = F.min(F.struct("edits", "item_id", "start", "end")).alias("closest")
    leak_summary = stage(
        leaks.groupBy("key").agg(F.count("*").alias("n_items"), closest)
    )
    return (
        docs.select(document_key())
        .join(leak_summary, "key", "left")
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "closest.*",
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``leaks``."""
    return (
        to_keyed_rows(docs)
        .join(stage(leaks.select("key")), "key", "left_anti")
        .select("row.*")
    )


def _parts(benchmark: DataFrame, index_chars: int) -> Iterator[pa.RecordBatch]:
    """Yield the items in one or more batches. Only single-item batches exceed ``index_chars``."""
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    items, char_count = [], 0
    for item in benchmark.select(
        F.col("item_id").cast("long"), document_text()
    ).toLocalIterator():
        if items and char_count + len(item.text) > index_chars:
            yield pa.RecordBatch.from_pylist(items, schema)
            items, char_count = [], 0
        items.append(item.asDict())
        char_count += len(item.text) + 1
    yield pa.RecordBatch.from_pylist(items, schema)


def _scan(texts: DataFrame, index: "PassageIndex") -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for matches in index.search(fold_texts(batch["text"])):
                yield matches.set_column(0, "key", batch["key"].take(matches["row"]))

    schema = f"key {KEY_TYPE}, item_id long, edits long, start long, end long"
    return stage(texts.mapInArrow(search_partition, schema))


class PassageIndex:
    """Inverted q-gram index of benchmark passages. A ``place`` is an offset into ``symbols``."""

    def __init__(self, items: pa.RecordBatch, rule: MatchRule):
        folded = fold_texts(items["text"])
        lengths = np.diff(folded.offsets) - 2
        eligible = np.flatnonzero(lengths >= rule.min_length)
        lengths = lengths[eligible]

        self.rule = rule
        self.item_ids = items["item_id"].take(eligible)
        self.symbols = folded.symbols[
            concat_ranges(folded.offsets[eligible] + 1, lengths)
        ]
        self.item_offsets = lengths_to_offsets(lengths)
        self.item_at = lengths_to_segment_ids(lengths)
        self.overlap = int(rule.edit_budget(np.int64(rule.passage_length)))
        self.band_width = _BAND_STEP + self.overlap
        self.lead = int(lengths.max(initial=0)) + self.band_width

        passage_lengths = np.minimum(lengths, rule.passage_length)
        passage_counts = -(-(lengths - passage_lengths) // rule.stride) + 1
        item_idx = lengths_to_segment_ids(passage_counts)
        stride_offsets = (
            concat_ranges(np.zeros_like(passage_counts), passage_counts) * rule.stride
        )
        self.passage_starts = self.item_offsets[item_idx] + np.minimum(
            stride_offsets, (lengths - passage_lengths)[item_idx]
        )
        self.passage_ends = self.passage_starts + passage_lengths[item_idx]
        self.needed = rule.shared_qgrams(passage_lengths)

        places = np.flatnonzero(valid_window_mask(self.item_offsets, rule.q))
        gram_hashes = window_hashes(self.symbols, rule.q)[places]
        self.places = places[np.argsort(gram_hashes)]
        self.grams, gram_counts = np.unique(gram_hashes, return_counts=True)
        self.gram_offsets = lengths_to_offsets(gram_counts)
        self.may_occur = np.zeros(1 << _FILTER_BITS, bool)
        self.may_occur[self.grams >> (64 - _FILTER_BITS)] = True

    def search(self, texts: FoldedTexts) -> Iterator[pa.RecordBatch]:
        """Yield verified matches as batches of ``row, item_id, edits, start, end``.

        The same row and item may appear more than once.
        """
        # Number the diagonals of all texts on one axis, padded so that no band spans two texts.
        origins = texts.offsets[:-1] + self.lead * np.arange(1, len(texts.offsets))
        for position, place in self._hits(texts):
            row = np.searchsorted(texts.offsets, position, "right") - 1
            diagonal = (
                origins[row] + position - texts.offsets[row] - self._in_item(place)
            )
            bands, passages = self._dense_bands(diagonal, place)
            for chunk in chunks(np.ones_like(bands), _ALIGNMENTS_AT_ONCE):
                min_diagonal = bands[chunk] * _BAND_STEP
                row = np.searchsorted(origins - self.lead, min_diagonal, "right") - 1
                yield from self._verify(
                    texts, row, min_diagonal - origins[row], passages[chunk]
                )

    def _in_item(self, place: np.ndarray) -> np.ndarray:
        return place - self.item_offsets[self.item_at[place]]

    def _hits(self, texts: FoldedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text positions and benchmark offsets of shared q-grams.

        Consecutive chunks overlap by the maximum match length.
        """
        gram_hashes = window_hashes(texts.symbols, self.rule.q)
        position = np.flatnonzero(
            self.may_occur[(gram_hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        gram_idx = np.searchsorted(self.grams[:-1], gram_hashes[position])
        is_shared = self.grams[gram_idx] == gram_hashes[position]
        position = position[is_shared]
        gram_idx = gram_idx[is_shared]
        posting_starts = self.gram_offsets[gram_idx]
        posting_counts = self.gram_offsets[gram_idx + 1] - posting_starts
        for chunk in chunks(posting_counts, _HITS_AT_ONCE):
            overlap_end = (
                position[chunk.stop - 1] + self.rule.passage_length + self.overlap
            )
            chunk = slice(chunk.start, np.searchsorted(position, overlap_end))
            places = self.places[
                concat_ranges(posting_starts[chunk], posting_counts[chunk])
            ]
            yield np.repeat(position[chunk], posting_counts[chunk]), places

    def _dense_bands(
        self, diagonal: np.ndarray, place: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the (band, passage) pairs with enough hits to satisfy the q-gram lemma."""
        key_stride = len(self.symbols) + self.rule.passage_length
        keys = diagonal // _BAND_STEP * key_stride + place
        keys = np.sort(
            np.append(keys, keys[diagonal % _BAND_STEP < self.overlap] - key_stride)
        )
        band, place = np.divmod(keys, key_stride)

        last_required_hit = np.arange(len(keys)) + self.needed[self.item_at[place]] - 1
        extent = keys.take(last_required_hit, mode="clip") - keys + self.rule.q
        candidates = np.flatnonzero(
            (last_required_hit < len(keys)) & (extent <= self.rule.passage_length)
        )
        first_passage = np.searchsorted(
            self.passage_ends, place[candidates] + extent[candidates]
        )
        passage_counts = np.maximum(
            np.searchsorted(self.passage_starts, place[candidates], "right")
            - first_passage,
            0,
        )
        pair_keys = np.repeat(
            band[candidates], passage_counts
        ) * key_stride + concat_ranges(first_passage, passage_counts)
        return np.divmod(np.unique(pair_keys), key_stride)

    def _verify(
        self,
        texts: FoldedTexts,
        row: np.ndarray,
        min_diagonal: np.ndarray,
        passage: np.ndarray,
    ) -> list[pa.RecordBatch]:
        start = self.passage_starts[passage]
        length = self.passage_ends[passage] - start
        text_length = texts.offsets[row + 1] - texts.offsets[row]
        window_start = min_diagonal + self._in_item(start)

        steps = np.arange(self.rule.passage_length + self.band_width)[:, None]
        in_bounds = (window_start + steps >= 0) & (window_start + steps < text_length)
        text_windows = (
            texts.symbols.take(texts.offsets[row] + window_start + steps, mode="clip")
            * in_bounds
        )
        patterns = self.symbols.take(
            start + steps[: self.rule.passage_length], mode="clip"
        )
        edits, end_diagonal = banded_edit_distance(
            patterns, length, text_windows, self.band_width
        )

        matches = pa.table(
            {
                "row": row,
                "item_id": self.item_ids.take(self.item_at[start]),
                "edits": edits,
                "start": texts.source(
                    row, np.clip(window_start + end_diagonal, 1, text_length - 1)
                ),
                "end": texts.source(
                    row,
                    np.clip(window_start + end_diagonal + length, 1, text_length - 1),
                ),
            }
        ).filter(edits <= self.rule.edit_budget(length))
        merged = matches.group_by(["row", "item_id"], use_threads=False).aggregate(
            [("edits", "min"), ("start", "min"), ("end", "max")]
        )
        return merged.rename_columns(matches.column_names).to_batches()


def banded_edit_distance(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the minimum edit distance from each pattern to a substring of its text.

    Each column holds one (pattern, text) pair, aligned within a band of ``width`` diagonals. Also
    returns the diagonal on which the best alignment ends.
    """
    band_offsets = np.arange(width, dtype=np.int32)[:, None]
    costs = np.zeros((width, len(lengths)), np.int32)
    for i, symbol in enumerate(patterns):
        next_costs = costs + (texts[i : i + width] != symbol)
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
        costs = np.where(i < lengths, next_costs, costs)
    return costs.min(axis=0).astype(np.int64), costs.argmin(axis=0)
