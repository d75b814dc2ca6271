"""Aggregate high-cardinality keys, such as n-grams, and join the totals back to their texts.

A plain aggregate and join would shuffle one row per word three times and suffer from skew on
frequent keys. Instead, texts are staged in blocks. Each block pre-aggregates its keys and sends
each one once to the shard that owns it. The shard returns totals in request order, so neither keys
nor positions are shuffled back. Each block-shard pair exchanges a single row, and even the hottest
key contributes only one entry per block.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import factorize_hashes, lengths_to_offsets, runs
from quotemill.llm.corpus import compute_shard_count, stage, repartition_if_small
from quotemill.llm.texts import binary_array, slice_batches, utf8_bytes

BLOCK_BYTES = 8 << 20

# Takes each entry's key index and row of values, and returns one row of totals per key index.
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Block(NamedTuple):
    number: int
    kind: str
    rows: pa.RecordBatch


class BlockTotals(NamedTuple):
    """Corpus-wide totals for one block, with one row per distinct key, in key order."""

    values: np.ndarray

    def of(self, keys: np.ndarray, columns: int) -> np.ndarray:
        """Return a row of totals for each of ``keys``, which must match those the block emitted."""
        return self.values.reshape(-1, columns).take(factorize_hashes(keys)[1], axis=0)


def stage_blocks(
    df: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    prepare: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Stage rows in blocks of about ``block_bytes`` of ``text``, applying ``prepare`` to each.

    Rows with different values in the string column ``kind`` go into separate blocks, so both the
    blocks and the output of ``tally`` can be filtered on it.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, block_bytes):
            for kind in batch["kind"].unique():
                rows = batch.filter(pc.equal(batch["kind"], kind))
                content = _serialize(prepare(rows) if prepare else rows)
                yield pa.record_batch(
                    {
                        "kind": [kind.as_py()],
                        "size": [rows["text"].nbytes],
                        "content": [content],
                    }
                )

    blocks_df = repartition_if_small(df).mapInArrow(
        pack_blocks, "kind string, size long, content binary"
    )
    return stage(blocks_df.withColumn("block", F.monotonically_increasing_id()))


def compute_tally_shard_count(blocks_df: DataFrame) -> int:
    """Return a shard count that gives each shard about as many keys as one full block."""
    return compute_shard_count(blocks_df, F.col("size"), BLOCK_BYTES)


def column_sums(numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.bincount(numbers, column) for column in values.T]
    ).astype(np.int64)


def tally(
    blocks_df: DataFrame,
    extract_entries: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    num_shards: int,
    combine: CombineFn = column_sums,
) -> DataFrame:
    """Aggregate the entries of all blocks by key and stage them for ``map_blocks_with_totals``.

    ``extract_entries`` returns a block's keys, which must be uniformly distributed unsigned 64-bit
    hashes, and a row of non-negative integers for each. ``combine`` runs within each block and
    again across blocks.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _deserialize_blocks(batches):
            keys, values = extract_entries(block)
            if len(keys):
                keys, key_idx = factorize_hashes(keys)
                shard_ids = ((keys >> 32) * num_shards >> 32).astype(np.int64)
                shard_starts, _ = runs(shard_ids)
                offsets = np.append(shard_starts, len(keys))
                yield pa.record_batch(
                    {
                        "block": np.full(len(shard_starts), block.number),
                        "kind": pa.repeat(block.kind, len(shard_starts)),
                        "shard": shard_ids[shard_starts],
                        "keys": binary_array(keys, offsets * keys.itemsize),
                        "values": _encode_varint_rows(
                            combine(key_idx, values), offsets
                        ),
                    }
                )

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        key_bytes, offsets = utf8_bytes(requests["keys"].combine_chunks())
        _, key_idx = factorize_hashes(key_bytes.view(np.uint64))
        totals = combine(
            key_idx, _decode_varints(requests["values"]).reshape(len(key_idx), -1)
        )
        encoded_totals = _encode_varint_rows(totals.take(key_idx, axis=0), offsets // 8)
        key_counts = np.zeros(len(requests), np.int64)
        key_counts[0] = np.count_nonzero(totals.any(axis=1))
        responses = requests.drop_columns(["keys", "values"])
        return responses.append_column("values", encoded_totals).append_column(
            "counted", [key_counts]
        )

    routing_schema = "block long, kind string, shard long"
    requests_df = blocks_df.mapInArrow(
        build_requests, f"{routing_schema}, keys binary, values binary"
    )
    schema = f"{routing_schema}, values binary, counted long"
    return stage(requests_df.groupBy("shard").applyInArrow(aggregate_shard, schema))


def count_distinct_keys(totals_df: DataFrame) -> int:
    """Count the distinct keys with a non-zero total in the output of ``tally``."""
    return totals_df.agg(F.sum("counted")).first()[0] or 0


def map_blocks(
    blocks_df: DataFrame, func: Callable[[Block], pa.RecordBatch], schema: str
) -> DataFrame:
    return blocks_df.mapInArrow(
        lambda batches: map(func, _deserialize_blocks(batches)), schema
    )


def map_blocks_with_totals(
    blocks_df: DataFrame,
    tallies: Sequence[DataFrame],
    func: Callable[[Block, list[BlockTotals]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its totals from each of ``tallies``."""
    tally_ids = range(len(tallies))

    def process_block(block_table: pa.Table, totals: pa.Table) -> pa.Table:
        (block,) = _deserialize_blocks(block_table.to_batches())
        totals = totals.sort_by("shard")
        by_tally = (totals.filter(pc.equal(totals["tally"], i)) for i in tally_ids)
        return func(
            block, [BlockTotals(_decode_varints(table["values"])) for table in by_tally]
        )

    tagged_dfs = (df.withColumn("tally", F.lit(i)) for i, df in enumerate(tallies))
    totals_df = reduce(DataFrame.unionByName, tagged_dfs)
    return (
        blocks_df.groupBy("block")
        .cogroup(totals_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _serialize(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for block_id, kind, content in zip(
            batch["block"], batch["kind"], batch["content"]
        ):
            rows = pa.ipc.open_stream(content.as_buffer()).read_next_batch()
            yield Block(block_id.as_py(), kind.as_py(), rows)


def _encode_varint_rows(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the rows between consecutive offsets as LEB128, where most counts take one byte."""
    values = rows.ravel()
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max()).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        pending_idx = np.flatnonzero(values > 0x7F)
        data[positions] = values.astype(np.uint8)
        data[positions[pending_idx]] |= 0x80
        values = values[pending_idx] >> 7
        positions = positions[pending_idx] + 1
    return binary_array(data, byte_offsets[offsets * rows.shape[1]])


def _decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    data, _ = utf8_bytes(encoded.combine_chunks())
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    pending_idx = np.flatnonzero(data[positions - 1] >= 0x80)
    positions = positions[pending_idx] - 1
    while len(pending_idx):
        values[pending_idx] = values[pending_idx] << 7 | data[positions] & 0x7F
        has_more = data[positions - 1] >= 0x80
        pending_idx = pending_idx[has_more]
        positions = positions[has_more] - 1
    return values
