"""Split CSV files of any size into parts that tasks can decode independently.

Spark's text reader splits a file on line boundaries and preserves the raw bytes. However, a line
may fall inside a quoted cell, which can only be determined from the preceding lines. A first pass
therefore computes each range's first record offset and final quote state for both possible starting
states: inside and outside quotes. Folding these results in file order resolves the actual state.
Line feeds, commas and quotes are the same single bytes in all supported encodings, and are never
part of a multibyte character.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.runtime import register_pickle_by_value, materialize

register_pickle_by_value(__name__)

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_COMPLETE_CELL_PATTERN = rb'(?:"(?:[^"]|"")*+"[^,]*+|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = re.compile(
    rb"%s(?:,%s)*+" % (_COMPLETE_CELL_PATTERN, _COMPLETE_CELL_PATTERN)
)
_RANGE_METADATA_SCHEMA = "struct<begins: long, open_end: boolean>"


def split_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    encodings: Sequence[str],
    range_bytes: int,
) -> DataFrame:
    """Split files on record boundaries into rows of ``file, part, encoding, content``.

    Every part starts with a copy of the header. ``encoding`` is the first of ``encodings`` that
    can decode the entire file.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        for (file, block_start), lines in groupby(rows, key=lambda row: row[:2]):
            for index, range_lines in enumerate(
                _iter_line_ranges((row[2] for row in lines), range_bytes)
            ):
                scan_result = _scan_range(
                    range_lines, encodings, is_first=block_start == index == 0
                )
                yield pa.RecordBatch.from_pylist(
                    [{"file": file, "part": block_start + index, **scan_result}]
                )

    lines = spark.read.text(list(paths), lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    schema = (
        f"file string, part long, valid long, header binary, outside {_RANGE_METADATA_SCHEMA}, inside {_RANGE_METADATA_SCHEMA}, "
        "content binary"
    )
    ranges = materialize(lines.mapInArrow(scan_batches, schema))
    split_offsets = _compute_split_offsets(ranges.drop("content"), encodings)

    # Bytes before a range's first record belong to the last preceding range where a record started.
    content = F.col("content")
    start_offset = F.col("begins")
    segments = F.array(
        F.struct(
            F.col("earlier").alias("target"),
            F.substring(content, 1, start_offset).alias("bytes"),
        ),
        F.struct(
            F.col("part").alias("target"),
            F.substr(content, start_offset + 1).alias("bytes"),
        ),
    )
    ranges_with_offsets = ranges.select("file", "part", "content").join(
        split_offsets, ["file", "part"]
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("part", "bytes")))["bytes"]
    header = F.when(F.col("target") > 0, F.first("header")).otherwise(F.lit(b""))
    return (
        ranges_with_offsets.select(
            "file", "part", "encoding", "header", F.inline(segments)
        )
        .filter(F.length("bytes") > 0)
        .groupBy("file", "target", "encoding")
        .agg(
            F.aggregate(sorted_segments, header, lambda acc, x: F.concat(acc, x)).alias(
                "content"
            )
        )
        .withColumnRenamed("target", "part")
    )


def _compute_split_offsets(
    range_metadata: DataFrame, encodings: Sequence[str]
) -> DataFrame:
    """Compute the offset of the first record in each range (``begins``).

    ``earlier`` identifies the preceding range that the bytes before this offset belong to.
    """
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def next_quote_state(in_quotes: Column, metadata: Column) -> Column:
        return F.when(in_quotes, metadata["inside"]).otherwise(metadata["outside"])[
            "open_end"
        ]

    encoding_mask = F.bit_and("valid").over(file_window)
    valid_encodings = (
        F.when(F.getbit(encoding_mask, F.lit(bit)) == 1, name)
        for bit, name in enumerate(encodings)
    )
    starts_in_quotes = F.aggregate("path", F.lit(False), next_quote_state)
    start_offset = F.when(starts_in_quotes, F.col("inside.begins")).otherwise(
        F.col("outside.begins")
    )
    return (
        range_metadata.withColumn(
            "path", F.collect_list(F.struct("outside", "inside")).over(preceding_window)
        )
        .withColumn("begins", start_offset)
        .select(
            "file",
            "part",
            F.coalesce(*valid_encodings).alias("encoding"),
            F.max("header").over(file_window).alias("header"),
            F.abs("begins").cast("int").alias("begins"),
            F.max(F.when(F.col("begins") >= 0, F.col("part")))
            .over(preceding_window)
            .alias("earlier"),
        )
    )


def _iter_line_ranges(
    lines: Iterable[bytes], range_bytes: int
) -> Iterator[list[bytes]]:
    range_lines, size = [], 0
    for line in lines:
        if size >= range_bytes:
            yield range_lines
            range_lines, size = [], 0
        range_lines.append(line)
        size += len(line) + 1
    yield range_lines


def _scan_range(lines: list[bytes], encodings: Sequence[str], is_first: bool) -> dict:
    """Return a range's content and metadata.

    If no record starts in the range, ``begins`` is the negated content length.
    """
    content = b"\n".join([*lines, b""])
    encoding_mask = 0
    for bit, encoding in enumerate(encodings):
        with suppress(UnicodeDecodeError):
            content.decode(encoding)
            encoding_mask |= 1 << bit

    header = b""
    if is_first:
        lines = [lines[0].removeprefix(_BYTE_ORDER_MARK), *lines[1:]]
    ends_if_unquoted, ends_if_quoted = (
        list(_iter_record_ends(lines, in_quotes)) for in_quotes in (False, True)
    )
    if is_first:
        prefixes = (b"\n".join([*lines[:end], b""]) for end in ends_if_unquoted)
        header = next((prefix for prefix in prefixes if prefix.strip(b"\r\n")), None)
        if header is None:
            raise ValueError(
                "The header of a large CSV file must lie within its first range."
            )

    skipped_bytes = (
        sum(len(line) + 1 for line in lines[: ends_if_quoted[0]])
        if ends_if_quoted
        else len(content)
    )
    return {
        "valid": encoding_mask,
        "header": header,
        "outside": {"begins": 0, "open_end": ends_if_unquoted[-1:] != [len(lines)]},
        "inside": {
            "begins": skipped_bytes if skipped_bytes < len(content) else -skipped_bytes,
            "open_end": ends_if_quoted[-1:] != [len(lines)],
        },
        "content": content,
    }


def _iter_record_ends(lines: list[bytes], in_quotes: bool) -> Iterator[int]:
    """Yield the 1-based number of each line that ends a record."""
    for line_number, line in enumerate(lines, start=1):
        if b'"' in line:
            in_quotes = not _COMPLETE_RECORD_PATTERN.fullmatch(
                b'"' + line if in_quotes else line
            )
        if not in_quotes:
            yield line_number
