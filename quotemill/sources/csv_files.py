"""Read CSV files whose encoding and columns vary from file to file.

Spark's CSV reader assumes one encoding and one header for all files, and silently corrupts text
read in the wrong encoding. Each file is therefore decoded and split into bounded chunks with
``mapInArrow``. Later steps, from column mapping to type casting, are regular DataFrame operations.
"""

import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import islice
from typing import TextIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quotemill.operators.joins import lookup_join
from quotemill.runtime import register_pickle_by_value, spread, materialize
from quotemill.schemas import LONG, STRING, build_schema
from quotemill.sources.csv_ranges import split_csv_files
from quotemill.storage.csv_folder import CsvFolder
from quotemill.storage.files import Files

register_pickle_by_value(__name__)

# Tried in order. The last one is a fallback that can decode any byte sequence.
ENCODINGS = ("utf-8", "gbk", "gb18030", "latin1")

# Larger files are read in parallel, in ranges of one eighth of this size.
WHOLE_FILE_BYTES = 128 << 20

_CHARACTERS_PER_READ = 1 << 20
_RECORDS_PER_CHUNK = 2_000
_RECORDS_PER_BATCH = 50_000
_CHUNK_SCHEMA = build_schema(
    encoding=STRING,
    field_names=ArrayType(STRING),
    records_before=LONG,
    records=ArrayType(ArrayType(STRING)),
)
_CHUNK_ARROW_TYPES = (
    pa.string(),
    pa.list_(pa.string()),
    pa.int64(),
    pa.list_(pa.list_(pa.string())),
)

# Only LF and CRLF terminate a record, but the csv module also stops at a lone CR. During parsing,
# a lone CR is replaced with a surrogate code point, which cannot occur in decoded text.
_LONE_CR = re.compile("\r(?!\n)")
_CR_STAND_IN = "\ud800"

# Matches <folder>/<name>.csv, or a part file in a folder of that name.
_CSV_PATH_PATTERN = r"^/?(.*?)/?([^/]+\.csv)(/[^/]+\.csv)?$"


def read_csv_folder(
    spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a folder's CSV files as ``bundle_id, folder, file_name, path, encoding, content``.

    Each subfolder is a bundle, identified by its full relative path. Bundles are sorted by the
    numbers in that path, so ``2025-01-10/a`` is newer than ``2025-01-09/b``, and then by name. If
    the concatenated digits of the paths are strictly increasing in that order, they are used as
    bundle ids. Otherwise, ids are assigned sequentially from 1.

    A folder named ``<name>.csv``, as written by Spark, is treated as one multipart file ordered by
    ``path``. Large files are also returned in parts, with ``encoding`` already detected. If the
    folder or a subfolder is a ``CsvFolder``, only its current version is read.
    """
    root = Files(spark, folder).absolute(folder)
    superseded = [
        location.removeprefix(f"{root}/")
        for csv_folder in CsvFolder.found_in(spark, folder)
        for location in csv_folder.superseded_folders()
    ]
    relative_path = F.substr("path", F.lit(len(root) + 1))
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = (
        reader.option("pathGlobFilter", "*.csv")
        .load(folder)
        .select(
            F.regexp_extract(relative_path, _CSV_PATH_PATTERN, 1).alias("folder"),
            F.regexp_extract(relative_path, _CSV_PATH_PATTERN, 2).alias("file_name"),
            F.col("_metadata.file_path").alias("file"),
            F.lit(None).cast("string").alias("encoding"),
            *("path", "length", "content"),
        )
    )
    files = files.filter(~F.col("folder").isin(superseded))

    columns = ["folder", "file_name", "path", "encoding", "content"]
    parts = files.filter(F.col("length") <= whole_file_bytes).select(columns)
    large_files = files.filter(F.col("length") > whole_file_bytes).drop(
        "encoding", "content"
    )
    if paths := [unquote(file) for (file,) in large_files.select("file").collect()]:
        ranges = split_csv_files(spark, paths, ENCODINGS, whole_file_bytes // 8)
        ranges_with_metadata = lookup_join(
            ranges, materialize(large_files), ["file"], spread_by="part"
        )
        large_file_parts = ranges_with_metadata.withColumn(
            "path", F.format_string("%s#%019d", "path", "part")
        )
        parts = parts.unionByName(large_file_parts.select(columns))
    bundles = materialize(_assign_bundle_ids(files.select("folder").distinct()))
    return lookup_join(parts, bundles, ["folder"], spread_by="path").select(
        "bundle_id", *columns
    )


def _assign_bundle_ids(folders: DataFrame) -> DataFrame:
    """Assign a bundle id to each folder. Only folder names are shuffled to a single partition."""
    digit_groups = F.regexp_extract_all("folder", F.lit(r"(\d+)"))
    window = Window.orderBy(
        F.transform(digit_groups, lambda digits: F.lpad(digits, 40, "0")), "folder"
    )
    candidate_id = F.array_join(digit_groups, "").try_cast("bigint")
    is_increasing = (
        candidate_id > F.lag(candidate_id, default=-1).over(window)
    ).eqNullSafe(True)
    ranked = folders.withColumns(
        {"rises": is_increasing, "rank": F.row_number().over(window)}
    )
    all_increasing = F.bool_and("rises").over(Window.partitionBy())
    bundle_id = F.when(all_increasing, candidate_id).otherwise(F.col("rank"))
    return ranked.select("folder", bundle_id.alias("bundle_id"))


def decode_csv_chunks(files: DataFrame) -> DataFrame:
    """Decode each file's ``content`` into chunks of records, preserving the other columns.

    Each chunk has the file's ``encoding`` and header (``field_names``), its ``records``, and its
    record offset (``records_before``). Empty cells become null, and records are padded or truncated
    to the header length. Every file yields at least one chunk; an empty file's has a null header.
    """
    schema = StructType(
        files.drop("content", "encoding").schema.fields + _CHUNK_SCHEMA.fields
    )
    return spread(files).mapInArrow(_iter_chunk_batches, schema)


def explode_csv_records(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row of ``cells`` per record, with ``record_no`` 0 for the header.

    Records of a multipart file are numbered consecutively, and only the first header is kept.
    """
    is_first_chunk = F.col("records_before") == 0
    if "path" in chunks.columns:
        chunks, is_first_chunk = _with_part_offsets(
            materialize(chunks)
        ), is_first_chunk & F.col("leads")
    file_columns = [
        c for c in chunks.columns if c not in (*_CHUNK_SCHEMA.names, "leads")
    ]
    exploded = chunks.select(
        "*",
        F.posexplode(F.concat(F.array("field_names"), "records")).alias(
            "place", "cells"
        ),
    )
    is_record = F.col("place") > 0
    is_header = is_first_chunk & F.col("cells").isNotNull()
    return exploded.filter(is_record | is_header).select(
        *file_columns,
        (F.col("records_before") + F.col("place")).alias("record_no"),
        "encoding",
        "cells",
    )


def _with_part_offsets(chunks: DataFrame) -> DataFrame:
    """Make ``records_before`` cumulative across parts; ``leads`` flags each file's first part."""
    file_window = Window.partitionBy("bundle_id", "file_name").orderBy("path")
    non_empty_chunks = chunks.filter(F.col("field_names").isNotNull())
    by_part = non_empty_chunks.groupBy("bundle_id", "file_name", "path")
    part_offsets = by_part.agg(F.sum(F.array_size("records")).alias("size")).select(
        "path",
        (F.sum("size").over(file_window) - F.col("size")).alias("earlier"),
        (F.row_number().over(file_window) == 1).alias("leads"),
    )
    joined = lookup_join(
        chunks, materialize(part_offsets), ["path"], spread_by="records_before"
    )
    return joined.withColumn("records_before", F.expr("earlier + records_before")).drop(
        "earlier"
    )


def _open_text(content: bytes, encoding: str) -> TextIO:
    return io.TextIOWrapper(io.BytesIO(content), encoding, newline="\n")


def _detect_encoding(content: bytes) -> str:
    for encoding in ENCODINGS[:-1]:
        with suppress(UnicodeDecodeError), _open_text(content, encoding) as stream:
            while stream.read(_CHARACTERS_PER_READ):
                pass
            return encoding
    return ENCODINGS[-1]


def _iter_records(content: bytes, encoding: str) -> Iterator[list[str]]:
    """Iterate over CSV records, decoding incrementally to avoid holding the full text in memory."""
    stream = _open_text(content, "utf-8-sig" if encoding == "utf-8" else encoding)
    if content.count(b"\r") == content.count(b"\r\n"):
        return csv.reader(stream)
    escaped_records = csv.reader(_LONE_CR.sub(_CR_STAND_IN, line) for line in stream)
    return (
        [cell.replace(_CR_STAND_IN, "\r") for cell in cells]
        for cells in escaped_records
    )


def _iter_chunks(content: bytes, encoding: str | None) -> Iterator[tuple]:
    encoding = encoding or _detect_encoding(content)
    non_empty = filter(None, _iter_records(content, encoding))
    rows = (
        [cell or None for cell in cells] if "" in cells else cells
        for cells in non_empty
    )
    header = next(rows, None)
    num_columns = len(header or ())
    normalized_rows = (
        row if len(row) == num_columns else (row + [None] * num_columns)[:num_columns]
        for row in rows
    )
    offset = 0
    while records := list(islice(normalized_rows, _RECORDS_PER_CHUNK)):
        yield encoding, header, offset, records
        offset += len(records)
    if not offset:
        yield encoding, header, 0, []


def _iter_chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        file_metadata = batch.select(
            [c for c in batch.column_names if c not in ("content", "encoding")]
        )
        known_encodings = (
            batch["encoding"]
            if "encoding" in batch.column_names
            else pa.nulls(len(batch))
        )
        buffer, record_count = [], 0
        for index, content in enumerate(batch["content"]):
            for chunk in _iter_chunks(content.as_py(), known_encodings[index].as_py()):
                buffer.append((index, *chunk))
                record_count += len(chunk[-1])
                if record_count >= _RECORDS_PER_BATCH:
                    yield _to_batch(file_metadata, buffer)
                    buffer, record_count = [], 0
        if buffer:
            yield _to_batch(file_metadata, buffer)


def _to_batch(file_metadata: pa.RecordBatch, chunks: list[tuple]) -> pa.RecordBatch:
    file_indexes, *columns = zip(*chunks)
    batch = file_metadata.take(pa.array(file_indexes))
    for name, arrow_type, values in zip(
        _CHUNK_SCHEMA.names, _CHUNK_ARROW_TYPES, columns
    ):
        batch = batch.append_column(name, pa.array(values, arrow_type))
    return batch
