"""Read and write deduplicated WARC archives, storing repeated payloads as revisit records.

Only headers are shuffled by payload digest, after partial aggregation, and the join to the original
records is salted. This avoids skew even when a third of all pages share one payload.
"""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.arrays import runs
from quotemill.llm.corpus import stage
from quotemill.llm.texts import utf8_bytes
from quotemill.llm.warc_records import Record, digest, gzip_record, parse_archive
from quotemill.operators.joins import lookup_join
from quotemill.runtime import staging_scope
from quotemill.storage.files import Files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "payload_digest string, payload_bytes long"
)
_MAX_BATCH_RECORDS = 256
_MAX_BATCH_BYTES = 16 << 20


@staging_scope()
def write_archives(
    pages: DataFrame,
    folder: str,
    min_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id, url, html`` to ``.warc.gz`` files in a new folder.

    Payloads of at least ``min_bytes`` are deduplicated: the row with the smallest page id (nulls
    last) becomes the response and the others become revisits of it. Duplicate rows produce only one
    response. Null html is written as an empty payload, and a null URL as ``about:blank``.
    Every record gets a new id, digests and lengths, and keeps its page id in ``WARC-Page-ID``.
    """
    captures = stage(
        pages.select(
            F.monotonically_increasing_id().alias("serial"),
            F.col("page_id").cast("long"),
            F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
            F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
        ).withColumns({"sha1": F.unhex(F.sha1("payload")), "size": F.length("payload")})
    )
    records = captures.join(
        stage(_find_revisits(captures, min_bytes)), "serial", "left"
    )
    run_id = uuid4()
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MAX_BATCH_RECORDS):
                rows = batch[start : start + _MAX_BATCH_RECORDS].to_pylist()
                members = [
                    _strip_trailing_zero(_build_gzip_member(row, run_id, warc_date))
                    for row in rows
                ]
                yield pa.record_batch({"member": members})

    _write_members(records.mapInArrow(encode_batches, "member binary"), folder)


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from a folder's ``.warc.gz`` and ``.warc`` files.

    Gzipped files are streamed and can be any size. Uncompressed files are read whole, up to 2 GB.
    For responses, ``payload_digest`` and ``payload_bytes`` are computed from the stored payload.
    Revisits have their declared digest and a null size and ``payload``. A corrupt file raises an
    error.
    """
    schema = StructType.fromDDL(
        _RECORD_SCHEMA + (", payload binary" if with_payloads else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for _, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
            for record in parse_archive(content for _, content in chunks):
                if record.headers.get("warc-type") in ("response", "revisit"):
                    rows.append(_record_to_row(record))
                    batch_bytes += len(record.block)
                if len(rows) == _MAX_BATCH_RECORDS or batch_bytes > _MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return _read_archive_contents(spark, folder).mapInArrow(parse_batches, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's size and payload (if loaded) from the first response with its digest.

    Adds that response's page id as ``refers_to`` and its record id as ``refers_to_record``. Both
    are null for responses, and for revisits whose original is missing from ``records``.
    """
    records = stage(records)
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.where(is_revisit)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]

    original = F.struct(
        F.col("page_id").alias("refers_to"),
        F.col("record_id").alias("refers_to_record"),
        *payload_cols,
    )
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    revisit_digests = stage(revisits.select("payload_digest").distinct())
    originals = stage(
        records.where(~is_revisit)
        .join(revisit_digests, "payload_digest", "left_semi")
        .groupBy("payload_digest")
        .agg(F.min_by(original, sort_key).alias("original"))
        .select("payload_digest", "original.*")
    )
    resolved = lookup_join(
        revisits.drop(*payload_cols),
        originals,
        ["payload_digest"],
        spread_by="record_id",
        how="left",
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _read_archive_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each archive ``file`` as uncompressed ``content``, in consecutive rows of one partition.

    Spark's text source decompresses a gzipped file as it reads and never splits it. It strips the
    line separator, so this is prepended to each chunk; before the first, it is harmless whitespace.
    """
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    gzip_chunks = spark.read.text(folder, lineSep="\r", pathGlobFilter="*.warc.gz")
    restored_content = F.concat(F.lit(b"\r"), F.col("value").cast("binary")).alias(
        "content"
    )
    plain_files = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc")
    return gzip_chunks.select(file_id, restored_content).unionByName(
        plain_files.select(file_id, "content")
    )


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, memoryview]]:
    for batch in batches:
        file_ids, (data, offsets) = batch["file"].to_numpy(), utf8_bytes(
            batch["content"]
        )
        for first, last in zip(*runs(file_ids)):
            yield file_ids[first], data[offsets[first] : offsets[last + 1]].data


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``serial`` and ``original`` of each capture to be written as a revisit."""
    candidates = captures.where(F.col("size") >= min_bytes)
    sort_key = F.struct(
        F.col("page_id").isNull().alias("unnamed"), "page_id", "serial", "url"
    )
    by_digest = candidates.groupBy("sha1").agg(
        F.min(sort_key).alias("original"), F.count("*").alias("n")
    )
    originals = stage(by_digest.where("n > 1").drop("n"))
    duplicates = lookup_join(
        candidates.select("serial", "sha1"), originals, ["sha1"], spread_by="serial"
    )
    return duplicates.where("serial != original.serial").select("serial", "original")


def _build_gzip_member(capture: dict, run_id: UUID, warc_date: str) -> bytes:
    original = capture["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(run_id, capture),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(capture),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest(capture['payload'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {capture['size']}\r\n\r\n"
    ).encode()
    if not original:
        return gzip_record(headers, http_headers + capture["payload"])
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(run_id, original),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original),
        "WARC-Refers-To-Date": warc_date,
    }
    return gzip_record(headers | revisit_headers, http_headers)


def _make_record_id(run_id: UUID, capture: dict) -> str:
    return f"<{uuid5(run_id, str(capture['serial'])).urn}>"


def _encode_target_uri(capture: dict) -> str:
    """Percent-encode any characters in the URL that could break a header."""
    return quote(capture["url"] or "about:blank", safe=punctuation)


def _record_to_row(record: Record) -> dict:
    headers = record.headers
    row = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
    }
    if row["record_type"] == "revisit":
        declared_digest = (
            headers.get("warc-payload-digest", "").rpartition(":")[2].upper()
        )
        return row | {"payload_digest": declared_digest or None}
    payload = row["payload"] = record.payload()
    return row | {"payload_digest": digest(payload), "payload_bytes": len(payload)}


def _strip_trailing_zero(member: bytes) -> bytes:
    """Drop a gzip member's trailing zero byte, which the text sink writes back as its separator.

    Only members of 16 MiB or more (uncompressed) can end in a nonzero byte. An empty member is
    appended to those first.
    """
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def _write_members(members: DataFrame, folder: str) -> None:
    """Write gzip members through Spark's text sink, which commits safely on any file system.

    The sink appends a separator to each row, so members must have their last zero byte stripped.
    """
    members.select(F.col("member").cast("string")).write.text(
        folder, "none", lineSep="\0"
    )
    fs = Files(members.sparkSession, folder)
    for name in fs.names_in(folder):
        if name.startswith("part-"):
            fs.rename(
                f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz"
            )
