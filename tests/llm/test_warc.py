import gzip
import random
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from quotemill.llm.warc import (
    REVISIT_PROFILE,
    read_archives,
    resolve_revisits,
    write_archives,
)
from quotemill.llm.warc_records import digest, gzip_record, parse_archive
from tests.helpers import (
    NO_AUTOMATIC_BROADCAST,
    make_df,
    parse_utc_timestamp,
    session_settings,
)
from tests.llm.corpora import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
EDGE_CASE_PAGES = [
    *((n, f"https://example.org/{n}", "<p>Not found</p>") for n in range(40, 10, -1)),
    (1, "https://example.org/é x\r\nWARC-Type: revisit", "<p>héllo 語</p>"),
    (2, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"),
    (3, "", None),
    (4, "https://example.org/empty", ""),
    *[(5, "https://example.org/twice", "<p>The same row twice</p>")] * 2,
    (None, "https://example.org/nameless", "<p>Not found</p>"),
    (None, None, "<p>Only here</p>"),
]


def expected_records(pages, min_bytes):
    first_page_ids = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        is_revisit = payload in first_page_ids and len(payload) >= min_bytes
        first_page_ids.setdefault(payload, page_id)
        record_type, refers_to = (
            ("revisit", first_page_ids[payload]) if is_revisit else ("response", None)
        )
        checksum = b32encode(sha1(payload).digest()).decode()
        yield page_id, len(payload), checksum, record_type, refers_to, payload


@pytest.mark.parametrize(
    ("min_bytes", "settings"), [(0, {}), (17, NO_AUTOMATIC_BROADCAST)]
)
def test_archive_round_trip_preserves_all_payloads(
    spark, tmp_path, min_bytes, settings
):
    conflicting_columns = dict.fromkeys(
        ["serial", "payload", "size", "original"], F.lit("extra")
    )
    pages = (
        make_df(spark, PAGE_SCHEMA, EDGE_CASE_PAGES)
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    with session_settings(spark, settings):
        write_archives(pages, str(tmp_path / "out"), min_bytes)
        records = resolve_revisits(read_archives(spark, str(tmp_path / "out")))
        columns = (
            "page_id payload_bytes payload_digest record_type refers_to payload".split()
        )
        assert_same_rows(
            records.select(columns), expected_records(EDGE_CASE_PAGES, min_bytes)
        )


def test_each_record_has_its_own_gzip_member_and_headers(spark, tmp_path):
    pages = [*EDGE_CASE_PAGES, (6, "https://example.org/large", "x" * (17 << 20))]
    write_archives(
        make_df(spark, PAGE_SCHEMA, pages),
        str(tmp_path / "out"),
        0,
        parse_utc_timestamp("2025-01-10"),
    )
    records = []
    for remaining in (
        path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    ):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            member_records = list(parse_archive([decompressor.decompress(remaining)]))
            assert decompressor.eof and len(member_records) <= 1
            records, remaining = records + member_records, decompressor.unused_data

    headers_by_id = {headers["warc-record-id"]: headers for headers, _ in records}
    assert len(headers_by_id) == len(pages)
    for record in records:
        headers = record.headers
        assert headers["warc-block-digest"] == f"sha1:{digest(record.block)}"
        assert headers["warc-date"] == "2025-01-10T00:00:00Z"
        if headers["warc-type"] == "revisit":
            original = headers_by_id[headers["warc-refers-to"]]
            assert (original["warc-type"], record.payload()) == ("response", b"")
            assert original["warc-payload-digest"] == headers["warc-payload-digest"]
            assert original["warc-target-uri"] == headers["warc-refers-to-target-uri"]
            assert headers["warc-profile"] == REVISIT_PROFILE


def test_revisit_without_original_stays_unresolved(spark, tmp_path):
    revisit_headers = {"WARC-Type": "revisit", "WARC-Payload-Digest": "sha1:\r\n\tabc"}
    members = gzip_record({"WARC-Type": "warcinfo"}, b"made up") + gzip_record(
        revisit_headers, b""
    )
    (tmp_path / "other.warc").write_bytes(gzip.decompress(members))
    records = resolve_revisits(read_archives(spark, str(tmp_path)))
    actual_df = records.select("record_type", "refers_to", "payload")
    assert_same_rows(actual_df, [("revisit", None, None)])


def test_archives_are_streamed_byte_for_byte_across_batches(spark, tmp_path):
    # Synthetic payloads: random bytes that are not valid UTF-8, and every kind of line ending.
    rng = random.Random(3)
    payloads = [b"", b"\r", b"\r\r\n\n\r", b"\xef\xbb\xbf\r", b"x" * (17 << 20)]
    payloads += [rng.randbytes(rng.randrange(20_000)) for _ in range(30)]
    members = [gzip_record({"WARC-Type": "response"}, payload) for payload in payloads]
    for n in range(12):
        (tmp_path / f"{n}.warc.gz").write_bytes(gzip.compress(b"").join(members[n::12]))
    (tmp_path / "plain.warc").write_bytes(gzip.decompress(members[-1]))
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, small_batch_conf):
        digests_df = read_archives(spark, str(tmp_path)).select(F.sha1("payload"))
        assert_same_rows(
            digests_df,
            [[sha1(payload).hexdigest()] for payload in [*payloads, payloads[-1]]],
        )


def test_truncated_gzip_file_raises(spark, tmp_path):
    # Intentionally truncate the file in the middle of the compressed data.
    member = gzip_record({"WARC-Type": "response"}, random.Random(3).randbytes(5000))
    (tmp_path / "cut.warc.gz").write_bytes(member + member[:2000])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_archives(spark, str(tmp_path)).collect()


def test_truncated_record_raises():
    # Intentionally truncate the record in the middle of its content block.
    truncated = gzip.decompress(gzip_record({"WARC-Type": "response"}, b"0123456789"))[
        :-8
    ]
    with pytest.raises(ValueError, match="cut short"):
        list(parse_archive([truncated]))


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(make_df(spark, PAGE_SCHEMA, []), str(tmp_path / "out"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).isEmpty()
