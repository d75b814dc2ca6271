"""Tests for CSV decoding and cache bundles, checked against a pure-Python reference parser."""

import logging
import math
import random
import re
from contextlib import suppress
from datetime import date

import pyarrow.parquet as pq
import pytest

from quotemill.errors import InputError
from quotemill.queries import ingest, loads
from quotemill.schemas import BAR_FIELDS, QUOTE_COLUMNS
from quotemill.sources import cache_bundles as bundles
from quotemill.sources.csv_files import (
    decode_csv_chunks,
    explode_csv_records,
    read_csv_folder,
)
from quotemill.storage.csv_folder import CsvFolder
from tests.helpers import (
    SimulatedCrash,
    assert_rows,
    day,
    make_df,
    session_settings,
    stop_before_writing,
)

MARKET_FILES = (
    bundles.INDEX_FILE,
    bundles.STOCK_FILE,
    bundles.PROFILE_FILE,
    bundles.LOG_FILE,
)
CSV_CELL_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\n]*?))(,|\r?\n|\Z)')


def read_plainly(content: bytes) -> tuple[str, list[list]]:
    for encoding in ("utf-8", "gbk", "gb18030", "latin1"):
        with suppress(UnicodeDecodeError):
            text = content.decode(encoding).removeprefix("\N{BYTE ORDER MARK}")
            break
    rows, row = [], []
    for match in CSV_CELL_PATTERN.finditer(text):
        row.append(match[2] or (match[1] or "").replace('""', '"') or None)
        if match[3] != ",":
            if len(row) > 1 or match[2] != "":
                rows.append(row)
            row = []
    return encoding, [(row + [None] * len(rows[0]))[: len(rows[0])] for row in rows]


def read_cache_files(data_dir: str) -> dict[tuple, tuple]:
    rows = pq.read_table(f"{data_dir}/cache_files.parquet").to_pylist()
    files = {
        (row["bundle_id"], row["file_name"]): read_plainly(row["content"])
        for row in rows
    }
    return dict(sorted(files.items()))


def get_records_as_dicts(
    files: dict, bundle_id: int, file_name: str
) -> list[dict] | None:
    _, rows = files.get((bundle_id, file_name), (None, []))
    return (
        [dict(reversed(list(zip(rows[0], row)))) for row in rows[1:]] if rows else None
    )


def is_valid_bundle(files: dict, bundle_id: int) -> bool:
    if any(
        get_records_as_dicts(files, bundle_id, name) is None for name in MARKET_FILES
    ):
        return False
    required_fields = zip(MARKET_FILES, (BAR_FIELDS, BAR_FIELDS, ["code"]))
    return all(
        set(fields) <= set(files[bundle_id, name][1][0])
        for name, fields in required_fields
    )


def to_date(text: str | None) -> date | None:
    for pattern in (
        r"(\d{4})-(\d\d?)-(\d\d?)",
        r"(\d{4})/(\d\d?)/(\d\d?)",
        r"(\d{4})(\d\d)(\d\d)",
    ):
        if match := re.fullmatch(f" *{pattern} *", text or "", re.ASCII):
            with suppress(ValueError):
                return date(*map(int, match.groups()))
    return None


def to_number(text: str | None) -> float | None:
    with suppress(ValueError):
        if re.fullmatch("[0-9eE.+ -]+", text or "") and math.isfinite(float(text)):
            return float(text)
    return None


def test_csv_records_match_reference(spark, data_dir):
    expected = [
        (*file_key, record_no, encoding, cells)
        for file_key, (encoding, rows) in read_cache_files(data_dir).items()
        for record_no, cells in enumerate(rows)
    ]
    assert_rows(ingest.csv_multi_encoding(spark, data_dir), expected)


def test_bundle_summary_matches_reference(spark, data_dir):
    files, expected = read_cache_files(data_dir), []
    for bundle_id in {bundle_id for bundle_id, _ in files}:
        file_records = [
            get_records_as_dicts(files, bundle_id, name) for name in MARKET_FILES
        ]
        failed_records = file_records[-1] and [
            r for r in file_records[-1] if r.get("status") == "failed"
        ]
        row_counts = (
            None if records is None else len(records)
            for records in (*file_records, failed_records)
        )
        expected.append((bundle_id, is_valid_bundle(files, bundle_id), *row_counts))
    assert_rows(ingest.cache_bundle_scan(spark, data_dir), expected)


def test_macro_cache_values_match_reference(spark, data_dir):
    values = {}
    for (_, name), (_, rows) in read_cache_files(data_dir).items():
        if name == bundles.MACRO_FILE and rows and "date" in rows[0]:
            for row in rows[1:]:
                row_date = to_date(row[rows[0].index("date")])
                for series, value in zip(rows[0], map(to_number, row)):
                    if row_date and series not in (None, "date") and value is not None:
                        values[row_date, series] = value
    assert_rows(
        ingest.macro_cache_scan(spark, data_dir), [(*k, v) for k, v in values.items()]
    )


def test_offline_bootstrap_matches_reference(spark, data_dir):
    files = read_cache_files(data_dir)
    bars = {}
    profiles = {}
    watchlist_codes = pq.read_table(f"{data_dir}/watchlist.parquet")["code"].to_pylist()
    for bundle_id in sorted(
        {bundle_id for bundle_id, _ in files if is_valid_bundle(files, bundle_id)}
    ):
        index_rows, stock_rows, profile_rows, _ = (
            get_records_as_dicts(files, bundle_id, name) for name in MARKET_FILES
        )
        for r in index_rows + stock_rows:
            if r["code"] and to_date(r["date"]):
                bars[r["code"], to_date(r["date"])] = [
                    to_number(r[q]) for q in (*QUOTE_COLUMNS, "close")
                ]
        for r in profile_rows:
            if r["code"] in watchlist_codes:
                attributes = (
                    r.get("code_name"),
                    r.get("industry"),
                    to_date(r.get("ipoDate")),
                )
                profiles.setdefault(r["code"], attributes)
    expected = [
        (*key, *quotes, *profiles.get(key[0], [None] * 3))
        for key, quotes in bars.items()
    ]
    assert_rows(loads.bootstrap_from_cache_files(spark, data_dir), expected)


def make_csv_pieces(spark, contents: list[bytes], file_name="a.csv"):
    return decode_csv_chunks(
        make_df(
            spark, "cache_files", [(n, file_name, c) for n, c in enumerate(contents)]
        )
    )


def test_detects_each_encoding(spark):
    cases = [
        ("银行", "utf-8"),
        ("银行", "utf-8-sig"),
        ("银行", "gbk"),
        ("𠮷", "gb18030"),
        ("é", "latin1"),
    ]
    chunks = make_csv_pieces(
        spark, [f"name\n{text}\n".encode(encoding) for text, encoding in cases]
    )
    expected = [
        (encoding.removesuffix("-sig"), ["name"], [[text]]) for text, encoding in cases
    ]
    assert_rows(chunks.select("encoding", "field_names", "records"), expected)


def test_encoding_detection_reads_to_end_of_large_file(spark):
    ascii_prefix = b"name\n" + b"x" * 3_000_000 + b"\n"
    chunks = make_csv_pieces(
        spark,
        [ascii_prefix + "银行".encode("gbk"), ascii_prefix + "é".encode("latin1")],
    )
    last_records = (
        explode_csv_records(chunks).filter("record_no = 2").select("encoding", "cells")
    )
    assert_rows(last_records, [("gbk", ["银行"]), ("latin1", ["é"])])


def test_parses_quotes_line_endings_and_ragged_records(spark):
    long_cell = "x" * 200_000
    text = f'\r\na,b\r\n"1,""x""\r\ny", 2 \n\nlone\rreturn\n""\n1,2,3\n,{long_cell}'
    expected = [
        ["a", "b"],
        ['1,"x"\r\ny', " 2 "],
        ["lone\rreturn", None],
        [None, None],
        ["1", "2"],
    ]
    records = explode_csv_records(
        make_csv_pieces(spark, [text.encode(), b"", b"\xef\xbb\xbf\n"])
    )
    assert_rows(
        records.select("record_no", "cells"), enumerate([*expected, [None, long_cell]])
    )


def test_large_file_is_chunked_without_losing_records(spark):
    lines = [str(n) for n in range(60_001)]
    chunks = make_csv_pieces(spark, ["\n".join(lines).encode()])
    assert chunks.count() > 10
    assert_rows(
        explode_csv_records(chunks).select("record_no", "cells"),
        enumerate([n] for n in lines),
    )


def test_reads_single_files_and_spark_output_folders(spark, tmp_path):
    paths = [
        "2025-01-09/a.csv",
        "2025-01-10/a.csv/part-0.csv",
        "2025-01-10/a.csv/part-1.csv",
    ]
    for path in [*paths, "2025-01-10/notes.txt"]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes("name\n银行\n".encode("gbk"))
    records = explode_csv_records(
        decode_csv_chunks(read_csv_folder(spark, str(tmp_path)))
    ).filter("record_no > 0")
    expected = [
        (bundle_id, "a.csv", ["银行"]) for bundle_id in (20250109, 20250110, 20250110)
    ]
    assert_rows(records.select("bundle_id", "file_name", "cells"), expected)


def write_files(folder, contents: dict[str, bytes]) -> str:
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


@pytest.mark.parametrize(
    "ids",
    [
        {"2025-01-09/a_share": 20250109, "2025-01-10/a_share": 20250110},
        {"east": 1, "west": 2, "run 9/a": 3, "run 9/b": 4, "run 10": 5},
    ],
)
def test_each_folder_gets_distinct_bundle_id(spark, tmp_path, ids):
    folder = write_files(tmp_path, {f"{name}/a.csv": b"x\n1\n" for name in ids})
    assert_rows(
        read_csv_folder(spark, folder).select("folder", "bundle_id"), ids.items()
    )


def test_record_numbers_continue_across_part_files(spark, tmp_path):
    parts = [b"\n", b"x\n", b"x\n1\n2\n", b"x\n3\n"]
    folder = write_files(
        tmp_path, {f"a.csv/part-{n}.csv": part for n, part in enumerate(parts)}
    )
    records = explode_csv_records(decode_csv_chunks(read_csv_folder(spark, folder)))
    assert_rows(
        records.select("record_no", "cells"), enumerate([["x"], ["1"], ["2"], ["3"]])
    )


def test_incomplete_folders_are_quarantined_instead_of_merged(
    spark, tmp_path, warehouse
):
    header = ",".join(BAR_FIELDS).encode()
    subfolders = ["east", "east", "west", "west"]
    contents = {
        f"{subfolder}/{name}": header
        for subfolder, name in zip(subfolders, MARKET_FILES)
    }
    chunks = decode_csv_chunks(
        read_csv_folder(spark, write_files(tmp_path / "caches", contents))
    )
    quarantine = warehouse.table(bundles.BUNDLE_QUARANTINE)
    with pytest.raises(InputError):
        bundles.read_market_records(chunks, quarantine)
    assert_rows(quarantine.read().drop("reason"), [(1, "east"), (2, "west")])


def test_byte_range_reads_match_reference(spark, tmp_path):
    rng = random.Random(1)
    sample_cells = [
        "",
        "plain",
        '5" disk',
        '"a,b"',
        '"""\n"""',
        '"' + "line\r\n" * 60 + '"',
        '"\n,"", "',
    ]
    lines = (
        ",".join(rng.choices(sample_cells, k=rng.randint(1, 3))) for _ in range(400)
    )
    text = '\n"first\nname",other\r\n' + "\n".join(lines) + "\n银行"
    contents = {
        f"{encoding} file.csv": text.encode(encoding)
        for encoding in ("gbk", "utf-8-sig")
    }
    expected = [
        (name, record_no, encoding, cells)
        for name, (encoding, records) in zip(
            contents, map(read_plainly, contents.values())
        )
        for record_no, cells in enumerate(records)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        splits = read_csv_folder(
            spark, write_files(tmp_path, contents), whole_file_bytes=800
        )
        assert splits.count() > 100
        records = explode_csv_records(decode_csv_chunks(splits))
    assert_rows(records.select("file_name", "record_no", "encoding", "cells"), expected)


def test_skips_superseded_and_uncommitted_caches(spark, tmp_path):
    cache = CsvFolder(spark, str(tmp_path / "market"))
    for name in ("superseded", "current"):
        cache.publish({"a.csv": make_df(spark, "name string", [(name,)])})
    with stop_before_writing("market"), pytest.raises(SimulatedCrash):
        cache.publish({"a.csv": make_df(spark, "name string", [("unfinished",)])})

    for folder in (tmp_path, tmp_path / "market", cache.location()):
        records = explode_csv_records(
            decode_csv_chunks(read_csv_folder(spark, str(folder)))
        )
        assert_rows(records.filter("record_no > 0").select("cells"), [(["current"],)])


def test_quarantines_all_macro_caches_without_date_column(spark, caplog, warehouse):
    contents = [b"date,X\n2024-01-31,1\n", b"", *[b"Date,X\n2024-01-31,2\n"] * 59]
    chunks = make_csv_pieces(spark, contents, bundles.MACRO_FILE)
    quarantine = warehouse.table(bundles.BUNDLE_QUARANTINE)
    with caplog.at_level(logging.WARNING, "quotemill"):
        values = bundles.read_macro_caches(chunks, quarantine)
    assert_rows(values, [(day("2024-01-31"), "X", 1.0)])
    assert_rows(quarantine.read(), [(n, "", bundles.UNDATED) for n in range(1, 61)])
    assert "In 60 bundles" in caplog.text and "[1, 2, " in caplog.text


def test_raises_when_no_bundle_is_complete(spark, caplog, warehouse):
    chunks = make_csv_pieces(spark, [b"code\n"], bundles.PROFILE_FILE)
    with pytest.raises(InputError):
        bundles.read_market_records(chunks, warehouse.table(bundles.BUNDLE_QUARANTINE))
    assert "bundles [0]" in caplog.text
