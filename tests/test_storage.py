"""Tests for keyed tables, the update log and CSV folders."""

import re
import shutil
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quotemill.errors import ConcurrentWriteError, InputError, KeyViolationError
from quotemill.storage.csv_folder import CsvFolder, FixedCsvFolder
from quotemill.storage.marks import get_latest_dates
from quotemill.storage.table import BatchId
from quotemill.storage.versions import VersionLog
from quotemill.storage.warehouse import LogEntry, Warehouse
from tests.helpers import (
    NO_AUTOMATIC_BROADCAST,
    assert_rows,
    make_bar,
    day,
    make_df,
    collect_sorted_rows,
    session_settings,
    write_table,
)

EXISTING_BARS = [
    make_bar("A", "2023-05-02", 1.0),
    make_bar("A", "2024-05-02", 2.0),
    make_bar("B", "2024-05-02", 3.0),
]


def inject_task_failure(df, column: str):
    """Return a DataFrame that fails on evaluation, in the task that processes code B."""
    failing_column = F.when(F.col("code") == "B", F.raise_error("lost")).otherwise(
        F.col(column)
    )
    return df.repartition(3).withColumn(column, failing_column)


@pytest.fixture
def table(spark, warehouse):
    warehouse.stock_price.append(make_df(spark, "stock_price", EXISTING_BARS))
    return warehouse.stock_price


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark, table):
    batch = [make_bar("B", "2024-05-02", None, None), make_bar("C", "2025-01-02", 4.0)]
    for _ in range(2):
        assert table.upsert(make_df(spark, "stock_price", batch)) == 2
        assert_rows(table.read(), EXISTING_BARS[:2] + batch)


MARKET_BARS = [
    make_bar(f"S{n}", f"{year}-05-02", 1.0) for n in range(100) for year in (2023, 2024)
]


def get_rewritten_folders(table, rows: list) -> set[str]:
    files_before = set(table.read().inputFiles())
    table.upsert(make_df(table.spark, "stock_price", rows))
    return {
        Path(file).parent.name for file in files_before - set(table.read().inputFiles())
    }


def test_correction_rewrites_one_bucket_of_one_year_partition(spark, tmp_path):
    bucketed_warehouse = Warehouse(spark, str(tmp_path), buckets=6)
    bucketed_warehouse.stock_price.append(make_df(spark, "stock_price", MARKET_BARS))
    table = Warehouse(spark, str(tmp_path)).stock_price
    snapshot_df = table.read()
    correction = make_bar("S99", "2024-05-02", 9.0)
    assert len(snapshot_df.inputFiles()) == 2 * 6

    (rewritten_folder,) = get_rewritten_folders(table, [correction])
    assert rewritten_folder.startswith("part=2024")
    assert_rows(table.read(), [*MARKET_BARS[:-1], correction])
    assert_rows(snapshot_df, MARKET_BARS)
    assert_rows(table.keys_written(1, table.version()), [correction[:2]])
    pruned_df = table.read_near(make_df(spark, "stock_price", [correction]))
    assert {Path(file).parent.name for file in pruned_df.inputFiles()} == {
        rewritten_folder
    }


@pytest.mark.parametrize("adopted", [False, True])
def test_upserting_new_keys_does_not_rewrite_existing_files(
    spark, warehouse, tmp_path, adopted
):
    table = warehouse.stock_price
    new_bars = [make_bar("S1", "2024-05-03", 2.0), make_bar("T", "2023-05-02", 2.0)]
    if adopted:
        table.create(
            start_from=write_table(tmp_path / "plain", "stock_price", MARKET_BARS)
        )
    else:
        table.append(make_df(spark, "stock_price", MARKET_BARS))
    assert not get_rewritten_folders(table, new_bars)
    assert_rows(table.read(), MARKET_BARS + new_bars)


def corrections(spark, rows: list[tuple]):
    """Build bars from (code, date, close, source_seq) tuples, reusing ``source_seq`` as volume."""
    bars_df = make_df(spark, "stock_price", [make_bar(*row) for row in rows])
    return bars_df.withColumn("source_seq", F.col("volume").cast("long"))


def test_bulk_corrections_use_a_single_shuffle(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    table = warehouse.stock_price
    original_write = DataFrameWriter.parquet
    table.create(
        start_from=write_table(
            tmp_path / "plain", "stock_price", MARKET_BARS + MARKET_BARS[:1]
        )
    )
    batch = [(code, bar_date, 2.0, 7) for code, bar_date, *_ in MARKET_BARS[1::2]]
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        table.upsert_newest(corrections(spark, batch))
    assert re.findall(r"\bExchange (\w+)", capsys.readouterr().out) == [
        "rangepartitioning"
    ]
    assert_rows(
        table.read(),
        [MARKET_BARS[0], *MARKET_BARS[::2], *(make_bar(*row) for row in batch)],
    )


@pytest.mark.parametrize("settings", [{}, NO_AUTOMATIC_BROADCAST])
def test_upsert_newest_keeps_highest_sequence_with_or_without_broadcast(
    spark, table, settings
):
    first_batch = [
        ("A", "2024-05-02", None, -9),
        *((code, "2024-05-02", 4.0, 5) for code in "BCD"),
    ]
    second_batch = [
        (code, "2024-05-02", 6.0, seq) for code, seq in zip("BCDE", (4, 5, 6, 1))
    ]
    untouched_files = {
        file for file in table.read().inputFiles() if "part=2023" in file
    }
    with session_settings(spark, settings):
        for batch in (first_batch, second_batch):
            table.upsert_newest(corrections(spark, batch))
        files = set(table.read().inputFiles())
        table.upsert_newest(corrections(spark, first_batch))
        with pytest.raises(KeyViolationError):
            table.upsert_newest(corrections(spark, [("F", "2025-01-02", 1.0, 1)] * 2))
        with pytest.raises(ValueError, match="open"):
            table.upsert_newest(corrections(spark, first_batch).drop("open"))
    assert untouched_files < files == set(table.read().inputFiles())
    assert_rows(table.keys_written(2, table.version()).select("code"), [("D",), ("E",)])
    assert not any(
        folder.split("/")[-1] in f
        for folder in table.superseded_folders()
        for f in files
    )

    table.upsert(make_df(spark, "stock_price", [make_bar("E", "2024-05-02", 8.0)]))
    unchanged_rows = [("A", 1.0, None), ("A", None, -9), ("B", 4.0, 5), ("C", 4.0, 5)]
    result_df = table.read(provenance=True).select("code", "close", "source_seq")
    assert_rows(result_df, [*unchanged_rows, ("D", 6.0, 6), ("E", 8.0, None)])


def test_compaction_can_change_bucket_count(spark, warehouse):
    table = warehouse.stock_price
    correction = make_bar("S99", "2024-05-02", 9.0)
    table.append(make_df(spark, "stock_price", MARKET_BARS))
    table.compact(buckets=2)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2 * 2
    assert len(get_rewritten_folders(table, [correction])) == 1
    assert_rows(table.read(), [*MARKET_BARS[:-1], correction])


def test_duplicate_keys_require_order_column_and_count_as_submitted(spark, table):
    batch_df = make_df(
        spark, "stock_price", [make_bar("A", "2023-05-02", x) for x in (7.0, 9.0, 8.0)]
    )
    with pytest.raises(KeyViolationError):
        table.upsert(batch_df)
    assert table.upsert(batch_df, order="close") == 3
    assert_rows(table.read(), [make_bar("A", "2023-05-02", 9.0), *EXISTING_BARS[1:]])


def test_invalid_batch_or_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(KeyViolationError):
        table.upsert(
            make_df(
                spark,
                "stock_price",
                [make_bar(None, "2024-05-02", 1.0), EXISTING_BARS[0]],
            )
        )
    with pytest.raises(ValueError, match="volume"):
        table.append(table.read().drop("volume"))
    for write in (table.upsert, table.replace, table.append):
        with pytest.raises(SparkRuntimeException):
            write(inject_task_failure(table.read(), "close"))
    assert_rows(table.read(), EXISTING_BARS)
    assert len(table.superseded_folders()) >= 1


def test_retried_task_writes_and_counts_rows_exactly_once(spark, table):
    def fail_on_first_attempt(record_batches):
        yield from record_batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    new_bars = [make_bar(f"C{n}", "2024-05-02", 1.0) for n in range(9)]
    df = make_df(spark, "stock_price", new_bars).repartition(2)
    assert table.append(df.mapInArrow(fail_on_first_attempt, df.schema)) == len(
        new_bars
    )
    assert_rows(table.read(), EXISTING_BARS + new_bars)


batches = st.lists(
    st.dictionaries(
        st.tuples(st.sampled_from("AB"), st.sampled_from(["2023-12-31", "2024-01-01"])),
        st.sampled_from([None, 1.0, 2.0]),
    ),
    min_size=2,
    max_size=3,
)


@settings(max_examples=5, deadline=None, database=None)
@given(batches)
def test_upserts_match_dict_update_semantics(spark, tmp_path_factory, batches):
    table, expected = (
        Warehouse(spark, str(tmp_path_factory.mktemp("w"))).stock_price,
        {},
    )
    for batch in batches:
        table.upsert(
            make_df(
                spark, "stock_price", [make_bar(*key, x) for key, x in batch.items()]
            )
        )
        expected |= batch
    assert_rows(
        table.read(), [make_bar(*key, close) for key, close in expected.items()]
    )


def test_replayed_batch_is_written_once_and_reads_prior_snapshot(spark, table):
    new_bars = [make_bar("C", "2024-05-02", 1.0)]
    batch_id = BatchId("stream", 0)
    counts = [
        table.append(make_df(spark, "stock_price", new_bars), batch_id)
        for _ in range(2)
    ]
    assert counts == [1, 0]
    assert_rows(table.read(before=batch_id), EXISTING_BARS)
    for other_batch_id in (BatchId("stream", 1), BatchId("another stream", 0)):
        assert_rows(table.read(before=other_batch_id), EXISTING_BARS + new_bars)


def test_high_water_marks_track_append_upsert_and_replace(spark, table):
    def marks(before: BatchId | None = None) -> dict:
        return dict(collect_sorted_rows(get_latest_dates(table, table.version(before))))

    initial_marks = dict.fromkeys("AB", day("2024-05-02"))
    batch_id = BatchId("stream", 0)
    assert marks() == initial_marks
    table.append(
        make_df(spark, "stock_price", [make_bar("A", "2025-01-02", 1.0)]), batch_id
    )
    table.upsert(
        make_df(
            spark, "stock_price", [make_bar(code, "2023-01-02", 1.0) for code in "BC"]
        )
    )
    assert marks() == initial_marks | {"A": day("2025-01-02"), "C": day("2023-01-02")}
    assert marks(before=batch_id) == initial_marks
    table.replace(make_df(spark, "stock_price", EXISTING_BARS[:1]))
    assert marks() == {"A": day("2023-05-02")}


def test_high_water_marks_update_without_full_table_scan(spark, table, monkeypatch):
    get_latest_dates(table)
    cached_version = table.version()
    new_bars = [make_bar("A", "2024-05-03", 1.0)]
    table.append(make_df(spark, "stock_price", new_bars))
    assert_rows(table.keys_written(cached_version, table.version()), [new_bars[0][:2]])
    monkeypatch.setattr(
        table, "read", lambda **_: pytest.fail("The whole table was read.")
    )
    assert_rows(
        get_latest_dates(table), [("A", day("2024-05-03")), ("B", day("2024-05-02"))]
    )


def test_compaction_preserves_rows_and_reduces_file_count(spark, table):
    table.append(make_df(spark, "stock_price", [make_bar("A", "2024-05-03", 1.0)]))
    snapshot_df = table.read()
    assert table.superseded_folders() == []
    table.compact()
    assert_rows(table.read(), collect_sorted_rows(snapshot_df))
    assert len(table.read().inputFiles()) < len(snapshot_df.inputFiles())
    assert len(table.superseded_folders()) == 2


def test_version_log_rejects_conflicting_commit(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    for version in range(1, 20):
        assert version_log.latest() == version - 1
        version_log.publish(version, {"writer": "first"})
    with pytest.raises(ConcurrentWriteError):
        version_log.publish(19, {"writer": "second"})
    assert version_log.load(version_log.latest()) == {"writer": "first"}


def test_upsert_into_clone_leaves_source_unchanged(spark, warehouse, tmp_path):
    source_path = Path(
        write_table(tmp_path / "with space", "stock_price", EXISTING_BARS)
    )
    original_bytes = source_path.read_bytes()
    warehouse.adopt(str(source_path.parent)).create_tables().adopt(
        str(source_path.parent)
    )
    clone = Warehouse(spark, str(tmp_path / "copy")).adopt(warehouse.root)
    clone.stock_price.upsert(
        make_df(spark, "stock_price", [make_bar("B", "2024-05-02", 9.0)])
    )

    assert_rows(
        clone.stock_price.read(), [*EXISTING_BARS[:2], make_bar("B", "2024-05-02", 9.0)]
    )
    assert_rows(warehouse.stock_price.read(), EXISTING_BARS)
    assert source_path.read_bytes() == original_bytes and list(
        source_path.parent.iterdir()
    ) == [source_path]


def test_warehouse_is_relocatable(spark, table, warehouse, tmp_path):
    relocated_warehouse = Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "elsewhere"))
    )
    df = relocated_warehouse.stock_price.read()
    assert_rows(df, EXISTING_BARS)
    assert all("elsewhere" in file for file in df.inputFiles())


def test_log_ids_increase_in_insertion_order(warehouse):
    entries = [
        LogEntry("t", 2**40, "first"),
        LogEntry("t", 0, "it's second"),
        LogEntry("u", 1, ""),
    ]
    warehouse.log(entries[:2])
    warehouse.log(entries[2:])
    log_df = warehouse.update_log.read().dropna().drop("run_time")
    assert_rows(log_df, [(n, *entry) for n, entry in enumerate(entries, start=1)])


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    texts = ["", None, " 银行 ", 'a,"b"', "a\r\nb", "a\rb", "\\", '\\"', "#x", '""']
    rows = list(zip(texts, [None, 0.1 + 0.2, 1e-300, -0.0, 2.0**70] * 2))
    folder = CsvFolder(spark, str(tmp_path))
    assert folder.publish({"t": make_df(spark, "text string, x double", rows)}) == {
        "t": len(rows)
    }
    assert sorted(folder.read("t").collect(), key=lambda r: repr(r[0])) == sorted(
        rows, key=lambda r: repr(r[0])
    )


def test_csv_datasets_are_replaced_atomically(spark, tmp_path):
    folder = CsvFolder(spark, str(tmp_path))
    original_df = make_df(spark, "stock_price", EXISTING_BARS)
    with pytest.raises(InputError):
        folder.read("a")
    folder.publish({"a": original_df, "b": original_df})
    with pytest.raises(SparkRuntimeException):
        folder.publish(
            {"a": original_df.limit(0), "b": inject_task_failure(original_df, "close")}
        )
    assert_rows(folder.read("a"), EXISTING_BARS)

    folder.publish({"a": original_df.limit(0)})
    assert folder.read("a").isEmpty()
    (part_file,) = Path(folder.location().removeprefix("file:"), "a").glob("*.csv")
    assert part_file.read_text().startswith("code,date,open")


def test_fixed_path_datasets_are_replaced_without_stale_data(spark, tmp_path):
    folder = FixedCsvFolder(spark, str(tmp_path))
    original_df = make_df(spark, "stock_price", EXISTING_BARS)
    with pytest.raises(InputError):
        folder.read("a")
    folder.publish({"a": original_df.repartitionByRange(3, "close"), "b": original_df})
    with pytest.raises(SparkRuntimeException):
        folder.publish(
            {"a": original_df.limit(0), "b": inject_task_failure(original_df, "close")}
        )
    assert_rows(folder.read("a"), EXISTING_BARS)

    folder.publish({"a": original_df.filter("code = 'B'").coalesce(1)})
    line_counts = [
        part_file.read_text().count("\n")
        for part_file in sorted(tmp_path.glob("a/*.csv"))
    ]
    assert line_counts == [2, 0, 0]
    assert_rows(folder.read("a"), EXISTING_BARS[2:])
    assert_rows(folder.read("b"), EXISTING_BARS)
    assert {
        part_file.parent.name for part_file in tmp_path.rglob("part-?????.csv")
    } == {"a", "b"}
