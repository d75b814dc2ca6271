"""End-to-end tests for the batch jobs: output tables, logs, files and failure handling."""

import csv
import logging
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotemill import runtime
from quotemill.defaults import BENCHMARK
from quotemill.errors import InputError
from quotemill.operators.normalize import keyed_records
from quotemill.plans import (
    bootstrap,
    caches,
    downloads,
    export,
    maintenance,
    profiles,
    report,
)
from quotemill.plans.loads import load_from_payloads, load_from_provider
from quotemill.plans.refresh import daily_refresh
from quotemill.sources.csv_files import read_csv_folder
from quotemill.sources.inputs import Inputs
from quotemill.sources.payloads import PAYLOAD_INDEX, PAYLOAD_QUARANTINE, parse_payloads
from quotemill.sources.provider import ProviderFeed
from quotemill.storage.csv_folder import CsvFolder, FixedCsvFolder
from quotemill.storage.warehouse import RECOVERED_LOAD_NOTE
from tests.helpers import (
    NO_AUTOMATIC_BROADCAST,
    SimulatedCrash,
    assert_rows,
    make_bar,
    day,
    make_df,
    read_update_log,
    make_monthly_rows,
    payload,
    profile,
    make_raw_bar,
    response,
    collect_sorted_rows,
    session_settings,
    stop_before_writing,
    write_table,
)

TODAY = day("2025-01-10")


@pytest.fixture
def inputs(tmp_path) -> Inputs:
    """Write job inputs where stock A has cached bars for Jan 2 and 4, provider bars for 4 and 5."""
    folder = tmp_path / "landed"
    benchmark_bars = [
        make_raw_bar(n, BENCHMARK, f"2024-01-0{n}", "100") for n in (2, 3, 4)
    ]
    stock_bars = [
        make_raw_bar(5, "A", "2024-01-02", "10"),
        make_raw_bar(6, "A", "2024-01-04", "15"),
    ]
    responses = [
        response(BENCHMARK, []),
        response("A", [["2024-01-04", "A", "99"], ["2024-01-05", "A", "16"]]),
        response("A", [[' 银行, "A" ']], kind="basic"),
    ]
    macro_values = {"2024-01-15": "1", "2024-03-15": "3"}
    write_table(folder, "raw_bars", benchmark_bars + stock_bars)
    write_table(folder, "raw_profiles", [(1, "A", "cached name", None, None, None)])
    write_table(folder, "watchlist", [("A",), ("B",)])
    write_table(folder, "macro_payloads", [payload(1, "DGS10", macro_values)])
    write_table(folder, "provider_responses", responses)
    return Inputs.in_folder(str(folder))


def test_bootstrap_rerun_only_appends_log_rows(inputs, warehouse):
    counts = {"macro_rows": 3, "stock_price_rows": 5, "stock_info_rows": 2}
    findings = {"dq_date_missing_against_hs300": 1, "dq_price_anomaly": 1}
    assert [bootstrap.bootstrap(inputs, warehouse) for _ in range(2)] == [
        counts | findings
    ] * 2
    assert [table.read().count() for table in warehouse.tables] == [3, 5, 2, 6, 2]
    assert read_update_log(warehouse)[3:] == [
        ("macro_data", 3, "initial load"),
        ("stock_price", 5, "initial load from cache"),
        ("stock_info", 2, "initial load from cache"),
    ]
    audit_df = warehouse.data_quality.read().select("id", "created_at").dropna()
    assert audit_df.select("id").distinct().count() == 2
    cached_df = bootstrap.macro_cache(warehouse).read(bootstrap.MACRO_CACHE_FILE)
    assert_rows(cached_df, make_monthly_rows("DGS10", [1.0, 1.0, 3.0]))


def test_bootstrap_without_payloads_uses_macro_cache_if_present(
    spark, inputs, warehouse
):
    offline_inputs = replace(inputs, macro_payloads=None)
    counts = bootstrap.bootstrap(offline_inputs, warehouse, check_quality=False)
    assert counts == {"macro_rows": 0, "stock_price_rows": 5, "stock_info_rows": 2}
    assert [table for table, *_ in read_update_log(warehouse)] == [
        "stock_price",
        "stock_info",
    ]

    cached_df = make_df(spark, "macro_data", make_monthly_rows("S", [7.0]))
    bootstrap.macro_cache(warehouse).publish({bootstrap.MACRO_CACHE_FILE: cached_df})
    bootstrap.bootstrap(offline_inputs, warehouse, check_quality=False)
    assert_rows(warehouse.macro_data.read(), make_monthly_rows("S", [7.0]))


def test_bootstrap_writes_nothing_if_input_or_column_is_missing(inputs, warehouse):
    with pytest.raises(InputError, match="raw_profiles"):
        bootstrap.bootstrap(
            replace(inputs, raw_profiles=f"{inputs.raw_profiles}.gone"), warehouse
        )
    pq.write_table(
        pq.read_table(inputs.raw_bars).drop_columns("volume"), inputs.raw_bars
    )
    with pytest.raises(InputError, match="volume"):
        bootstrap.bootstrap(inputs, warehouse)
    assert not Path(warehouse.root).exists()


def test_failed_macro_refresh_does_not_roll_back_reload(
    inputs, warehouse, monkeypatch, caplog
):
    monkeypatch.setattr(bootstrap, "load_macro", lambda *_: 1 / 0)
    sizes = bootstrap.reload(inputs, warehouse)
    assert ("stock_price", 0, 5) in collect_sorted_rows(sizes) and (
        "update_log",
        0,
        3,
    ) in collect_sorted_rows(sizes)
    assert "macro refresh failed" in caplog.text


def assert_refreshed_from_provider(warehouse) -> None:
    assert_rows(
        warehouse.macro_data.read(), make_monthly_rows("DGS10", [1.0, 1.0, 3.0])
    )
    assert_rows(warehouse.stock_price.read().select("close"), [(99.0,), (16.0,)])
    assert_rows(warehouse.stock_info.read().select("name"), [(' 银行, "A" ',), (None,)])


def test_refresh_is_idempotent_and_logs_each_run(inputs, warehouse):
    results = [daily_refresh(inputs, warehouse, TODAY) for _ in range(2)]
    assert results == [(3, 2, False), (0, 0, False)]
    assert [count for _, count, _ in read_update_log(warehouse)] == [3, 2, 2, 0, 0, 2]
    assert_refreshed_from_provider(warehouse)


@pytest.mark.parametrize(
    ("table", "unlogged"),
    [
        ("macro_data", []),
        ("payload_index", []),
        ("update_log", [("macro_data", 3, RECOVERED_LOAD_NOTE)]),
        ("stock_price", []),
        ("stock_info", [("stock_price", 2, RECOVERED_LOAD_NOTE)]),
    ],
)
def test_refresh_rerun_recovers_from_crash_at_any_step(
    inputs, warehouse, table, unlogged
):
    warehouse.create_tables()
    with stop_before_writing(table), pytest.raises(SimulatedCrash):
        daily_refresh(inputs, warehouse, TODAY)
    log_before_retry = collect_sorted_rows(warehouse.update_log.read())
    assert warehouse.sizes().count() == 5

    daily_refresh(inputs, warehouse, TODAY)
    assert_refreshed_from_provider(warehouse)
    log = collect_sorted_rows(warehouse.update_log.read())
    assert log[: -3 - len(unlogged)] == log_before_retry
    assert [row[0] for row in log] == list(range(1, len(log) + 1))
    assert [
        entry for entry in read_update_log(warehouse) if RECOVERED_LOAD_NOTE in entry
    ] == unlogged
    totals = dict(
        warehouse.update_log.read().groupBy("table_name").sum("inserted_rows").collect()
    )
    assert totals == {"macro_data": 3, "stock_price": 2, "stock_info": 2}


@pytest.mark.parametrize("settings", [{}, NO_AUTOMATIC_BROADCAST])
def test_macro_load_parses_only_new_payloads_or_those_with_open_months(
    spark, inputs, warehouse, monkeypatch, settings
):
    landed_payloads, parsed_ids = [], []

    def spy_parse_payloads(payloads):
        parsed_ids[:] = sorted({row.payload_id for row in payloads.collect()})
        return parse_payloads(payloads)

    def load(*new_payloads, lookback_months=0):
        landed_payloads.extend(new_payloads)
        write_table(
            Path(inputs.macro_payloads).parent, "macro_payloads", landed_payloads
        )
        with session_settings(spark, settings):
            return load_from_payloads(inputs, warehouse, lookback_months), parsed_ids

    monkeypatch.setattr("quotemill.sources.payloads.parse_payloads", spy_parse_payloads)
    january = payload(5, "S", {"2024-01-15": "1"})
    february = payload(6, "S", {"2024-02-15": "2"})
    bad_date = payload(7, "S", {"2024-02-30": "9"})
    null_value = payload(8, "T", {"2024-02-15": "."})
    assert load(january, february, february, bad_date, null_value) == (2, [5, 6, 7, 8])
    # A late-arriving payload with a lower id adds January for T, which is forward-filled into
    # the still-open February.
    assert load(payload(1, "T", {"2024-01-15": "7"})) == (2, [1, 8])
    assert load(payload(9, "S", {"2024-02-20": "3"})) == (0, [9])
    assert load() == (0, [])
    assert load(lookback_months=1) == (1, [6, 8, 9])
    assert_rows(
        warehouse.macro_data.read(),
        make_monthly_rows("S", [1.0, 3.0]) + make_monthly_rows("T", [7.0, 7.0]),
    )
    assert warehouse.table(PAYLOAD_INDEX).read().count() == 6
    assert_rows(warehouse.table(PAYLOAD_QUARANTINE).read().select("payload_id"), [(7,)])


def test_refresh_cleans_up_only_its_own_staging_files(
    inputs, warehouse, tmp_path, monkeypatch
):
    shared_dir = tmp_path / "shared"
    (shared_dir / "staged-by-another-job").mkdir(parents=True)
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(shared_dir))
    daily_refresh(inputs, warehouse, TODAY)
    assert [path.name for path in shared_dir.iterdir()] == ["staged-by-another-job"]
    assert_refreshed_from_provider(warehouse)


def test_iterate_until_retains_only_latest_staged_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))
    staged_counts = []

    def has_single_row(df) -> bool:
        staged_counts.append(len(list(tmp_path.iterdir())))
        return df.count() == 1

    with runtime.staging_scope():
        result = runtime.iterate_until(
            spark.range(4),
            lambda df: df.selectExpr("id div 2 AS id").distinct(),
            has_single_row,
        )
        assert collect_sorted_rows(result) == [(0,)]
    assert staged_counts == [1, 1, 1] and not list(tmp_path.iterdir())


def test_refresh_falls_back_to_cache_when_provider_lacks_benchmark(inputs, warehouse):
    write_table(Path(inputs.raw_bars).parent, "provider_responses", [response("A", [])])
    assert daily_refresh(replace(inputs, macro_payloads=None), warehouse, TODAY) == (
        0,
        5,
        True,
    )
    assert read_update_log(warehouse) == [
        ("macro_data", 0, "skip macro update: no source configured"),
        ("stock_price", 5, "incremental load from local cache"),
        ("stock_info", 2, "refresh stock_info"),
        ("stock_price", 5, "fallback: local cache (InputError)"),
    ]


@pytest.mark.parametrize(
    ("broken", "closes"), [("stock_price", [10.0, 15.0]), ("stock_info", [99.0, 16.0])]
)
def test_refresh_falls_back_to_cache_when_provider_load_fails_mid_write(
    inputs, warehouse, monkeypatch, broken, closes
):
    def fail_while_writing(*args):
        with stop_before_writing(broken, OSError):
            return load_from_provider(*args)

    monkeypatch.setattr(
        "quotemill.plans.refresh.load_from_provider", fail_while_writing
    )
    assert daily_refresh(inputs, warehouse, TODAY).used_cache
    bars = warehouse.stock_price.read()
    assert_rows(bars.filter("code = 'A'").select("close"), zip(closes))
    assert_rows(warehouse.stock_info.read().select("name"), [("cached name",), (None,)])
    *loads, fallback = (
        entry for entry in read_update_log(warehouse) if entry[0] == "stock_price"
    )
    assert sum(count for _, count, _ in loads) == bars.count()
    assert fallback[2] == "fallback: local cache (OSError)"


def test_refresh_raises_when_macro_step_or_both_market_sources_fail(inputs, warehouse):
    missing_path = f"{inputs.raw_bars}.gone"
    for invalid_inputs in (
        replace(inputs, macro_payloads=missing_path),
        replace(
            inputs,
            macro_payloads=None,
            provider_responses=missing_path,
            raw_bars=missing_path,
        ),
    ):
        with pytest.raises(InputError):
            daily_refresh(invalid_inputs, warehouse, TODAY)
        assert warehouse.stock_price.read().isEmpty()


def test_backfilled_days_are_removed_from_quality_findings(spark, warehouse):
    stored_bars = [make_bar(BENCHMARK, f"2024-01-0{n}", 1.0) for n in (2, 3, 4, 5)]
    stored_bars += [make_bar("A", "2024-01-02", 1.0), make_bar("A", "2024-01-05", 1.0)]
    source_bars = [make_raw_bar(n, "A", f"2024-01-0{n}", "1.1") for n in (3, 5, 6)]
    records = keyed_records(
        make_df(
            spark, "raw_bars", [*source_bars, make_raw_bar(0, "A", "20240103", "9")]
        )
    )
    warehouse.stock_price.append(make_df(spark, "stock_price", stored_bars))
    assert maintenance.refresh_quality(warehouse) == {"date_missing_against_hs300": 2}

    result = maintenance.backfill_missing_days(records, warehouse)
    assert_rows(result, [("A", 2, 1, 1)])
    backfilled_bar = ("A", day("2024-01-03"), 1.0, 2.0, 1.0, 1.1, 100.0, 1.1)
    assert_rows(warehouse.stock_price.read(), [*stored_bars, backfilled_bar])
    assert maintenance.refresh_quality(warehouse) == {"date_missing_against_hs300": 1}


def test_warehouse_can_be_rebuilt_from_csv_caches(spark, inputs, warehouse, tmp_path):
    market, macro = (
        CsvFolder(spark, str(tmp_path / name)) for name in ("market", "macro")
    )
    feed = ProviderFeed.from_inputs(spark, inputs)
    assert caches.build_market_caches(feed, market, TODAY)
    assert not caches.build_market_caches(
        replace(feed, benchmark="absent"), market, TODAY
    )
    caches.build_macro_caches(inputs.read(spark, "macro_payloads"), macro)

    market_files, macro_files = (
        read_csv_folder(spark, f.location()) for f in (market, macro)
    )
    bootstrap.bootstrap_from_files(
        market_files.union(macro_files), feed.watchlist, warehouse
    )
    assert_refreshed_from_provider(warehouse)


def test_summarize_market_caches_raises_when_caches_are_missing(spark, tmp_path):
    with pytest.raises(InputError):
        caches.summarize_market_caches(CsvFolder(spark, str(tmp_path)))


def test_first_run_can_be_rerun_even_without_provider(
    spark, inputs, warehouse, tmp_path
):
    def run(cache_folder: str) -> dict:
        cache, reports = (
            FixedCsvFolder(spark, str(tmp_path / n)) for n in (cache_folder, "out")
        )
        return downloads.first_run(inputs, cache, warehouse, reports, TODAY)

    metrics = run("caches")
    assert run("caches") == metrics
    parts = (tmp_path / "caches" / caches.MARKET_CACHES["stock_bars"]).glob("*.csv")
    assert "".join(part.read_text() for part in parts).count("2024-01-05,A") == 1
    assert len(list((tmp_path / "caches").iterdir())) == 5

    write_table(Path(inputs.raw_bars).parent, "provider_responses", [response("A", [])])
    assert run("caches") == metrics
    assert_refreshed_from_provider(warehouse)
    with pytest.raises(InputError):
        run("no earlier caches")


def test_reload_period_preserves_rows_outside_period(inputs, warehouse):
    bootstrap.bootstrap(
        replace(inputs, macro_payloads=None), warehouse, check_quality=False
    )
    end_date = day("2024-01-04")
    period = downloads.Period(
        day("2024-01-02"), end_date, macro_start=day("2024-02-01")
    )
    with pytest.raises(InputError):
        downloads.reload_period(
            inputs, warehouse, TODAY, replace(period, macro_end=end_date)
        )
    for _ in range(2):
        downloads.reload_period(inputs, warehouse, TODAY, period)
    closes = warehouse.stock_price.read().filter("code = 'A'").select("close")
    assert_rows(closes, [(10.0,), (99.0,)])
    assert_rows(warehouse.macro_data.read(), [(day("2024-03-31"), "DGS10", 3.0)])
    assert [count for _, count, _ in read_update_log(warehouse)[2:]] == [1, 1, 1, 1]


def test_incremental_runs_extend_profile_history(spark, warehouse):
    warehouse.stock_info.append(
        make_df(spark, "stock_info", [profile("A", "Steel"), profile("Z")])
    )
    responses = [
        *(response(BENCHMARK, [], run) for run in (1, 2, 3, 5)),
        response("A", [["A Ltd"]], 1, kind="basic"),
        response("A", [["Coal"]], 2, kind="industry"),
        response("A", [], 3, kind="industry"),
        response("B", [None], 3, kind="basic"),
        response("A", [["from a run without the benchmark"]], 4, kind="basic"),
        response("A", [["New"]], 5, kind="basic"),
    ]
    write_counts = []
    for last_run in (2, 5, 5):
        landed_df = make_df(
            spark, "provider_responses", [r for r in responses if r[0] <= last_run]
        )
        feed = ProviderFeed(landed_df, make_df(spark, "watchlist", ["A", "B"]))
        write_counts.append(profiles.extend_profile_history(feed, warehouse))
    assert write_counts == [3, 3, 0]
    assert_rows(
        warehouse.table(profiles.PROFILE_HISTORY).read().drop("list_date"),
        [
            ("A", 1, "A Ltd", "Steel", None, 2),
            ("A", 2, "A Ltd", "Coal", 2, 5),
            ("A", 3, "New", "Coal", 5, None),
            ("B", 1, None, None, 3, None),
            ("Z", 1, "Z Ltd", None, None, None),
        ],
    )


def test_macro_caches_require_at_least_one_series(spark, inputs, tmp_path):
    folder = CsvFolder(spark, str(tmp_path / "macro"))
    with pytest.raises(InputError):
        caches.build_macro_caches(
            inputs.read(spark, "macro_payloads"), folder, ["absent"]
        )
    assert not folder.exists()


def read_csv_part_records(folder: CsvFolder, name: str) -> list[list[list[str]]]:
    parts = sorted(Path(folder.location().removeprefix("file:"), name).glob("*.csv"))
    return [
        list(csv.reader(part.read_text("utf-8").splitlines()))[1:] for part in parts
    ]


def test_export_caps_part_count_to_keep_file_names_sortable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(export, "_MAX_PARTS", 3)
    rows = [
        make_bar(code, f"2024-01-{n:02d}", 1.0) for code in "ABC" for n in range(1, 11)
    ]
    folder = CsvFolder(spark, str(tmp_path))
    export.export_bars(make_df(spark, "stock_price", rows[::-1]), folder)
    assert len(read_csv_part_records(folder, export.EXPORT_NAME)) == 3
    assert_rows(
        export.read_export_with_row_numbers(folder),
        [(n, *row) for n, row in enumerate(rows, 1)],
    )


def test_export_is_sorted_across_part_files(spark, tmp_path, caplog):
    codes = [" z", "A", "a", "～", "\U0001f600"]
    rows = [
        make_bar(code, f"2024-01-{n}", 1.0) for code in codes for n in range(10, 30)
    ]
    folder = CsvFolder(spark, str(tmp_path))
    no_coalesce = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce), caplog.at_level(
        logging.INFO, "quotemill"
    ):
        assert (
            export.export_bars(make_df(spark, "stock_price", rows[::-1]), folder) == 100
        )

    parts = read_csv_part_records(folder, export.EXPORT_NAME)
    assert len(parts) > 1
    assert [r[:2] for part in parts for r in part] == [
        [code, str(dt)] for code, dt, *_ in rows
    ]
    assert_rows(
        export.read_export_with_row_numbers(folder),
        [(n, *row) for n, row in enumerate(rows, 1)],
    )
    assert (
        "head  z 2024-01-14" in caplog.text
        and f"tail {codes[-1]} 2024-01-25" in caplog.text
    )


def test_report_has_zero_counts_for_empty_warehouse(spark, warehouse, tmp_path):
    tables = (
        t.read()
        for t in (warehouse.stock_price, warehouse.stock_info, warehouse.macro_data)
    )
    folder = CsvFolder(spark, str(tmp_path / "report"))
    metrics = report.write_analysis_report(*tables, folder, TODAY)
    assert list(metrics.values()) == [0] * 6 + [None] * 2
    assert read_csv_part_records(folder, "annual_excess_return") == [[]]
