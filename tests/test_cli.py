"""End-to-end tests of the warehouse lifecycle through the CLI."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotemill.cli import QUERIES, main
from tests.helpers import make_raw_bar, get_sample_dir, write_table


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture
def inputs() -> tuple:
    return "--inputs", get_sample_dir("sf0.001")


def test_bootstrap_update_check_and_export(run, inputs, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    write_table(
        tmp_path / "landing",
        "raw_bars",
        [make_raw_bar(1, "streamed", "2025-01-10", "1")],
    )

    bootstrap_stats = run("bootstrap", *inputs, *warehouse_args, "--no-checks")
    refresh_stats = run("refresh", *inputs, *warehouse_args, "--today", "2025-01-10")
    backfill_stats = run("backfill", *inputs, *warehouse_args)
    run("stream", "new-bars", "--landing", tmp_path / "landing", *warehouse_args)
    assert (
        run("check", *warehouse_args)["date_missing_against_hs300"]
        == backfill_stats["missing_after"]
    )
    assert run("compact", *warehouse_args)["stock_price"]

    n_bars = (
        bootstrap_stats["stock_price_rows"]
        + refresh_stats["bar_rows"]
        + backfill_stats["repaired"]
        + 1
    )
    row_counts = {
        table["table_name"]: table["n_rows"] for table in run("status", *warehouse_args)
    }
    export_stats = run("export", *warehouse_args, "--out", tmp_path / "export")
    assert row_counts["stock_price"] == export_stats["rows"] == n_bars
    run(
        "sql",
        "SELECT count(*) AS n FROM stock_price",
        *warehouse_args,
        "--out",
        tmp_path / "count"
    )
    assert pq.read_table(tmp_path / "count").to_pylist() == [{"n": n_bars}]

    report_stats = run("report", *warehouse_args, "--out", tmp_path / "report")
    run(
        "query",
        "annual_price_volume",
        "--data",
        warehouse_args[1],
        "--out",
        tmp_path / "result",
    )
    assert pq.read_table(tmp_path / "result").num_rows == report_stats["query2_rows"]


def test_offline_bootstrap_from_cached_downloads(run, inputs, tmp_path):
    assert run("cache-market", *inputs, "--out", tmp_path / "caches" / "market")[
        "replaced"
    ]
    run("cache-macro", *inputs, "--out", tmp_path / "caches" / "macro")
    offline_args = (
        "--cache-folder",
        tmp_path / "caches",
        "--no-macro-source",
        "--no-checks",
    )
    assert all(
        run("bootstrap", *inputs, "--warehouse", tmp_path / "w", *offline_args).values()
    )


def test_partial_initial_load_then_reload_of_remaining_dates(run, inputs, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    today_args = ("--today", "2025-01-10")
    folder_args = ("--caches", tmp_path / "caches", "--out", tmp_path / "report")
    run(
        "first-run",
        *inputs,
        *warehouse_args,
        *today_args,
        *folder_args,
        "--bars-end",
        "2024-12-20"
    )
    assert run("latest-date", "stock_price", *warehouse_args) == {
        "latest_date": "2024-12-20"
    }
    assert (tmp_path / "report" / "yield_spread" / "part-00000.csv").exists()

    run("reload", *inputs, *warehouse_args, *today_args, "--bars-start", "2024-12-21")
    latest_in_2024 = run(
        "latest-date", "stock_price", *warehouse_args, "--where", "year(date) = 2024"
    )
    assert latest_in_2024 == {"latest_date": "2024-12-31"}
    assert run("profile-history", *inputs, *warehouse_args)["versions_written"]


def test_missing_warehouse_path_exits_with_error(run, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("check", "--warehouse", tmp_path / "absent")


def test_documented_queries_match_registered_queries():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        QUERIES
    )
