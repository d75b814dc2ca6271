"""Test queries on small inputs against hand-calculated results, independent of any SQL."""

from datetime import date

import pytest

from quotemill.cli import QUERIES
from quotemill.defaults import BENCHMARK, POLICY_RATE
from quotemill.schemas import SCHEMAS_BY_NAME
from tests.helpers import (
    assert_rows,
    make_bar,
    day,
    parse_utc_timestamp,
    month_end,
    make_monthly_rows,
    payload,
    make_bars_from_returns,
    profile,
    make_raw_bar,
    response,
    write_table,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list):
        for table in SCHEMAS_BY_NAME:
            write_table(tmp_path, table, tables.get(table, []))
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_monthly_bars_skip_nulls_but_not_zeros(run):
    bars = [
        ("A", day("2024-02-01"), None, 5.0, 0.0, 4.0, 10.0, 4.0),
        ("A", day("2024-02-02"), 3.0, 9.0, 2.0, 6.0, None, None),
        ("A", day("2024-02-05"), 7.0, None, None, None, 5.0, None),
        ("A", day("2024-04-01"), *[None] * 6),
    ]
    february = ("A", day("2024-02-29"), 3.0, 9.0, 0.0, 6.0, 15.0, 4.0, 3)
    april = ("A", day("2024-04-30"), *[None] * 6, 1)
    assert_rows(run("monthly_bars", stock_price=bars), [february, april])


def test_rolling_window_covers_last_twenty_bars(run):
    result = run(
        "rolling_return_stats",
        stock_price=make_bars_from_returns("A", [1.0] + [0.0] * 20),
    )
    # One return of 1 and nineteen of 0: mean = 0.05, variance = 0.05 - 0.0025.
    expected = [
        (day("2024-01-01"), 100.0, 0, None, None),
        (day("2024-01-03"), 500 / 3, 2, 0.5, 0.5),
        (day("2024-01-21"), 200.0, 20, 0.05, 0.0475**0.5),
        (day("2024-01-22"), 200.0, 20, 0.0, 0.0),
    ]
    assert_rows(
        result.filter("day(date) IN (1, 3, 21, 22)").drop("code", "avg_volume"),
        expected,
    )


def test_best_and_worst_excess_returns_break_ties_by_ascending_code(run):
    returns = {BENCHMARK: 0.25, "a": 0.5, "B": 0.5, "C": -0.5}
    bars = [
        row
        for code, ret in returns.items()
        for row in make_bars_from_returns(code, [ret])
    ]
    result = run("top_excess_returns", stock_price=bars, stock_info=[profile("C")])
    tied_rows = [("B", None, 0.25), ("a", None, 0.25)]
    worst_row = ("C", "C Ltd", -0.75)
    rows_by_side = {"best": [*tied_rows, worst_row], "worst": [worst_row, *tied_rows]}
    expected = [
        ("2024", side, rank, *row)
        for side, rows in rows_by_side.items()
        for rank, row in enumerate(rows, 1)
    ]
    assert_rows(result, expected)


def test_market_model_fits_linear_returns_and_excludes_outliers(run):
    market_returns = [0.01, -0.02] * 10 + [0.01]
    stock_returns = [0.001 + 2 * ret for ret in market_returns[:20]] + [0.5]
    bars = (
        make_bars_from_returns(BENCHMARK, market_returns)
        + make_bars_from_returns("A", stock_returns)
        + make_bars_from_returns("B", stock_returns[:19])
    )
    assert_rows(
        run("market_model_fit", stock_price=bars), [("A", "2024", 20, 0.001, 2.0, 1.0)]
    )


def test_industry_index_compounds_mean_return_excluding_outliers(run):
    bars = (
        make_bars_from_returns("A", [0.1, -0.1])
        + make_bars_from_returns("B", [0.0, 0.5])
        + make_bars_from_returns("C", [0.02])
    )
    profiles = [profile("A", "Coal"), profile("B", "Coal"), profile("C", "")]
    expected = [
        ("Coal", day("2024-01-02"), 2, 1, 0, 0.05, 105.0),
        ("Coal", day("2024-01-03"), 1, 0, 1, -0.1, 94.5),
        ("unknown", day("2024-01-02"), 1, 1, 0, 0.02, 102.0),
    ]
    assert_rows(run("industry_index", stock_price=bars, stock_info=profiles), expected)


def test_return_is_assigned_to_rate_regime_of_its_end_date(run):
    closes = {
        "01-30": 100.0,
        "01-31": 100.0,
        "02-01": 110.0,
        "02-02": 143.0,
        "03-01": 71.5,
    }
    bars = [
        make_bar("A", f"2024-{month_day}", close) for month_day, close in closes.items()
    ]
    rates = make_monthly_rows(POLICY_RATE, [1.0, 2.0])
    result = run("stock_returns_by_rate_regime", stock_price=bars, macro_data=rates)
    expected = [("flat", 1, 0.0, 0.0), ("hike", 2, 0.2, 0.1), ("unknown", 1, -0.5, 0.0)]
    assert_rows(result.drop("industry"), expected)


def test_forecast_extrapolates_alternating_and_linear_series(run):
    series = make_monthly_rows("zigzag", [0.0, 1.0] * 7) + make_monthly_rows(
        "line", [2.0 * n for n in range(14)]
    )
    result = run(
        "macro_next_month_forecast",
        macro_data=series + make_monthly_rows("short", [1.0] * 13),
    )
    forecast_date = day("2025-03-31")
    expected = [
        ("zigzag", 12, 0.0, -1.0, forecast_date, 0.0),
        ("line", 12, 2.0, 0.0, forecast_date, 28.0),
    ]
    assert_rows(result, expected)


def test_quality_scorecard_normalizes_findings_by_expected_days(run):
    bars = make_bars_from_returns(BENCHMARK, [0.0] * 4) + [
        make_bar("B", "2024-01-03", 1.0)
    ]
    bars += [make_bar("A", "2024-01-01", 10.0), make_bar("A", "2024-01-04", 13.0, None)]
    result = run("quality_scorecard", stock_price=bars, stock_info=[profile("A")])
    assert_rows(result, [("A", "A Ltd", 2, 1, 1, 2, 1.0), ("B", None, 1, 0, 0, 0, 0.0)])


def test_audit_reports_corrections_and_backfills_up_to_watermark(run):
    stored_bars = [
        ("A", date(2024, 1, n), 1.0, 2.0, 1.0, None, 100.0, None) for n in (2, 4)
    ]
    closes = {2: "junk", 3: "7", 4: "8", 5: "9"}
    raw_bars = [
        make_raw_bar(n, "A", f"2024-01-0{n}", close) for n, close in closes.items()
    ]
    expected = [
        ("A", day("2024-01-03"), "backfill", None, None, 7.0),
        ("A", day("2024-01-04"), "correction", "close", None, 8.0),
    ]
    assert_rows(
        run("bar_corrections_audit", stock_price=stored_bars, raw_bars=raw_bars),
        expected,
    )


def test_macro_revision_audit_reports_changes_and_ignores_missing_observations(run):
    values = {
        "2024-01-09": "1",
        "2024-02-09": "2.5",
        "2024-03-09": "3",
        "2024-04-09": ".",
    }
    stored_rows = make_monthly_rows("S", [1.0, 2.0, None, 4.0, 5.0])
    payloads = [payload(1, "S", values)]
    result = run(
        "macro_revision_audit", macro_data=stored_rows, macro_payloads=payloads
    )
    expected = [
        ("S", day("2024-02-29"), 2.0, 2.5, 0.5),
        ("S", day("2024-03-31"), None, 3.0, None),
    ]
    assert_rows(result, expected)


def test_reconciliation_compares_only_bars_present_in_both_sources(run):
    provider_response = response("A", [[f"2024-01-0{n}", "A", "5"] for n in (2, 3, 4)])
    cached_bars = [
        (
            n,
            1,
            parse_utc_timestamp("2025-01-06"),
            "stock",
            f"2024-01-0{n}",
            "A",
            None,
            None,
            None,
            close,
            None,
        )
        for n, close in ((3, "5.0"), (4, "6"), (5, "6"))
    ]
    responses = [response(BENCHMARK, []), provider_response]
    tables = {
        "provider_responses": responses,
        "raw_bars": cached_bars,
        "watchlist": ["A"],
    }
    result = run("provider_cache_reconciliation", **tables)
    assert_rows(result, [("A", day("2024-01-04"), "close", 5.0, 6.0)])


def test_consistency_findings_list_all_violated_rules(run):
    quotes = {
        "sound": (2.0, 2.0, 1.0, 1.0, 0.0),
        "unknown": (None, None, 1.0, 5.0, None),
        "upside down": (1.5, 1.0, 2.0, None, 1.0),
        "negative": (1.0, 2.0, 1.0, 0.0, -1.0),
    }
    bars = [(code, day("2024-01-02"), *values, None) for code, values in quotes.items()]
    expected = [
        ("upside down", "high_below_low,open_outside_range"),
        ("negative", "price_not_positive,close_outside_range,negative_volume"),
    ]
    assert_rows(
        run("bar_consistency_findings", stock_price=bars).drop("date"), expected
    )


def test_update_log_audit_does_not_double_count_fallback_loads(run):
    notes = [None, "fallback: local cache", " fallback:", "skipped", "Skip"]
    log_rows = [
        (n, parse_utc_timestamp("2025-01-06 23:59"), "t", 10**n, note)
        for n, note in enumerate(notes)
    ]
    log_rows.append((9, parse_utc_timestamp("2025-01-07"), "t", 5, "skip"))
    expected = [
        (day("2025-01-06"), "t", 3, 1, 1, 10_101),
        (day("2025-01-07"), "t", 0, 0, 1, 0),
    ]
    assert_rows(run("update_log_audit", update_log=log_rows), expected)


def test_momentum_portfolios_are_formed_before_holding_month(run):
    prices = {
        BENCHMARK: [100.0] * 7 + [110.0, 110.0],
        "A": [10.0] * 6 + [20.0, 5.0, 10.0],
        "B": [10.0] * 6 + [10.0, 12.0],
    }
    bars = [
        make_bar(code, month_end(2024, month), close)
        for code in prices
        for month, close in enumerate(prices[code], 1)
    ]
    # The two stocks are assigned to portfolios 3 and 5. A has the higher momentum for August,
    # and B for September.
    expected = [
        ("2024-08", 3, 1, 1, 0.2, 0.1, 1.2),
        ("2024-08", 5, 1, 1, -0.75, -0.85, 0.25),
        ("2024-09", 3, 1, 1, 1.0, 1.0, 2.4),
        ("2024-09", 5, 1, 1, 0.0, 0.0, 0.25),
    ]
    assert_rows(run("momentum_backtest", stock_price=bars), expected)
