"""Tests for price bar analytics and data quality checks, using hand-computed expected values."""

from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest

from quotemill.analytics import industries, performance, prices, risk
from quotemill.analytics.splits import split_adjusted_prices
from quotemill.operators import audits, calendar, quality
from tests.helpers import (
    assert_rows,
    make_bar,
    day,
    make_df,
    make_monthly_rows,
    make_bars_from_returns,
    profile,
    collect_sorted_rows,
)

BARS = [
    ("IDX", "2024-01-02", 100, 111, 99, 100, 1000),
    ("IDX", "2024-01-03", 100, 111, 99, 101, 1000),
    ("IDX", "2024-01-04", 100, 111, 99, 102, 1000),
    ("IDX", "2024-01-05", 100, 111, 99, 110, 1000),
    ("A", "2024-01-02", 9, 13, 9, 10, 100),
    ("A", "2024-01-03", 10, 13, 9, 12.5, 100),
    ("A", "2024-01-05", 12, 13, 9, 12.5, 0),
    ("B", "2024-01-02", 7, 9, 7, 8, 100),
    ("B", "2024-01-03", 16, 16, 16, 16, 100),
    ("B", "2024-01-04", 15, 17, 15, 16, None),
    ("B", "2025-01-02", 15, 17, 15, 16, 100),
    ("C", "2024-01-02", 1, 1, 0, 0, 100),
    ("C", "2024-01-03", 4, 6, 4, 5, 100),
]


@pytest.fixture(scope="module")
def bars(spark):
    rows = [(code, day(dt), *quotes, quotes[3]) for code, dt, *quotes in BARS]
    return make_df(spark, "stock_price", rows)


def january(number: int):
    return day(f"2024-01-{number:02d}")


def test_annual_price_volume_returns_sorted_aggregates(bars):
    result = prices.annual_price_volume(bars)
    expected = [
        ("A", "2024", 35 / 3, 200),
        ("B", "2024", 40 / 3, 200),
        ("B", "2025", 16, 100),
    ]
    assert_rows(
        result, [*expected, ("C", "2024", 2.5, 200), ("IDX", "2024", 103.25, 4000)]
    )
    assert result.collect() == collect_sorted_rows(result)


def test_monthly_volatility_uses_population_stddev_and_is_sorted(bars):
    expected = [
        ("A", "2024-01", 0.125, 0.125),
        ("B", "2024-01", 0.5, 0.5),
        ("B", "2025-01", 0, 0),
    ]
    assert risk.monthly_return_volatility(bars, "IDX").collect() == expected


def test_excess_returns_keep_rows_with_nulls_and_are_sorted(spark, bars):
    profiles = make_df(spark, "stock_info", [profile("A")])
    result = performance.annual_excess_return(bars, profiles, "IDX")
    expected = [
        ("A", "A Ltd", "2024", 0.25, 0.1, 0.15),
        ("B", None, "2024", 1.0, 0.1, 0.9),
        ("B", None, "2025", 0.0, None, None),
        ("C", None, "2024", None, 0.1, None),
    ]
    assert_rows(result, expected)
    assert result.collect() == collect_sorted_rows(result)


def test_quality_checks_flag_price_anomalies_zero_volume_and_missing_dates(bars):
    expected = [
        ("price_anomaly", "A", january(3), 0.25),
        ("zero_volume", "A", january(5), 0.0),
        ("zero_volume", "B", january(4), None),
        ("date_missing_against_hs300", "A", january(4), None),
        ("date_missing_against_hs300", "B", january(5), None),
    ]
    assert_rows(quality.findings(bars, "IDX").drop("detail"), expected)


def test_price_anomaly_requires_exceeding_threshold_and_two_distinct_prices(spark):
    second_day = {
        "exactly": (10.0, 12.0, 10.0, 12.0, 1.0, 12.0),
        "unknowable": (10.0, None, 15.0, 15.0, 1.0, 15.0),
        "flagged": (None, 16.0, 15.0, None, 1.0, 15.0),
    }
    rows = [make_bar(code, january(2), 10.0) for code in second_day]
    rows += [(code, january(3), *quotes) for code, quotes in second_day.items()]
    assert_rows(
        quality.findings(make_df(spark, "stock_price", rows)).select("code"),
        [("flagged",)],
    )


@pytest.fixture(scope="module")
def gappy(spark):
    """Return bars for an even-day trading calendar; A has two off-calendar bars and a long halt."""
    rows = [make_bar("IDX", january(n), 1.0) for n in range(2, 17, 2)]
    stock_quotes = [(1, 9.0, 5.0), (4, 1.0, 5.0), (7, 9.0, 5.0), (10, None, 0.0)]
    stock_quotes += [(12, 2.0, 5.0), (14, 0.0, None)]
    return make_df(
        spark,
        "stock_price",
        rows + [make_bar("A", january(n), *rest) for n, *rest in stock_quotes],
    )


def test_forward_fill_is_limited_to_two_trading_days_and_ignores_off_calendar_bars(
    gappy,
):
    closes = [None, 1.0, 1.0, 1.0, None, 2.0, 0.0]
    states = [
        "missing",
        "observed",
        "filled",
        "filled",
        "missing",
        "observed",
        "observed",
    ]
    expected = zip("A" * 7, map(january, range(2, 15, 2)), closes, states)
    assert_rows(calendar.align_prices_to_calendar(gappy, "IDX"), expected)


def test_off_calendar_bar_does_not_split_trading_halt(gappy):
    expected = [
        ("A", january(2), january(2), 1, 1, True),
        ("A", january(6), january(10), 3, 2, True),
        ("A", january(14), january(14), 1, 0, False),
    ]
    assert_rows(calendar.find_trading_halts(gappy, "IDX"), expected)


def test_date_coverage_with_and_without_calendar(gappy):
    span = ("A", "2024", january(1), january(14), 6)
    assert_rows(
        calendar.compute_date_coverage(gappy, "IDX").filter("code = 'A'"),
        [(*span, 7, 3, 2)],
    )
    assert_rows(
        calendar.compute_date_coverage(gappy, "absent").filter("code = 'A'"),
        [(*span, 0, 0, 6)],
    )


def test_days_behind_for_last_bar_before_within_and_after_calendar(spark):
    rows = [make_bar("IDX", january(n), 1.0) for n in (10, 12, 14)]
    rows += [
        make_bar(code, january(n), 1.0) for code, n in zip("ABCD", (1, 11, 14, 20))
    ]
    tables = make_df(spark, "watchlist", [("W",)]), make_df(spark, "stock_info", [])
    result = audits.reconcile_universe(
        *tables, make_df(spark, "stock_price", rows), "IDX"
    )
    assert_rows(result.select("code", "days_behind"), zip("ABCDW", (3, 2, 0, 0, None)))


def test_macro_as_of_join_uses_latest_non_null_rates_regardless_of_age(spark):
    macro = make_monthly_rows("FEDFUNDS", [None, 5.0]) + make_monthly_rows(
        "DEXCHUS", [2.0, None]
    )
    days = ["2024-01-30", "2024-01-31", "2024-02-28", "2030-01-01"]
    bars = make_df(spark, "stock_price", [make_bar("A", dt, 8.0) for dt in days])
    result = prices.enrich_bars_with_macro(bars, make_df(spark, "macro_data", macro))
    expected = zip(map(day, days), (None, None, None, 5.0), (None, 4.0, 4.0, 4.0))
    assert_rows(result.select("date", "fedfunds", "usd_close"), expected)


def test_max_drawdown_breaks_ties_by_latest_peak_and_earliest_trough(spark):
    closes = {"A": [10.0, 9.0, 10.0, 0.0, 5.0, 5.0, 10.0, 5.0]}
    closes |= {"B": [1.0, 1.0, 2.0], "C": [2.0, 1.5]}
    rows = [
        make_bar(c, january(n), x)
        for c, series in closes.items()
        for n, x in enumerate(series, 1)
    ]
    expected = [
        ("A", -0.5, january(3), january(5), january(7)),
        ("B", 0.0, None, None, None),
        ("C", -0.25, january(1), january(2), None),
    ]
    assert_rows(risk.max_drawdown(make_df(spark, "stock_price", rows)), expected)


@pytest.mark.parametrize("decay", [0.94, 0.1])
def test_ewma_matches_recursive_definition_on_long_history_without_overflow(
    spark, decay
):
    returns = np.random.default_rng(0).normal(0, 0.02, 13_000)
    rows = make_bars_from_returns("A", returns)
    variances = accumulate(
        returns**2, lambda acc, sq_ret: decay * acc + (1 - decay) * sq_ret
    )
    expected = [(*row[:2], float(v) ** 0.5) for row, v in zip(rows[1:], variances)]
    assert_rows(
        risk.ewma_volatility(make_df(spark, "stock_price", rows), decay=decay), expected
    )


def test_industry_screen_uses_listing_age_in_days_and_ascii_only_case_folding(spark):
    today = day("2025-01-10")
    cases = [("x BANKé", 3650), ("banké", 3649), ("bankÉ", 9999), (None, 9999)]
    rows = [
        (str(n), None, i, today - timedelta(age), None)
        for n, (i, age) in enumerate(cases)
    ]
    profiles = make_df(spark, "stock_info", [*rows, profile("undated", "banké")])
    assert_rows(
        industries.seasoned_in_industry(profiles, today, "Banké").select("code"),
        [("0",)],
    )


def test_split_adjustment_ignores_bad_ticks_crashes_and_price_limit_days(spark):
    closes = {
        "twice": [60.0, 60.0, 30.0, None, 30.0, 20.1, 20.0],
        "reverse": [1.0, 1.0, 10.0, 10.0],
        "bad tick": [10.0, 10.0, 5.0, 10.0, 0.0, 10.0],
        "crash": [10.0, 10.0, 4.5, 4.5],
        "locked": [13.0, 13.0],
    }
    rows = [
        make_bar(c, january(n), x)
        for c, series in closes.items()
        for n, x in enumerate(series, 1)
    ]
    rows.append(("locked", january(3), *[10.0] * 6))
    adjusted = closes | {
        "twice": [20.0, 20.0, 20.0, None, 20.0, 20.1, 20.0],
        "reverse": [10.0] * 4,
        "locked": [13.0, 13.0, 10.0],
    }
    result = split_adjusted_prices(make_df(spark, "stock_price", rows))
    expected = [
        (c, january(n), x)
        for c, series in adjusted.items()
        for n, x in enumerate(series, 1)
    ]
    assert_rows(result.select("code", "date", "adjusted_close"), expected)
    assert_rows(result.select("split_ratio").dropna(), [(2.0,), (1.5,), (0.1,)])
