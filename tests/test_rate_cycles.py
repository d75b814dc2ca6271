"""Tests for analytics on macro series pairs, using hand-computed expected values."""

from itertools import accumulate

from quotemill.analytics import rate_cycles
from quotemill.analytics.macro import inversion_episodes, year_over_year
from quotemill.operators.pairs import align_pairs, align_single_pair
from tests.helpers import assert_rows, make_df, month_end, make_monthly_rows

RATE = [1.0, 2.0, 3.0, 3.0, 4.0, 2.0, 1.0]
FX = [8.0, 10.0, 10.0, 10.0, 15.0, 12.0, 12.0]


def make_aligned_series(spark, values_a, values_b):
    return align_single_pair(
        make_df(
            spark,
            "macro_data",
            make_monthly_rows("A", values_a) + make_monthly_rows("B", values_b),
        ),
        "A",
        "B",
    )


def test_single_flat_month_splits_run(spark):
    detail = (
        rate_cycles.cycle_detail(make_aligned_series(spark, RATE, FX))
        .orderBy("date")
        .collect()
    )
    assert [r.cycle_type for r in detail] == [
        "flat",
        "hike",
        "hike",
        "flat",
        "hike",
        "cut",
        "cut",
    ]
    assert [r.group_key for r in detail] == [1, 2, 2, 3, 4, 5, 5]


def test_cycle_summary_averages_over_runs_not_months(spark):
    summary = rate_cycles.cycle_summary(
        rate_cycles.cycle_detail(make_aligned_series(spark, RATE, FX))
    )
    assert_rows(summary, [(0, "hike", 2, 0.3125), (0, "cut", 1, -0.1)])


def test_cycle_summary_is_empty_with_expected_columns_when_no_dates_overlap(spark):
    summary = rate_cycles.cycle_summary(
        rate_cycles.cycle_detail(make_aligned_series(spark, RATE, []))
    )
    assert summary.columns == ["pair_id", "cycle_type", "n_runs", "avg_fx_change"]
    assert summary.isEmpty()


def test_align_pairs_joins_hot_key_to_each_pair_exactly_once(spark):
    macro = make_df(
        spark,
        "macro_data",
        make_monthly_rows("HOT", [1.0]) + make_monthly_rows("B", [2.0]),
    )
    pairs = [(n, "cycle", "HOT", "B" if n else "HOT") for n in range(3_000)]
    expected = [
        (n, month_end(2024, 1), 1.0, 2.0 if n else 1.0, True) for n in range(3_000)
    ]
    assert_rows(align_pairs(macro, make_df(spark, "series_pairs", pairs)), expected)


def make_lagged_series(
    rate_changes: list[float], lag: int
) -> tuple[list[float], list[float]]:
    """Return rate and FX series where FX return = 0.01 + 0.1 * rate change ``lag`` months ago."""
    lagged_changes = [0.0] * lag + rate_changes
    fx = accumulate(
        lagged_changes, lambda level, change: level * (1.01 + 0.1 * change), initial=7.0
    )
    return list(accumulate(rate_changes, initial=1.0)), list(fx)


RATE_CHANGES = [0.25 * (n * n % 17 % 5 - 2) for n in range(30)]


def test_perfect_fit_has_zero_slope_standard_error(spark):
    fit = rate_cycles.response_regression(
        make_aligned_series(spark, *make_lagged_series(RATE_CHANGES, lag=0))
    )
    assert_rows(fit, [(0, 30, 0.01, 0.1, 0.0)])


def test_lead_lag_peaks_at_true_lag_and_returns_all_lags_for_empty_pairs(spark):
    pairs = make_df(spark, "pair_id bigint", [(0,), (1,)])
    lags = rate_cycles.lead_lag(
        make_aligned_series(spark, *make_lagged_series(RATE_CHANGES, lag=3)), pairs
    )
    assert_rows(lags.filter("correlation > 0.9"), [(0, 3, 30, 1.0)])
    assert_rows(lags.filter("pair_id = 1"), [(1, lag, 0, None) for lag in range(13)])


def test_missing_spread_ends_inversion_episode(spark):
    episodes = inversion_episodes(
        make_aligned_series(spark, [1.0, 1.0, None, 1.5, None], [2.0] * 5)
    )
    jan, feb, apr = (month_end(2024, month) for month in (1, 2, 4))
    assert_rows(
        episodes,
        [(0, jan, feb, 2, -1.0, jan, False), (0, apr, apr, 1, -0.5, apr, True)],
    )


def test_year_over_year_matches_by_calendar_month_not_row_offset(spark):
    macro = make_df(
        spark,
        "macro_data",
        make_monthly_rows("S", [4.0], 2023) + make_monthly_rows("S", [5.0], 2024),
    )
    latest = year_over_year(macro).filter("value = 5")
    assert_rows(latest, [("S", month_end(2024, 1), 5.0, None, None, 1.0, 0.25)])
