"""Tests for the error bounds of sketch estimates and for the sketch-assisted exact median."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from quotemill.analytics.sketches import QUANTILES, feed_distinct_counts
from quotemill.operators.median import exact_median
from quotemill.queries import market, quality
from quotemill.queries.market_sql import STOCK_RETURNS
from tests.helpers import assert_rows, make_df, collect_sorted_rows, run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_return_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"SELECT industry, strftime(date, '%Y'), list(ret ORDER BY ret) FROM ({STOCK_RETURNS})"
    exact_rows = collect_sorted_rows(run_sql(data_dir, f"{sql} GROUP BY ALL"))
    approx_rows = collect_sorted_rows(market.approx_return_quantiles(spark, data_dir))
    for (*key, returns), (industry, year, n, *estimates) in zip(
        exact_rows, approx_rows, strict=True
    ):
        assert [industry, year, n] == [*key, len(returns)]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = math.floor((quantile - 0.001) * n)
            max_rank = math.ceil((quantile + 0.001) * n)
            assert (
                returns[max(min_rank, 1) - 1]
                <= estimate
                <= returns[min(max_rank, n) - 1]
            )


def test_liquidity_deciles_are_monotonic_and_within_rank_error_bound(spark, data_dir):
    result = market.approx_liquidity_deciles(spark, data_dir).toArrow()
    sql = """SELECT code, strftime(date, '%Y-%m'), avg(close * volume) FROM stock_price
             WHERE code <> 'sh.000300' AND close * volume IS NOT NULL GROUP BY ALL"""
    assert_rows(
        result.drop_columns("decile"), collect_sorted_rows(run_sql(data_dir, sql))
    )
    stocks_by_month = defaultdict(list)
    for _, month, turnover, decile in collect_sorted_rows(result):
        stocks_by_month[month].append((turnover, decile))
    for stocks in stocks_by_month.values():
        values, deciles = zip(*sorted(stocks))
        assert list(deciles) == sorted(deciles) and len(set(stocks)) == len(set(values))
        for value, decile in stocks:
            assert bisect_left(values, value) / len(values) <= decile / 10 + 0.01
            assert bisect_right(values, value) / len(values) >= (decile - 1) / 10 - 0.01


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT coalesce(day, 'all'), count(*), count(DISTINCT nullif(code, '')),
                    count(DISTINCT (code, date)) FILTER (code <> '' AND date <> '')
             FROM (SELECT *, strftime(make_timestamp(epoch_us(landed_at)), '%Y-%m-%d') AS day
                   FROM raw_bars)
             GROUP BY ROLLUP (day)"""
    approx_rows = collect_sorted_rows(quality.approx_feed_distincts(spark, data_dir))
    for estimate, exact in zip(
        approx_rows, collect_sorted_rows(run_sql(data_dir, sql)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_empty_feed_returns_grand_total_row(spark):
    assert_rows(
        feed_distinct_counts(make_df(spark, "raw_bars", [])), [("all", 0, 0, 0)]
    )


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(size=size).tolist() for size in (1, 2, 3, 4, 31, 20_000, 20_001)
    ]
    groups += [[1.0] * 500 + [3.0] * 500, [0.0] * 900 + [5.0] * 100, [-0.0, 0.0]]
    rows = [
        (key, *item) for key, values in enumerate(groups) for item in enumerate(values)
    ]
    repartitioned_df = make_df(
        spark, "key int, id int, value double", rows
    ).repartition(13)
    medians_df = exact_median(repartitioned_df, ["key"], "value", "id", accuracy)
    assert collect_sorted_rows(medians_df) == list(
        enumerate(map(statistics.median, groups))
    )
