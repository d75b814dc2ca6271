"""Tests for correlation peers, groups and factors, using small blocks so each industry spans many."""

import random
import tracemalloc
from datetime import date
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData

from quotemill.models.correlation import (
    _build_tiles,
    comovement_groups,
    correlation_peers,
)
from quotemill.models.factors import principal_factor
from quotemill.operators.components import connected_components
from quotemill.queries import models, models_sql
from quotemill.queries.market_sql import STOCK_RETURNS
from quotemill.queries.workspace import read_tables
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_df,
    make_bars_from_returns,
    profile,
    run_sql,
    write_table,
)


@pytest.fixture(scope="module")
def chained_dir(tmp_path_factory) -> str:
    """Write an industry where only adjacent stocks are strongly correlated, plus degenerate stocks."""
    rng = np.random.default_rng(0)
    returns_by_code = {}
    returns = rng.normal(0, 0.02, 150)
    for stock_id in rng.permutation(40):
        returns = 0.82 * returns + 0.57 * rng.normal(0, 0.02, 150)
        returns_by_code[f"S{stock_id}"] = returns
    rows = [
        row
        for code, series in returns_by_code.items()
        for row in make_bars_from_returns(code, series)
    ]
    rows = [row for row in rows if rng.random() > 0.02]
    # A 12.5% gain, then outlier moves that reset the price, so all eligible returns are exactly equal.
    constant_returns = [0.125, -1 + 100 / 112.5 * 0.5, 1.0] * 70
    edge_cases = {
        "constant": constant_returns,
        "constant at first": [*constant_returns, 0.1, -0.1],
        "flat": [0.0] * 150,
    }
    edge_cases |= {"short": returns[:59], "long": rng.normal(0, 0.02, 210)}
    rows += [
        row
        for code, series in edge_cases.items()
        for row in make_bars_from_returns(code, series)
    ]
    folder = tmp_path_factory.mktemp("chained")
    write_table(folder, "stock_price", rows)
    write_table(
        folder,
        "stock_info",
        [profile(code, "Steel") for code in returns_by_code | edge_cases],
    )
    return str(folder)


@pytest.mark.parametrize("block_size", [4, 1_000])
def test_peers_and_groups_are_independent_of_block_size(spark, chained_dir, block_size):
    tables = read_tables(spark, chained_dir, "stock_price", "stock_info")
    peers = correlation_peers(*tables, block_size=block_size)
    assert_matches_sql(peers, chained_dir, models_sql.RETURN_CORRELATION_PEERS)
    groups = comovement_groups(*tables, block_size=block_size)
    assert_matches_sql(groups, chained_dir, models_sql.COMOVEMENT_GROUPS)
    assert not groups.where("group_size > 10").isEmpty()


def test_tiles_exclude_ineligible_stocks_and_non_overlapping_block_pairs(spark):
    rng = np.random.default_rng(2)
    periods = {"early": (2020, 80), "late": (2023, 80), "brief": (2020, 10)}
    period_by_code = {
        f"{name}{n}": period for name, period in periods.items() for n in range(4)
    }
    histories = (
        make_bars_from_returns(c, rng.normal(0, 0.02, n), date(y, 1, 1))
        for c, (y, n) in period_by_code.items()
    )
    bars = make_df(
        spark, "stock_price", [row for history in histories for row in history]
    )
    profiles = make_df(
        spark, "stock_info", [profile(code, "Steel") for code in period_by_code]
    )
    tiles_df = _build_tiles(bars, profiles, "index", min_days=60, block_size=4)
    assert_rows(tiles_df.groupBy("low", "high").count(), [(0, 0, 4), (1, 1, 4)])


def capture_tile_function(operator, spark, data_dir: str):
    """Return the per-tile function that the operator passes to applyInPandas."""
    original_apply = GroupedData.applyInPandas
    with patch.object(
        GroupedData, "applyInPandas", autospec=True, side_effect=original_apply
    ) as mock_apply:
        operator(*read_tables(spark, data_dir, "stock_price", "stock_info"))
    return mock_apply.call_args.args[1]


def make_tile(returns: np.ndarray, blocks: int) -> pd.DataFrame:
    """Build a tile of one or two blocks from a stock-by-day returns matrix (NaN for missing days)."""
    trading_days = [np.flatnonzero(~np.isnan(row)) for row in returns]
    stocks = [
        (f"S{n:04}", n % blocks, days, returns[n, days])
        for n, days in enumerate(trading_days)
    ]
    tile = pd.DataFrame(stocks[::-1], columns=["code", "block", "days", "returns"])
    return tile.assign(low=0, high=blocks - 1)


@pytest.mark.parametrize(
    "operator, rows", [(comovement_groups, 3_999), (correlation_peers, 20_000)]
)
def test_full_tile_uses_less_memory_than_dense_correlation_matrix(
    spark, chained_dir, operator, rows
):
    rng = np.random.default_rng(3)
    tile_fn = capture_tile_function(operator, spark, chained_dir)
    tile = make_tile(
        rng.normal(0, 0.02, 500) + rng.normal(0, 0.002, (4_000, 500)), blocks=2
    )
    tracemalloc.start()
    try:
        result = tile_fn(tile)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(result) == rows
    assert peak_bytes < 2_000 * 2_000 * 8


@pytest.mark.parametrize("blocks", [1, 2])
def test_large_tile_peers_and_components_match_brute_force(spark, chained_dir, blocks):
    rng = np.random.default_rng(4)
    day_idx = np.arange(240)
    stock_idx = np.arange(700)
    returns = rng.normal(0, 0.02, (700, 16)) @ rng.normal(0, 0.25, (16, 240))
    start_day = rng.integers(0, 120, (700, 1))
    returns[
        (day_idx < start_day)
        | (day_idx > start_day + 120)
        | (rng.random(returns.shape) < 0.05)
    ] = np.nan
    expected_corr = (
        pd.DataFrame(returns.T).corr(min_periods=60).fillna(-np.inf).to_numpy(copy=True)
    )
    exclusion_key = stock_idx % 2 if blocks == 2 else stock_idx
    expected_corr[exclusion_key[:, None] == exclusion_key] = -np.inf
    tile = make_tile(returns, blocks)

    peers = capture_tile_function(correlation_peers, spark, chained_dir)(
        tile
    ).sort_values(["code", "peer"])
    top_peers = np.sort(np.argsort(-expected_corr)[:, :5])
    assert list(peers["peer"]) == [f"S{n:04}" for n in top_peers.ravel()]
    assert np.allclose(
        peers["correlation"],
        expected_corr[stock_idx[:, None], top_peers].ravel(),
        0,
        1e-12,
    )
    has_return = ~np.isnan(returns)
    assert list(peers["n_days"]) == list(
        (has_return[:, None] & has_return[top_peers]).sum(axis=2).ravel()
    )

    reachable = (expected_corr >= 0.7) | np.eye(700, dtype=bool)
    for _ in range(10):
        reachable = reachable.astype(float) @ reachable > 0
    expected = {
        f"S{n:04}": f"S{root:04}"
        for n, root in enumerate(reachable.argmax(1))
        if root != n
    }
    edges = capture_tile_function(comovement_groups, spark, chained_dir)(tile)
    assert dict(zip(edges["code"], edges["peer"])) == expected
    assert edges["peer"].nunique() > 10 and edges["peer"].value_counts().max() > 10


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 999)),
        (7_000, 7_000),
    ]
    expected = [(n, 0) for n in range(1, 100)] + [(n, 500) for n in range(501, 1_000)]
    assert_rows(
        connected_components(make_df(spark, "a int, b int", edges * 2)), expected
    )


def assert_factors_are_optimal(result, data_dir: str) -> None:
    sql = f"FROM ({STOCK_RETURNS}) WHERE abs(ret) <= 0.2 AND ret <> 0"
    returns = run_sql(data_dir, sql).to_pandas()
    actual = result.toArrow().to_pandas().set_index("code")
    assert sorted(actual.index) == sorted(set(returns["code"]))
    for industry, rows in returns.groupby("industry"):
        matrix = rows.pivot(index="date", columns="code", values="ret").fillna(0)
        stocks = actual.loc[matrix.columns]
        eigenvalues = np.linalg.svd(matrix, compute_uv=False) ** 2
        assert set(stocks["industry"]) == {industry}
        assert np.linalg.norm(stocks["loading"]) == pytest.approx(1)
        assert stocks["loading"].sum() >= 0
        assert ((matrix @ stocks["loading"]) ** 2).sum() == pytest.approx(
            eigenvalues[0], rel=1e-9
        )
        assert np.allclose(
            stocks["explained_share"], eigenvalues[0] / eigenvalues.sum(), rtol=1e-9
        )


def test_factors_match_full_svd(spark, data_dir):
    assert_factors_are_optimal(
        models.industry_principal_factor(spark, data_dir), data_dir
    )


def test_blockwise_reduction_of_large_industry_matches_full_svd(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [
        row
        for n in range(400)
        for row in make_bars_from_returns(f"S{n}", rng.normal(0, 0.02, 1 + n % 6))
    ]
    write_table(tmp_path, "stock_price", rows)
    write_table(tmp_path, "stock_info", [profile("S0", "Alone")])
    tables = read_tables(spark, str(tmp_path), "stock_price", "stock_info")
    result = principal_factor(*tables, block_size=10)
    assert_factors_are_optimal(result, str(tmp_path))
    assert result.where("industry = 'Alone'").collect() == [("S0", "Alone", 1.0, 1.0)]
