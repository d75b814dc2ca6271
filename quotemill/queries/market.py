"""Analytical queries over the stored price bars and stock profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import (
    industries,
    momentum,
    performance,
    prices,
    risk,
    sketches,
    splits,
)
from quotemill.operators import calendar, returns
from quotemill.queries.workspace import SNAPSHOT_DATE, read_table, read_tables


def annual_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean close and total volume per instrument and year."""
    return prices.annual_price_volume(read_table(spark, data_dir, "stock_price"))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to month-end bars."""
    return prices.monthly_bars(read_table(spark, data_dir, "stock_price"))


def calendar_aligned_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each stock's prices to the trading calendar, forward-filling up to two days."""
    return calendar.align_prices_to_calendar(read_table(spark, data_dir, "stock_price"))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closing prices for stock splits inferred from price jumps."""
    return splits.split_adjusted_prices(read_table(spark, data_dir, "stock_price"))


def bars_with_macro_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bar to the policy rate and exchange rate, and add its USD price."""
    return prices.enrich_bars_with_macro(
        *read_tables(spark, data_dir, "stock_price", "macro_data")
    )


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous close and simple return for each bar."""
    bars = returns.with_daily_return(read_table(spark, data_dir, "stock_price"))
    return bars.select("code", "date", "prev_close", "ret")


def annual_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's return from the first to the last bar of each year."""
    return returns.compute_annual_returns(read_table(spark, data_dir, "stock_price"))


def monthly_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and volatility of daily returns per stock and month."""
    return risk.monthly_return_volatility(read_table(spark, data_dir, "stock_price"))


def rolling_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility and mean price, volume and return over a trailing 20-bar window."""
    return risk.rolling_return_stats(read_table(spark, data_dir, "stock_price"))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted daily volatility of each stock."""
    return risk.ewma_volatility(read_table(spark, data_dir, "stock_price"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's maximum drawdown and recovery date."""
    return risk.max_drawdown(read_table(spark, data_dir, "stock_price"))


def annual_excess_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's annual excess return over the benchmark."""
    bars, profiles = read_tables(spark, data_dir, "stock_price", "stock_info")
    return performance.annual_excess_return(bars, profiles)


def top_excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten stocks by excess return for each year."""
    bars, profiles = read_tables(spark, data_dir, "stock_price", "stock_info")
    return performance.top_excess_returns(bars, profiles)


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly momentum quintile portfolios against the benchmark."""
    return momentum.momentum_backtest(read_table(spark, data_dir, "stock_price"))


def market_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate alpha and beta against the benchmark per stock and year."""
    return performance.market_model(read_table(spark, data_dir, "stock_price"))


def seasoned_in_industry(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return banking stocks that have been listed for at least ten years."""
    return industries.seasoned_in_industry(
        read_table(spark, data_dir, "stock_info"), today
    )


def industry_annual_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate annual excess returns by industry and year."""
    return industries.annual_performance(
        *read_tables(spark, data_dir, "stock_price", "stock_info")
    )


def industry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily equal-weighted index and market breadth per industry."""
    return industries.industry_index(
        *read_tables(spark, data_dir, "stock_price", "stock_info")
    )


def stock_returns_by_rate_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily returns by industry and monthly rate regime (hike, cut or flat)."""
    tables = read_tables(spark, data_dir, "stock_price", "stock_info", "macro_data")
    return industries.returns_by_rate_regime(*tables)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail quantiles of daily returns per industry and year."""
    return sketches.return_quantiles(
        *read_tables(spark, data_dir, "stock_price", "stock_info")
    )


def approx_liquidity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stock an approximate traded-value decile for each month."""
    return sketches.liquidity_deciles(read_table(spark, data_dir, "stock_price"))
