"""Queries that fit models or run iterative algorithms on the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import (
    clusters,
    correlation,
    factors,
    forecasts,
    outliers,
    regimes,
    trend,
)
from quotemill.operators.pairs import SPREAD
from quotemill.queries.workspace import read_aligned_pairs, read_table, read_tables


def return_correlation_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's top five industry peers by return correlation."""
    return correlation.correlation_peers(
        *read_tables(spark, data_dir, "stock_price", "stock_info")
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into connected components linked by high return correlation."""
    return correlation.comovement_groups(
        *read_tables(spark, data_dir, "stock_price", "stock_info")
    )


def industry_principal_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's loading on the principal return factor of its industry."""
    return factors.principal_factor(
        *read_tables(spark, data_dir, "stock_price", "stock_info")
    )


def stock_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stocks to four clusters by volatility and liquidity."""
    features = clusters.risk_features(read_table(spark, data_dir, "stock_price"))
    return clusters.risk_clusters(features)


def clipped_return_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's typical return range by iterative sigma clipping."""
    return outliers.compute_clipped_return_bands(
        read_table(spark, data_dir, "stock_price")
    )


def learned_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each stock bar that passes the rule-based checks."""
    return outliers.score_bar_anomalies(read_table(spark, data_dir, "stock_price"))


def volatility_forecast(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Forecast each stock's volatility one month ahead over the holdout period."""
    return forecasts.volatility_forecast(
        read_table(spark, data_dir, "stock_price"), test_from
    )


def macro_smooth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed long-run trend of each macro series."""
    return trend.compute_smooth_trend(read_table(spark, data_dir, "macro_data"))


def macro_next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each macro series one month ahead using an autoregression on first differences."""
    return forecasts.next_month_forecast(read_table(spark, data_dir, "macro_data"))


def inversion_signal_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2021, 1, 1),
    score_from: date = date(2022, 1, 1),
) -> DataFrame:
    """Predict the probability of lower short-term yields in a year, trained on all curve spreads."""
    curves = read_aligned_pairs(spark, data_dir, SPREAD)
    return forecasts.inversion_signal(curves, train_before, score_from)


def hidden_rate_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer persistent tightening, easing and holding regimes for each policy rate."""
    rates = regimes.select_policy_rates(
        *read_tables(spark, data_dir, "macro_data", "series_pairs")
    )
    return regimes.infer_hidden_regimes(rates)
