"""Stock screens and comparisons by industry.

The industry key can be heavily skewed, so rows are shuffled by industry only in aggregations that
support map-side combining.
"""

from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.performance import excess_returns
from quotemill.defaults import (
    BANKING_INDUSTRY,
    BENCHMARK,
    POLICY_RATE,
    MIN_LISTING_YEARS,
)
from quotemill.functions.changes import rate_direction
from quotemill.operators.median import exact_median
from quotemill.operators.returns import (
    is_ordinary_return,
    compute_stock_returns,
    with_industry,
)
from quotemill.operators.windows import date_window, cumulative_window
from quotemill.runtime import materialize


def seasoned_in_industry(
    profiles: DataFrame,
    as_of: date,
    keyword: str = BANKING_INDUSTRY,
    min_years: int = MIN_LISTING_YEARS,
) -> DataFrame:
    """Return stocks listed for at least ``min_years`` whose industry contains ``keyword``.

    A year counts as 365 days. Matching is case-insensitive for ASCII letters only.
    """

    def ascii_lower(value: Column) -> Column:
        return F.translate(value, ascii_uppercase, ascii_lowercase)

    in_industry = ascii_lower(F.col("industry")).contains(ascii_lower(F.lit(keyword)))
    is_seasoned = F.col("list_date") <= as_of - timedelta(days=365 * min_years)
    return profiles.filter(in_industry & is_seasoned).select(
        "code", "name", "industry", "list_date"
    )


def annual_performance(
    bars: DataFrame, profiles: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute mean and median excess return and the outperformer count per industry and year."""
    keys = ["industry", "year"]
    excess = F.col("excess_return")
    returns = with_industry(
        excess_returns(bars, benchmark).filter(excess.isNotNull()), profiles
    )
    # Materialize: this is read three times and is a few hundred times smaller than the input bars.
    stocks = materialize(returns.select("code", *keys, excess))
    totals = stocks.groupBy(keys).agg(
        F.count("*").alias("n_stocks"),
        F.avg(excess).alias("avg_excess"),
        F.count_if(excess > 0).alias("n_beating"),
    )
    medians = exact_median(stocks, keys, "excess_return", spread_by="code")
    columns = (
        "n_stocks",
        "avg_excess",
        F.col("median").alias("median_excess"),
        "n_beating",
    )
    return totals.join(medians, keys).select(*keys, *columns)


def industry_index(
    bars: DataFrame, profiles: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Build a daily equal-weighted index (base 100) per industry, with advance/decline counts."""
    returns = compute_stock_returns(bars, benchmark).filter(is_ordinary_return())
    daily_stats = (
        with_industry(returns, profiles)
        .groupBy("industry", "date")
        .agg(
            F.count("*").alias("n_stocks"),
            F.count_if(F.col("ret") > 0).alias("advancers"),
            F.count_if(F.col("ret") < 0).alias("decliners"),
            F.avg("ret").alias("avg_return"),
        )
    )
    growth = F.product(1 + F.col("avg_return")).over(cumulative_window("industry"))
    return daily_stats.withColumn("index_level", 100 * growth)


def returns_by_rate_regime(
    bars: DataFrame,
    profiles: DataFrame,
    macro: DataFrame,
    benchmark: str = BENCHMARK,
    policy_rate: str = POLICY_RATE,
) -> DataFrame:
    """Aggregate daily returns by industry and monthly policy rate regime (hike, cut or flat)."""
    rate_change = F.col("value") - F.lag("value").over(date_window("series_id"))
    # A single series has one row per month, so it is small enough to broadcast.
    regimes = macro.filter(F.col("series_id") == policy_rate).select(
        F.col("date").alias("month_end"),
        rate_direction(rate_change).alias("cycle_type"),
    )
    return (
        with_industry(compute_stock_returns(bars, benchmark), profiles)
        .join(F.broadcast(regimes), F.last_day("date") == F.col("month_end"), "left")
        .groupBy(
            "industry", F.coalesce("cycle_type", F.lit("unknown")).alias("cycle_type")
        )
        .agg(
            F.count("*").alias("n_returns"),
            F.avg("ret").alias("avg_return"),
            F.stddev_pop("ret").alias("volatility"),
        )
    )
